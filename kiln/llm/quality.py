"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown on statistics of labelled documents.  Every path from a
root to a node is a rule, such as ``symbols > 0.2 AND words <= 310``.  A
logistic regression with a lasso penalty keeps the few rules that matter, and
these become one Spark column expression: scoring needs no Python and no join.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.labels import training_rows
from kiln.llm.words import words

Condition = tuple[str, str, float]  # statistic, "<=" or ">", bound


def statistics(text: str = "text") -> dict[str, Column]:
    """The statistics that rules test, by name; 0 for a null or empty text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    length = F.greatest(F.length(whole), F.lit(1))
    share = lambda kept: F.length(F.regexp_replace(whole, kept, "")) / length
    tokens = words(whole)
    lines = F.split(whole, "\n")
    return {
        "characters": F.length(whole).cast("double"),
        "words": F.size(tokens).cast("double"),
        "letters": share(r"[^\p{L}]+"),
        "capitals": share(r"[^\p{Lu}]+"),
        "word_length": F.length(whole) / F.greatest(F.size(tokens), F.lit(1)),
        "distinct_words": F.size(F.array_distinct(tokens)) / F.greatest(F.size(tokens), F.lit(1)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "spaces": share(r"[^\s]+"),
    }


@dataclass(frozen=True)
class QualityModel:
    """Rules with their weights; ``score`` compiles them."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, values: Column) -> Column:
        """Probability of good quality, from a struct of the statistics."""
        total = F.lit(float(self.intercept))
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, values.getField), F.lit(float(weight))).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], value: Callable[[str], Column] = F.col) -> Column:
    """Whether all conditions of a rule are met."""
    met = F.lit(True)
    for name, sign, bound in rule:
        met = met & (value(name) <= bound if sign == "<=" else value(name) > bound)
    return met


def tree_paths(described: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path from the root to an inner or last node, read from a Spark tree model's ``toDebugString``."""
    paths, open_ = [], []
    for indent, number, sign, bound in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", described, re.MULTILINE):
        while open_ and open_[-1][0] >= len(indent):
            open_.pop()
        open_.append((len(indent), (names[int(number)], sign, float(bound))))
        paths.append(tuple(condition for _, condition in open_))
    return paths


def train_quality(sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> QualityModel:
    """Fit the rule ensemble to rows of ``text`` and ``label``.

    With no rows, or one label only, the model has no rules and scores the
    share of good documents (0.5 if there are none).
    """
    named = statistics()
    rows = sample.select(F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in named.items()]).checkpoint()
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return QualityModel(0.0 if not seen else 5.0 if seen.get(1.0) else -5.0, ())
    names = list(named)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed)
    grown = forest.fit(rows.select("label", array_to_vector(F.array(*names)).alias("features")))
    rules = sorted({path for tree in grown.trees for path in tree_paths(tree.toDebugString, names)})
    tested = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    fitted = lasso.fit(tested.checkpoint())
    weighted = zip(rules, fitted.coefficients.toArray().tolist(), strict=True)
    return QualityModel(float(fitted.intercept), tuple((rule, w) for rule, w in weighted if abs(w) > 1e-6))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, most: int = 20_000) -> QualityModel:
    """Train on at most ``most`` documents with a ``quality`` label outside the held-out fold."""
    return train_quality(training_rows(docs, labels, "quality", folds, held_out, most))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1; a column of that name is replaced."""
    values = F.struct(*[c.alias(n) for n, c in statistics().items()])
    # The lambda binds the statistics: they are worked out once, also where Spark moves a filter on the score down.
    score = F.transform(F.array(values), model.score).getItem(0)
    return docs.select(*[docs[c] for c in docs.columns if c != "quality_score"], score.alias("quality_score"))
