"""Market-basket analysis: frequent product sets and association rules.

Baskets are the distinct product numbers of each order.  Frequent sets
come from Spark ML's parallel FP-growth, which is exact; support is then
recomputed over all orders (empty baskets included) and filtered exactly.
Rules are derived with joins over the frequent sets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.plans.model import SalesModel
from kiln.session import checkpoint_dir

DEFAULT_MIN_SUPPORT = 0.002
DEFAULT_MIN_CONFIDENCE = 0.05


def baskets(m: SalesModel) -> DataFrame:
    """One row per order: the sorted set of its non-NULL product numbers."""
    return m.sales.groupBy("sls_ord_num").agg(F.array_sort(F.collect_set("sls_prd_key")).alias("items"))


def frequent_itemsets(m: SalesModel, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every product set contained in at least ``min_support`` of all baskets."""
    checkpoint_dir(m.sales.sparkSession)
    # One row per order, read by the count and by the miner: stored once instead of
    # grouping the sales lines again.
    data = baskets(m).select("items").checkpoint()
    total = data.count()
    # Slightly lower threshold for the miner so rounding never drops a qualifying set.
    model = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0), minConfidence=1.0).fit(data)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("baskets"))
    support = F.col("baskets") / F.lit(float(max(total, 1)))
    # The mined sets come from an RDD that would be mined again on every read; they are
    # few (bounded by the support threshold), so they are stored once.
    return (
        sets.select("items", F.size("items").cast("int").alias("size"), "baskets", support.alias("support"))
        .where(F.col("support") >= F.lit(min_support))
        .checkpoint()
    )


def association_rules(
    m: SalesModel,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Rules antecedent -> consequent from the frequent sets, with support, confidence and lift."""
    sets = frequent_itemsets(m, min_support)
    multi = sets.where(F.col("size") >= 2).select(
        "items", F.col("baskets").alias("_n_set"), F.col("support"), F.explode("items").alias("consequent")
    )
    rules = multi.select(
        F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "_n_set", "support"
    )
    antecedents = sets.select(F.col("items").alias("_a"), F.col("baskets").alias("_n_a"))
    singles = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("_c"), F.col("support").alias("_s_c"))
    joined = rules.join(antecedents, F.col("antecedent") == F.col("_a")).join(
        singles, F.col("consequent") == F.col("_c")
    )
    confidence = F.col("_n_set") / F.col("_n_a")
    return joined.select(
        "antecedent",
        "consequent",
        "support",
        confidence.alias("confidence"),
        (confidence / F.col("_s_c")).alias("lift"),
    ).where(F.col("confidence") >= F.lit(min_confidence))
