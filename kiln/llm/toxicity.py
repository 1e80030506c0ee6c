"""Toxicity: a support vector machine on a subsequence string kernel with Nyström landmarks.

The kernel compares two words by the letter triples that they share in order,
with gaps: each triple that spans up to ``SPAN`` letters counts, and less the
more letters lie between.  So an insult is still recognised with letters put in
or left out, and after punctuation or spaces between its letters are dropped.

Only documents are labelled.  Every sentence of a clean document is clean, so
its words are examples of clean ones; of a toxic document, the words that are
the most suspicious so far are taken as insults and the others are left out.
Training and choosing alternate a few times.  The machine is linear in the
kernel values to a few hundred landmark words, which are linear in the triples;
so the whole model folds into one weight for each triple, and a document's
score is that of its worst word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from kiln.llm.labels import training_rows

#: Letters from the first to the last of a triple.
SPAN = 5
#: How much each letter in between lowers a triple's weight.
DECAY = 0.6
GAPS = [(a, b) for a in range(1, SPAN - 1) for b in range(1, SPAN - a)]
#: Triples are counted in this many cells, by hash.
CELLS = 1 << 16

#: Words whose triples are held at a time.
WORDS_AT_ONCE = 20_000
#: A longer word is read in pieces of so many letters, which overlap by half.
PIECE = 64
#: For scores it is also read in pieces as long as words are, from each letter on; an insult is lost in much longer ones.
WORD_SIZES = (4, 6, 9, 13)

_SPACED = re.compile(r"(?<!\w)\w(?:[\W_]{1,2}\w(?!\w)){2,}")
_NOT_LETTERS = re.compile(r"[\W_]+")


def _pieces(word: str, closely: bool) -> list[str]:
    """The word, or if it is long its parts between punctuation and all its letters, in overlapping pieces."""
    if len(word) <= PIECE:
        return [word]
    runs = {_NOT_LETTERS.sub("", word), *_NOT_LETTERS.split(word)} - {""}
    sizes = [(PIECE, PIECE // 2), *((size, 1) for size in WORD_SIZES if closely)]
    return [run[i : i + size] for run in runs for size, step in sizes if size == PIECE or len(run) > PIECE for i in range(0, max(1, len(run) - size + step), step)]


def suspects(text: str | None, closely: bool = False) -> set[str]:
    """The distinct words of a text in lower case, long ones in pieces (more of them if ``closely``), with words spelled out letter by letter put together."""
    lowered = (text or "").lower()
    words = {*lowered.split(), *(_NOT_LETTERS.sub("", m) for m in _SPACED.findall(lowered))}
    return {piece for word in words for piece in _pieces(word, closely)}


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of all triples of the words, their weights (each word's squares add up to 1) and the words' numbers."""
    marked = [f"^{_NOT_LETTERS.sub('', w)}$" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))  # letters up to the word's end
    cells, weights, whose = [], [], []
    for a, b in GAPS:
        at = np.flatnonzero(left > a + b)
        mixed = (letters[at] * np.uint64(0x9E3779B97F4A7C15) + letters[at + a]) * np.uint64(0xC2B2AE3D27D4EB4F) + letters[at + a + b]
        cells.append((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 16))
        weights.append(np.full(len(at), DECAY ** (a + b - 2)))
        whose.append(owner[at])
    weight, who = np.concatenate(weights), np.concatenate(whose)
    norms = np.sqrt(np.bincount(who, weight**2, len(words)))
    return np.concatenate(cells).astype(np.int64), weight / norms[who], who


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each cell of triples, and the scale from a word's margin to a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the border; positive on the side of insults."""
        if not words:
            return np.zeros(0)
        found = []
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i : i + WORDS_AT_ONCE]
            cells, weight, who = triples(part)
            found.append(np.bincount(who, self.weights[cells] * weight, len(part)) + self.bias)
        return np.concatenate(found)

    def probability(self, margin: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * margin + self.offset))))


def _kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of the words to landmarks given as a matrix of landmarks by cells."""
    cells, weight, who = triples(words)
    out = np.zeros((len(words), len(landmarks)))
    for i, landmark in enumerate(landmarks):
        out[:, i] = np.bincount(who, landmark[cells] * weight, len(words))
    return out


def _vectors(words: list[str]) -> np.ndarray:
    cells, weight, who = triples(words)
    out = np.zeros((len(words), CELLS), np.float32)
    np.add.at(out, (who, cells), weight)
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the last one the bias) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1]) * penalty
    ridge[-1, -1] = 1e-3
    w, before = np.zeros(x.shape[1]), None
    for _ in range(30):
        active = y * (x @ w) < 1
        if before is not None and (active == before).all():
            break
        weighted = x[active] * cost[active, None]
        w, before = np.linalg.solve(ridge + weighted.T @ x[active], weighted.T @ y[active]), active
    return w


def _misspelled(word: str, random: np.random.Generator) -> str:
    """The word with one more letter inside, as people write to get past filters."""
    at = int(random.integers(1, max(2, len(word))))
    return word[:at] + chr(97 + int(random.integers(26))) + word[at:]


def _calibrated(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the documents' margins; targets are drawn in as Platt does."""
    n1, n0 = y.sum(), len(y) - y.sum()
    target = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.column_stack([margins, np.ones(len(y))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-4 * np.eye(2), x.T @ (target - p) - 1e-4 * w)
    return float(w[0]), float(w[1])


def train_toxicity(texts: list[str], toxic: list[bool], landmarks: int = 160, rounds: int = 4, clean_words: int = 6000, seed: int = 5) -> ToxicityModel:
    """Fit the model to labelled documents; with no toxic or no clean ones, every text scores 0 or 1 alike."""
    y = np.asarray(toxic, float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(CELLS, np.float32), 0.0, 0.0, 20.0 if len(y) and y[0] else -20.0)
    bags = [sorted(suspects(t)) for t in texts]
    words = sorted({w for bag in bags for w in bag})
    number = {w: i for i, w in enumerate(words)}
    inside = [np.fromiter((number[w] for w in bag), np.int64, len(bag)) for bag in bags]
    in_clean = np.zeros(len(words), bool)
    for bag, label in zip(inside, y, strict=True):
        if not label:
            in_clean[bag] = True

    # At first a word is as suspicious as it and its triples are more frequent in toxic documents.
    seen = [np.zeros(len(words)), np.zeros(len(words))]
    for bag, label in zip(inside, y, strict=True):
        seen[int(label)][bag] += 1
    parts = range(0, len(words), WORDS_AT_ONCE)
    clean, bad = np.zeros(CELLS), np.zeros(CELLS)
    for i in parts:
        cells, _, who = triples(words[i : i + WORDS_AT_ONCE])
        clean += np.bincount(cells, seen[0][i + who], CELLS)
        bad += np.bincount(cells, seen[1][i + who], CELLS)
    share = bad.sum() / (bad.sum() + clean.sum())
    odds = lambda in_bad, in_clean: np.log((in_bad + 8 * share) / (in_clean + 8 * (1 - share)) * (1 - share) / share)
    margin, cell_odds = odds(seen[1], seen[0]), odds(bad, clean)
    for i in parts:
        cells, weight, who = triples(words[i : i + WORDS_AT_ONCE])
        margin[i : i + WORDS_AT_ONCE] += np.bincount(who, cell_odds[cells] * weight**2, len(margin[i : i + WORDS_AT_ONCE]))
    sure = float(np.log(6))  # above this, more than one word of a document may be an insult

    random = np.random.default_rng(seed)
    model = None
    for _ in range(rounds):
        insults: Counter[int] = Counter()
        for bag, label in zip(inside, y, strict=True):
            rest = bag[~in_clean[bag]]
            if label and len(rest):
                insults.update(rest[(margin[rest] > sure) | (margin[rest] == margin[rest].max())].tolist())
        if not insults:
            break
        clean_ids = np.flatnonzero(in_clean)
        hard = clean_ids[np.argsort(-margin[clean_ids], kind="stable")[: clean_words // 2]]
        easy = random.choice(clean_ids, min(len(clean_ids), clean_words // 2), replace=False) if len(clean_ids) else clean_ids
        negative = np.unique(np.concatenate([hard, easy]))
        chosen = [w for w, _ in insults.most_common(landmarks // 2)]
        chosen += random.choice(negative, min(len(negative), landmarks - len(chosen)), replace=False).tolist()
        marks = _vectors([words[i] for i in chosen])
        values, axes = np.linalg.eigh((marks @ marks.T).astype(float))
        root = axes / np.sqrt(np.maximum(values, 1e-3)) @ axes.T
        positive = np.fromiter(insults, np.int64, len(insults))
        altered = [_misspelled(words[i], random) for i in positive for _ in range(2)]
        x = _kernel([*(words[i] for i in positive), *altered, *(words[i] for i in negative)], marks) @ root
        sign = np.concatenate([np.ones(3 * len(positive)), -np.ones(len(negative))])
        often = np.sqrt([insults[w] for w in positive])
        often = np.concatenate([often, np.repeat(often, 2) / 4])
        w = _machine(x, sign, np.concatenate([often * len(negative) / often.sum() / 2, np.ones(len(negative))]))
        model = ToxicityModel((root @ w[:-1] @ marks).astype(np.float32), float(w[-1]), 1.0, 0.0)
        margin, sure = model.margins(words), 0.0
    if model is None:
        return ToxicityModel(np.zeros(CELLS, np.float32), 0.0, 0.0, float(np.log(y.mean() / (1 - y.mean()))))
    worst_margins = np.array([margin[bag].max() if len(bag) else model.bias - 1 for bag in inside])
    # Toxic documents in which no insult is recognised say nothing about the margins of insults.
    telling = (y == 0) | (worst_margins > np.quantile(worst_margins[y == 0], 0.9))
    slope, offset = _calibrated(worst_margins[telling], y[telling])
    return ToxicityModel(model.weights, model.bias, slope, offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, most: int = 3000) -> ToxicityModel:
    """Train on at most ``most`` documents with a ``toxic`` label outside the held-out fold, half of them toxic if there are enough."""
    rows = training_rows(docs, labels, "toxic", folds, held_out, most, balanced=True).orderBy("doc_id", "text").collect()
    return train_toxicity([r["text"] for r in rows], [r["label"] == 1 for r in rows])


def _scorer(model: ToxicityModel, text_at: int, most_known: int = 300_000):
    def run(batches):
        import pyarrow as pa

        from kiln.llm.arrays import slices

        known: dict[str, float] = {}
        for batch in slices(batches, text="scored_text"):
            bags = [suspects(t, closely=True) for t in batch["scored_text"].to_pylist()]
            if len(known) > most_known:
                known.clear()
            new = list(set().union(*bags).difference(known))
            known.update(zip(new, model.margins(new).tolist(), strict=True))
            worst = [max(map(known.__getitem__, bag), default=model.bias - 1) for bag in bags]
            columns = [c for i, c in enumerate(batch.columns) if i != text_at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(map(model.probability, worst), pa.float64())], [*(n for i, n in enumerate(batch.schema.names) if i != text_at), "toxicity"]
            )

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default) with ``toxicity`` from 0 to 1; null and empty texts get a score too."""
    kept = [c for c in (docs.columns if keep is None else keep) if c != "toxicity"]
    rows = docs.select(*kept, docs["text"].alias("scored_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("toxicity", DoubleType())])
    return rows.mapInArrow(_scorer(model, len(kept)), schema)
