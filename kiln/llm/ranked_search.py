"""Ranked lexical search for many items at once, with the sums that items share made once.

Items have many terms in common.  Their term sets are written as a graph of
sums: terms that occur in the same items form one set, and sets that stand next
to each other in several items are joined, again and again.  For a block of
documents each set's partial scores are added up once, then combined along the
graph, so a term set that a hundred items share costs one addition.

Documents are read once: what is kept of each are its length and how often it has
the items' terms.  Scores are integers, so results don't depend on the order of
additions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import checkpoint_dir

#: Bytes of item texts that are searched for together.
BLOCK_BYTES = 4 << 20
#: Documents' partial scores that a task holds at a time.
MOST_SCORES = 1 << 22

#: Terms are runs of ASCII letters and digits and of any other characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class SharedSums:
    """Which sums to make: ``set_of`` each term, then ``joined`` sets (a pair each), then each item's ``parts``."""

    set_of: np.ndarray
    joined: list[tuple[int, int]]
    parts: list[list[int]]

    @property
    def additions(self) -> int:
        """Additions for a document: for joined sets, and for the items."""
        return len(self.joined) + sum(len(p) - 1 for p in self.parts if p)


def share_sums(items: list[set[int]], terms: int) -> SharedSums:
    """Finds term sets that ``items`` (sets of terms below ``terms``) share."""
    members: dict[int, list[int]] = defaultdict(list)
    for number, item in enumerate(items):
        for term in item:
            members[term].append(number)
    sets: dict[tuple[int, ...], int] = {}
    set_of = np.array([sets.setdefault(tuple(members[t]), len(sets)) for t in range(terms)], np.int64)
    # Sets that many items have stand first, so that items with common sets have common neighbours.
    order = sorted(sets, key=lambda having: (-len(having), having))
    parts: list[list[int]] = [[] for _ in items]
    for having in order:
        for number in having:
            parts[number].append(sets[having])
    joined: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for part in parts for pair in zip(part, part[1:], strict=False))
        names = {}
        for pair, count in pairs.most_common():
            if count < 2:
                break
            names[pair] = None
        if not names:
            return SharedSums(set_of, joined, parts)
        ranks = {pair: rank for rank, pair in enumerate(names)}
        for part in parts:
            # The most frequent neighbours first, each set once.
            for i in sorted(range(len(part) - 1), key=lambda i: ranks.get((part[i], part[i + 1]), len(ranks))):
                pair = (part[i], part[i + 1])
                if pair in names and None not in pair:
                    if names[pair] is None:
                        names[pair] = len(sets) + len(joined)
                        joined.append(pair)
                    part[i], part[i + 1] = names[pair], None
            part[:] = [p for p in part if p is not None]


def _terms(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a column of texts, and each text's first, with the total added."""
    from kiln.llm import arrays

    data, starts = arrays.text_bytes(texts)
    data = arrays.LOWER[data]
    begins, ends, firsts = arrays.word_spans(data, starts, _BETWEEN)
    return arrays.span_hashes(data, begins, ends), firsts


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[set[int]], np.ndarray]]:
    """The items in blocks of bounded size: their ids, the numbers of their terms, and the terms' hashes."""
    import pyarrow as pa

    def block(ids, texts):
        hashes, firsts = _terms(pa.array(texts, pa.string()))
        terms, numbers = np.unique(hashes, return_inverse=True)
        of_item: dict = {}
        for item, a, b in zip(ids, firsts, firsts[1:], strict=False):
            of_item.setdefault(item, set()).update(numbers[a:b].tolist())  # rows with one id are one item
        return list(of_item), list(of_item.values()), terms

    ids, texts, size = [], [], 0
    for row in items.orderBy("item_id").toLocalIterator():
        if ids and size + len(row.text or "") > BLOCK_BYTES and row.item_id != ids[-1]:
            yield block(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text or "")
        size += len(row.text or "")
    if ids:
        yield block(ids, texts)


def _counted(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Of each document with a term: ``doc_id``, its number of terms ``n``, and which of ``terms`` it has how often."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)  # bounded by the block of items

    def run(batches):
        import pyarrow as pa

        from kiln.llm import arrays

        for batch in arrays.slices(batches):
            hashes, firsts = _terms(batch["text"])
            at = np.minimum(np.searchsorted(wanted.value, hashes), max(len(wanted.value) - 1, 0))
            known = wanted.value[at] == hashes if len(wanted.value) else np.zeros(len(hashes), bool)
            keys, times = np.unique(arrays.owners(firsts)[known] * len(wanted.value) + at[known], return_counts=True)
            document, term = np.divmod(keys, max(len(wanted.value), 1))
            ends = pa.array(np.searchsorted(document, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, times)]
            n = np.diff(firsts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "times"]).filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def _documents_with(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def run(batches):
        import pyarrow as pa

        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(zero_copy_only=False), minlength=terms)
        has = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(has), pa.array(total[has])], ["term", "df"])

    found = np.zeros(terms, np.int64)
    for row in counted.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toLocalIterator():
        found[row.term] = row.df
    return found


def weights(documents: int, having: np.ndarray) -> np.ndarray:
    """Each term's weight from the number of ``documents`` and of those ``having`` it."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 and their ids; equal scores by ascending id."""
    if np.count_nonzero(scores > 0) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[scores >= least], ids[scores >= least]
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _scored(counted: DataFrame, sums: SharedSums, weight: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The best ``k`` documents of each part of ``counted`` for each item (by its number)."""
    plan = counted.sparkSession.sparkContext.broadcast((sums, weight))
    items = len(sums.parts)

    def run(batches):
        import pyarrow as pa

        sums, weight = plan.value
        sets = int(sums.set_of.max(initial=-1)) + 1
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * items
        rows = max(1, MOST_SCORES // max(1, sets + len(sums.joined)))
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                ids, n = (np.asarray(batch[c], np.int64) for c in ("doc_id", "n"))
                term, times = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
                document = np.repeat(np.arange(len(n)), np.asarray(batch["terms"].value_lengths()))
                m = 50 + 50 * n * documents // length
                partial = np.zeros((sets + len(sums.joined), len(n)), np.int64)
                np.add.at(partial, (sums.set_of[term], document), weight[term] * (1_000_000_000 * times // (1000 * times + 20 * m[document])))
                for number, (a, b) in enumerate(sums.joined, sets):
                    np.add(partial[a], partial[b], out=partial[number])
                for item, parts in enumerate(sums.parts):
                    if parts:
                        scores, found = _best(partial[parts].sum(axis=0), ids, k)
                        best[item] = _best(np.concatenate([best[item][0], scores]), np.concatenate([best[item][1], found]), k)
        number = np.repeat(np.arange(items), [len(s) for s, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (number, *(np.concatenate([b[i] for b in best]) for i in (1, 0)))], ["item", "doc_id", "score"]
        )

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` (``doc_id, text``) for each item (``item_id, text``).

    A document's score adds up its item's terms, once each: rare terms weigh
    more, further occurrences ever less, and long documents' terms less.  Letters
    A to Z count as lower case.  Only scores above 0 count; equal ones go by
    ascending ``doc_id``.  Null and empty texts have no terms and aren't found.
    Items that share an id count as one; rows that repeat a ``doc_id`` are
    documents of their own.  Without documents or items there are no rows.
    """
    checkpoint_dir(docs.sparkSession)
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for ids, item_terms, terms in _blocks(items.select("item_id", "text")):
        counted = _counted(docs, terms).checkpoint()
        documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents or not len(terms):
            continue
        weight = weights(documents, _documents_with(counted, len(terms)))
        scored = _scored(counted, share_sums(item_terms, len(terms)), weight, documents, length, k)
        # Each task has k rows an item at most; groups of tasks choose among theirs first.
        order = [F.col("score").desc(), F.col("doc_id")]
        scored = scored.withColumn("group", F.spark_partition_id() % F.lit(1 + math.isqrt(counted.rdd.getNumPartitions())))
        for keys in (["item", "group"], ["item"]):
            scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {id_type}")
        found = found.union(scored.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found
