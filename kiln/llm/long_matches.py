"""Removes long strings that occur more than once, with a run-length index.

Candidates come from ``kiln.llm.repeats``.  The different pieces of some keys
are put after each other and get a Burrows-Wheeler transform.  Of repetitive
text its runs are long, and only at the two ends of a run is it worked out how
far a suffix agrees with the one before and after it in the suffix array.
Everywhere else that length is one less than at the place before, so all
lengths follow in one pass over the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm import arrays
from kiln.llm.repeats import blocks_by_key, merged, named_rows, repeated_pieces, without_spans


class RunLengthIndex:
    """Run-length Burrows-Wheeler transform of byte strings, sampled at the ends of its runs."""

    def __init__(self, strings: list[bytes]) -> None:
        sizes = np.array([len(s) + 1 for s in strings], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        n = int(sizes.sum())
        text = np.zeros(n, np.int64)
        text[:] = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        text += len(strings)
        text[self.starts + sizes - 1] = np.arange(len(strings))  # each string ends in a letter of its own
        # Ranks by the first 1, 2, 4, ... letters, until all suffixes differ.
        _, rank = np.unique(text, return_inverse=True)
        self.levels = [rank.astype(np.int32)]
        width = 1
        while rank.max(initial=0) < n - 1:
            behind = np.zeros(n, np.int64)
            behind[: max(0, n - width)] = rank[width:] + 1
            _, rank = np.unique(rank * np.int64(n + 1) + behind, return_inverse=True)
            self.levels.append(rank.astype(np.int32))
            width *= 2
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        before = text[order - 1]  # the transform; before the first letter comes the last
        head = np.ones(n, bool)
        head[1:] = before[1:] != before[:-1]
        self.runs = int(head.sum())
        tail = np.append(head[1:], True)
        heads, tails = np.flatnonzero(head), np.flatnonzero(tail)
        self.samples = [
            (order[heads], self._agreement(order[heads], order[np.maximum(heads - 1, 0)], heads > 0)),
            (order[tails], self._agreement(order[tails], order[np.minimum(tails + 1, n - 1)], tails < n - 1)),
        ]
        self.size = n

    def _agreement(self, a: np.ndarray, b: np.ndarray, real: np.ndarray) -> np.ndarray:
        """How many letters the suffixes ``a`` and ``b`` have in common."""
        common = np.zeros(len(a), np.int64)
        a, b = a.copy(), b.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            ranks = self.levels[level]
            same = real & (a < len(ranks)) & (b < len(ranks))
            same[same] = ranks[a[same]] == ranks[b[same]]
            step = same * (1 << level)
            common, a, b = common + step, a + step, b + step
        return common

    def matching_lengths(self) -> np.ndarray:
        """For each place of the text, the length of the longest string there that also begins at another place."""
        at = np.arange(self.size)
        longest = np.zeros(self.size, np.int64)
        for places, lengths in self.samples:
            known = np.full(self.size, -1, np.int64)
            known[places] = places
            length = np.zeros(self.size, np.int64)
            length[places] = lengths
            last = np.maximum.accumulate(known)
            longest = np.maximum(longest, np.where(last >= 0, length[last] - (at - last), 0))
        return longest


def _long_matches(window: int, most_bytes: int = 1 << 20):
    def run(batches):
        for table in blocks_by_key(batches, most_bytes):
            keys, copies = np.asarray(table["key"]), np.asarray(table["copies"])
            pieces = table["piece"].to_pylist()
            _, number, others = np.unique(keys, return_inverse=True, return_counts=True)
            compared = np.flatnonzero(others[number] > 1)
            repeated = [copies[i] > 1 for i in range(len(pieces))]
            row, begin, end = [], [], []
            whole = np.flatnonzero(repeated)
            row.append(whole)
            begin.append(np.zeros(len(whole), np.int64))
            end.append(np.array([len(pieces[i]) for i in whole], np.int64))
            if len(compared):
                index = RunLengthIndex([pieces[i] for i in compared])
                hit = np.flatnonzero(index.matching_lengths() >= window)
                owner = np.searchsorted(index.starts, hit, "right") - 1
                first = np.ones(len(hit), bool)
                first[1:] = (hit[1:] != hit[:-1] + 1) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(first)
                last = np.append(first[1:], len(hit)) - 1 if len(hit) else first
                row.append(compared[owner[first]])
                begin.append(hit[first] - index.starts[owner[first]])
                end.append(hit[last] - index.starts[owner[first]] + window)
            row = np.concatenate(row)
            chosen = table.select(["key", "hash"]).take(pa.array(row)).combine_chunks()
            columns = [*(c.combine_chunks() for c in chosen.columns), pa.array(np.concatenate(begin)), pa.array(np.concatenate(end))]
            yield from pa.Table.from_arrays(columns, ["key", "hash", "first", "last"]).to_batches()

    return run


def repeated_bytes(docs: DataFrame, length: int = 200, gram: int = 64) -> DataFrame:
    """``row, begin, end``: spans of bytes under strings of ``length`` bytes that occur more than once (``docs``: row, doc_id, text)."""
    pieces = repeated_pieces(docs, length, min(gram, length), by_words=False)
    different = pieces.groupBy("key", "hash", "piece").agg(F.count("*").alias("copies"))
    sorted_ = different.repartition("key").sortWithinPartitions("key")
    matches = sorted_.mapInArrow(_long_matches(length), "key long, hash long, first long, last long")
    return pieces.select("key", "hash", "row", "start").join(matches, ["key", "hash"]).select("row", (F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last")).alias("end"))


def _cut(batches):
    for batch in arrays.unpacked(batches):
        made = []
        for data, begins, ends in zip(batch["text"].to_pylist(), batch["begins"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            begins, ends = merged(np.array(begins, np.int64), np.array(ends, np.int64))
            kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(data)], strict=True))
            made.append((len(data), len(data) - len(kept), len(begins), kept))
        columns = [pa.array([m[i] for m in made], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        others = batch.columns[3:]
        yield pa.RecordBatch.from_arrays([*others, *columns], [f"c{i}" for i in range(len(others))] + ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_long_matches(docs: DataFrame, length: int = 200) -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``n_bytes, n_removed, n_spans, kept``, for every row (``doc_id``, ``text`` and any others).

    Every byte goes that lies under a string of ``length`` bytes of UTF-8 which
    also begins anywhere else, in the same text or another.  ``kept`` has the
    bytes that remain; the cut can go through a character.  ``n_spans`` counts
    the removed runs.  Null texts are empty.  A row that repeats another's id
    and text is a second place of all its strings.
    """
    others = [c for c in docs.columns if c != "text"]
    # Other columns get new names, so that none can clash with the steps' own.
    renamed = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    named = named_rows(renamed)
    cut = without_spans(named, repeated_bytes(named, length)).select("text", "begins", "ends", *[f"c{i}" for i in range(len(others))])
    made = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    result = cut.mapInArrow(_cut, T.StructType([*cut.schema.fields[3:], *made.fields]))
    return result.toDF(*others, *made.names)
