"""Removes passages of words that occurred before, located with sharded Aho-Corasick automata.

Candidates come from ``kiln.llm.repeats``.  Among the different pieces of some
keys, windows of words that occur more than once are confirmed and compiled
into an automaton.  All pieces stream through it, which finds every place of
each window, and so the first one in the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.llm.repeats import blocks_by_key, merged, named_rows, repeated_pieces, without_spans


def automaton(patterns: set[tuple[int, ...]]):
    """An Aho-Corasick automaton over sequences of word numbers; each pattern gives back itself."""
    import ahocorasick

    built = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern in patterns:
        built.add_word(pattern, pattern)
    built.make_automaton()
    return built


def _first_places(window: int, most_bytes: int = 1 << 20):
    """For runs of windows in each piece: which document and word they occur at first."""

    def run(batches):
        for table in blocks_by_key(batches, most_bytes):
            numbers: dict[bytes, int] = {}
            pieces = [tuple(numbers.setdefault(w, len(numbers)) for w in p.split()) for p in table["piece"].to_pylist()]
            copies = table["copies"].to_pylist()
            firsts = list(zip(table["doc_id"].to_pylist(), table["start"].to_pylist(), strict=True))
            seen: Counter[tuple[int, ...]] = Counter()
            for piece, n in zip(pieces, copies, strict=True):
                for i in range(len(piece) - window + 1):
                    seen[piece[i : i + window]] += n
            recurring = {w for w, n in seen.items() if n > 1}
            if not recurring:
                continue
            found = automaton(recurring)
            first: dict[tuple[int, ...], tuple[int, int]] = {}
            places = []
            for number, piece in enumerate(pieces):
                doc, start = firsts[number]
                for end, pattern in found.iter(piece):
                    at = end - window + 1
                    places.append((number, at, pattern))
                    here = (doc, start + at)
                    if here < first.get(pattern, (1 << 64, 0)):
                        first[pattern] = here
            runs: list[list[int]] = []  # piece, first window, number of windows, document and word of the first place
            for number, at, pattern in places:
                doc, start = first[pattern]
                last = runs[-1] if runs else None
                if last and last[0] == number and last[1] + last[2] == at and last[3] == doc and last[4] + last[2] == start:
                    last[2] += 1
                else:
                    runs.append([number, at, 1, doc, start])
            made = np.array(runs, np.int64)
            chosen = table.select(["key", "hash"]).take(pa.array(made[:, 0])).combine_chunks()
            columns = [*(c.combine_chunks() for c in chosen.columns), *(pa.array(made[:, i]) for i in range(1, 5))]
            yield from pa.Table.from_arrays(columns, ["key", "hash", "at", "windows", "first_doc", "first_start"]).to_batches()

    return run


def repeated_words(docs: DataFrame, window: int = 20, gram: int = 6) -> DataFrame:
    """``row, begin, end``: spans of words under windows that also start earlier (``docs``: row, doc_id, text)."""
    pieces = repeated_pieces(docs, window, min(gram, window), by_words=True)
    pieces = pieces.withColumn("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    places = F.min(F.struct("doc_id", "start"))
    # The same place can come twice, from rows that repeat each other; that is no second one.
    copies = F.when(F.min(F.struct("doc_id", "start")) < F.max(F.struct("doc_id", "start")), F.lit(2)).otherwise(F.lit(1))
    different = pieces.groupBy("key", "hash", "piece").agg(places.alias("first"), copies.alias("copies"))
    sorted_ = different.select("key", "hash", "piece", "first.*", F.col("copies").cast("long").alias("copies")).repartition("key").sortWithinPartitions("key")
    known = sorted_.mapInArrow(_first_places(window), "key long, hash long, at long, windows long, first_doc long, first_start long")
    here = F.col("start") + F.col("at")
    earlier = (F.col("first_doc") != F.col("doc_id")) | (F.col("first_start") != here)
    found = pieces.select("key", "hash", "row", "doc_id", "start").join(known, ["key", "hash"]).where(earlier)
    return found.select("row", here.alias("begin"), (here + F.col("windows") + window - 1).alias("end"))


def _cut(batches):
    for batch in arrays.unpacked(batches):
        made = []
        for text, begins, ends in zip(batch["text"].to_pylist(), batch["begins"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            words = text.split()  # at the same six characters as everywhere
            begins, ends = merged(np.array(begins, np.int64), np.array(ends, np.int64))
            kept = [w for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(words)], strict=True) for w in words[a:b]]
            made.append((len(words), len(words) - len(kept), b" ".join(kept)))
        columns = [pa.array([m[i] for m in made], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_phrases(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Every word goes that lies under a window of ``window`` words whose sequence
    also starts earlier: in a document with a smaller id, or before in the same
    one.  ``kept`` has the other words, one space between them.  Null texts have
    no words.  Rows without an id come after all others; rows that repeat an id
    and its text count as one document.
    """
    named = named_rows(docs.select("doc_id", "text"))
    cut = without_spans(named, repeated_words(named, window))
    rows = cut.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "begins", "ends")
    return rows.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))
