"""Finding the places of a corpus where a string of a given length may occur again.

A window is a run of ``window`` units (bytes or words).  Of the shorter grams in
a window, the one with the smallest hash is its anchor.  Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so anchors are few:
windows are looked for only where an anchor occurs twice.  The text under all
windows of one anchor is a piece.  Every window lies in exactly one piece, and
equal windows lie in pieces of the same key; so pieces can be worked on key by
key, and nothing is missed or counted twice.

A common line has one anchor but different text around it each time, so one key
can have very many different pieces.  These are split by how far their windows
begin before the anchor.  The windows of a part have a core in common, the
longer the fewer they are, and its hash goes into the part's key: equal windows
still meet, and the others part.  In the end a part is one window, and all
pieces of its key are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.session import work_dir


#: In how many parts the pieces of a large key are split at once.
PARTS = 4
_PIECES = "key long, piece binary, row long, doc_id long, start long, lead long"


def anchored_runs(values: np.ndarray, firsts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: each run's text, first and last window, key, and the anchor's place."""
    n = len(values)
    starts = np.arange(max(0, n - window + 1))
    text = arrays.owners(firsts)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    grams = arrays.span_hashes(values, np.arange(n - gram + 1), np.arange(gram, n + 1))
    place = np.uint64((1 << int(n).bit_length()) - 1)
    least = (grams & ~place) | np.arange(len(grams)).astype(np.uint64)  # ties go to the first
    width, rest = 1, window - gram + 1
    while 2 * width <= rest:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < rest:
        least = np.minimum(least[: width - rest], least[rest - width :])
    anchor = (least & place).astype(np.int64)
    inside = starts + window <= firsts[1:][text[starts]]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (text[starts[1:]] != text[starts[:-1]])
    begin = np.flatnonzero(new)
    upto = np.cumsum(inside)
    end = np.append(upto[begin][1:] - 1, upto[-1]) - upto[begin] + begin if len(begin) else begin
    return text[begin], begin, end, grams[anchor[begin]], anchor[begin]


def _units(texts: pa.Array, by_words: bool) -> tuple[np.ndarray, ...]:
    """Bytes of the texts; their units, and each text's first; and the bytes where each unit begins and ends."""
    data, starts = arrays.text_bytes(texts)
    if not by_words:
        at = np.arange(len(data))
        return data, data, starts, at, at + 1
    begins, ends, firsts = arrays.word_spans(data, starts)
    return data, arrays.span_hashes(data, begins, ends), firsts, begins, ends


def spans_of(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow column of the bytes ``data[begin:end]``."""
    sizes = ends - begins
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    joined = data[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined)])


def _split(pieces: DataFrame, window: int, width: int, by_words: bool) -> DataFrame:
    """The pieces in parts whose windows begin in the same ``width`` places before the anchor, with keys of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, 1 << 18, "piece"):
            data, values, firsts, begins, ends = _units(batch["piece"], by_words)
            lead = np.asarray(batch["lead"])
            # Windows begin from ``lead`` down to ``least`` units before the anchor.
            least = lead - (np.diff(firsts) - window)
            n = lead // width - least // width + 1
            of = np.repeat(np.arange(len(n)), n)
            part = (least // width)[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            farthest, nearest = np.minimum(lead[of], part * width + width - 1), np.maximum(least[of], part * width)
            anchor = firsts[of] + lead[of]
            core = arrays.span_hashes(values, anchor - part * width, anchor - (part * width + width - 1) + window)
            keys = arrays.mixed(core + arrays.mixed(np.asarray(batch["key"]).view(np.uint64)[of] + part.astype(np.uint64)))
            piece = spans_of(data, begins[anchor - farthest], ends[anchor - nearest + window - 1])
            rows = batch.select(["row", "doc_id"]).take(pa.array(of))
            start = np.asarray(batch["start"])[of] + lead[of] - farthest
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), piece, *rows.columns, pa.array(start), pa.array(farthest)], ["key", "piece", "row", "doc_id", "start", "lead"])

    return pieces.select("key", "piece", "row", "doc_id", "start", "lead").mapInArrow(run, _PIECES)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to a new folder and read from it."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_pieces(docs: DataFrame, window: int, gram: int, by_words: bool, most_bytes: int = 1 << 20) -> DataFrame:
    """``key, hash, piece, row, doc_id, start``: all pieces whose key occurs more than once.

    The different pieces of a key have ``most_bytes`` at most, or are split.

    ``docs`` has ``row`` (a long that names a row), ``doc_id`` and ``text``.
    ``start`` counts units from the beginning of the text.  The pieces are
    stored in the cluster's shared work folder.
    """

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            _, values, firsts, *_ = _units(batch["text"], by_words)
            text, _, _, keys, _ = anchored_runs(values, firsts, window, gram)
            yield pa.RecordBatch.from_arrays([batch["row"], arrays.as_lists(keys, np.searchsorted(text, np.arange(batch.num_rows + 1)))], ["row", "keys"])

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.unpacked(batches):
            data, values, firsts, begins, ends = _units(batch["text"], by_words)
            text, first, last, keys, anchor = anchored_runs(values, firsts, window, gram)
            lists = batch["keys"]
            listed = np.asarray(lists.flatten(), np.int64).view(np.uint64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
            # A key counts for the texts that list it.
            hit = np.isin(arrays.mixed(keys + text.astype(np.uint64)), arrays.mixed(listed + owner.astype(np.uint64)))
            text, first, last, keys, anchor = text[hit], first[hit], last[hit], keys[hit], anchor[hit]
            rows = batch.select(["row", "doc_id"]).take(pa.array(text))
            piece = spans_of(data, begins[first], ends[last + window - 1])
            places = [pa.array(first - firsts[text]), pa.array(anchor - first)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), piece, *rows.columns, *places], ["key", "piece", "row", "doc_id", "start", "lead"])

    folder = work_dir(docs.sparkSession, "repeats")
    anchors = _stored(docs.select("row", "text").mapInArrow(keys_of, "row long, keys array<long>"), f"{folder}/keys").select("row", F.explode("keys").alias("key"))
    twice = anchors.groupBy("key").count().where("count > 1").select("key")
    listed = anchors.join(twice, "key").groupBy("row").agg(F.collect_set("key").alias("keys"))  # no longer than the text
    texts = arrays.packed(docs.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text"))
    found = texts.join(listed, "row").mapInArrow(pieces_of, _PIECES)
    done, width = None, window - gram + 1
    while True:
        pieces = _stored(found.withColumns({"hash": F.xxhash64("piece"), "size": F.length("piece")}), f"{folder}/pieces-{width}")
        different = pieces.groupBy("key", "hash").agg(F.max("size").alias("size"))
        sizes = different.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        # As a stored table of known size it goes to every task if it is small, so the other pieces stay where they are.
        large = _stored(sizes.where((F.col("size") > most_bytes) & (F.col("n") > 1)).select("key"), f"{folder}/large-{width}")
        split = width > 1 and not large.isEmpty()
        small = (pieces.join(large, "key", "left_anti") if split else pieces).select("key", "hash", "piece", "row", "doc_id", "start")
        done = small if done is None else done.union(small)
        if not split:
            return done
        width = -(-width // PARTS)
        found = _split(pieces.join(large, "key", "left_semi"), window, width, by_words)


def blocks_by_key(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of about ``most_bytes`` of ``piece``, each key's rows in one table."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            keys = np.asarray(part["key"])
            if size >= most_bytes and held:
                same = int(np.searchsorted(keys != np.asarray(held[-1]["key"])[-1], True))
                if same < len(keys):
                    yield pa.Table.from_batches([*held, part.slice(0, same)])
                    held, size, part = [], 0, part.slice(same)
            held.append(part)
            size += part["piece"].nbytes
    if held:
        yield pa.Table.from_batches(held)


def merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans with those that overlap or touch made one."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.ones(len(begins), bool)
    new[1:] = begins[1:] > ends[:-1]
    first = np.flatnonzero(new)
    return begins[first], ends[np.append(first[1:], len(ends)) - 1] if len(first) else ends


def named_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a hash of id and text; rows that repeat both share it."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs``, packed, with ``begins`` and ``ends``, the lists of the ``row``'s spans to remove from ``spans`` (row, begin, end)."""
    lists = spans.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("s"))
    return arrays.packed(docs).join(lists, "row", "left").withColumns({f"{x}s": F.coalesce(F.col(f"s.{x}"), F.array().cast("array<long>")) for x in ("begin", "end")}).drop("s")
