"""Texts of Arrow batches as NumPy arrays: words and hashes for many documents at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Which bytes separate words: space, and tab to carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 1 << 20, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most_bytes`` of text (one row at least), which bounds the memory of a task."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), np.int64)
        part = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with each ``text`` compressed by itself, so that less is moved and stored when rows are shuffled."""
    place = docs.columns.index("text")
    fields = [T.StructField(f.name, T.BinaryType()) if f.name == "text" else f for f in docs.schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for part in slices([batch], 1 << 23):
                texts = part.column(place).cast(pa.large_binary())
                small = pa.array([pack(t.as_buffer()) if t.is_valid else None for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([small if i == place else c for i, c in enumerate(part.columns)], part.schema.names)

    return docs.mapInArrow(run, T.StructType(fields))


def unpacked(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Packed rows in slices of about ``most_bytes`` of text (one row at least), their ``text`` as bytes of UTF-8, empty for null."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        place = batch.schema.get_field_index("text")
        texts, size, first = [], 0, 0
        for number, small in enumerate(batch.column(place), 1):
            texts.append(unpack(small.as_buffer()) if small.is_valid else b"")
            size += len(texts[-1])
            if size >= most_bytes or number == batch.num_rows:
                columns = batch.slice(first, len(texts)).columns
                columns[place] = pa.array(texts, pa.large_binary())
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
                texts, size, first = [], 0, number


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (or binaries) after each other, and where each begins, with the end added.  Null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each number (the final steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(_BASE), of(_INVERSE)


def span_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[begin:end]``; equal spans have equal hashes wherever they lie."""
    powers, inverses = _powers(1 << max(20, int(len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * inverses[begins] + (ends - begins).astype(np.uint64))


def word_spans(data: np.ndarray, starts: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word of the texts in ``data``, and each text's first word, with the number of words added."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = starts[(starts > 0) & (starts < len(data))]  # words don't go from one text into the next
    begins[edges] |= inside[edges + 1]
    ends[edges] |= inside[edges]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends), np.searchsorted(begins, starts)


def owners(firsts: np.ndarray) -> np.ndarray:
    """For each element the number of its group, from the groups' first elements with the total added."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of each text, and each text's first shingle, with the total added.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(firsts)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(out[-1]) - np.repeat(out[:-1], n) + np.repeat(firsts[:-1], n)
    end = np.repeat(firsts[1:], n)
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        there = at + i < end
        total[there] = mixed(total[there] + words[at[there] + i] + np.uint64(i + 1))
    return total, out


def distinct(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each group in ascending order, and each group's first, with the total added."""
    owner = owners(firsts)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(firsts)))


def as_lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """An Arrow list column of 64-bit integers from groups of values."""
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))
