"""Labelled documents for training, split into folds by a checksum of the id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int, balanced: bool = False) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, so it is the same in every run;
    a balanced one has at most half of ``most`` of each label.
    It is small enough to broadcast by its definition; texts are not shuffled.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
    # Repeated label rows count once; where they disagree, the larger label holds.
    known = usable.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    first = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = first(known.where("label = 1"), most // 2).union(first(known.where("label = 0"), most // 2)) if balanced else first(known, most)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
