"""Lookup joins.

Spark's adaptive execution turns a shuffle join into a broadcast join when
the lookup side turns out small at run time, and splits skewed partitions
(a hot product number, a heavy customer) of sort-merge joins.  The only
static broadcast is for lookups whose size is checked first.  Joins whose keys
may be so frequent that one task can't take all rows of a key go through
:func:`spread_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is broadcast without waiting for run-time statistics.
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(lookup: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcast if it has at most ``row_limit`` rows.

    The count is one cheap scan of the lookup; above the limit the join is
    left to the planner (sort-merge, or broadcast chosen adaptively).
    """
    small = lookup.limit(row_limit + 1).count() <= row_limit
    return F.broadcast(lookup) if small else lookup


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns of ``mapping`` (source name -> business name), in its order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows whose key columns are NULL (pushed down to the scan as IsNotNull)."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def frequent_keys(rows: DataFrame, keys: list[str]) -> dict[str, list]:
    """For each column of ``keys`` the values with more rows than an average shuffle partition has.

    Found by sketches in one pass over those columns; at most 1,000 of each.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = min(parts, 1000)
    *counts, total = rows.agg(*[F.expr(f"approx_top_k({k}, {most}, {10 * most + 100})") for k in keys], F.count(F.lit(1))).first()
    return {k: [c["item"] for c in found if c["item"] is not None and c["count"] * parts > total] for k, found in zip(keys, counts, strict=True)}


def spread_join(
    rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str, condition: Column | None = None, frequent: dict[str, list] | None = None
) -> DataFrame:
    """Left outer join of ``rows`` with ``lookup`` on ``key = lookup_key``, and ``condition`` if given.

    A shuffle join sends all rows of a key to one task.  Here the rows of
    ``frequent`` keys (see :func:`frequent_keys`; looked for if not given) are
    dealt over as many pieces as the session has shuffle partitions, and their
    lookup rows are repeated for each piece.  Rows without a key match nothing and
    are dealt out as well.  The result is that of the plain join.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = (frequent or frequent_keys(rows, [key]))[key]
    any_piece = F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.lit(parts)).cast("int")
    piece = F.when(F.col(key).isNull() | F.col(key).isin(frequent), any_piece).otherwise(F.lit(0))
    pieces = F.when(F.col(lookup_key).isin(frequent), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    matches = (F.col(key) == F.col(lookup_key)) & (F.col("_piece") == F.col("_lookup_piece"))
    joined = rows.withColumn("_piece", piece).join(
        lookup.where(F.col(lookup_key).isNotNull()).withColumn("_lookup_piece", F.explode(pieces)),
        matches if condition is None else matches & condition,
        "left",
    )
    return joined.drop("_piece", "_lookup_piece")
