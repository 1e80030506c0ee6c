"""Row-selection and numbering operators.

``latest_per_key``   newest row per key, as a partial (map-side) aggregation.
``may_repeat``       marks the rows that may have an equal one.
``derive_validity``  validity periods of versioned rows from their start dates.
``surrogate_key``    dense 1..N numbering in a total order, without funnelling
                     the table through one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.lookups import checked_broadcast
from kiln.session import checkpoint_dir

# A row's id is its partition's number and, in the lower 33 bits, its place in the partition.
_PLACE_BITS = 33


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    ties: Sequence[str],
) -> DataFrame:
    """Keep, per ``keys``, the row with the latest ``newest`` value.

    NULL ``newest`` values rank last; remaining ties go to the row first in
    ascending order of ``ties`` (NULLs first), so identical rows collapse and
    the result does not depend on input order.  Written as ``min`` over a
    struct in a grouped aggregation: Spark pre-aggregates on the map side, so
    a key holding a large share of the rows never lands whole in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    rank = F.struct(
        F.col(newest).isNull().alias("_undated"),
        F.negative(F.datediff(F.col(newest), F.lit("1970-01-01").cast("date"))).alias("_age"),
        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(ties)],
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.min(rank).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload]).select(*df.columns)


def may_repeat(df: DataFrame) -> DataFrame:
    """Add ``_may_repeat``: false for rows that no other row equals, so that only the others need comparing whole.

    Rows are counted by an 8-byte hash of all their columns, which keeps the
    aggregation small where most rows are distinct.  Rows of equal hash may still
    differ.  The repeated hashes are stored once, so that up to a million of them
    reach every task without shuffling the rows.
    """
    checkpoint_dir(df.sparkSession)
    row = F.xxhash64(*df.columns)
    several = df.groupBy(row.alias("_several")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_several").checkpoint()
    joined = df.withColumn("_row_hash", row).join(checked_broadcast(several, 1_000_000), F.col("_row_hash") == F.col("_several"), "left")
    return joined.select(*df.columns, F.col("_several").isNotNull().alias("_may_repeat"))


def derive_validity(
    df: DataFrame,
    partition: Sequence[str],
    start: str,
    tie: str,
    end: str,
) -> DataFrame:
    """Set ``end`` to the next version's ``start`` within ``partition`` (NULL for the last).

    Versions are ordered by ``start`` (NULLs first) and then ``tie``.  No day
    is subtracted, so a period is the half-open ``[start, end)``.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(start).asc_nulls_first(), F.col(tie).asc_nulls_first())
    return df.withColumn(end, F.lead(F.col(start)).over(w))


def running_sum(df: DataFrame, order: Sequence[str], weight: Column | None, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to this one in ascending ``order``.

    ``weight=None`` counts rows.  Rows are ordered by ``order`` (NULLs first);
    rows tying on every order column are taken in an arbitrary order.

    A window over the whole table would run in one task.  Here Spark deals the
    rows by ranges of ``order`` and sorts each range; they are stored once in the
    shared checkpoint folder with their place, and what earlier ranges hold is
    added.  Ranges follow the full sort key, so a hot leading value is spread out.
    The number of ranges, and so the broadcast totals, follow the session's
    shuffle partitions, not the rows.
    """
    checkpoint_dir(df.sparkSession)
    ordered = [F.col(c).asc_nulls_first() for c in order]
    one = F.lit(1).cast("bigint")
    stored = (
        df.withColumn("_weight", one if weight is None else weight)
        .repartitionByRange(*ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("_place", _PLACE_BITS)
    if weight is None:
        so_far = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + 1
    else:
        so_far = F.sum("_weight").over(Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    totals = stored.groupBy(part.alias("_part")).agg(F.sum("_weight").alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    placed = stored.withColumn("_part", part).withColumn("_so_far", so_far)
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_offset") + F.col("_so_far")).alias(name))


def surrogate_key(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows 1..N without gaps in ascending ``order`` (NULLs first).

    Equals ``row_number()`` over one global window, computed range by range
    (see :func:`running_sum`) so no task receives the whole table.  Rows that
    tie on every order column are identical in those columns, so their
    relative numbering is not observable through them.
    """
    numbered = running_sum(df, order, None, name)
    return numbered.select(F.col(name).cast("bigint").alias(name), *df.columns)


def rank_within(
    df: DataFrame,
    group: str,
    value: str,
    tie: str,
    name: str,
) -> DataFrame:
    """Add ``name``: SQL ``rank()`` of ``value`` descending within each ``group`` (ties share, gaps follow).

    A window partitioned by ``group`` sorts a whole group in one task; here
    every row gets its global position in (group, value descending, tie)
    order from :func:`surrogate_key`, and the rank is the position of the
    first row with the same (group, value) minus the position of the group's
    first row, plus one.  Both firsts come from grouped minimums.  NULL
    groups form one group, as in a window.
    """
    # Descending with NULL values last, as in a window's ORDER BY value DESC.
    keyed = df.withColumn("_missing", F.col(value).isNull()).withColumn("_neg", -F.col(value))
    numbered = surrogate_key(keyed, [group, "_missing", "_neg", tie], "_pos")
    ties = numbered.groupBy(F.col(group).alias("_g"), F.col("_neg").alias("_n")).agg(F.min("_pos").alias("_tie_first"))
    starts = numbered.groupBy(F.col(group).alias("_g2")).agg(F.min("_pos").alias("_group_first"))
    ranked = numbered.join(
        ties, F.col(group).eqNullSafe(F.col("_g")) & F.col("_neg").eqNullSafe(F.col("_n"))
    ).join(starts, F.col(group).eqNullSafe(F.col("_g2")))
    return ranked.select(
        *df.columns, (F.col("_tie_first") - F.col("_group_first") + 1).cast("int").alias(name)
    )
