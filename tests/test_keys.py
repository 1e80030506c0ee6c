"""Row-selection and numbering operators against plain definitions."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators.keys import derive_validity, latest_per_key, may_repeat, running_sum, surrogate_key


def _rows(n, seed):
    rng = random.Random(seed)
    # Small value ranges force ties and NULLs in every column.
    return [
        (rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]), rng.choice([None, 10, 20]), i % 7)
        for i in range(n)
    ]


def test_surrogate_key_equals_global_row_number(spark):
    df = spark.createDataFrame(_rows(500, 1), "a int, b string, c int, d int")
    order = ["a", "b", "c", "d"]
    want = df.select(
        F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])).alias("k"), *order
    )
    expected = {tuple(r) for r in want.collect()}
    rows = surrogate_key(df, order, "k").collect()
    assert sorted(r["k"] for r in rows) == list(range(1, 501))
    # Tied rows are identical in the order columns, so compare as (key, values) sets.
    assert {tuple(r) for r in rows} == expected
    assert surrogate_key(df.limit(0), order, "k").count() == 0


def test_input_is_numbered_over_several_tasks(spark):
    """Half the rows share the leading value; still no task takes more than a few times its share."""
    df = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id")).alias("a"), "id")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = surrogate_key(df, ["a", "id"], "k")
        sizes = sorted(r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert len(sizes) == 8 and sizes[-1] < 3 * sizes[len(sizes) // 2]
    assert numbered.agg(F.max("k"), F.count_distinct("k")).first() == (40_000, 40_000)


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_running_sum_matches_window(spark, seed):
    df = spark.createDataFrame(_rows(120, seed), "a int, b string, c int, d int").withColumn(
        "w", F.coalesce(F.col("c"), F.lit(5))
    )
    order = ["a", "b", "c", "d"]
    got = running_sum(df.dropDuplicates(order), order, F.col("w"), "cum")
    want = df.dropDuplicates(order).withColumn(
        "cum",
        F.sum("w").over(
            Window.orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_latest_per_key_ignores_input_order(spark):
    import datetime as dt

    rows = [
        (1, "K1", "old", dt.date(2021, 1, 1)),
        (1, "K1", "new", dt.date(2021, 3, 1)),
        (1, "K1", "undated", None),
        (2, "K2", "alone", None),
        (3, "K3", "b", dt.date(2020, 1, 1)),
        (3, "K3", "a", dt.date(2020, 1, 1)),
        (3, "K3", "a", dt.date(2020, 1, 1)),
    ]
    schema = "id long, k string, name string, d date"
    want = {(1, "K1", "new", dt.date(2021, 3, 1)), (2, "K2", "alone", None), (3, "K3", "a", dt.date(2020, 1, 1))}
    for shuffled in (rows, list(reversed(rows))):
        got = latest_per_key(spark.createDataFrame(shuffled, schema), ["id"], "d", ["k", "name"])
        assert {tuple(r) for r in got.collect()} == want


def test_only_rows_with_an_equal_one_are_compared_whole(spark):
    rows = [("a", 1), ("a", 1), ("a", None), ("b", None), ("b", None), (None, None), (None, 2), ("c", 3)]
    marked = may_repeat(spark.createDataFrame(rows, "a string, b int")).collect()
    assert Counter((r.a, r.b) for r in marked) == Counter(rows)
    assert {(r.a, r.b) for r in marked if r._may_repeat} == {("a", 1), ("b", None)}


def test_derive_validity(spark):
    import datetime as dt

    rows = [(1, "A", dt.date(2020, 1, 1)), (2, "A", dt.date(2021, 1, 1)), (3, "B", dt.date(2019, 5, 5))]
    got = derive_validity(spark.createDataFrame(rows, "id long, k string, s date"), ["k"], "s", "id", "e")
    assert {(r["id"], r["e"]) for r in got.collect()} == {(1, dt.date(2021, 1, 1)), (2, None), (3, None)}


def test_rank_within_equals_window_rank(spark):
    from kiln.operators.keys import rank_within

    rng = random.Random(4)
    rows = [(rng.choice([None, "x", "y", "z"]), rng.choice([None, 5, 7, 9, 11]), f"p{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v long, t string")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert Counter(tuple(r) for r in rank_within(df, "g", "v", "t", "r").collect()) == Counter(tuple(r) for r in want.collect())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["K1", "K2", None]), st.integers(0, 40)), min_size=1, max_size=40))
def test_validity_periods_never_overlap(spark, versions):
    import datetime as dt

    rows = [(i, k, dt.date(2020, 1, 1) + dt.timedelta(days=d)) for i, (k, d) in enumerate(versions)]
    df = derive_validity(spark.createDataFrame(rows, "id long, k string, s date"), ["k"], "s", "id", "e")
    by_key = {}
    for r in df.collect():
        by_key.setdefault(r["k"], []).append((r["s"], r["e"]))
    for periods in by_key.values():
        spans = sorted(periods, key=lambda p: (p[0], p[1] is None, p[1]))
        assert sum(1 for _, e in spans if e is None) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2
