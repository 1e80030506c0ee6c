"""Joins that spread frequent keys give the plain join's rows in even tasks."""

from pyspark.sql import functions as F

from kiln.operators.lookups import frequent_keys, spread_join


def lines(spark):
    """20,000 rows: half on key 7, a quarter without a key, the rest on many keys."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, None).otherwise(F.col("id") % 3000)
    return spark.range(20_000).select("id", key.cast("long").alias("k"))


def test_equals_the_plain_join(spark):
    lookup = spark.range(0, 2500).selectExpr("id AS n", "id * 2 AS v").union(spark.createDataFrame([(7, 1), (None, 5)], "n long, v long"))
    rows = lines(spark)
    for condition in (None, F.col("v") > 3):
        on = rows["k"] == lookup["n"]
        want = rows.join(lookup, on if condition is None else on & condition, "left")
        got = spread_join(rows, lookup, "k", "n", condition)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_no_task_takes_most_of_a_frequent_key(spark):
    rows = lines(spark)
    assert frequent_keys(rows, ["k", "id"]) == {"k": [7], "id": []}
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = spread_join(rows, spark.range(3000).withColumnRenamed("id", "n"), "k", "n")
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and sizes[-1] < 2 * sizes[len(sizes) // 2]
