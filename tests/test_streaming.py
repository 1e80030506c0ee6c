"""Restarts from a checkpoint and replayed batches neither lose nor repeat rows."""

import os
from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

from kiln.plans.model import SalesModel
from kiln.schemas import BRONZE
from kiln.sources.tables import read_source
from kiln.streaming import sales_stream
from tests.conftest import data_root


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split(spark, table, out, parts):
    src = read_source(spark, os.path.join(data_root(), "sf0.001"), table).withColumn(
        "_part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts))
    )
    for i in range(parts):
        src.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(out, f"batch-{i:04d}"))
    return [os.path.join(out, f"batch-{i:04d}") for i in range(parts)]


def test_ingest_restart_from_checkpoint(spark, workdir):
    model = SalesModel.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    staged = _split(spark, "crm_sales_details", os.path.join(workdir, "staged"), 4)
    arriving = os.path.join(workdir, "arriving")
    os.makedirs(arriving)
    for path in staged[:2]:
        os.rename(path, os.path.join(arriving, os.path.basename(path)))
    sink, ckpt = os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    source = os.path.join(arriving, "batch-*")
    sales_stream.stream_ingest_sales(spark, source, sink, ckpt)
    for path in staged[2:]:
        os.rename(path, os.path.join(arriving, os.path.basename(path)))
    got = sales_stream.stream_ingest_sales(spark, source, sink, ckpt)
    # A third start with nothing new changes nothing.
    again = sales_stream.stream_ingest_sales(spark, source, sink, ckpt)
    want = bag(model.sales.drop("dwh_create_date"))
    assert bag(got) == want and bag(again) == want


def test_running_totals_advance_together_and_survive_a_restart(spark, workdir):
    folder = os.path.join(data_root(), "sf0.001")
    model = SalesModel.from_folder(spark, folder)
    staged = _split(spark, "crm_sales_details", os.path.join(workdir, "staged"), 3)
    arriving = os.path.join(workdir, "arriving")
    os.makedirs(arriving)
    source, out, ckpt = os.path.join(arriving, "batch-*"), os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    for paths in (staged[:2], staged[2:]):
        for path in paths:
            os.rename(path, os.path.join(arriving, os.path.basename(path)))
        trends = sales_stream.stream_sales_trends(spark, source, out, ckpt)
        batches = {spark.read.parquet(f"{out}/{part}").agg(F.max("batch_id")).first()[0] for part in ("sums", "orders")}
        assert len(batches) == 1
    month = F.trunc("sls_order_dt", "month").alias("month_start")
    want = model.sales.groupBy(month).agg(F.sum("sls_sales"), F.countDistinct("sls_ord_num"), F.count("*"))
    assert bag(trends) == bag(want)


def test_seen_rows_are_kept_on_disk_and_settings_stay(spark, tmp_path):
    row = ("SO1", "AB-1", 1, "20200101", "20200102", "20200103", 10, 1, 10)
    for i in range(4):
        spark.createDataFrame([row, ("SO2", *row[1:])], BRONZE["crm_sales_details"]).coalesce(1).write.parquet(f"{tmp_path}/in/batch-{i}")
    out = sales_stream.stream_dedup_sales(spark, f"{tmp_path}/in/batch-*", f"{tmp_path}/out", f"{tmp_path}/ckpt", max_files=2)
    assert sorted(r["sls_ord_num"] for r in out.collect()) == ["SO1", "SO2"]
    assert len([f for f in os.listdir(tmp_path / "ckpt" / "commits") if f.isdigit()]) == 2
    stored = {os.path.splitext(f)[1] for _, _, files in os.walk(tmp_path / "ckpt" / "state") for f in files}
    assert ".zip" in stored and ".delta" not in stored
    assert spark.conf.get(sales_stream.STATE_STORE, None) is None


def test_running_totals_are_kept_by_several_tasks_and_stored_in_one_file(spark, tmp_path):
    schema = "k long"
    spark.range(100).selectExpr("id AS k").write.parquet(f"{tmp_path}/in")
    totals = spark.readStream.schema(schema).parquet(f"{tmp_path}/in").groupBy("k").agg(F.count("*").alias("n"))
    task = F.udf(lambda k: TaskContext.get().taskAttemptId(), "long")
    writer = sales_stream._snapshots(totals.withColumn("task", task("k")), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    sales_stream._run(spark, writer)
    stored = spark.read.parquet(f"{tmp_path}/out")
    assert stored.count() == 100 and stored.select("task").distinct().count() > 1
    assert len(stored.inputFiles()) == 1


def test_quality_counts_compare_lines_with_all_earlier_batches(spark, tmp_path):
    row = ("SO1", "AB-1", 1, "20200101", "20200102", "20200103", 10, 1, 10)
    moved = [("SO2", *row[1:6], None, 10, 1), ("SO2", *row[1:6], 10, None, 1)]  # differ in which value is missing
    source, out = f"{tmp_path}/in/batch-*", f"{tmp_path}/out"
    for i, lines in enumerate([[row, row], [moved[0]], [row, moved[1]]]):
        spark.createDataFrame(lines, BRONZE["crm_sales_details"]).coalesce(1).write.parquet(f"{tmp_path}/in/batch-{i}")
        # A checkpoint of its own brings the earlier files again; they count once.
        counts = sales_stream.stream_quality_counts(spark, source, out, f"{tmp_path}/ckpt-{i}")
    found = {r["rule"]: (r["violations"], r["checked_rows"]) for r in counts.collect()}
    assert found["repeated_line"] == (2, 5) and found["bad_date"] == (0, 5)
