"""Structured Streaming jobs over arriving sales extract rows.

Sources are folders of Parquet files in the bronze sales schema; each new
file is picked up by the next micro-batch (``max_files`` per trigger).
Jobs run until the available files are processed (``availableNow``) and
can be started again later with the same checkpoint to continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from kiln.plans.quality import sales_rule_counts
from kiln.plans.silver import cleanse_sales
from kiln.schemas import BRONZE, extended
from kiln.session import RECOMMENDED_CONF
from kiln.sources.batches import BatchLog
from kiln.streaming.merges import apply_files

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SALES_COLUMNS = BRONZE["crm_sales_details"].names


def read_sales_stream(spark: SparkSession, source_dir: str, max_files: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(BRONZE["crm_sales_details"])
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )


def _run(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries side by side until the available files are processed; if one fails, all stop.

    Their state (rows seen, running totals) is kept in RocksDB, on disk, unless
    the session names another store: seen rows outgrow the JVM's memory.
    """
    queries = []
    chosen = spark.conf.get(STATE_STORE, None)
    try:
        spark.conf.set(STATE_STORE, chosen or RECOMMENDED_CONF[STATE_STORE])
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
        if not chosen:
            spark.conf.unset(STATE_STORE)


def stream_ingest_sales(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Cleanse arriving sales lines (corrected profile) and append them to a Parquet sink.

    The file sink commits each batch through its metadata log, so with the
    checkpoint a restart neither loses nor repeats a line.  Returns the sink.
    """
    cleansed = cleanse_sales(read_sales_stream(spark, source_dir, max_files), "corrected")
    _run(
        spark,
        cleansed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
    )
    return spark.read.parquet(sink_dir)


def _snapshots(totals: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Writer that replaces ``path`` with the complete running totals after each batch.

    Replaying a batch after a restart writes the same snapshot again.  Only the
    finished totals go to one task, for one file; the tasks that keep them stay apart.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition(1).write.mode("overwrite").parquet(path)

    return totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)


def stream_sales_trends(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Keep monthly revenue, orders and lines current while sales lines stream in.

    Two streaming queries advance side by side over the source.  One aggregates revenue and
    lines per order month; the other de-duplicates (month, order) pairs in
    the state store and counts them per month.  Months are never closed, so
    late lines of old months still count, and each batch costs state lookups
    for its own rows rather than a rescan of history.  Both write their
    complete result (one row per month) per batch.
    """
    out, ckpt = out_dir.rstrip("/"), checkpoint.rstrip("/")

    def monthly(stream: DataFrame) -> DataFrame:
        cleansed = cleanse_sales(stream, "corrected")
        return cleansed.withColumn("month_start", F.trunc("sls_order_dt", "month"))

    sums = monthly(read_sales_stream(spark, source_dir, max_files)).groupBy("month_start").agg(
        F.sum("sls_sales").cast("bigint").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    orders = (
        monthly(read_sales_stream(spark, source_dir, max_files))
        .select("month_start", "sls_ord_num")
        .dropDuplicates(["month_start", "sls_ord_num"])
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    _run(spark, _snapshots(sums, f"{out}/sums", f"{ckpt}/sums"), _snapshots(orders, f"{out}/orders", f"{ckpt}/orders"))
    totals = spark.read.parquet(f"{out}/sums").drop("batch_id")
    counts = spark.read.parquet(f"{out}/orders").select(F.col("month_start").alias("_m"), "orders")
    joined = totals.join(counts, F.col("month_start").eqNullSafe(F.col("_m")), "left")
    return joined.select("month_start", "revenue", F.coalesce("orders", F.lit(0)).alias("orders"), "lines")


def stream_dedup_sales(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Emit each distinct sales line once, at its first arrival, however late a repeat comes.

    Streaming de-duplication on all nine columns keeps the seen rows in the
    state store (no watermark: a repeat may come at any time), and the file
    sink commits exactly once per batch.  Returns the sink.
    """
    deduped = read_sales_stream(spark, source_dir, max_files).dropDuplicates(SALES_COLUMNS)
    _run(
        spark,
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
    )
    return spark.read.parquet(sink_dir)


QUALITY_RULES = ["bad_date", "ship_before_order", "measure_mismatch", "repeated_line"]
_SEEN = extended(T.StructType(), "hash BIGINT, second_hash BIGINT")
_COUNTS = extended(T.StructType(), "checked_rows BIGINT, bad_date BIGINT, ship_before_order BIGINT, measure_mismatch BIGINT")


def _line_hashes(lines: DataFrame) -> DataFrame:
    """Two independent 8-byte hashes that together stand for a line's whole content.

    Hashing passes over NULLs, so which columns are NULL is hashed too.
    """
    content = [*SALES_COLUMNS, *[F.col(c).isNull() for c in SALES_COLUMNS]]
    return lines.select(F.xxhash64(*content).alias("hash"), F.xxhash64(F.lit("second"), *content).alias("second_hash"))


def stream_quality_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Running data-quality counts over the streaming sales extract.

    Each batch adds its rule counts and the hashes of lines that no earlier batch
    had, both or neither; repeated lines are rows minus such new lines.  One join
    per batch finds them, at a small part of the cost of looking every line up in
    a state store.  It reads the 16 bytes kept for each earlier line.
    """
    log = BatchLog(spark, out_dir.rstrip("/"))

    def add(rows: DataFrame, files: list[str]) -> None:
        new = _line_hashes(rows).distinct().join(log.read("seen_lines", _SEEN), _SEEN.names, "left_anti")
        log.apply(files, {"seen_lines": new, "rule_counts": sales_rule_counts(rows)})

    apply_files(log, source_dir, BRONZE["crm_sales_details"], checkpoint, add, max_files)
    distinct_rows = log.read("seen_lines", _SEEN).count()
    counts = log.read("rule_counts", _COUNTS)
    rows = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns]).withColumn(
        "repeated_line", F.col("checked_rows") - F.lit(distinct_rows)
    )
    pairs = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return rows.selectExpr(f"stack({len(QUALITY_RULES)}, {pairs}) as (rule, violations)", "checked_rows").select(
        "rule", F.col("violations").cast("bigint"), F.col("checked_rows").cast("bigint")
    )
