"""Key-wise merges of arriving batches into stored tables.

A batch adds its rows to a :class:`~kiln.sources.batches.BatchLog`: it costs what
the batch is large, and touches no existing file.  Readers choose the row that
holds for each key by the same rules as a full load, so the result doesn't depend
on how the rows were dealt over batches.  :func:`compact_customers` and
:func:`compact_products` drop rows that no longer hold; run them when reading has
become slow.

Arriving files are followed with Structured Streaming.  Which files were applied
is recorded with the rows, so neither a restart nor a new checkpoint applies a
file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.keys import derive_validity, latest_per_key
from kiln.plans import gold, silver
from kiln.schemas import BRONZE, GOLD, extended
from kiln.sources.batches import BatchLog

CUSTOMER_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def merge_customers(batch: DataFrame, log: BatchLog, sources: list[str]) -> None:
    """Add raw CRM customer records; of several for one ``cst_id`` in the batch, only the one that would hold."""
    keyed = batch.where(F.col("cst_id").isNotNull()).select(*BRONZE["crm_cust_info"].names)
    log.apply(sources, {"crm_cust_info": latest_per_key(keyed, ["cst_id"], "cst_create_date", CUSTOMER_TIES)})


def customer_table(log: BatchLog, as_of: str) -> DataFrame:
    """One cleansed record per customer id: the one that a full load of all batches would keep."""
    return silver.silver_customers(log.read("crm_cust_info", BRONZE["crm_cust_info"]), as_of).drop("dwh_create_date")


def compact_customers(log: BatchLog) -> None:
    stored = log.read("crm_cust_info", BRONZE["crm_cust_info"])
    log.rewrite({"crm_cust_info": latest_per_key(stored, ["cst_id"], "cst_create_date", CUSTOMER_TIES)})


_PRODUCTS = extended(BRONZE["crm_prd_info"], "batch BIGINT")


def merge_products(batch: DataFrame, log: BatchLog, sources: list[str]) -> None:
    """Add raw product versions, each marked with its batch's number."""
    rows = batch.select(*BRONZE["crm_prd_info"].names, F.lit(log.next_number()).cast("bigint").alias("batch"))
    log.apply(sources, {"crm_prd_info": rows})


def _versions(log: BatchLog) -> DataFrame:
    """One row for each ``prd_id``, the one that arrived last, whatever product it names."""
    stored = log.read("crm_prd_info", _PRODUCTS)
    payload = [c for c in stored.columns if c != "prd_id"]
    # Within one batch the columns' order decides, so that a repeated run finds the same.
    newest = stored.groupBy("prd_id").agg(F.max(F.struct("batch", *[c for c in payload if c != "batch"])).alias("row"))
    return newest.select("prd_id", *[F.col("row")[c].alias(c) for c in payload])


def product_history(log: BatchLog, as_of: str) -> DataFrame:
    """All product versions, cleansed, each ending when its product's next one starts."""
    periods = derive_validity(_versions(log), ["prd_key"], "prd_start_dt", "prd_id", "_next_start")
    return silver.cleanse_product_versions(periods, as_of).drop("dwh_create_date")


def compact_products(log: BatchLog) -> None:
    log.rewrite({"crm_prd_info": _versions(log).select(*_PRODUCTS.names)})


FACT = T.StructType([f for f in GOLD["fact_sales"].fields if f.name in gold.FACT_COLUMNS])


def append_sales(batch: DataFrame, log: BatchLog, sources: list[str], customers: DataFrame, products: DataFrame) -> None:
    """Cleanse a batch of sales lines, link it as the corrected fact does, and add it to the fact."""
    cleansed = silver.cleanse_sales(batch, "corrected")
    log.apply(sources, {"fact_sales": gold.fact_sales_corrected_rows(cleansed, customers, products)})


def fact_table(log: BatchLog) -> DataFrame:
    return log.read("fact_sales", FACT)


FACT_WITH_LINES = extended(FACT, "line_number BIGINT, channel STRING")


def add_sales_lines(log: BatchLog, sources: list[str], lines: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Add silver lines of the newer extract to the stored fact, which gains a line number and a channel.

    Stored files stay as they are: read with the longer schema (see
    :func:`fact_with_lines`), their rows have neither, and :func:`fact_table` still
    shows the earlier columns of all rows.  Sources that were added before add nothing.
    """
    if log.new_sources(sources):
        log.apply(sources, {"fact_sales": gold.fact_sales_line_rows(lines, customers, products)})


def fact_with_lines(log: BatchLog) -> DataFrame:
    columns = ["order_number", "line_number", "product_key", "customer_id", "channel"]
    return log.read("fact_sales", FACT_WITH_LINES).select(*columns, "order_date", "ship_date", "due_date", "sales", "quantity", "price")


def apply_files(
    log: BatchLog, source_dir: str, schema: T.StructType, checkpoint: str, apply: Callable[[DataFrame, list[str]], None], max_files: int = 1
) -> None:
    """Feed the files that arrived in ``source_dir`` to ``apply(rows, files)``, each file once."""

    def run(batch: DataFrame, _number: int) -> None:
        files = log.new_sources([r["_file"] for r in batch.select("_file").distinct().collect()])  # at most max_files
        if files:
            apply(batch.where(F.col("_file").isin(files)).drop("_file"), files)

    stream = log.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    named = stream.select("*", F.col("_metadata.file_path").alias("_file"))
    query = named.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert_customers(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, as_of: str, max_files: int = 1) -> DataFrame:
    """Merge arriving customer record files into the keyed customer table; returns it."""
    log = BatchLog(spark, table_dir)
    apply_files(log, source_dir, BRONZE["crm_cust_info"], checkpoint, lambda rows, files: merge_customers(rows, log, files), max_files)
    return customer_table(log, as_of)


def scd2_product_history(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, as_of: str, max_files: int = 1) -> DataFrame:
    """Maintain the product version history from arriving product files; returns it."""
    log = BatchLog(spark, table_dir)
    apply_files(log, source_dir, BRONZE["crm_prd_info"], checkpoint, lambda rows, files: merge_products(rows, log, files), max_files)
    return product_history(log, as_of)


def incremental_fact_append(
    spark: SparkSession, source_dir: str, fact_dir: str, checkpoint: str, customers: DataFrame, products: DataFrame, max_files: int = 1
) -> DataFrame:
    """Append arriving sales files to the stored corrected fact; returns the fact."""
    log = BatchLog(spark, fact_dir)
    apply_files(log, source_dir, BRONZE["crm_sales_details"], checkpoint, lambda rows, files: append_sales(rows, log, files, customers, products), max_files)
    return fact_table(log)
