"""Strict reading of comma-separated extract files.

An extract has a header line and then one line per row, fields joined by
',' with no quoting, NULL written as an empty field.  A line is accepted
when it splits into exactly the schema's number of fields and every
integer and date field is empty or parses; anything else is rejected and
set aside with its file, line number and raw text, never shifted or
truncated into the table.

The file is read with Spark's text source, so it is split across tasks like
any other file.  Line numbers are recovered without a single-task pass:
within one file split the rows come in order, so a row's position in its
split plus the line counts of the file's earlier splits gives its line
number.  Split counts form a small table of one row per split, which every
task gets whole, so the lines themselves are never shuffled.

A long extract may come as a folder of parts (``parts=True``): together, in the
order of their names, they are one file with one header and one line numbering.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.text(path)
    return raw.select(
        F.col("value").alias("_raw"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def _numbered(lines: DataFrame, parts: bool) -> DataFrame:
    """Add ``_line``: the 1-based line number of each row within its physical file, or within all parts."""
    blocks = lines.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    in_order = Window.orderBy("_file", "_block") if parts else Window.partitionBy("_file").orderBy("_block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return lines.join(F.broadcast(offsets), ["_file", "_block"]).withColumn(
        "_line", F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    )


def _typed(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one field: empty text is NULL; ints and dates must parse."""
    empty = (text.isNull()) | (text == F.lit(""))
    if isinstance(dtype, T.StringType):
        return F.when(~empty, text), F.lit(True)
    if isinstance(dtype, T.DateType):
        value = F.try_to_date(text, "yyyy-MM-dd")
    else:
        value = text.try_cast(dtype)
    return F.when(~empty, value), empty | value.isNotNull()


def parse_extract(spark: SparkSession, path: str, schema: T.StructType, parts: bool = False) -> DataFrame:
    """All data lines of the extract with typed fields, ``_accepted``, ``_raw`` and ``_fields``.

    The header (line 1 of each file, or of the first of ``parts``) is dropped.
    """
    lines = _numbered(_read_lines(spark, path), parts).where(F.col("_line") > 1)
    fields = F.split(F.col("_raw"), ",", -1)
    typed = []
    oks = [F.size(fields) == F.lit(len(schema.fields))]
    for i, field in enumerate(schema.fields):
        value, ok = _typed(F.get(fields, i), field.dataType)
        typed.append(value.cast(field.dataType).alias(field.name))
        oks.append(ok)
    accepted = oks[0]
    for ok in oks[1:]:
        accepted = accepted & ok
    return lines.select(
        *typed,
        accepted.alias("_accepted"),
        "_raw",
        F.size(fields).alias("_fields"),
        "_line",
        "_file",
    )


@dataclass
class Extract:
    """Accepted rows and rejected lines of one extract file."""

    rows: DataFrame
    rejected: DataFrame


def read_extract(
    spark: SparkSession, path: str, schema: T.StructType, file_name: str | None = None, parts: bool = False
) -> Extract:
    """Read an extract file, or a folder of its ``parts``, by position with its declared schema.

    ``rejected`` has one row per rejected line: file_name (``file_name`` or
    the path's base name), line_number, raw_line and field_count.
    """
    parsed = parse_extract(spark, path, schema, parts)
    label = file_name or os.path.basename(path.rstrip("/"))
    rows = parsed.where(F.col("_accepted")).select(*[f.name for f in schema.fields])
    rejected = parsed.where(~F.col("_accepted")).select(
        F.lit(label).alias("file_name"),
        F.col("_line").cast("bigint").alias("line_number"),
        F.col("_raw").alias("raw_line"),
        F.col("_fields").cast("int").alias("field_count"),
    )
    return Extract(rows=rows, rejected=rejected)


def quarantine(rejected: DataFrame, folder: str) -> None:
    """Store rejected lines for inspection, replacing the folder's earlier content."""
    rejected.write.mode("overwrite").parquet(folder)


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The accepted rows of an extract file read with its declared schema."""
    return read_extract(spark, path, schema).rows
