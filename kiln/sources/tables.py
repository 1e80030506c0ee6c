"""Source tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.schemas import BRONZE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` with its declared schema (never inferred)."""
    return spark.read.schema(BRONZE[name]).parquet(table_path(folder, name))


def conform_schema(
    df: DataFrame,
    schema,
    renames: dict[str, str] | None = None,
    text_limit: int | None = None,
) -> DataFrame:
    """Fit ``df`` to a declared table: names (after ``renames``), column order and types.

    With ``text_limit``, a text value longer than the limit fails the job
    (``raise_error``) instead of being silently stored.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    renamed = df
    for old, new in (renames or {}).items():
        renamed = renamed.withColumnRenamed(old, new)
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        if text_limit is not None and isinstance(field.dataType, T.StringType):
            too_long = F.char_length(col) > F.lit(text_limit)
            message = F.concat(F.lit(f"{field.name} longer than {text_limit} characters: "), col)
            col = F.when(too_long, F.raise_error(message).cast("string")).otherwise(col)
        cols.append(col.alias(field.name))
    return renamed.select(*cols)
