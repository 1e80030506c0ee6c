"""Cleansing rules as Column -> Column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  They are written to give the same answer whether ANSI mode
is on or off: parsing uses ``try_`` functions and divisions guard their
divisor with ``nullif``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.codes import NOT_AVAILABLE


def as_of_literal(as_of: str) -> Column:
    """The load time as a zone-free timestamp literal ('yyyy-MM-dd HH:mm:ss')."""
    return F.lit(str(as_of)).cast("timestamp_ntz")


def load_timestamp(df, as_of: str):
    """Stamp every row with the load time ``dwh_create_date`` (one value per run)."""
    return df.withColumn("dwh_create_date", as_of_literal(as_of))


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and line breaks are kept."""
    return F.trim(col)


def decode_codes(col: Column, mapping: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Closed lookup on the trimmed, upper-cased code; anything else gives ``default``."""
    key = F.upper(F.trim(col))
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == F.lit(code), F.lit(label)) if expr is None else expr.when(
            key == F.lit(code), F.lit(label)
        )
    return expr.otherwise(F.lit(default))


def normalize_aliases(col: Column, aliases: dict[str, str], blank: str = NOT_AVAILABLE) -> Column:
    """Open lookup: NULL or blank gives ``blank``, aliases (any case) expand, others pass trimmed."""
    trimmed = F.trim(col)
    expr = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for alias, name in aliases.items():
        expr = expr.when(F.upper(trimmed) == F.lit(alias.upper()), F.lit(name))
    return expr.otherwise(trimmed)


def split_composite_key(col: Column) -> tuple[Column, Column]:
    """Split a product key by position: chars 1-5 with '-' as '_', and chars 7 onward."""
    category = F.translate(F.substring(col, 1, 5), "-", "_")
    number = F.substr(col, F.lit(7))
    return category, number


def strip_prefix(col: Column, prefix: str) -> Column:
    """Drop one leading ``prefix`` matched ignoring case; other values and NULL unchanged."""
    return F.when(
        F.upper(F.substring(col, 1, len(prefix))) == F.lit(prefix.upper()),
        F.substr(col, F.lit(len(prefix) + 1)),
    ).otherwise(col)


def replace_text(col: Column, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` with ``new``."""
    return F.replace(col, F.lit(old), F.lit(new))


def fill_default(col: Column, value) -> Column:
    """NULL becomes ``value``."""
    return F.coalesce(col, F.lit(value))


def null_future_dates(col: Column, as_of: str) -> Column:
    """A date later than the ``as_of`` day becomes NULL; that day itself is kept."""
    return F.when(~(col > F.to_date(as_of_literal(as_of))), col)


def parse_compact_date(guard: Column, value: Column | None = None) -> Column:
    """Literal date rule: guard on the own column, parse another.

    NULL when the guard text is a whole number equal to 0 or its length,
    ignoring trailing spaces, is not 8; otherwise ``value`` (the guard itself
    by default) trimmed and read as yyyyMMdd, NULL when not a real date.  A
    NULL guard passes.
    """
    value = guard if value is None else value
    bad = (F.trim(guard).try_cast("bigint") == F.lit(0)) | (F.length(F.rtrim(guard)) != F.lit(8))
    return F.when(bad, F.lit(None).cast("date")).otherwise(read_yyyymmdd(value))


def read_yyyymmdd(text: Column) -> Column:
    """Trimmed text of exactly eight digits read as a yyyyMMdd date; NULL otherwise."""
    t = F.trim(text)
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def parse_own_date(text: Column) -> Column:
    """Corrected date rule: the column's own trimmed text as yyyyMMdd, or NULL.

    NULL when the text is NULL, not exactly 8 characters, all zeros, or not a
    real calendar date.
    """
    return read_yyyymmdd(text)


def prefer_source(primary: Column, fallback: Column, missing: str = NOT_AVAILABLE) -> Column:
    """``primary`` unless it is ``missing`` or NULL; then ``fallback``; then ``missing``."""
    return F.coalesce(F.nullif(primary, F.lit(missing)), fallback, F.lit(missing))


def format_date_or_default(col: Column, default: str = NOT_AVAILABLE) -> Column:
    """ISO text of a date, or ``default`` when NULL."""
    return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(default))
