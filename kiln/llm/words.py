"""Words as every text operator counts them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEPARATORS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Array of the words of ``text``; empty for a null, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for a null text."""
    return F.size(words(text)).cast("long")
