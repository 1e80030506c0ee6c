"""Column-level cleansing functions: each takes and returns a Column."""

from kiln.functions.cleanse import (
    as_of_literal,
    decode_codes,
    fill_default,
    format_date_or_default,
    null_future_dates,
    normalize_aliases,
    parse_compact_date,
    prefer_source,
    replace_text,
    split_composite_key,
    strip_prefix,
    trim_spaces,
)
