"""Silver layer: one cleansed table per bronze table.

Each build is a single scan followed by projections; only customers
(newest record per id) and products (validity periods) need a shuffle.
Every build ends with the declared silver schema and the load timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions import codes
from kiln.functions.cleanse import (
    as_of_literal,
    decode_codes,
    fill_default,
    load_timestamp,
    normalize_aliases,
    null_future_dates,
    parse_compact_date,
    parse_own_date,
    replace_text,
    split_composite_key,
    strip_prefix,
    trim_spaces,
)
from kiln.operators.keys import derive_validity, latest_per_key
from kiln.operators.lookups import drop_null_keys
from kiln.schemas import SALES_LINES, SILVER, SILVER_SALES_LINES
from kiln.sources.tables import conform_schema

PROFILES = ("literal", "corrected")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared silver columns, in order, with their declared types.

    The source systems' 50-character text limit is reported by the text
    length check rather than enforced here, so long names are kept.
    """
    return conform_schema(df, SILVER[table])


def silver_customers(bronze: DataFrame, as_of: str) -> DataFrame:
    """One cleansed record per customer id: the newest, names trimmed, codes decoded."""
    keyed = drop_null_keys(bronze, ["cst_id"])
    newest = latest_per_key(
        keyed,
        keys=["cst_id"],
        newest="cst_create_date",
        ties=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    )
    out = newest.select(
        "cst_id",
        "cst_key",
        trim_spaces(F.col("cst_firstname")).alias("cst_firstname"),
        trim_spaces(F.col("cst_lastname")).alias("cst_lastname"),
        decode_codes(F.col("cst_marital_status"), codes.MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes(F.col("cst_gndr"), codes.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        as_of_literal(as_of).alias("dwh_create_date"),
    )
    return conform(out, "crm_cust_info")


def silver_products(bronze: DataFrame, as_of: str) -> DataFrame:
    """Product versions with periods rebuilt per raw key, the key split, codes decoded."""
    periods = derive_validity(bronze, ["prd_key"], "prd_start_dt", "prd_id", "_next_start")
    return cleanse_product_versions(periods, as_of)


def cleanse_product_versions(periods: DataFrame, as_of: str) -> DataFrame:
    """Silver product columns from raw versions whose ``_next_start`` is already derived."""
    category, number = split_composite_key(F.col("prd_key"))
    out = periods.select(
        "prd_id",
        category.alias("cat_id"),
        number.alias("prd_key"),
        trim_spaces(F.col("prd_nm")).alias("prd_nm"),
        fill_default(F.col("prd_cost"), 0).alias("prd_cost"),
        decode_codes(F.col("prd_line"), codes.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        F.col("_next_start").alias("prd_end_dt"),
        as_of_literal(as_of).alias("dwh_create_date"),
    )
    return conform(out, "crm_prd_info")


def int_div(a: Column, b: Column) -> Column:
    """``a div b`` truncating toward zero; NULL when either is NULL or ``b`` is 0.

    Operands are whole numbers of at most 32 bits, so the double quotient is
    exact enough that truncating it equals integer division.
    """
    return (a.cast("bigint") / F.nullif(b.cast("bigint"), F.lit(0))).cast("bigint")


MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def with_repaired_measures(df: DataFrame, profile: str, names: tuple[str, str, str]) -> DataFrame:
    """Add repaired sales, quantity and price (named ``names``) computed from the raw measures.

    ``literal`` repairs each measure from the raw row alone (the original load
    rules): sales = quantity * |price| when sales is NULL, negative
    or different; quantity = |sales| div |price| and price = |sales| div
    quantity likewise.  ``corrected`` takes absolute values, treats 0 as
    missing, fills quantity, then price, then sets sales = quantity * price.
    The work is staged over successive projections so every intermediate
    value is computed once per row.
    """
    s, q, p = (F.col(c).cast("bigint") for c in MEASURES)
    if profile == "literal":
        staged = df.select(
            "*",
            (q * F.abs(p)).alias("_m_qp"),
            int_div(F.abs(s), F.abs(p)).alias("_m_sdp"),
            int_div(F.abs(s), q).alias("_m_sdq"),
        )
        sales = F.when(s.isNull() | (s < 0) | (s != F.col("_m_qp")), F.col("_m_qp")).otherwise(s)
        qty = F.when(q.isNull() | (q < 0) | (q != F.col("_m_sdp")), F.col("_m_sdp")).otherwise(q)
        price = F.when(p.isNull() | (p < 0) | (p != F.col("_m_sdq")), F.col("_m_sdq")).otherwise(p)
    elif profile == "corrected":
        staged = df.select(
            "*",
            F.nullif(F.abs(s), F.lit(0)).alias("_m_s"),
            F.nullif(F.abs(q), F.lit(0)).alias("_m_q"),
            F.nullif(F.abs(p), F.lit(0)).alias("_m_p"),
        )
        staged = staged.withColumn(
            "_m_q2", F.coalesce(F.col("_m_q"), F.nullif(int_div(F.col("_m_s"), F.col("_m_p")), F.lit(0)))
        )
        staged = staged.withColumn(
            "_m_p2", F.coalesce(F.col("_m_p"), F.nullif(int_div(F.col("_m_s"), F.col("_m_q2")), F.lit(0)))
        )
        known = F.col("_m_q2").isNotNull() & F.col("_m_p2").isNotNull()
        sales = F.when(known, F.col("_m_q2") * F.col("_m_p2")).otherwise(F.col("_m_s"))
        qty, price = F.col("_m_q2"), F.col("_m_p2")
    else:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")
    return staged.select(
        *[c for c in df.columns if c not in names],
        sales.try_cast("int").alias(names[0]),
        qty.try_cast("int").alias(names[1]),
        price.try_cast("int").alias(names[2]),
    )


def sales_dates(order: Column, ship: Column, due: Column, profile: str) -> tuple[Column, Column, Column]:
    """Typed order, ship and due dates.

    ``literal`` guards each column by its own text but parses the ship date,
    under the literal rules; ``corrected`` parses every column itself.
    """
    if profile == "literal":
        return (
            parse_compact_date(order, ship),
            parse_compact_date(ship, ship),
            parse_compact_date(due, ship),
        )
    if profile == "corrected":
        return parse_own_date(order), parse_own_date(ship), parse_own_date(due)
    raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")


def cleanse_sales(bronze: DataFrame, profile: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales lines with typed dates and repaired measures, one row per input row; columns ``keep`` stay as they are."""
    order_dt, ship_dt, due_dt = sales_dates(
        F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt"), profile
    )
    dated = bronze.select(
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        order_dt.alias("_order_dt"),
        ship_dt.alias("_ship_dt"),
        due_dt.alias("_due_dt"),
        *MEASURES,
        *keep,
    )
    repaired = with_repaired_measures(dated, profile, ("_sales", "_qty", "_price"))
    return repaired.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        F.col("_order_dt").alias("sls_order_dt"),
        F.col("_ship_dt").alias("sls_ship_dt"),
        F.col("_due_dt").alias("sls_due_dt"),
        F.col("_sales").alias("sls_sales"),
        F.col("_qty").alias("sls_quantity"),
        F.col("_price").alias("sls_price"),
        *keep,
    )


def silver_sales(bronze: DataFrame, as_of: str, profile: str) -> DataFrame:
    """Silver sales lines for a cleansing ``profile`` ('literal' or 'corrected')."""
    out = load_timestamp(cleanse_sales(bronze, profile), as_of)
    return conform(out, "crm_sales_details")


def silver_sales_lines(bronze: DataFrame, as_of: str) -> DataFrame:
    """One current row for each order line of the newer sales extract.

    Rows with the same order and line number are deliveries of one line, of which
    the latest sent holds (the greatest row of several).  Rows without a line
    number can't be told apart from others and all stay.
    """
    key = ["sls_ord_num", "sls_line_num"]
    rest = [f.name for f in SALES_LINES.fields if f.name not in (*key, "sls_sent_dt")]
    numbered = bronze.where("sls_ord_num IS NOT NULL AND sls_line_num IS NOT NULL")
    newest = numbered.groupBy(*key).agg(F.max(F.struct("sls_sent_dt", *rest)).alias("_row")).select(*key, *[F.col("_row")[c].alias(c) for c in rest])
    rows = newest.union(bronze.where("sls_ord_num IS NULL OR sls_line_num IS NULL").select(*key, *rest))
    channel = F.upper(trim_spaces(F.col("sls_channel")))
    cleansed = cleanse_sales(rows, "corrected", keep=("sls_line_num", "sls_channel"))
    named = cleansed.withColumn("sls_channel", F.coalesce(F.nullif(channel, F.lit("")), F.lit(codes.NOT_AVAILABLE)))
    return conform_schema(load_timestamp(named, as_of), SILVER_SALES_LINES)


def silver_demographics(bronze: DataFrame, as_of: str) -> DataFrame:
    """ERP demographics: id aligned to the CRM number, future birth dates removed, gender decoded."""
    out = bronze.select(
        strip_prefix(F.col("CID"), codes.DEMOGRAPHICS_ID_PREFIX).alias("cid"),
        null_future_dates(F.col("BDATE"), as_of).alias("birth_dt"),
        decode_codes(F.col("GEN"), codes.ERP_GENDER).alias("gen"),
        as_of_literal(as_of).alias("dwh_create_date"),
    )
    return conform(out, "erp_cust_az12")


def silver_locations(bronze: DataFrame, as_of: str) -> DataFrame:
    """ERP countries: id with every '-' removed, country codes expanded to names."""
    out = bronze.select(
        replace_text(F.col("CID"), "-", "").alias("cid"),
        normalize_aliases(F.col("CNTRY"), codes.COUNTRY_ALIASES).alias("country"),
        as_of_literal(as_of).alias("dwh_create_date"),
    )
    return conform(out, "erp_loc_a101")


def silver_categories(bronze: DataFrame, as_of: str) -> DataFrame:
    """Category lookup with text trimmed and hyphens in subcategories turned into spaces."""
    out = bronze.select(
        trim_spaces(F.col("ID")).alias("id"),
        trim_spaces(F.col("CAT")).alias("cat"),
        replace_text(trim_spaces(F.col("SUBCAT")), "-", " ").alias("subcat"),
        trim_spaces(F.col("MAINTENANCE")).alias("maintenance"),
        as_of_literal(as_of).alias("dwh_create_date"),
    )
    return conform(out, "erp_px_cat_g1v2")
