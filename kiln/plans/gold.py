"""Gold layer: customer and product dimensions and the sales facts.

Joins are left outer equi-joins on one key.  The category lookup is small
and broadcast after a size check.  Sales lines are joined so that the rows of a
customer or product with very many lines are dealt over many tasks; the other
joins are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.cleanse import format_date_or_default, prefer_source
from kiln.functions.codes import NOT_AVAILABLE
from kiln.operators.keys import surrogate_key
from kiln.operators.lookups import checked_broadcast, frequent_keys, project_rename, spread_join

DIM_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "firstname",
    "lastname",
    "marital_status",
    "gender",
    "birth_date",
    "country",
    "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_id",
    "category_id",
    "product_number",
    "product_name",
    "cost",
    "line",
    "category",
    "sub_category",
    "maintenance",
    "start_dt",
    "end_dt",
]
SALES_KEYS = ["sls_cust_id", "sls_prd_key"]
FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_id",
    "order_date",
    "ship_date",
    "due_date",
    "sales",
    "quantity",
    "price",
]


def join_demographics(cust: DataFrame, demo: DataFrame) -> DataFrame:
    """Customers (alias ``c``) with their ERP demographics (alias ``d``); repeated ids repeat rows."""
    return cust.alias("c").join(demo.alias("d"), F.col("c.cst_key") == F.col("d.cid"), "left")


def join_location(cust: DataFrame, loc: DataFrame) -> DataFrame:
    """Customers with their ERP location (alias ``l``); an unmatched customer gets NULL country."""
    return cust.join(loc.alias("l"), F.col("c.cst_key") == F.col("l.cid"), "left")


def join_category(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product versions (alias ``p``) with their category row (alias ``c``), broadcast after a size check."""
    lookup = checked_broadcast(cat.select("id", "cat", "subcat", "maintenance")).alias("c")
    return prd.alias("p").join(lookup, F.col("p.cat_id") == F.col("c.id"), "left")


def dim_customer_rows(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer dimension before numbering: CRM record plus ERP gender, birth date and country."""
    joined = join_location(join_demographics(cust, demo), loc)
    return joined.select(
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_firstname").alias("firstname"),
        F.col("c.cst_lastname").alias("lastname"),
        F.col("c.cst_marital_status").alias("marital_status"),
        prefer_source(F.col("c.cst_gndr"), F.col("d.gen")).alias("gender"),
        format_date_or_default(F.col("d.birth_dt")).alias("birth_date"),
        F.col("l.country").alias("country"),
        F.col("c.cst_create_date").alias("create_date"),
    )


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer dimension, keyed 1..N."""
    return surrogate_key(dim_customer_rows(cust, demo, loc), DIM_CUSTOMER_COLUMNS, "customer_key")


def dim_product_rows(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension before numbering: every version with its category."""
    joined = join_category(prd, cat)
    return joined.select(
        F.col("p.prd_id").alias("product_id"),
        F.col("p.cat_id").alias("category_id"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("line"),
        F.coalesce(F.col("c.cat"), F.lit(NOT_AVAILABLE)).alias("category"),
        F.coalesce(F.col("c.subcat"), F.lit(NOT_AVAILABLE)).alias("sub_category"),
        F.coalesce(F.col("c.maintenance"), F.lit(NOT_AVAILABLE)).alias("maintenance"),
        F.col("p.prd_start_dt").alias("start_dt"),
        F.col("p.prd_end_dt").alias("end_dt"),
    )


def first_by_key(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """The row of each ``key`` that numbering by ``columns`` would give the lowest surrogate key, without numbering."""
    return rows.groupBy(key).agg(F.min(F.struct(*columns)).alias("_row")).select("_row.*")


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension, keyed 1..N."""
    return surrogate_key(dim_product_rows(prd, cat), DIM_PRODUCT_COLUMNS, "product_key")


def join_sales_customer(sales: DataFrame, cust: DataFrame, frequent: dict[str, list] | None = None) -> DataFrame:
    """Sales lines with ``_customer_id``: the matching silver customer id, NULL for an orphan sale."""
    return spread_join(sales, cust.select(F.col("cst_id").alias("_customer_id")), "sls_cust_id", "_customer_id", frequent=frequent)


def version_periods(prd: DataFrame) -> DataFrame:
    """Product versions per short product number with their choice periods.

    Versions are ordered by start date (NULLs first) then id; each is valid
    from its start (the first from the beginning of time) until the next
    version's start (the last without end).
    """
    w = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc())
    return prd.where(F.col("prd_key").isNotNull()).select(
        F.col("prd_key").alias("_v_key"),
        F.col("prd_id").alias("_v_id"),
        F.col("cat_id").alias("_v_cat_id"),
        F.col("prd_cost").alias("_v_cost"),
        F.col("prd_line").alias("_v_line"),
        F.col("prd_start_dt").alias("_v_start"),
        F.lead("prd_start_dt").over(w).alias("_v_next"),
        F.lead("prd_id").over(w).isNull().alias("_v_last"),
        (F.row_number().over(w) == 1).alias("_v_first"),
    )


def join_sales_product(sales: DataFrame, prd: DataFrame, frequent: dict[str, list] | None = None) -> DataFrame:
    """Sales lines with ``_p_key`` and one row per matching product version (the literal lookup).

    Products are reduced to one row per number with its version count before
    the join, so the lookup stays one row per key (small, skew-safe), and a
    matched line is then repeated once per version.
    """
    counts = (
        prd.where(F.col("prd_key").isNotNull())
        .groupBy(F.col("prd_key").alias("_p_key"))
        .agg(F.count(F.lit(1)).alias("_p_versions"))
    )
    joined = spread_join(sales, counts, "sls_prd_key", "_p_key", frequent=frequent)
    return joined.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_p_versions"), F.lit(1)).cast("int")))
    )


def with_version(sales: DataFrame, prd: DataFrame, frequent: dict[str, list] | None = None) -> DataFrame:
    """Add the product version valid on each line's order date (the last one when undated).

    An as-of join written as an equi-join on the product number with a
    period condition: the periods of one number are disjoint, so every line
    keeps exactly one row.  Adds ``_v_key`` (NULL when no version matches),
    ``_v_id``, ``_v_cat_id``, ``_v_cost`` and ``_v_line``.
    """
    return in_period(sales, version_periods(prd), frequent)


def in_period(sales: DataFrame, periods: DataFrame, frequent: dict[str, list] | None = None) -> DataFrame:
    """Sales lines with the row of :func:`version_periods` (and columns added to it) that holds on their order date."""
    order_dt = F.col("sls_order_dt")
    valid = (order_dt.isNull() & F.col("_v_last")) | (
        order_dt.isNotNull()
        & (F.col("_v_first") | (F.col("_v_start") <= order_dt))
        & (F.col("_v_last") | (order_dt < F.col("_v_next")))
    )
    joined = spread_join(sales, periods, "sls_prd_key", "_v_key", valid, frequent)
    return joined.drop("_v_start", "_v_next", "_v_last", "_v_first")


def _fact_rows(df: DataFrame, product_key, *more) -> DataFrame:
    return df.select(
        F.col("sls_ord_num").alias("order_number"),
        product_key.alias("product_key"),
        F.col("_customer_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *more,
    )


def fact_sales_literal_rows(sales: DataFrame, cust: DataFrame, prd: DataFrame) -> DataFrame:
    """Fact rows before numbering: each line once per version of its product number."""
    frequent = frequent_keys(sales, SALES_KEYS)
    return _fact_rows(join_sales_product(join_sales_customer(sales, cust, frequent), prd, frequent), F.col("_p_key"))


def fact_sales_literal(sales: DataFrame, cust: DataFrame, prd: DataFrame) -> DataFrame:
    """Sales fact under the literal rules (one row per product version), numbered by order number."""
    return surrogate_key(fact_sales_literal_rows(sales, cust, prd), FACT_COLUMNS, "order_id")


def sales_linked(sales: DataFrame, cust: DataFrame, prd: DataFrame) -> DataFrame:
    """Corrected sales lines with their customer and chosen product version."""
    frequent = frequent_keys(sales, SALES_KEYS)
    return with_version(join_sales_customer(sales, cust, frequent), prd, frequent)


def fact_sales_corrected_rows(sales: DataFrame, cust: DataFrame, prd: DataFrame) -> DataFrame:
    """Fact rows before numbering: one row per sales line."""
    return _fact_rows(sales_linked(sales, cust, prd), F.col("_v_key"))


def fact_sales_line_rows(lines: DataFrame, cust: DataFrame, prd: DataFrame) -> DataFrame:
    """Fact rows of the newer sales extract, with their line number and channel."""
    more = [F.col("sls_line_num").alias("line_number"), F.col("sls_channel").alias("channel")]
    return _fact_rows(sales_linked(lines, cust, prd), F.col("_v_key"), *more)


def fact_sales_corrected(sales: DataFrame, cust: DataFrame, prd: DataFrame) -> DataFrame:
    """Sales fact with one row per line, linked to the version valid on the order date."""
    return surrogate_key(fact_sales_corrected_rows(sales, cust, prd), FACT_COLUMNS, "order_id")


def fact_sales_star(linked: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Star-schema fact: corrected lines keyed to both dimensions by surrogate key.

    ``linked`` is the output of :func:`sales_linked`.  Each dimension is
    first reduced to its lowest key per natural id, so both lookups are
    unique and the fact keeps one row per line.
    """
    prod_keys = dim_prod.groupBy(F.col("product_id").alias("_pid")).agg(F.min("product_key").alias("_pkey"))
    cust_keys = dim_cust.groupBy(F.col("customer_id").alias("_cid")).agg(F.min("customer_key").alias("_ckey"))
    joined = linked.join(prod_keys, F.col("_v_id") == F.col("_pid"), "left").join(
        cust_keys, F.col("sls_cust_id") == F.col("_cid"), "left"
    )
    return project_rename(
        joined,
        {
            "sls_ord_num": "order_number",
            "_pkey": "product_key",
            "_ckey": "customer_key",
            "sls_order_dt": "order_date",
            "sls_ship_dt": "shipping_date",
            "sls_due_dt": "due_date",
            "sls_sales": "sales_amount",
            "sls_quantity": "quantity",
            "sls_price": "price",
        },
    )
