"""Business reports over the corrected silver and gold relations.

Distinct counts are computed in two grouped steps (first per finer key,
then per report key) so that both steps aggregate partially on the map
side; orderings over whole tables use the range-wise running sum instead of
an unpartitioned window.  Windows without a partition key are only used on
tables bounded by the calendar (months, days) or by a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.keys import rank_within, running_sum
from kiln.plans import gold
from kiln.plans.model import SalesModel
from kiln.session import checkpoint_dir

DEFAULT_AS_OF_DATE = "2025-01-01"


def _zero(col):
    return F.coalesce(col, F.lit(0))


def keep_known_customers(per_customer: DataFrame, m: SalesModel, key: str = "customer_id") -> DataFrame:
    """Keep rows of ``per_customer`` whose ``key`` is a silver customer id.

    Applied after aggregating per customer: the sales lines are reduced
    map-side first, so a customer holding a large share of the lines never
    sends them all through one join task; both join sides then have about
    one row per customer.
    """
    ids = m.customers.select(F.col("cst_id").alias("_known"))
    return per_customer.join(ids, F.col(key) == F.col("_known"), "inner").drop("_known")


def customer_behavior(m: SalesModel) -> DataFrame:
    """Per customer: orders, revenue, units, first and last order date."""
    per_order = m.sales.groupBy("sls_cust_id", "sls_ord_num").agg(
        F.sum("sls_sales").alias("_rev"),
        F.sum("sls_quantity").alias("_units"),
        F.min("sls_order_dt").alias("_first"),
        F.max("sls_order_dt").alias("_last"),
    )
    per_customer = per_order.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        _zero(F.sum("_rev")).cast("bigint").alias("revenue"),
        _zero(F.sum("_units")).cast("bigint").alias("units"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )
    return keep_known_customers(per_customer, m)


def latest_version_category(m: SalesModel) -> DataFrame:
    """Per product number: the category of its latest version's lowest-keyed dimension row."""
    w = Window.partitionBy("product_number").orderBy(
        F.col("start_dt").desc_nulls_last(), F.col("product_id").desc(), F.col("product_key").asc()
    )
    return (
        m.dim_products.select("product_number", "start_dt", "product_id", "product_key", "category")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("product_number", "category")
    )


def product_performance(m: SalesModel) -> DataFrame:
    """Per product number: revenue, units, buyers, cost of sales, margin and rank in category."""
    lines = m.sales_linked.where(F.col("_v_key").isNotNull())
    per_buyer = lines.groupBy("_v_key", "_customer_id").agg(
        F.sum("sls_sales").alias("_rev"),
        F.sum("sls_quantity").alias("_units"),
        F.sum(_zero(F.col("sls_quantity")).cast("bigint") * F.col("_v_cost")).alias("_cost"),
    )
    per_product = per_buyer.groupBy(F.col("_v_key").alias("product_number")).agg(
        _zero(F.sum("_rev")).cast("bigint").alias("revenue"),
        _zero(F.sum("_units")).cast("bigint").alias("units"),
        F.count("_customer_id").alias("buyers"),
        _zero(F.sum("_cost")).cast("bigint").alias("cost_of_sales"),
    )
    # One row per product, read by every step of the ranking: stored once in the
    # checkpoint folder rather than aggregating the sales lines again per step.
    checkpoint_dir(m.sales.sparkSession)
    categorised = per_product.join(latest_version_category(m), "product_number", "left").checkpoint()
    ranked = rank_within(categorised, "category", "revenue", "product_number", "revenue_rank")
    return ranked.select(
        "product_number",
        "category",
        "revenue",
        "units",
        "buyers",
        "cost_of_sales",
        (F.col("revenue") - F.col("cost_of_sales")).alias("margin"),
        F.col("revenue_rank").cast("int"),
    )


def top_products_per_category(m: SalesModel, top: int = 5) -> DataFrame:
    """The ``top`` product numbers by revenue in each category, ties at the cut kept."""
    return product_performance(m).where(F.col("revenue_rank") <= top).select(
        "category", "product_number", "revenue", "revenue_rank"
    )


def sales_trends(m: SalesModel) -> DataFrame:
    """Monthly revenue, orders and lines with running total and month-on-month change."""
    month = F.trunc("sls_order_dt", "month")
    per_order = m.sales.groupBy(month.alias("month_start"), "sls_ord_num").agg(
        F.sum("sls_sales").alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    monthly = per_order.groupBy("month_start").agg(
        F.sum("_rev").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )
    # One row per calendar month: a single ordered window is bounded by the calendar.
    dated = Window.partitionBy(F.col("month_start").isNull()).orderBy("month_start")
    running = F.sum("revenue").over(dated.rowsBetween(Window.unboundedPreceding, 0))
    change = F.col("revenue") - F.lag("revenue").over(dated)
    is_dated = F.col("month_start").isNotNull()
    return monthly.select(
        "month_start",
        "revenue",
        "orders",
        "lines",
        F.when(is_dated, running).cast("bigint").alias("running_revenue"),
        F.when(is_dated, change).cast("bigint").alias("revenue_change"),
    )


def cume_share(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """Add ``name``: share of rows whose ``value`` is <= this row's (>= when ``descending``).

    Rows with NULL ``value`` get NULL and do not count.  Computed over the
    distinct values with their counts and a range-wise running sum, so no
    task receives the whole table.
    """
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    sort_col = "_sort"
    keyed = counts.withColumn(sort_col, -F.col(value) if descending else F.col(value))
    cum = running_sum(keyed, [sort_col], F.col("_n"), "_cum")
    total = present.count()
    shares = cum.select(F.col(value).alias("_v"), (F.col("_cum") / F.lit(float(max(total, 1)))).alias(name))
    return df.join(shares, F.col(value) == F.col("_v"), "left").drop("_v")


def customer_segments_rfm(m: SalesModel, as_of_date: str = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per buying customer, with a three-digit code."""
    # One row per customer, reused by three scores: stored once in the checkpoint folder
    # instead of aggregating the sales lines again for each score.
    checkpoint_dir(m.sales.sparkSession)
    base = (
        customer_behavior(m)
        .select(
            "customer_id",
            F.datediff(F.lit(as_of_date).cast("date"), F.col("last_order_date")).cast("int").alias("recency_days"),
            F.col("orders").alias("frequency"),
            F.col("revenue").alias("monetary"),
        )
        .checkpoint()
    )
    scored = cume_share(base, "frequency", "_pf")
    scored = cume_share(scored, "monetary", "_pm")
    scored = cume_share(scored, "recency_days", "_pr", descending=True)

    def score(p):
        return F.ceil(F.col(p) * 5).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_pr").alias("r_score"),
        score("_pf").alias("f_score"),
        score("_pm").alias("m_score"),
    ).withColumn("rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def _customer_months(m: SalesModel) -> DataFrame:
    """Per known customer and order month: revenue of the month's lines."""
    lines = m.sales.where(F.col("sls_order_dt").isNotNull())
    months = lines.groupBy(
        F.col("sls_cust_id").alias("customer_id"), F.trunc("sls_order_dt", "month").alias("month_start")
    ).agg(F.sum("sls_sales").alias("_rev"))
    return keep_known_customers(months, m)


def _first_months(months: DataFrame) -> DataFrame:
    return months.groupBy("customer_id").agg(F.min("month_start").alias("cohort_month"))


def cohort_retention(m: SalesModel) -> DataFrame:
    """Share of each first-order-month cohort that orders in each later month."""
    months = _customer_months(m)
    cohorts = _first_months(months)
    active = months.join(cohorts, "customer_id").select(
        "cohort_month",
        F.months_between("month_start", "cohort_month").cast("int").alias("month_offset"),
        "customer_id",
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def new_vs_returning_customers(m: SalesModel) -> DataFrame:
    """Per month: active, new and returning buyers and the revenue of each group."""
    months = _customer_months(m)
    flagged = months.join(_first_months(months), "customer_id").withColumn(
        "_new", F.col("month_start") == F.col("cohort_month")
    )
    out = flagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_new")).alias("new_customers"),
        _zero(F.sum(F.when(F.col("_new"), F.col("_rev")))).cast("bigint").alias("new_revenue"),
        _zero(F.sum(F.when(~F.col("_new"), F.col("_rev")))).cast("bigint").alias("returning_revenue"),
    )
    return out.select(
        "month_start",
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
        "new_revenue",
        "returning_revenue",
    )


def _country_year_orders(m: SalesModel) -> DataFrame:
    """Star lines reduced to one row per (country, order year, order, customer key).

    Lines are first summed per (customer key, year, order) so the country
    lookup joins one row per order rather than every line; distinct counts
    over these rows equal those over the lines, and the multi-distinct and
    grouping-set rewrites then expand far fewer rows.
    """
    per_order = m.fact_sales_star.groupBy(
        "customer_key", F.year("order_date").alias("order_year"), "order_number"
    ).agg(F.sum("sales_amount").alias("_rev"))
    dim = m.dim_customers.select(F.col("customer_key").alias("_ck"), "country")
    return per_order.join(dim, F.col("customer_key") == F.col("_ck"), "left").select(
        "country", "order_year", "order_number", "customer_key", "_rev"
    )


def sales_by_country(m: SalesModel) -> DataFrame:
    """Revenue, orders and customers per customer country and order year."""
    return _country_year_orders(m).groupBy("country", "order_year").agg(
        F.sum("_rev").cast("bigint").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )


def country_year_cube(m: SalesModel) -> DataFrame:
    """Revenue, orders and customers for every country/year combination and all subtotals."""
    return _country_year_orders(m).cube("country", "order_year").agg(
        F.grouping_id("country", "order_year").cast("int").alias("rolled"),
        F.sum("_rev").cast("bigint").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )


def _star_with_product(m: SalesModel) -> DataFrame:
    dim = m.dim_products.select(
        F.col("product_key").alias("_pk"), "category", "sub_category", "product_number", "line"
    )
    return m.fact_sales_star.join(dim, F.col("product_key") == F.col("_pk"), "left").drop("_pk")


def category_rollup(m: SalesModel) -> DataFrame:
    """Revenue, units and lines by category > subcategory > product with all subtotals."""
    # Product-level totals first, so the rollup expands one row per product, not per line.
    per_product = _star_with_product(m).groupBy("category", "sub_category", "product_number").agg(
        F.sum("sales_amount").alias("_rev"), F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_lines")
    )
    out = per_product.rollup("category", "sub_category", "product_number").agg(
        F.grouping_id("category", "sub_category", "product_number").alias("_gid"),
        F.sum("_rev").cast("bigint").alias("revenue"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )
    return out.select(
        "category",
        "sub_category",
        "product_number",
        F.bit_count("_gid").cast("int").alias("level"),
        "revenue",
        "units",
        "lines",
    )


def yoy_category_growth(m: SalesModel) -> DataFrame:
    """Revenue per category and year with the previous year's revenue and the growth rate."""
    base = _star_with_product(m).where(F.col("order_date").isNotNull())
    yearly = base.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").cast("bigint").alias("revenue")
    )
    prev = yearly.select(
        F.col("category").alias("_c"), (F.col("order_year") + 1).alias("_y"), F.col("revenue").alias("prev_revenue")
    )
    joined = yearly.join(
        prev, F.col("category").eqNullSafe(F.col("_c")) & (F.col("order_year") == F.col("_y")), "left"
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return joined.select("category", "order_year", "revenue", "prev_revenue", growth.cast("double").alias("growth"))


def basket_size_distribution(m: SalesModel) -> DataFrame:
    """Number and share of orders per basket size (lines per order)."""
    sizes = m.sales.groupBy("sls_ord_num").agg(F.count(F.lit(1)).alias("lines_per_order"))
    dist = sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
    # One row per basket size: the share needs only the sum over that small table.
    total = F.sum("orders").over(Window.partitionBy(F.lit(0)))
    return dist.select("lines_per_order", "orders", (F.col("orders") / total).cast("double").alias("share"))


def revenue_concentration(m: SalesModel) -> DataFrame:
    """Customers ranked by revenue with cumulative revenue share and the top-80% mark."""
    checkpoint_dir(m.sales.sparkSession)
    behavior = customer_behavior(m).select("customer_id", "revenue").withColumn("_neg", -F.col("revenue")).checkpoint()
    ranked = running_sum(behavior, ["_neg", "customer_id"], None, "revenue_rank")
    cum = running_sum(ranked, ["_neg", "customer_id"], F.col("revenue"), "_cum")
    total = behavior.agg(F.sum("revenue")).first()[0] or 0
    share = F.when(F.lit(total) != 0, F.col("_cum") / F.lit(total))
    before = F.when(F.lit(total) != 0, (F.col("_cum") - F.col("revenue")) / F.lit(total))
    return cum.select(
        "customer_id",
        "revenue",
        F.col("revenue_rank").cast("bigint"),
        share.cast("double").alias("cumulative_share"),
        (before < F.lit(0.8)).alias("in_top_80"),
    )


def age_band(age) -> F.Column:
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 25, "under 25")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .when(age < 65, "55-64")
        .otherwise("65 and over")
    )


def whole_years(born, on) -> F.Column:
    """Whole years completed between two dates."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def customer_age_bands(m: SalesModel, as_of_date: str = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Customers and revenue per age band from ERP birth dates."""
    born = F.try_to_date(F.nullif(F.col("birth_date"), F.lit("n/a")), "yyyy-MM-dd")
    dim = m.dim_customers.select(
        "customer_key", "customer_id", age_band(whole_years(born, F.lit(as_of_date).cast("date"))).alias("age_band")
    )
    customers = dim.groupBy("age_band").agg(F.count_distinct("customer_id").alias("customers"))
    # Revenue per customer key first: the band lookup then joins one row per customer.
    per_key = m.fact_sales_star.groupBy(F.col("customer_key").alias("_ck")).agg(F.sum("sales_amount").alias("_k_rev"))
    revenue = (
        per_key.join(dim, F.col("_ck") == F.col("customer_key"))
        .groupBy("age_band")
        .agg(F.sum("_k_rev").alias("_rev"))
    )
    return customers.join(revenue, "age_band", "left").select(
        "age_band", "customers", _zero(F.col("_rev")).cast("bigint").alias("revenue")
    )


def demographic_breakdown(m: SalesModel) -> DataFrame:
    """Buyers, orders, revenue and average line revenue per gender and marital status."""
    dim = m.dim_customers.select(F.col("customer_key").alias("_ck"), "gender", "marital_status")
    # One row per (customer, order) before the lookup and the distinct counts.
    lines = m.fact_sales_star.groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("_rev"), F.count("sales_amount").alias("_n")
    )
    per_order = lines.join(dim, F.col("customer_key") == F.col("_ck"))
    out = per_order.groupBy("gender", "marital_status").agg(
        F.count_distinct("customer_key").alias("buyers"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("_rev").cast("bigint").alias("revenue"),
        F.sum("_n").alias("_priced"),
    )
    return out.select(
        "gender",
        "marital_status",
        "buyers",
        "orders",
        "revenue",
        F.when(F.col("_priced") > 0, F.col("revenue") / F.col("_priced")).cast("double").alias("avg_line_revenue"),
    )


def moving_average_revenue(m: SalesModel) -> DataFrame:
    """Daily revenue with a trailing 7-day average and a 30-day rolling sum over calendar days."""
    daily = (
        m.sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(F.sum("sls_sales").cast("bigint").alias("revenue"))
        .withColumn("_day", F.unix_date("order_date"))
    )
    # One row per calendar day with sales: bounded by the calendar, not by the data volume.
    by_day = Window.partitionBy(F.lit(0)).orderBy("_day")
    return daily.select(
        "order_date",
        "revenue",
        (F.sum("revenue").over(by_day.rangeBetween(-6, 0)) / F.lit(7.0)).alias("avg_7d"),
        F.sum("revenue").over(by_day.rangeBetween(-29, 0)).cast("bigint").alias("rolling_30d"),
    )


def fulfilment_lead_times(m: SalesModel) -> DataFrame:
    """Per order month: shipping lead times and lines shipped early or late."""
    base = m.sales.where(F.col("sls_order_dt").isNotNull())
    lead = F.datediff("sls_ship_dt", "sls_order_dt")
    return base.groupBy(F.trunc("sls_order_dt", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("sls_ship_dt").alias("dated_lines"),
        F.avg(lead).cast("double").alias("avg_lead_days"),
        F.max(lead).cast("int").alias("max_lead_days"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("shipped_before_order"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("shipped_after_due"),
    )


def price_history_changes(m: SalesModel) -> DataFrame:
    """Cost change from each product version to the next."""
    w = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id"))
    prev = F.lag("prd_cost").over(w)
    has_prev = F.lag("prd_id").over(w).isNotNull()
    staged = m.products.select(
        F.col("prd_key").alias("product_number"),
        "prd_id",
        F.col("prd_start_dt").alias("start_dt"),
        prev.alias("prev_cost"),
        F.col("prd_cost").alias("cost"),
        has_prev.alias("_has_prev"),
    ).where("_has_prev")
    change = F.col("cost") - F.col("prev_cost")
    return staged.select(
        "product_number",
        "prd_id",
        "start_dt",
        F.col("prev_cost").cast("int"),
        F.col("cost").cast("int"),
        change.cast("int").alias("cost_change"),
        F.when(F.col("prev_cost") != 0, change / F.col("prev_cost")).cast("double").alias("change_pct"),
    )


def margin_by_line(m: SalesModel) -> DataFrame:
    """Revenue, cost of sales and margin per product line of the chosen version."""
    lines = m.sales_linked.where(F.col("_v_key").isNotNull())
    out = lines.groupBy(F.col("_v_line").alias("line")).agg(
        F.sum("sls_sales").cast("bigint").alias("revenue"),
        _zero(F.sum(_zero(F.col("sls_quantity")).cast("bigint") * F.col("_v_cost"))).cast("bigint").alias("cost_of_sales"),
    )
    margin = F.col("revenue") - F.col("cost_of_sales")
    return out.select(
        "line",
        "revenue",
        "cost_of_sales",
        margin.alias("margin"),
        F.when(F.col("revenue") != 0, margin / F.col("revenue")).cast("double").alias("margin_pct"),
    )


def order_value_anomalies(m: SalesModel, min_lines: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Sales lines whose amount exceeds their product's mean by more than ``sigmas`` deviations."""
    base = m.sales.where(F.col("sls_sales").isNotNull())
    stats = (
        base.groupBy(F.col("sls_prd_key").alias("_k"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("sls_sales").alias("product_mean"),
            F.stddev_pop("sls_sales").alias("product_stddev"),
        )
        .where((F.col("_n") >= min_lines) & (F.col("product_stddev") > 0))
    )
    joined = base.join(stats, F.col("sls_prd_key").eqNullSafe(F.col("_k")))
    flagged = joined.where(F.col("sls_sales") > F.col("product_mean") + sigmas * F.col("product_stddev"))
    return flagged.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_sales",
        F.col("product_mean").cast("double"),
        F.col("product_stddev").cast("double"),
        ((F.col("sls_sales") - F.col("product_mean")) / F.col("product_stddev")).cast("double").alias("z_score"),
    )


def customer_order_gaps(m: SalesModel) -> DataFrame:
    """Per customer with two or more order dates: days between consecutive order dates."""
    days = keep_known_customers(
        m.sales.where(F.col("sls_order_dt").isNotNull())
        .select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("_d"))
        .distinct(),
        m,
    )
    w = Window.partitionBy("customer_id").orderBy("_d")
    gaps = days.withColumn("_gap", F.datediff("_d", F.lag("_d").over(w)))
    out = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("_gap").cast("double").alias("avg_gap_days"),
        F.min("_gap").cast("int").alias("min_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    return out.where(F.col("order_days") >= 2)


def product_lifecycle(m: SalesModel) -> DataFrame:
    """Per product version: lines, units, revenue and first and last sale while it was chosen."""
    per_version = m.sales_linked.where(F.col("_v_id").isNotNull()).groupBy(F.col("_v_id").alias("prd_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").alias("_units"),
        F.sum("sls_sales").alias("_rev"),
        F.min("sls_order_dt").alias("first_sale"),
        F.max("sls_order_dt").alias("last_sale"),
    )
    versions = m.products.select(
        "prd_id",
        F.col("prd_key").alias("product_number"),
        F.col("prd_start_dt").alias("start_dt"),
        F.col("prd_end_dt").alias("end_dt"),
    )
    return versions.join(per_version, "prd_id", "left").select(
        "prd_id",
        "product_number",
        "start_dt",
        "end_dt",
        _zero(F.col("lines")).cast("bigint").alias("lines"),
        _zero(F.col("_units")).cast("bigint").alias("units"),
        _zero(F.col("_rev")).cast("bigint").alias("revenue"),
        "first_sale",
        "last_sale",
    )


def customer_360(m: SalesModel, as_of_date: str = DEFAULT_AS_OF_DATE) -> DataFrame:
    """One profile per customer: dimension attributes, buying behaviour and RFM code."""
    w = Window.partitionBy("customer_id").orderBy("customer_key")
    dim = m.dim_customers.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    behavior = customer_behavior(m)
    rfm = customer_segments_rfm(m, as_of_date).select("customer_id", "rfm_code")
    joined = dim.join(behavior, "customer_id", "left").join(rfm, "customer_id", "left")
    return joined.select(
        "customer_key",
        "customer_id",
        "customer_number",
        "firstname",
        "lastname",
        "gender",
        "marital_status",
        "country",
        "birth_date",
        _zero(F.col("orders")).cast("bigint").alias("orders"),
        _zero(F.col("revenue")).cast("bigint").alias("revenue"),
        "first_order_date",
        "last_order_date",
        "rfm_code",
    )


def late_shipments_by_country(m: SalesModel) -> DataFrame:
    """Share of sales lines shipped after their due date, per customer country and order year.

    Lines are counted per customer and year first, so the country is looked up
    once for each of those.
    """
    dated = F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull()
    counts = m.sales.groupBy("sls_cust_id", F.year("sls_order_dt").alias("order_year")).agg(
        F.count("*").alias("lines"), F.count_if(dated).alias("dated_lines"), F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines")
    )
    rows = gold.dim_customer_rows(m.customers, m.demographics, m.locations)
    countries = gold.first_by_key(rows, gold.DIM_CUSTOMER_COLUMNS, "customer_id").select("customer_id", "country")
    totals = counts.join(countries, F.col("sls_cust_id") == F.col("customer_id"), "left").groupBy("country", "order_year").agg(
        *[F.sum(c).alias(c) for c in ("lines", "dated_lines", "late_lines")]
    )
    return totals.withColumn("late_share", F.try_divide("late_lines", "dated_lines"))


def sales_by_channel(lines: DataFrame) -> DataFrame:
    """Revenue, orders and lines per sales channel, from silver sales lines."""
    per_order = lines.groupBy("sls_channel", "sls_ord_num").agg(F.sum("sls_sales").alias("revenue"), F.count("*").alias("lines"))
    return per_order.groupBy(F.col("sls_channel").alias("channel")).agg(
        _zero(F.sum("revenue")).cast("bigint").alias("revenue"), F.count("sls_ord_num").alias("orders"), F.sum("lines").alias("lines")
    )


def revenue_change_drivers(m: SalesModel) -> DataFrame:
    """What moved each category's revenue from the year before: volume, price, new and dropped products.

    A product sold in both years changed by volume at the old average price, and
    by price at the new volume.  The four effects add up to the change.
    """
    lines = m.sales_linked.where("sls_order_dt IS NOT NULL AND _v_id IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL")
    per_version = lines.groupBy("_v_id", F.year("sls_order_dt").alias("year")).agg(F.sum("sls_sales").alias("r"), F.sum("sls_quantity").alias("u"))
    products = gold.first_by_key(gold.dim_product_rows(m.products, m.categories), gold.DIM_PRODUCT_COLUMNS, "product_id")
    sold = per_version.join(products.select("product_id", "product_number", "category"), F.col("_v_id") == F.col("product_id"))
    # Each year's figures count as that year's and as the next year's earlier ones.
    turns = F.explode(F.array(F.struct(F.col("year").alias("order_year"), F.lit(1).alias("now")), F.struct((F.col("year") + 1).alias("order_year"), F.lit(0).alias("now"))))
    total = lambda value, now: F.sum(F.when(F.col("now") == now, F.col(value)))
    both = sold.select("category", "product_number", "r", "u", turns.alias("t")).select("*", "t.*").groupBy("category", "product_number", "order_year").agg(
        total("r", 0).alias("r0"), total("u", 0).alias("u0"), total("r", 1).alias("r1"), total("u", 1).alias("u1")
    )
    at_old_price = F.col("u1") * F.col("r0") / F.col("u0")
    effects = both.groupBy("category", "order_year").agg(
        F.sum("r0").alias("prev_revenue"),
        F.sum("r1").alias("revenue"),
        F.round(F.coalesce(F.sum((F.col("u1") - F.col("u0")) * F.col("r0") / F.col("u0")), F.lit(0.0)), 2).alias("volume_effect"),
        F.round(F.coalesce(F.sum(F.col("r1") - at_old_price), F.lit(0.0)), 2).alias("price_effect"),
        _zero(F.sum(F.when(F.col("r0").isNull(), F.col("r1")))).alias("new_products"),
        _zero(-F.sum(F.when(F.col("r1").isNull(), F.col("r0")))).alias("dropped_products"),
    )
    return effects.where("prev_revenue IS NOT NULL AND revenue IS NOT NULL")
