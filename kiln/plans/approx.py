"""Approximate and sampled views of the sales lines.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) keep a bounded summary per group instead of every value, and
merge partial summaries across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.keys import may_repeat
from kiln.plans.model import SalesModel


def approx_distinct_buyers_monthly(m: SalesModel, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per order month (HyperLogLog++, relative error ``rsd``)."""
    base = m.sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return base.groupBy(F.trunc("sls_order_dt", "month").alias("month_start")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("buyers_estimate")
    )


def approx_price_quantiles(m: SalesModel, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per product category.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most lines / ``accuracy``.
    """
    dim = m.dim_products.select(F.col("product_key").alias("_pk"), "category")
    lines = m.fact_sales_star.where(F.col("sales_amount").isNotNull()).join(
        dim, F.col("product_key") == F.col("_pk"), "left"
    )
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return out.select(
        "category",
        "lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_products(m: SalesModel, share: float = 0.01) -> DataFrame:
    """Product numbers holding at least ``share`` of all sales lines.

    The key space is the product catalogue, so a grouped count with
    map-side partial aggregation costs no more than a frequency sketch and
    its counts are exact (well within any sketch's error bound).
    """
    base = m.sales.select("sls_prd_key")
    total = base.count()
    counts = base.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).cast("double").alias("lines_estimate")
    )
    return counts.where(F.col("lines_estimate") >= F.lit(share * total)).select(
        "sls_prd_key", "lines_estimate", (F.col("lines_estimate") / F.lit(float(max(total, 1)))).alias("share_estimate")
    )


def sample_sales_audit(m: SalesModel, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """Bernoulli sample of sales lines (each kept with ``fraction``), with its order-month stratum.

    Every stratum gets the same inclusion probability.  A line is drawn by a
    hash of the seed, its content and its number among equal lines, so the
    same lines give the same sample however their files are split.
    """
    lines = m.sales.drop("dwh_create_date")

    def drawn(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), copy, *lines.columns), F.lit(1 << 40)) < int(fraction * (1 << 40))

    # A line without an equal one is its first copy; only the others have to be counted before the draw.
    possible = may_repeat(lines).where(F.col("_may_repeat") | drawn(F.lit(1)))
    equal = possible.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    numbered = equal.select(*lines.columns, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    sampled = numbered.where(drawn(F.col("_copy"))).drop("_copy")
    return sampled.select(F.trunc("sls_order_dt", "month").alias("month_start"), *[c for c in sampled.columns])
