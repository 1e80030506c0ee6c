"""Sketches and samples within their error bounds; models checked by held-out data."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.plans import approx
from kiln.plans.model import SalesModel
from tests.conftest import data_root
from tests.rows import spark_bag


@pytest.fixture(scope="module")
def model(spark):
    return SalesModel.from_folder(spark, os.path.join(data_root(), "sf0.01"))


def test_distinct_buyers_within_five_percent(model):
    base = model.sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    exact = {
        r[0]: r[1]
        for r in base.groupBy(F.trunc("sls_order_dt", "month")).agg(F.count_distinct("sls_cust_id")).collect()
    }
    got = {r["month_start"]: r["buyers_estimate"] for r in approx.approx_distinct_buyers_monthly(model).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_price_quantiles_within_rank_bound(model):
    dim = model.dim_products.select(F.col("product_key").alias("_pk"), "category")
    lines = model.fact_sales_star.where(F.col("sales_amount").isNotNull()).join(
        dim, F.col("product_key") == F.col("_pk"), "left"
    )
    amounts = {}
    for r in lines.select("category", "sales_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in approx.approx_price_quantiles(model).collect():
        values = sorted(amounts[r["category"]])
        assert r["lines"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * len(values))
            lo, hi = values.index(v) + 1, len(values) - values[::-1].index(v)
            slack = 0.01 * len(values)
            assert lo - slack <= target <= hi + slack


def test_top_products_bounds(model):
    rows = model.sales.select("sls_prd_key").collect()
    n = len(rows)
    exact = Counter(r[0] for r in rows if r[0] is not None)
    got = {r["sls_prd_key"]: r["lines_estimate"] for r in approx.approx_top_products(model).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
    assert "BT-H100-SP" in got


def test_sample_is_reproducible_sub_bag_within_bounds(model):
    first = approx.sample_sales_audit(model, seed=5).collect()
    split = SalesModel({**model.bronze, "crm_sales_details": model.bronze["crm_sales_details"].repartition(7)})
    again = approx.sample_sales_audit(split, seed=5).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    base = model.sales.drop("dwh_create_date").withColumn("month_start", F.trunc("sls_order_dt", "month"))
    strata = Counter(r[0] for r in base.select("month_start").collect())
    taken = Counter(r["month_start"] for r in first)
    for month, n in strata.items():
        assert abs(taken.get(month, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    pool = Counter(tuple(r) for r in base.select(*first[0].__fields__).collect())
    assert not (Counter(map(tuple, first)) - pool)


def test_sample_draws_each_copy_of_a_line(spark, model):
    few = model.bronze["crm_sales_details"].limit(40)
    copies = few.union(few.crossJoin(spark.range(50)).drop("id"))
    unequal = SalesModel(dict(model.bronze, crm_sales_details=copies.union(model.bronze["crm_sales_details"])))
    lines = unequal.sales.drop("dwh_create_date")
    number = F.row_number().over(Window.partitionBy(*lines.columns).orderBy(F.lit(1)))
    drawn = F.pmod(F.xxhash64(F.lit(5), "_copy", *lines.columns), F.lit(1 << 40)) < int(0.01 * (1 << 40))
    want = lines.withColumn("_copy", number).where(drawn).drop("_copy")
    got = approx.sample_sales_audit(unequal, seed=5).drop("month_start")
    assert spark_bag(got) == spark_bag(want)
