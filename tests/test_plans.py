"""Physical plans stay JVM-side and avoid Cartesian products."""

import os

import pytest

from kiln import entrypoints
from tests.conftest import data_root

QUERIES = [
    "silver_sales_corrected",
    "dim_customers",
    "dim_products",
    "fact_sales_literal",
    "fact_sales_corrected",
    "customer_behavior",
    "product_performance",
    "category_rollup",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udf_or_cartesian(spark, name):
    df = getattr(entrypoints, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad} in plan"


@pytest.mark.parametrize("name", ["fact_sales_star", "quality_report"])
def test_stored_queries_plan_before_storing(spark, name):
    from kiln.plans import quality
    from kiln.plans.model import SalesModel

    model = SalesModel.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    df = model.fact_sales_star if name == "fact_sales_star" else quality.quality_report(model)
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad} in plan"


def test_filters_and_columns_reach_the_scan(spark):
    from pyspark.sql import functions as F

    df = entrypoints.silver_sales_corrected(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df.where(F.col("sls_cust_id") == 100001).select("sls_ord_num"))
    assert "PushedFilters: [IsNotNull(sls_cust_id), EqualTo(sls_cust_id,100001)]" in plan
    assert "ReadSchema: struct<sls_ord_num:string,sls_cust_id:bigint>" in plan
