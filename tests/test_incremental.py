"""The warehouse fed by batches equals one that is built whole, however the rows arrive."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kiln.plans.model import SalesModel
from kiln.sources.tables import read_source
from kiln.streaming import merges


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def whole_fact(model):
    """The current sales by their definition, over the numbered dimensions of a full build."""
    lowest = lambda dim, key, number, value: dim.groupBy(F.col(key).alias("_k")).agg(F.min_by(value, number).alias(value))
    linked = model.sales_linked
    countries = lowest(model.dim_customers, "customer_id", "customer_key", "country")
    categories = lowest(model.dim_products, "product_id", "product_key", "category")
    rows = linked.join(countries, F.col("_customer_id") == F.col("_k"), "left").drop("_k").join(categories, F.col("_v_id") == F.col("_k"), "left")
    return rows.select("sls_ord_num", "_v_id", "category", "_customer_id", "country", "sls_order_dt", "sls_sales", "sls_quantity")


def test_a_new_checkpoint_applies_no_file_twice(spark, sf_small, workdir):
    model = SalesModel.from_folder(spark, sf_small)
    arriving = os.path.join(workdir, "arriving")
    read_source(spark, sf_small, "crm_sales_details").repartition(3).write.parquet(arriving)
    for checkpoint in ("one", "two"):
        fact = merges.incremental_fact_append(
            spark, arriving, os.path.join(workdir, "fact"), os.path.join(workdir, checkpoint), model.customers, model.products
        )
        assert bag(fact) == bag(model.fact_sales_corrected.drop("order_id"))
