"""Queries that leave a table or a view behind."""

from collections import Counter

from kiln import entrypoints
from kiln.session import warehouse_dir
from kiln.sources.store import TableStore


def test_silver_queries_replace_their_table(spark, sf_small):
    store = TableStore(spark, warehouse_dir(spark))
    for _ in range(2):
        rows = Counter(map(tuple, entrypoints.silver_customers(spark, sf_small).collect()))
        assert Counter(map(tuple, store.read("silver", "crm_cust_info").collect())) == rows


def test_gold_queries_register_their_view(spark, sf_small):
    for _ in range(2):
        rows = entrypoints.dim_products(spark, sf_small).count()
        assert spark.table("dim_products").count() == rows > 0
