"""Counts of the sales rules when lines come more than once."""

from pyspark.sql import functions as F

from kiln.plans import quality
from kiln.plans.model import SalesModel
from kiln.schemas import BRONZE, SOURCE_TABLES


def test_only_lines_that_may_have_a_copy_are_grouped(spark, monkeypatch):
    # Lines made up for the test: one sent three times, one twice without dates, and a single one.
    lines = [("A", "P-1", 1, "20240105", "20240102", "20240110", 6, 2, 3)] * 3
    lines += [("B", None, None, None, None, None, None, None, None)] * 2 + [("C", "P-1", 1, "20240101", "20240102", "20240103", 5, 2, 3)]
    tables = {t: spark.createDataFrame([], BRONZE[t]) for t in SOURCE_TABLES}
    tables["crm_sales_details"] = spark.createDataFrame(lines, BRONZE["crm_sales_details"])
    counts = quality.sales_checks(SalesModel(tables)).first().asDict()
    want = {"checked_rows": 6, "bad_date": 2, "ship_before_order": 3, "measure_mismatch": 1, "orphan": 6, "repeated_line": 3}
    assert counts == want

    monkeypatch.setattr(quality, "may_repeat", lambda rows: rows.withColumn("_may_repeat", F.col("sls_ord_num") == "A"))
    assert quality.sales_checks(SalesModel(tables)).first().asDict() == want | {"repeated_line": 2}
