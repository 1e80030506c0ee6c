"""The newer sales extract, and reports that follow from stars and dimensions by definition."""

import datetime as dt
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kiln.plans import reports, silver
from kiln.plans.model import SalesModel
from kiln.schemas import SALES_LINES

AS_OF = "2025-01-01 00:00:00"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def lines(spark):
    """Made-up deliveries: one line sent three times, two lines that differ in their number only, and two without a number."""
    row = lambda number, channel, quantity, sent: ("SO000000001", number, "BT-1", 1, channel, "20250102", None, "x", None, quantity, 5, sent)
    first, second = dt.date(2025, 1, 2), dt.date(2025, 1, 5)
    rows = [row(1, "web", 1, first), row(1, " Web ", 3, second), row(1, "web", 9, None), row(2, "web", 3, second), row(None, None, 2, None), row(None, None, 2, None)]
    return spark.createDataFrame(rows, SALES_LINES)


def test_deliveries_of_a_line_count_once(spark):
    for rows in (lines(spark), lines(spark).union(lines(spark).where("sls_line_num IS NOT NULL")).repartition(3)):
        found = silver.silver_sales_lines(rows, AS_OF)
        got = Counter(tuple(r) for r in found.select("sls_line_num", "sls_channel", "sls_quantity", "sls_sales", "sls_order_dt", "sls_due_dt").collect())
        day = dt.date(2025, 1, 2)
        assert got == {(1, "WEB", 3, 15, day, None): 1, (2, "WEB", 3, 15, day, None): 1, (None, "n/a", 2, 10, day, None): 2}
    assert bag(reports.sales_by_channel(found)) == {("WEB", 30, 1, 2): 1, ("n/a", 20, 1, 2): 1}


def test_late_shipments_equal_their_definition(spark, sf_small):
    model = SalesModel.from_folder(spark, sf_small)
    star = model.fact_sales_star.join(model.dim_customers.select("customer_key", "country"), "customer_key", "left")
    want = defaultdict(lambda: [0, 0, 0])
    for r in star.select("country", F.year("order_date").alias("year"), "shipping_date", "due_date").collect():
        both = r.shipping_date is not None and r.due_date is not None
        want[r.country, r.year][0] += 1
        want[r.country, r.year][1] += both
        want[r.country, r.year][2] += both and r.shipping_date > r.due_date
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.late_shipments_by_country(model).collect()}
    assert got == {k: (n, d, late, late / d if d else None) for k, (n, d, late) in want.items()}


def test_revenue_effects_add_up_and_equal_their_definition(spark, sf_small):
    model = SalesModel.from_folder(spark, sf_small)
    dim = model.dim_products.select("product_key", "category", "product_number")
    star = model.fact_sales_star.where("order_date IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL").join(dim, "product_key")
    sold = defaultdict(dict)
    for r in star.groupBy("category", F.year("order_date").alias("y"), "product_number").agg(F.sum("sales_amount").alias("r"), F.sum("quantity").alias("u")).collect():
        sold[r.category, r.y][r.product_number] = (r.r, r.u)
    got = {(r.category, r.order_year): r for r in reports.revenue_change_drivers(model).collect()}
    assert set(got) == {(c, y) for c, y in sold if (c, y - 1) in sold}
    for (category, year), r in got.items():
        old, new = sold[category, year - 1], sold[category, year]
        kept = old.keys() & new.keys()
        volume = sum((new[p][1] - old[p][1]) * old[p][0] / old[p][1] for p in kept)
        price = sum(new[p][0] - new[p][1] * old[p][0] / old[p][1] for p in kept)
        assert abs(r.volume_effect - volume) < 0.006 and abs(r.price_effect - price) < 0.006
        assert r.new_products == sum(new[p][0] for p in new.keys() - kept) and r.dropped_products == -sum(old[p][0] for p in old.keys() - kept)
        assert abs(r.prev_revenue + r.volume_effect + r.price_effect + r.new_products + r.dropped_products - r.revenue) < 0.02
