"""Cleansing rules on small hand-made rows, including odd ones."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.functions import codes
from kiln.functions.cleanse import (
    decode_codes,
    normalize_aliases,
    null_future_dates,
    prefer_source,
    replace_text,
    split_composite_key,
    strip_prefix,
)
from kiln.plans.silver import cleanse_sales

SALES_SCHEMA = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt string, "
    "sls_ship_dt string, sls_due_dt string, sls_sales int, sls_quantity int, sls_price int"
)

# (sales, quantity, price) -> literal result, corrected result
MEASURE_CASES = [
    ((50, 2, 25), (50, 2, 25), (50, 2, 25)),
    ((None, 2, 25), (50, 2, 25), (50, 2, 25)),
    ((-50, 2, 25), (50, 2, 25), (50, 2, 25)),
    ((0, 2, 25), (50, 0, 0), (50, 2, 25)),
    ((40, 2, 25), (50, 1, 20), (50, 2, 25)),
    ((50, 2, None), (50, 2, 25), (50, 2, 25)),
    ((50, 2, -25), (50, 2, 25), (50, 2, 25)),
    ((50, None, 25), (50, 2, 25), (50, 2, 25)),
    ((50, -2, 25), (-50, 2, -25), (50, 2, 25)),
    ((51, 2, None), (51, 2, 25), (50, 2, 25)),
    ((None, 2, None), (None, 2, None), (None, 2, None)),
    ((None, 2, -25), (50, 2, None), (50, 2, 25)),
    ((-50, 2, None), (None, 2, 25), (50, 2, 25)),
    ((50, 2, 0), (0, 2, 25), (50, 2, 25)),
    ((50, 0, 25), (0, 2, 25), (50, 2, 25)),
]


@pytest.mark.parametrize("profile", ["literal", "corrected"])
def test_measure_repair(spark, profile):
    rows = [("SO1", "P", 1, "20210301", "20210308", "20210313", *m) for m, _, _ in MEASURE_CASES]
    df = cleanse_sales(spark.createDataFrame(rows, SALES_SCHEMA), profile)
    got = [tuple(r) for r in df.select("sls_sales", "sls_quantity", "sls_price").collect()]
    want = [lit if profile == "literal" else cor for _, lit, cor in MEASURE_CASES]
    assert got == want


def _march(day):
    return None if day is None else dt.date(2021, 3, day)


# (order, ship, due) texts -> days in March 2021 under literal and corrected
DATE_CASES = [
    (("20210301", "20210308", "20210313"), (8, 8, 8), (1, 8, 13)),
    (("0", "20210308", "1234"), (None, 8, None), (None, 8, None)),
    ((None, "20210308", "20210313"), (8, 8, 8), (None, 8, 13)),
    (("20210301", None, "20210313"), (None, None, None), (1, None, 13)),
    (("20210230", "20210308", "20210313"), (8, 8, 8), (None, 8, 13)),
    (("20210301", "0", "20210313"), (None, None, None), (1, None, 13)),
    ((" 20210301", "20210308", "20210313 "), (None, 8, 8), (1, 8, 13)),
    (("00000000", "20210308", "202103011"), (None, 8, None), (None, 8, None)),
]


@pytest.mark.parametrize("profile", ["literal", "corrected"])
def test_sales_dates(spark, profile):
    rows = [("SO1", "P", 1, *d, 1, 1, 1) for d, _, _ in DATE_CASES]
    df = cleanse_sales(spark.createDataFrame(rows, SALES_SCHEMA), profile)
    got = [tuple(r) for r in df.select("sls_order_dt", "sls_ship_dt", "sls_due_dt").collect()]
    want = [tuple(_march(x) for x in (lit if profile == "literal" else cor)) for _, lit, cor in DATE_CASES]
    assert got == want


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_code_lookups(spark):
    assert _one(spark, [" m ", "X", " ", None, "s"], lambda c: decode_codes(c, codes.MARITAL_STATUS)) == [
        "Married", "n/a", "n/a", "n/a", "Single"
    ]
    assert _one(spark, ["Female", "f "], lambda c: decode_codes(c, codes.CRM_GENDER)) == ["n/a", "Female"]
    assert _one(spark, ["Female", " male "], lambda c: decode_codes(c, codes.ERP_GENDER)) == ["Female", "Male"]
    assert _one(spark, ["USA ", "us", " DE", " ", None, " Peru "], lambda c: normalize_aliases(c, codes.COUNTRY_ALIASES)) == [
        "United States", "United States", "Germany", "n/a", "n/a", "Peru"
    ]


def test_key_alignment(spark):
    cat = _one(spark, ["AA-BB-CC-1", "AA-B", None], lambda c: split_composite_key(c)[0])
    num = _one(spark, ["AA-BB-CC-1", "AA-B", None], lambda c: split_composite_key(c)[1])
    assert cat == ["AA_BB", "AA_B", None] and num == ["CC-1", "", None]
    assert _one(spark, ["NASCU1", "NASNAS1", "XNAS1", "NAS", "nasKR1", None], lambda c: strip_prefix(c, "NAS")) == [
        "CU1", "NAS1", "XNAS1", "", "KR1", None
    ]
    assert _one(spark, ["CU-0-1"], lambda c: replace_text(c, "-", "")) == ["CU01"]


def test_future_birth_dates(spark):
    got = _one(
        spark,
        [dt.date(2025, 1, 1), dt.date(1900, 1, 1), dt.date(2025, 1, 2), None],
        lambda c: null_future_dates(c, "2025-01-01 00:00:00"),
        "date",
    )
    assert got == [dt.date(2025, 1, 1), dt.date(1900, 1, 1), None, None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_source(F.col("a"), F.col("b"))).collect()] == ["Male", "Female", "n/a"]


def test_conform_schema_orders_casts_and_limits_text(spark):
    from kiln.schemas import BRONZE
    from kiln.sources.tables import conform_schema

    df = spark.createDataFrame([("x", "5", "KR1")], "CNTRY string, extra string, cust string")
    out = conform_schema(df, BRONZE["erp_loc_a101"], renames={"cust": "CID"})
    assert out.columns == ["CID", "CNTRY"] and out.first() == ("KR1", "x")
    # Made-up over-long value to check that the limit stops the job.
    long = spark.createDataFrame([("K" * 51, "x")], "CID string, CNTRY string")
    with pytest.raises(Exception, match="longer than 50"):
        conform_schema(long, BRONZE["erp_loc_a101"], text_limit=50).collect()


MEASURE = st.one_of(st.none(), st.integers(-1000, 1000))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(MEASURE, MEASURE, MEASURE), min_size=1, max_size=50))
def test_corrected_measures_are_consistent(spark, triples):
    rows = [("SO1", "P", 1, "20210301", "20210308", "20210313", *t) for t in triples]
    out = cleanse_sales(spark.createDataFrame(rows, SALES_SCHEMA), "corrected").collect()
    assert len(out) == len(triples)
    for r in out:
        s, q, p = r["sls_sales"], r["sls_quantity"], r["sls_price"]
        assert all(v is None or v > 0 for v in (s, q, p))
        if q is not None and p is not None:
            assert s == q * p
