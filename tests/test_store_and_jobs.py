"""Versioned storage, the strict extract reader and the layer jobs."""

import os

import pytest
from pyspark.sql import functions as F
from kiln.schemas import BRONZE, SOURCE_TABLES
from kiln.sources.extracts import csv_ingest, read_extract
from kiln.sources.store import TableStore
from kiln.sources.tables import read_source
from tests.conftest import data_root


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\r\n" for line in lines))


def test_failed_replace_keeps_previous_version(spark, workdir):
    store = TableStore(spark, workdir)
    assert store.replace("silver", "t", spark.range(5)) == 5
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace("silver", "t", broken)
    assert store.read("silver", "t").count() == 5
    assert store.replace("silver", "t", spark.range(7)) == 7
    assert store.read("silver", "t").count() == 7


def test_extract_reader_rejects_lines_that_do_not_fit(spark, workdir):
    # Made-up customer lines: a comma inside a name, a non-numeric id, a bad date and a short line.
    lines = [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,KR1, Ann ,Lee,M,F,2021-01-02",
        "2,KR2,Bo,Smith, Jr,S,M,2021-01-03",
        "x3,KR3,Cy,Ng,S,M,2021-01-04",
        "4,KR4,Di,Ho,S,M,2021-13-40",
        "5,KR5,,Ek,,,",
        "6,KR6,Fa",
    ]
    path = os.path.join(workdir, "crm_cust_info.csv")
    _write_lines(path, lines)
    extract = read_extract(spark, path, BRONZE["crm_cust_info"])
    rows = {tuple(r) for r in extract.rows.collect()}
    assert rows == {tuple(r) for r in csv_ingest(spark, path, BRONZE["crm_cust_info"]).collect()}
    import datetime as dt

    assert rows == {(1, "KR1", " Ann ", "Lee", "M", "F", dt.date(2021, 1, 2)), (5, "KR5", None, "Ek", None, None, None)}
    rejected = sorted((r["line_number"], r["raw_line"], r["field_count"]) for r in extract.rejected.collect())
    assert rejected == [(3, lines[2], 8), (4, lines[3], 7), (5, lines[4], 7), (7, lines[6], 3)]
    assert {r["file_name"] for r in extract.rejected.collect()} == {"crm_cust_info.csv"}


def _extract_files(spark, folder, out):
    """Render the sample tables as extract files (header, ',' joined, CRLF, empty for NULL)."""
    files = {}
    for table in SOURCE_TABLES:
        schema = BRONZE[table]
        df = read_source(spark, folder, table)
        lines = [",".join(schema.names)]
        for row in df.collect():
            lines.append(",".join("" if v is None else str(v) for v in row))
        path = os.path.join(out, f"{table}.csv")
        _write_lines(path, lines)
        files[table] = path
    return files


def test_gold_relations_have_declared_schemas(spark):
    from kiln.plans.model import SalesModel
    from kiln.schemas import GOLD

    model = SalesModel.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    for name, frame in (
        ("dim_customers", model.dim_customers),
        ("dim_products", model.dim_products),
        ("fact_sales", model.fact_sales_literal),
        ("fact_sales", model.fact_sales_corrected),
    ):
        assert [(f.name, f.dataType) for f in frame.schema.fields] == [(f.name, f.dataType) for f in GOLD[name].fields]


def test_parts_of_an_extract_are_one_file(spark, workdir):
    names = BRONZE["erp_loc_a101"].names
    folder = os.path.join(workdir, "erp_loc_a101.csv")
    os.makedirs(folder)
    # Made-up lines; the second part begins with a row, and two lines have a field too many.
    _write_lines(os.path.join(folder, "part-00000.txt"), [",".join(names), "A1,DE", "A2,US,x"])
    _write_lines(os.path.join(folder, "part-00001.txt"), ["A3,FR", "A4,GB", "A5,,"])
    extract = read_extract(spark, folder, BRONZE["erp_loc_a101"], parts=True)
    assert sorted(tuple(r) for r in extract.rows.collect()) == [("A1", "DE"), ("A3", "FR"), ("A4", "GB")]
    rejected = sorted((r["file_name"], r["line_number"], r["raw_line"]) for r in extract.rejected.collect())
    assert rejected == [("erp_loc_a101.csv", 3, "A2,US,x"), ("erp_loc_a101.csv", 6, "A5,,")]
