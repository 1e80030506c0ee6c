"""Every query with reference SQL returns exactly the rows that SQL states."""

import os

import pytest

from kiln import entrypoints
from kiln.plans.reference_sql import available, reference_sql
from kiln.schemas import SOURCE_TABLES
from tests.conftest import data_root
from tests.rows import bag, diff, duckdb_rows, spark_bag

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root()), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    cols, rows = duckdb_rows(path, reference_sql(name), SOURCE_TABLES)
    df = getattr(entrypoints, name)(spark, path)
    assert df.columns == cols
    got, want = spark_bag(df), bag(rows)
    assert got == want, diff(got, want)
