"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement lives in a ``<query>.sql`` file beside this module and reads
the six extract tables under their own names.  The tests run it with DuckDB
and compare its rows with the Spark query's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files("kiln.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files("kiln.plans").iterdir() if p.name.endswith(".sql")
    )
