"""Command line for the warehouse jobs and queries (run with spark-submit or python -m kiln).

    python -m kiln refresh --extracts DIR --root DIR --profile corrected [--as-of TS]
    python -m kiln init --root DIR
    python -m kiln query NAME --source DIR --out PATH

``--extracts`` holds one file per table named ``<table>.csv``; ``--source``
holds one Parquet table per extract (``<table>.parquet``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kiln import DEFAULT_AS_OF, entrypoints
from kiln.plans import jobs
from kiln.schemas import SOURCE_TABLES
from kiln.session import RECOMMENDED_CONF
from kiln.sources.store import TableStore


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("kiln")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _queries() -> list[str]:
    return sorted(n for n in dir(entrypoints) if not n.startswith("_") and callable(getattr(entrypoints, n)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kiln", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="extract files -> bronze -> silver -> gold views")
    refresh.add_argument("--extracts", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--profile", required=True, choices=["literal", "corrected"])
    refresh.add_argument("--as-of", default=DEFAULT_AS_OF)

    init = sub.add_parser("init", help="create the layers and empty tables")
    init.add_argument("--root", required=True)

    query = sub.add_parser("query", help="run one query and write its result as Parquet")
    query.add_argument("name", choices=_queries())
    query.add_argument("--source", required=True)
    query.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "refresh":
        files = {t: f"{args.extracts.rstrip('/')}/{t}.csv" for t in SOURCE_TABLES}
        store = TableStore(spark, args.root)
        try:
            jobs.warehouse_refresh(spark, files, store, args.profile, args.as_of, f"{args.root.rstrip('/')}/_quarantine").show(
                50, truncate=False
            )
        except jobs.LoadFailed as failure:
            failure.audit.show(50, truncate=False)
            return 1
    elif args.command == "init":
        jobs.init_warehouse(spark, TableStore(spark, args.root)).show(50, truncate=False)
    else:
        getattr(entrypoints, args.name)(spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
