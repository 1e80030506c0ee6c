"""Warehouse storage: one folder per layer and table, replaced whole on each load.

A load never overwrites data in place.  Each write goes to a new version
folder ``<root>/<layer>/<table>/v=<version>``; only after Spark has committed it
is the version named in ``<root>/_published``.  One record there can name
versions of several tables, which then switch together.  Readers take the newest
version named, so a load that fails or is stopped half-way leaves the previous
content readable, and a rerun simply names a newer version.  Audit rows of every
load are appended to ``<root>/_audit``, one row for each run to ``<root>/_runs``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.schemas import AUDIT, RUNS

LAYERS = ("bronze", "silver", "gold")


_PUBLISHED = "layer STRING, table_name STRING, version STRING, row_count BIGINT, published STRING"


def new_version() -> str:
    """Sortable version id: zero-padded milliseconds plus a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


@dataclass
class TableStore:
    spark: SparkSession
    root: str

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def published(self) -> dict[tuple[str, str], tuple[str, int]]:
        """Version and number of rows of every table, as of one moment."""
        try:
            records = self.spark.read.schema(_PUBLISHED).json(f"{self.root.rstrip('/')}/_published/*")
            newest = records.groupBy("layer", "table_name").agg(F.max(F.struct("published", "version", "row_count")).alias("r")).collect()
        except AnalysisException as err:  # nothing was published yet
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = []
        return {(r["layer"], r["table_name"]): (r["r"]["version"], r["r"]["row_count"]) for r in newest}

    def current_version(self, layer: str, table: str) -> str | None:
        """Newest published version of a table, or None if it was never loaded."""
        return self.published().get((layer, table), (None,))[0]

    def exists(self, layer: str, table: str) -> bool:
        return self.current_version(layer, table) is not None

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's current content."""
        version = self.current_version(layer, table)
        if version is None:
            raise FileNotFoundError(f"{layer}.{table} has never been loaded under {self.root}")
        return self.read_version(layer, table, version, schema)

    def read_version(self, layer: str, table: str, version: str, schema: T.StructType | None = None) -> DataFrame:
        """A table's content in one version, published or not."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.table_dir(layer, table)}/v={version}")

    def replace(self, layer: str, table: str, df: DataFrame) -> int:
        """Replace the table with ``df``; returns the number of rows written."""
        staged = self.stage(layer, table, df)
        self.publish({(layer, table): staged})
        return staged[1]

    def stage(self, layer: str, table: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a version that readers don't see until it is published; returns it and its number of rows.

        The row count is gathered while writing (an observed metric), so the
        data is computed once.
        """
        version = new_version()
        obs = Observation(f"rows_{layer}_{table}_{version}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").parquet(f"{self.table_dir(layer, table)}/v={version}")
        return version, int(obs.get["rows"])

    def publish(self, staged: Mapping[tuple[str, str], tuple[str, int]]) -> None:
        """Make staged versions the current content of their tables, all together."""
        moment = new_version()
        rows = [(layer, table, version, rows, moment) for (layer, table), (version, rows) in staged.items()]
        self.spark.createDataFrame(rows, _PUBLISHED).coalesce(1).write.json(f"{self.root.rstrip('/')}/_published/{moment}")

    def mark_layer(self, layer: str) -> None:
        """Create the layer's location with a one-row manifest."""
        manifest = self.spark.createDataFrame([(layer, new_version())], "layer string, version string")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.root.rstrip('/')}/{layer}/_layer")

    def _append(self, name: str, schema: T.StructType, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).coalesce(1).write.mode("append").parquet(f"{self.root.rstrip('/')}/{name}")

    def append_audit(self, rows: DataFrame, run: DataFrame) -> None:
        """Record a run's audit rows, then the run itself."""
        self._append("_audit", AUDIT, rows)
        self._append("_runs", RUNS, run)

    def audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT).parquet(f"{self.root.rstrip('/')}/_audit")

    def runs(self) -> DataFrame:
        return self.spark.read.schema(RUNS).parquet(f"{self.root.rstrip('/')}/_runs")
