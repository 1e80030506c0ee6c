"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the warehouse relies on at scale; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (rows seen, running totals) outgrows the JVM's memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session has none, a private folder is created and set as the
    checkpoint folder.  On a cluster, whose machines cannot see each other's
    private folders, the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    folder = tempfile.mkdtemp(prefix="kiln-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """The one folder under which queries store their tables; each run replaces a table's content."""
    return f"{checkpoint_dir(spark)}/kiln-warehouse"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of ``name``."""
    return f"{checkpoint_dir(spark)}/kiln-work/{name}-{uuid.uuid4().hex[:12]}"
