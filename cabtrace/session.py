"""Session construction and the shared working folder for jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these jobs at any scale: adaptive execution coalesces the
# shuffle partitions of small stages and splits skewed ones; UTC keeps casts between
# zone-less wall-clock times and instants stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cabtrace", **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables without an explicit path put them
    under it. On a local master with no folder configured, a fresh temporary folder
    is registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="cabtrace-")
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder in the shared folder, and read from there."""
    folder = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
