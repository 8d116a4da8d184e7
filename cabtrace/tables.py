"""Access to the raw input tables kept as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables of the GPS-track data set and the columns each carries.
TABLE_COLUMNS = {
    "segment_lines": ("line_id", "received_at", "line"),
    "trip_lines": ("line_id", "line"),
    "trajectory_lines": ("line_id", "line"),
    "taxis": ("taxi_id", "company", "plate", "airport_permit", "permit_since", "tracker"),
    "fences": ("fence_id", "name", "center_lat", "center_lon", "radius_km", "kind"),
}


# Raw text tables whose rows are parsed with CPU-heavy string work.
TEXT_TABLES = ("segment_lines", "trip_lines", "trajectory_lines")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than there are cores over all cores.

    Parsing text is CPU-bound and runs before the first shuffle, so an input stored
    as one or two large row groups would otherwise be parsed by one or two tasks. An
    input with at least as many splits as cores (any large table) is left unchanged
    and pays no extra exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    # Hash partitioning on the unique line id is deterministic on retry without the
    # local sort that a round-robin repartition needs for the same guarantee.
    keys = ["line_id"] if "line_id" in df.columns else df.columns
    return df.repartition(cores, *keys)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``{root}/{name}.parquet``."""
    if name not in TABLE_COLUMNS:
        raise ValueError(f"unknown table {name!r}")
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread(df) if name in TEXT_TABLES else df
