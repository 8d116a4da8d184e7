"""End-to-end jobs that read raw input, write tables or reports, and return what they wrote.

Each job takes explicit input and output paths. The ``*_query`` functions run a job
on the tables of a folder, writing into fresh folders under the session's shared
folder (``spark.checkpoint.dir``), and return the written result read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, lengths, pricing, revenue
from ..operators.quality import by_month
from ..operators.reconstruct import expand_copies, trips_with_copies
from ..session import fresh_folder
from ..sources import dated
from ..sources.endpoint_trips import endpoint_trip_text, load_endpoint_trips
from ..sources.reports import read_report, write_report
from ..functions.text import where_parsed
from ..sources.segments import COMPAT_STATUSES, SPEC_STATUSES, check_segment_lines, parse_segment_lines, valid_segments
from ..sources.trajectories import parse_trajectory_lines, trajectory_text, write_trajectory_text
from ..tables import read_table, spread
from . import inputs

log = logging.getLogger(__name__)

TRIP_COLUMNS = ("taxi_id", "trip_no", "trip_date", "path")


@dataclass
class JobResult:
    """What a job wrote and the counts it gathered on the way."""

    report: DataFrame
    counts: dict = field(default_factory=dict)


def _holds_parquet(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is, or has in any folder below it, a Parquet file."""
    return path.rstrip("/").endswith(".parquet") or bool(spark.read.option("pathGlobFilter", "*.parquet").text(path).inputFiles())


def _read_lines(spark: SparkSession, path: str, columns=("line_id", "line")) -> DataFrame:
    """Raw lines from plain text files, or from a Parquet table with ``line_id`` and ``line`` columns."""
    if _holds_parquet(spark, path):
        return spread(spark.read.parquet(path)).select(*columns)
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    return spread(lines).select(*columns)


def _ensure_absent(spark: SparkSession, *folders: str) -> None:
    for folder in folders:
        if dated.exists(spark, folder):
            raise FileExistsError(f"output folder {folder} already exists")


def trip_length_report(spark: SparkSession, trips_path: str, out_folder: str) -> JobResult:
    """The trip-length command: parse endpoint trips, keep plausible ones, write the 0.1 km histogram."""
    _ensure_absent(spark, out_folder)
    parsed = load_endpoint_trips(_read_lines(spark, trips_path))
    plausible = lengths.plausible_trips(lengths.endpoint_trip_metrics(parsed))
    write_report(lengths.length_histogram(plausible), "distance_km", "trip_count", out_folder)
    report = read_report(spark, out_folder, "double", "bigint", "distance_km", "trip_count").orderBy("distance_km")
    return JobResult(report)


def _count_rejects(spark: SparkSession, segments_path: str, statuses=COMPAT_STATUSES) -> dict[str, int]:
    """Lines per reason for which they are rejected, and those that are ``ok``."""
    parsed = parse_segment_lines(_read_lines(spark, segments_path), statuses)
    reasons = parsed.groupBy(F.coalesce("reject_reason", F.lit("ok")).alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    rejects = {r["reason"]: r["n"] for r in reasons.collect()}
    log.info("segment validation outcomes: %s", rejects)
    return rejects


def ride_revenue_report(
    spark: SparkSession,
    segments_path: str,
    trips_folder: str,
    revenue_folder: str,
    mode: str = "compat",
) -> JobResult:
    """The ride-revenue command: validate, rebuild trips, store them, then report daily airport revenue.

    Trips are written partitioned by ``trip_date``; revenue is computed only after the
    trips were stored, from the stored copy. Any failing stage raises.
    """
    _ensure_absent(spark, trips_folder, revenue_folder)
    strict = mode == "spec"
    rejects = _count_rejects(spark, segments_path, SPEC_STATUSES if strict else COMPAT_STATUSES)
    valid = valid_segments(_read_lines(spark, segments_path), strict=strict)
    trips = expand_copies(trips_with_copies(valid, mode))
    trips = trips.select(*TRIP_COLUMNS)
    # Rows of one date go to few tasks, so each date gets few files; large dates are split.
    trips.hint("rebalance", "trip_date").write.mode("errorifexists").partitionBy("trip_date").parquet(trips_folder)

    stored = spark.read.schema(trips.schema).parquet(trips_folder).withColumn("copies", F.lit(1).cast("bigint"))
    if strict:
        daily = revenue.daily_revenue(pricing.airport_trips_spec(stored))
    else:
        daily = revenue.daily_revenue(pricing.airport_trips(stored))
    write_report(daily, "trip_date", "revenue", revenue_folder)
    report = read_report(spark, revenue_folder, "date", "double", "trip_date", "revenue").orderBy("trip_date")
    return JobResult(report, {"rejects": rejects})


def _read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Stored trips in any form that the jobs here write, with a flag ``parsed``: trajectory text, a table of its lines, or a trips table."""
    if _holds_parquet(spark, path):
        table = spark.read.parquet(path)
        if {"trip_date", "path"} <= set(table.columns):
            return table.select("trip_date", "path", F.lit(True).alias("parsed"))
        if "line" not in table.columns:
            raise ValueError(f"{path} holds neither trips nor lines, but {table.columns}")
    return parse_trajectory_lines(_read_lines(spark, path)).select("trip_date", "path", "parsed")


def revenue_from_stored_trajectories(spark: SparkSession, trips_path: str, revenue_folder: str) -> JobResult:
    """The revenue step alone, from trips that an earlier run stored as text or as a table; skipped lines are counted.

    One aggregation pass over the trips gives, per trip date, the airport revenue and
    trip count, and the number of unparsable lines. That small result is written once
    as a table in the shared folder, so the report, the counts and the returned rows
    read it instead of parsing the input again.
    """
    _ensure_absent(spark, revenue_folder)
    parsed = _read_trips(spark, trips_path).withColumn("copies", F.lit(1).cast("bigint"))
    flagged = pricing.priced_with_flags(parsed)
    airport = F.col("parsed") & F.coalesce(F.col("passes_compat"), F.lit(False))
    summary = (
        flagged.where(airport | ~F.col("parsed"))
        .groupBy(F.when(airport, F.col("trip_date")).alias("trip_date"), "parsed")
        .agg(F.sum("fare").alias("revenue"), F.count(F.lit(1)).alias("trip_count"))
    )
    summary_path = fresh_folder(spark, "stored-revenue-summary")
    summary.write.parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    skipped_lines = summary.where(~F.col("parsed")).agg(F.sum("trip_count")).first()[0] or 0
    log.info("stored trajectory lines skipped: %d", skipped_lines)
    daily = summary.where(F.col("parsed")).select("trip_date", "revenue", "trip_count")
    write_report(daily, "trip_date", "revenue", revenue_folder)
    written = read_report(spark, revenue_folder, "date", "double", "trip_date", "revenue")
    report = written.join(daily.select("trip_date", "trip_count"), "trip_date").orderBy("trip_date")
    return JobResult(report, {"skipped_lines": skipped_lines})


def segments_ingest_batch(spark: SparkSession, segments_path: str, table_folder: str, quarantine_folder: str) -> JobResult:
    """Typed segment table partitioned by start date, plus a quarantine of rejected lines.

    A rerun replaces the content of both as a whole, so rows are never duplicated and
    readers never see a half-written table.
    """
    lines = _read_lines(spark, segments_path)
    parsed = parse_segment_lines(lines, COMPAT_STATUSES, keep=("line_id", "line"))
    good = where_parsed(parsed, F.col("reject_reason").isNull()).drop("reject_reason", "line")
    good = good.withColumn("start_date", F.to_date("start_ts"))
    bad = where_parsed(parsed, F.col("reject_reason").isNotNull()).select("line_id", "line", "reject_reason")
    dated.replace(good, table_folder, "start_date")
    dated.replace(bad, quarantine_folder, "reject_reason")
    return JobResult(dated.read(spark, table_folder))


def trips_table_rebuild(spark: SparkSession, lines: DataFrame, table_folder: str) -> JobResult:
    """Rebuild the stored trips table (compat reconstruction, copies as rows) from ``lines``.

    The content is replaced as a whole, so a rerun or a restart after a failure never
    duplicates trips.
    """
    valid = valid_segments(lines.select("line_id", "line"))
    trips = expand_copies(trips_with_copies(valid, "compat")).select(*TRIP_COLUMNS)
    dated.replace(trips, table_folder, "trip_date")
    return JobResult(dated.read(spark, table_folder))


def export_trajectory_text(spark: SparkSession, segments_path: str, out_folder: str) -> JobResult:
    """Write reconstructed trips (copies as lines) as plain trajectory text."""
    valid = valid_segments(_read_lines(spark, segments_path))
    trips = expand_copies(trips_with_copies(valid, "compat"))
    write_trajectory_text(trips, out_folder)
    return JobResult(spark.read.text(out_folder).withColumnRenamed("value", "line"))


def ride_revenue_text(spark: SparkSession, segments_path: str, trips_folder: str, revenue_folder: str) -> JobResult:
    """The ride-revenue job with plain text between its steps: trips are stored as text, and revenue comes from that text alone.

    If the second step fails, :func:`revenue_from_stored_trajectories` takes up the stored trips.
    """
    _ensure_absent(spark, trips_folder, revenue_folder)
    rejects = _count_rejects(spark, segments_path)
    export_trajectory_text(spark, segments_path, trips_folder)
    result = revenue_from_stored_trajectories(spark, trips_folder, revenue_folder)
    return JobResult(result.report, {"rejects": rejects, **result.counts})


def endpoint_trip_dataset(spark: SparkSession, root: str, out_folder: str) -> DataFrame:
    """Write the ends of each complete ride as a text line that the trip-length job reads, and return them as rows."""
    trips = inputs.spec_trip_ends(spark, root).drop("path_km")
    endpoint_trip_text(trips).write.text(out_folder)
    return trips


def monthly_segment_datasets(spark: SparkSession, lines: DataFrame, out_folder: str) -> DataFrame:
    """Write the raw lines of each month, unchanged, as text into a folder of its own, and return them as rows."""
    months = by_month(check_segment_lines(lines, keep=("line_id", "line")))
    months.select("month", "line").hint("rebalance", "month").write.partitionBy("month").text(out_folder)
    return months


def update_taxi_sketches(spark: SparkSession, lines: DataFrame, table_folder: str) -> DataFrame:
    """Add ``lines`` to a table with one small sketch of the active taxis per date, and return that table.

    Only the sketches of the dates in ``lines`` change, and older lines are never read again.
    """
    new = activity.taxi_sketches(valid_segments(lines))
    if dated.notes(spark, table_folder) is not None:
        days = [str(r.day) for r in new.select("day").collect()]
        new = activity.merge_sketches(new.union(dated.read(spark, table_folder, days)))
        dated.replace(new, table_folder, "day", days)
    else:
        dated.replace(new, table_folder, "day")
    return dated.read(spark, table_folder)


# Queries over a folder of tables: run the job into fresh folders and return what it wrote.


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def trip_length_report_query(spark: SparkSession, root: str) -> DataFrame:
    return trip_length_report(spark, _table_path(root, "trip_lines"), fresh_folder(spark, "trip-lengths")).report


def ride_revenue_report_query(spark: SparkSession, root: str) -> DataFrame:
    return ride_revenue_report(
        spark, _table_path(root, "segment_lines"), fresh_folder(spark, "trips"), fresh_folder(spark, "revenue")
    ).report


def ride_revenue_report_spec_query(spark: SparkSession, root: str) -> DataFrame:
    return ride_revenue_report(
        spark,
        _table_path(root, "segment_lines"),
        fresh_folder(spark, "trips-spec"),
        fresh_folder(spark, "revenue-spec"),
        mode="spec",
    ).report


def revenue_from_stored_trajectories_query(spark: SparkSession, root: str) -> DataFrame:
    return revenue_from_stored_trajectories(
        spark, _table_path(root, "trajectory_lines"), fresh_folder(spark, "stored-revenue")
    ).report


def segments_ingest_batch_query(spark: SparkSession, root: str) -> DataFrame:
    return segments_ingest_batch(
        spark, _table_path(root, "segment_lines"), fresh_folder(spark, "segments"), fresh_folder(spark, "quarantine")
    ).report


def trips_table_rebuild_query(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_folder(spark, "trips-table")
    lines = read_table(spark, root, "segment_lines")
    trips_table_rebuild(spark, lines, folder)
    return trips_table_rebuild(spark, lines, folder).report


def export_trajectory_text_query(spark: SparkSession, root: str) -> DataFrame:
    return export_trajectory_text(spark, _table_path(root, "segment_lines"), fresh_folder(spark, "trajectory-text")).report


def endpoint_trip_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    return endpoint_trip_dataset(spark, root, fresh_folder(spark, "endpoint-trips"))


def monthly_segment_datasets_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_segment_datasets(spark, read_table(spark, root, "segment_lines"), fresh_folder(spark, "monthly-segments"))


def rolling_active_taxis_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct taxis in the 7 and 28 days up to each date, from stored sketches of single dates."""
    sketches = update_taxi_sketches(spark, read_table(spark, root, "segment_lines"), fresh_folder(spark, "taxi-sketches"))
    return activity.rolling_taxis(sketches)


__all__ = [
    "JobResult",
    "trip_length_report",
    "ride_revenue_report",
    "revenue_from_stored_trajectories",
    "segments_ingest_batch",
    "trips_table_rebuild",
    "export_trajectory_text",
    "ride_revenue_text",
    "endpoint_trip_dataset",
    "monthly_segment_datasets",
    "update_taxi_sketches",
    "trajectory_text",
]
