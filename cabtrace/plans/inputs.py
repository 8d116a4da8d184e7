"""Shared building blocks of the queries: each reads the raw tables under ``root`` lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import dedup_segments
from ..operators.reconstruct import trips_with_copies
from ..operators.speeds import with_speeds
from ..sources.endpoint_trips import load_endpoint_trips
from ..sources.segments import parse_segment_lines, valid_segments, COMPAT_STATUSES, SPEC_STATUSES
from ..sources.trajectories import load_trajectories
from ..operators.lengths import endpoint_trip_metrics, plausible_trips, trip_ends
from ..tables import read_table


def parsed_segments(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    lines = read_table(spark, root, "segment_lines")
    return parse_segment_lines(lines, SPEC_STATUSES if strict else COMPAT_STATUSES)


def valid(spark: SparkSession, root: str, strict: bool = False, keep=("line_id",)) -> DataFrame:
    return valid_segments(read_table(spark, root, "segment_lines"), strict=strict, keep=keep)


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return dedup_segments(valid(spark, root))


def deduplicated_speeds(spark: SparkSession, root: str) -> DataFrame:
    return with_speeds(deduplicated(spark, root))


def compat_trips(spark: SparkSession, root: str) -> DataFrame:
    """Compat reconstruction, one row per trip with ``copies``."""
    return trips_with_copies(valid(spark, root), "compat")


def spec_trips(spark: SparkSession, root: str) -> DataFrame:
    """Specified reconstruction over strictly validated segments, ``copies`` is 1."""
    return trips_with_copies(valid(spark, root, strict=True), "spec")


def spec_trip_ends(spark: SparkSession, root: str) -> DataFrame:
    """First and last point and time of each ride of the specified reconstruction, and its ``path_km``."""
    trips = trips_with_copies(valid(spark, root, strict=True), "spec", extra=("trip_start", "trip_end"))
    return trip_ends(trips)


def endpoint_parsed(spark: SparkSession, root: str) -> DataFrame:
    return load_endpoint_trips(read_table(spark, root, "trip_lines"))


def plausible(spark: SparkSession, root: str) -> DataFrame:
    return plausible_trips(endpoint_trip_metrics(endpoint_parsed(spark, root)))


def stored_trips(spark: SparkSession, root: str) -> DataFrame:
    """Stored trajectories read back; each line is one trip with one copy."""
    return load_trajectories(read_table(spark, root, "trajectory_lines")).withColumn("copies", F.lit(1).cast("bigint"))
