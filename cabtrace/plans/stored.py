"""Queries over stored trajectory text (trips already reconstructed and written out)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lengths, pricing, quality
from ..operators.fences import fence_revenue
from ..operators.routes import same_route, thin_paths
from ..tables import read_table
from . import inputs


def load_trajectories(spark: SparkSession, root: str) -> DataFrame:
    return inputs.stored_trips(spark, root).drop("copies")


def repeated_trajectories(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_trajectories(inputs.stored_trips(spark, root))


def trajectory_path_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    priced = pricing.with_legs(inputs.stored_trips(spark, root))
    return priced.groupBy(lengths.length_bin(F.col("path_km")).alias("distance_km")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def stored_trajectory_fence_revenue(spark: SparkSession, root: str) -> DataFrame:
    return fence_revenue(inputs.stored_trips(spark, root), read_table(spark, root, "fences"))


def same_route_trips(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored trips along the same route, to compare rides over it."""
    return same_route(inputs.stored_trips(spark, root))


def thin_stored_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Stored trips with fewer points for maps and archives; no path moves by more than 50 metres."""
    return thin_paths(inputs.stored_trips(spark, root).drop("copies"))


def stored_airport_revenue(trips: DataFrame) -> DataFrame:
    """Per trip date: fares and count of stored trips passing the airport under the compat geofence test."""
    airport = pricing.priced_with_flags(trips).where("passes_compat")
    return airport.groupBy("trip_date").agg(
        F.sum("fare").alias("revenue"), F.count(F.lit(1)).alias("trip_count")
    ).orderBy("trip_date")
