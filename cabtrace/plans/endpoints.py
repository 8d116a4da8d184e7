"""Queries over endpoint trips (straight-line trips given by their two end points)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import lengths
from ..tables import read_table
from . import inputs


def load_endpoint_trips(spark: SparkSession, root: str) -> DataFrame:
    return inputs.endpoint_parsed(spark, root)


def endpoint_trip_metrics(spark: SparkSession, root: str) -> DataFrame:
    return lengths.endpoint_trip_metrics(inputs.endpoint_parsed(spark, root)).select(
        "line_id", "taxi_id", "km", "duration_s", "speed_kmps"
    )


def plausible_endpoint_trips(spark: SparkSession, root: str) -> DataFrame:
    return inputs.plausible(spark, root).select("line_id", "taxi_id", "km", "duration_s", "distance_km")


def endpoint_trip_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return lengths.reject_summary(inputs.endpoint_parsed(spark, root))


def trip_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return lengths.duration_histogram(inputs.plausible(spark, root))


def trip_length_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return lengths.length_quantiles(inputs.plausible(spark, root))


def hourly_endpoint_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return lengths.hourly_counts(inputs.plausible(spark, root))


def trip_length_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The 0.1 km length histogram of each calendar month, for comparing months."""
    return lengths.monthly_length_histogram(inputs.plausible(spark, root))


def endpoint_od_matrix(spark: SparkSession, root: str) -> DataFrame:
    return lengths.od_matrix(inputs.plausible(spark, root))


def endpoint_trips_to_airport(spark: SparkSession, root: str) -> DataFrame:
    return lengths.trips_to_airport(inputs.plausible(spark, root))


def taxi_trip_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return lengths.taxi_length_stats(inputs.plausible(spark, root))


def trip_length_histogram_by_company(spark: SparkSession, root: str) -> DataFrame:
    return lengths.histogram_by_company(inputs.plausible(spark, root), read_table(spark, root, "taxis"))
