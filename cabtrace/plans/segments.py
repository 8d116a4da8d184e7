"""Queries over the raw segment feed: validation, cleaning, speeds and fleet activity.

Every function takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import AIRPORT_LAT, AIRPORT_LON, AIRPORT_RADIUS_KM, leg_hits
from ..operators import activity, continuity, quality, speeds
from ..operators.areas import busy_areas
from ..operators.fences import fence_dwell_times as dwell
from ..operators.repair import repair_spikes
from ..operators.sessions import trip_sessions as sessions
from ..operators.tracks import shifts, vacant_runs
from ..operators.travel_times import travel_times
from ..sources.segments import drop_vacant
from ..tables import read_table
from . import inputs


def load_segments(spark: SparkSession, root: str) -> DataFrame:
    return inputs.parsed_segments(spark, root)


def load_segments_spec(spark: SparkSession, root: str) -> DataFrame:
    return inputs.parsed_segments(spark, root, strict=True)


def segment_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.segment_reject_summary(inputs.parsed_segments(spark, root))


def occupied_segments(spark: SparkSession, root: str) -> DataFrame:
    return drop_vacant(inputs.valid(spark, root))


def segment_speeds(spark: SparkSession, root: str) -> DataFrame:
    return speeds.segment_speeds(inputs.valid(spark, root))


def overspeed_segments(spark: SparkSession, root: str) -> DataFrame:
    return speeds.overspeed_segments(inputs.valid(spark, root))


def trip_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions(drop_vacant(inputs.valid(spark, root)))


def repeated_segment_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_lines(read_table(spark, root, "segment_lines"))


def dedup_segments(spark: SparkSession, root: str) -> DataFrame:
    return inputs.deduplicated(spark, root)


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals_by_day(inputs.valid(spark, root, keep=("line_id", "received_at")))


def segment_geofence_flags(spark: SparkSession, root: str) -> DataFrame:
    v = inputs.valid(spark, root)
    args = ("start_lat", "start_lon", "end_lat", "end_lon", F.lit(AIRPORT_LAT), F.lit(AIRPORT_LON), F.lit(AIRPORT_RADIUS_KM))
    return v.select("line_id", "taxi_id", leg_hits(*args, mode="compat").alias("hit_compat"),
                    leg_hits(*args, mode="spec").alias("hit_spec"))


def taxi_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.taxi_daily_activity(inputs.deduplicated_speeds(spark, root))


def fleet_hourly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return activity.fleet_hourly_occupancy(inputs.deduplicated_speeds(spark, root))


def pickup_dropoff_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return activity.hotspots(inputs.deduplicated(spark, root))


def top_pickup_cells(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_pickup_cells(activity.hotspots(inputs.deduplicated(spark, root)))


def heavy_hitter_cells_approx(spark: SparkSession, root: str) -> DataFrame:
    return activity.heavy_hitter_cells(inputs.deduplicated(spark, root))


def gps_gaps(spark: SparkSession, root: str) -> DataFrame:
    return activity.gps_gaps(inputs.deduplicated(spark, root))


def taxi_shifts(spark: SparkSession, root: str) -> DataFrame:
    return shifts(inputs.deduplicated(spark, root))


def vacant_runs_between_rides(spark: SparkSession, root: str) -> DataFrame:
    """How far taxis drive empty between a drop-off and the next pickup."""
    return vacant_runs(inputs.deduplicated(spark, root))


def repair_gps_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Clean segments in which a single bad fix no longer breaks the track."""
    return repair_spikes(inputs.deduplicated(spark, root))


def taxi_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return activity.taxi_activity_span(inputs.valid(spark, root), read_table(spark, root, "taxis"))


def unregistered_taxi_segments(spark: SparkSession, root: str) -> DataFrame:
    return activity.unregistered_taxi_segments(inputs.valid(spark, root), read_table(spark, root, "taxis"))


def company_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    daily = activity.taxi_daily_activity(inputs.deduplicated_speeds(spark, root))
    return activity.company_fleet_summary(read_table(spark, root, "taxis"), daily)


def cell_speed_map(spark: SparkSession, root: str) -> DataFrame:
    return activity.cell_speed_map(inputs.deduplicated_speeds(spark, root))


def segment_speed_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return activity.speed_quantiles(inputs.deduplicated_speeds(spark, root))


def distinct_taxis_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    return activity.distinct_taxis_per_day(inputs.valid(spark, root))


def fence_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return dwell(inputs.deduplicated_speeds(spark, root), read_table(spark, root, "fences"))


def continuous_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The unbroken track that each distinct segment belongs to, which tells vehicles with the same id apart."""
    return continuity.continuous_tracks(inputs.deduplicated(spark, root))


def fleet_positions_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Where every taxi was at each full minute, for animated maps."""
    return continuity.positions_by_minute(inputs.deduplicated_speeds(spark, root))


def busy_pickup_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas of touching 0.001-degree cells with many pickups."""
    events = activity.pickup_dropoff_events(inputs.deduplicated(spark, root))
    return busy_areas(events.where("event = 'pickup'"))


def airport_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """The usual driving time to the airport from every grid cell with a way there."""
    return travel_times(inputs.deduplicated_speeds(spark, root))
