"""Queries over reconstructed trips: paths, legs, fares, airport rides and revenue.

Every function takes ``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pricing, revenue
from ..operators.continuity import continuous_tracks
from ..operators.fences import fence_crossings
from ..operators.fences import fence_revenue as zone_revenue
from ..operators.flows import publishable_flows
from ..operators.reconstruct import expand_copies, trips_with_copies, trips_with_copies_by_limit
from ..operators.repair import repair_spikes
from ..operators.routes import frequent_stretches
from ..operators import sharing
from ..sources.segments import drop_vacant
from ..session import fresh_folder
from ..tables import read_table
from . import inputs

log = logging.getLogger(__name__)

# Segment speed limits (km/s) compared by the sensitivity report; 0.056 is the compat default.
SENSITIVITY_LIMITS = (0.028, 0.042, 0.056, 0.070, 0.084)
KNOWN_STATUSES = "start_status IN ('E', 'M') AND end_status IN ('E', 'M')"
# Several vehicles report under this taxi id.
SHARED_TRACKER = 0


def reconstruct_trips(spark: SparkSession, root: str) -> DataFrame:
    return expand_copies(inputs.compat_trips(spark, root))


def reconstruct_trips_spec(spark: SparkSession, root: str) -> DataFrame:
    return inputs.spec_trips(spark, root).drop("copies")


def trips_by_taxi(spark: SparkSession, root: str) -> DataFrame:
    """Each taxi with occupied segments and its time-ordered list of emitted trip copies."""
    taxis = drop_vacant(inputs.valid(spark, root)).select("taxi_id").distinct()
    copies = expand_copies(inputs.compat_trips(spark, root))
    nested = copies.groupBy("taxi_id").agg(
        F.array_sort(F.collect_list(F.struct("trip_no", "trip_date", "path"))).alias("trips")
    )
    empty = F.array().cast("array<struct<trip_no:bigint,trip_date:date,path:array<struct<lat:double,lon:double>>>>")
    return taxis.join(nested, "taxi_id", "left").select("taxi_id", F.coalesce("trips", empty).alias("trips"))


def trip_legs(spark: SparkSession, root: str) -> DataFrame:
    return pricing.trip_legs(inputs.compat_trips(spark, root))


def geofence_legs(spark: SparkSession, root: str) -> DataFrame:
    return pricing.geofence_legs(pricing.trip_legs(inputs.compat_trips(spark, root)))


def trip_fares(spark: SparkSession, root: str) -> DataFrame:
    return pricing.trip_fares(inputs.compat_trips(spark, root))


def airport_trips(spark: SparkSession, root: str) -> DataFrame:
    return pricing.airport_trips(inputs.compat_trips(spark, root))


def daily_airport_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_revenue(pricing.airport_trips(inputs.compat_trips(spark, root)))


def total_airport_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.total_revenue(pricing.airport_trips(inputs.compat_trips(spark, root)))


def daily_airport_revenue_spec(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_revenue(pricing.airport_trips_spec(inputs.spec_trips(spark, root)))


def total_airport_revenue_spec(spark: SparkSession, root: str) -> DataFrame:
    return revenue.total_revenue(pricing.airport_trips_spec(inputs.spec_trips(spark, root)))


def revenue_mode_comparison(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_mode_comparison(
        daily_airport_revenue(spark, root), daily_airport_revenue_spec(spark, root)
    )


def airport_revenue_by_company(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_company(airport_trips(spark, root), read_table(spark, root, "taxis"))


def unpermitted_airport_rides(spark: SparkSession, root: str) -> DataFrame:
    return revenue.unpermitted_airport_rides(airport_trips(spark, root), read_table(spark, root, "taxis"))


def taxi_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.taxi_daily_revenue(pricing.trip_fares(inputs.compat_trips(spark, root)))


def fence_revenue(spark: SparkSession, root: str) -> DataFrame:
    return zone_revenue(inputs.compat_trips(spark, root), read_table(spark, root, "fences"))


def zone_entry_exit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rides entering and leaving each named zone per day."""
    return fence_crossings(inputs.compat_trips(spark, root), read_table(spark, root, "fences"))


def airport_revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Airport revenue by the hour of day in which the ride began, to price the licence by shift."""
    trips = trips_with_copies(inputs.valid(spark, root), "compat", extra=("trip_start",))
    return revenue.hourly_revenue(pricing.priced_with_flags(trips).where("passes_compat"))


def airport_revenue_after_repair(spark: SparkSession, root: str) -> DataFrame:
    """Daily airport revenue before and after mending single faulty GPS fixes, which void whole rides."""
    repaired = repair_spikes(inputs.deduplicated(spark, root)).where(KNOWN_STATUSES)
    return revenue.repair_gain(
        pricing.airport_trips_spec(inputs.spec_trips(spark, root)),
        pricing.airport_trips_spec(trips_with_copies(repaired, "spec")),
    )


def mode_trip_counts_by_taxi(spark: SparkSession, root: str) -> DataFrame:
    """Per taxi: trips and airport trips under both reconstructions (0 where absent)."""
    compat = pricing.priced_with_flags(inputs.compat_trips(spark, root)).groupBy("taxi_id").agg(
        F.sum("copies").alias("compat_trips"),
        F.sum(F.when(F.col("passes_compat"), F.col("copies")).otherwise(F.lit(0))).alias("compat_airport"),
    )
    spec = pricing.priced_with_flags(inputs.spec_trips(spark, root)).groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("spec_trips"), F.count_if("passes_spec").alias("spec_airport")
    )
    joined = compat.join(spec, "taxi_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "taxi_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("compat_trips", "spec_trips", "compat_airport", "spec_airport")],
    )


def speed_limit_sensitivity(spark: SparkSession, root: str, limits=SENSITIVITY_LIMITS) -> DataFrame:
    """Total compat airport revenue and trip count for each segment speed limit, from one pass."""
    trips = trips_with_copies_by_limit(inputs.valid(spark, root), limits)
    priced = pricing.priced_with_flags(trips.withColumnRenamed("copies", "_copies").withColumn("copies", F.lit(1)))
    airport = priced.where("passes_compat")
    per_limit = F.posexplode("_copies").alias("_i", "_c")
    rows = airport.select("fare", per_limit)
    limit_col = F.array(*[F.lit(float(x)) for x in limits])
    summary = rows.groupBy("_i").agg(
        F.sum(F.col("fare") * F.col("_c")).alias("revenue"), F.sum("_c").cast("bigint").alias("trip_count")
    )
    all_limits = spark.range(len(limits)).select(F.col("id").cast("int").alias("_i"))
    return all_limits.join(summary, "_i", "left").select(
        F.get(limit_col, F.col("_i")).alias("limit_kmps"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("trip_count", F.lit(0).cast("bigint")).alias("trip_count"),
    )


def shareable_rides(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of rides that one taxi could have served together."""
    trips = inputs.spec_trip_ends(spark, root)
    return sharing.shareable_rides(trips)


def frequent_routes(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of way that at least one in 200 rides drives, as sequences of grid cells."""
    return frequent_stretches(inputs.spec_trips(spark, root))


def publishable_trip_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trip counts between places for open publication, none resting on fewer than five taxis."""
    flows, withheld = publishable_flows(inputs.spec_trips(spark, root))
    for row in withheld.orderBy("month").collect():
        log.info("%s: %d trips withheld", row.month, row.withheld)
    return flows


def shared_tracker_rides(spark: SparkSession, root: str) -> DataFrame:
    """The true rides of the vehicles that share one taxi id: each continuous track counts as a vehicle.

    Rides that begin without a pickup were cut by a lost segment and are left out.
    """
    folder = fresh_folder(spark, "shared-tracker")
    inputs.deduplicated(spark, root).where(F.col("taxi_id") == SHARED_TRACKER).write.parquet(folder)
    segments = spark.read.parquet(folder)
    tracked = segments.drop("taxi_id").join(continuous_tracks(segments).select("line_id", F.col("track_id").alias("taxi_id")), "line_id")
    rides = trips_with_copies(tracked.where(KNOWN_STATUSES), "spec", extra=("opening_line", "opening_kind"))
    priced = pricing.priced_with_flags(rides.where(F.col("opening_kind") == "pickup"))
    return priced.select(
        F.col("opening_line").alias("line_id"), F.col("taxi_id").alias("track_id"), "trip_date", "path", "path_km", "fare", F.col("passes_spec").alias("airport")
    )


def airport_ride_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Hourly earnings of each company on airport rides and on others, to judge the airport licence."""
    segments = inputs.deduplicated(spark, root).where(F.col("taxi_id") != SHARED_TRACKER).where(KNOWN_STATUSES)
    rides = pricing.priced_with_flags(trips_with_copies(segments, "spec", extra=("opening_time", "next_pickup")))
    return revenue.earnings_per_hour(rides, read_table(spark, root, "taxis"))
