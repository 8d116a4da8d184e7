"""Legs, fares and geofence tests of reconstructed or stored trips.

All per-trip work is done with array functions on the path column, so pricing and
the airport test are a projection over the trips table: no explode, no shuffle.
Only the final per-day or per-fence totals aggregate, with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import (
    AIRPORT_LAT,
    AIRPORT_LON,
    AIRPORT_RADIUS_KM,
    flat_km,
    leg_hits_circle_compat,
    leg_hits_circle_spec,
    legs_hit_circle,
    legs_length_km,
    path_legs,
    path_touches_circle,
)

# Fare formula of the revenue estimate: a starting fee plus a rate per kilometre of path.
BASE_FARE = 3.5
FARE_PER_KM = 1.71


def fare(path_km):
    return F.lit(BASE_FARE) + F.lit(FARE_PER_KM) * path_km


def with_legs(trips: DataFrame) -> DataFrame:
    """Add ``legs`` (array of consecutive point pairs with ``km``) and ``path_km``."""
    return trips.withColumn("legs", path_legs("path")).withColumn("path_km", legs_length_km("legs"))


def trip_fares(trips: DataFrame) -> DataFrame:
    """``taxi_id, trip_no, trip_date, points, copies, path_km, fare`` per trip."""
    return with_legs(trips).select(
        "taxi_id",
        "trip_no",
        "trip_date",
        F.size("path").alias("points"),
        "copies",
        "path_km",
        fare(F.col("path_km")).alias("fare"),
    )


def trip_legs(trips: DataFrame) -> DataFrame:
    """One row per leg: ``taxi_id, trip_no, leg_no, start/end coordinates, km``."""
    return trips.select("taxi_id", "trip_no", F.posexplode(path_legs("path")).alias("_pos", "leg")).select(
        "taxi_id",
        "trip_no",
        (F.col("_pos") + 1).cast("int").alias("leg_no"),
        "leg.start_lat",
        "leg.start_lon",
        "leg.end_lat",
        "leg.end_lon",
        "leg.km",
    )


def geofence_legs(
    legs: DataFrame,
    center_lat: float = AIRPORT_LAT,
    center_lon: float = AIRPORT_LON,
    radius_km: float = AIRPORT_RADIUS_KM,
) -> DataFrame:
    """Both geofence flags for each leg row of :func:`trip_legs`."""
    a = F.col("km")
    b = flat_km("start_lat", "start_lon", F.lit(center_lat), F.lit(center_lon))
    c = flat_km("end_lat", "end_lon", F.lit(center_lat), F.lit(center_lon))
    return legs.select(
        "taxi_id",
        "trip_no",
        "leg_no",
        leg_hits_circle_compat(a, b, c, radius_km).alias("hit_compat"),
        leg_hits_circle_spec(a, b, c, radius_km).alias("hit_spec"),
    )


def priced_with_flags(
    trips: DataFrame,
    center_lat: float = AIRPORT_LAT,
    center_lon: float = AIRPORT_LON,
    radius_km: float = AIRPORT_RADIUS_KM,
) -> DataFrame:
    """Trips with ``path_km``, ``fare`` and both passage flags (``passes_compat``, ``passes_spec``).

    ``passes_compat`` is the compat test (some leg hits; one-point trips never do);
    ``passes_spec`` is true passage (a leg within the radius, or a single point inside).
    """
    legged = with_legs(trips)
    return legged.withColumns(
        {
            "fare": fare(F.col("path_km")),
            "passes_compat": legs_hit_circle("legs", F.lit(center_lat), F.lit(center_lon), F.lit(radius_km), "compat"),
            "passes_spec": path_touches_circle("path", "legs", F.lit(center_lat), F.lit(center_lon), F.lit(radius_km)),
        }
    ).drop("legs")


def airport_trips(trips: DataFrame) -> DataFrame:
    """Trips that count as airport rides under the compat geofence test, priced."""
    return (
        priced_with_flags(trips)
        .where("passes_compat")
        .select("taxi_id", "trip_no", "trip_date", "copies", "path_km", "fare")
    )


def airport_trips_spec(trips: DataFrame) -> DataFrame:
    """Trips that truly pass the airport circle, priced (one-point trips inside count)."""
    return (
        priced_with_flags(trips)
        .where("passes_spec")
        .select("taxi_id", "trip_no", "trip_date", "copies", "path_km", "fare")
    )
