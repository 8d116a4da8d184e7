"""Pairs of rides that one taxi could have served together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import flat_km
from .fences import cell_of, cells_around

_RIDE = ("taxi_id", "trip_no", "start_epoch", "start_lat", "start_lon", "end_lat", "end_lon", "path_km")


def shareable_rides(rides: DataFrame, max_wait_s: int = 600, max_km: float = 1.0) -> DataFrame:
    """Find pairs of rides of different taxis that start and end close to each other.

    ``rides`` have ``taxi_id``, ``trip_no``, ``start_epoch``, both ends and ``path_km``. The later
    ride starts up to ``max_wait_s`` after the first one, and their starts and ends lie up to
    ``max_km`` apart. Rides meet on equal cells of space and time, and each pair meets once: the
    earlier ride looks into its own and the next span of time, and the cells around its start.
    """
    span = F.floor(F.col("start_epoch") / max_wait_s)
    place = (F.col("start_lat"), F.col("start_lon"))
    first = rides.select(*(F.col(c).alias(f"first_{c}") for c in _RIDE), F.explode(F.array(span, span + 1)).alias("span"), cells_around(max_km, *place).alias("cells"))
    second = rides.select(*(F.col(c).alias(f"second_{c}") for c in _RIDE), span.alias("span"), cell_of(max_km, *place).alias("cell"))
    pairs = first.withColumn("cell", F.explode("cells")).join(second, ["span", "cell"])
    wait = F.col("second_start_epoch") - F.col("first_start_epoch")
    near = [flat_km(f"first_{end}_lat", f"first_{end}_lon", f"second_{end}_lat", f"second_{end}_lon") <= max_km for end in ("start", "end")]
    in_order = ((wait > 0) & (F.col("first_taxi_id") != F.col("second_taxi_id"))) | ((wait == 0) & (F.col("first_taxi_id") < F.col("second_taxi_id")))
    return pairs.where(in_order & (wait <= max_wait_s) & near[0] & near[1]).select(
        "first_taxi_id", "first_trip_no", "second_taxi_id", "second_trip_no", wait.alias("wait_s"), F.least("first_path_km", "second_path_km").alias("saved_km")
    )
