"""Trip counts between places that are safe to publish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_folder

# Cells per degree, from the finest counts to the coarsest.
RESOLUTIONS = (100, 50, 20, 10)


def publishable_flows(trips: DataFrame, fewest_taxis: int = 5, resolutions: tuple[int, ...] = RESOLUTIONS) -> tuple[DataFrame, DataFrame]:
    """Count trips by month, origin and destination, each as finely as at least ``fewest_taxis`` taxis allow.

    ``trips`` have ``taxi_id``, ``trip_date`` and ``path``. Trips whose group is too small are grouped anew
    in larger cells; a published trip counts in no other group. Returns the published counts, and the
    number of trips per month that no resolution could publish.
    """
    spark = trips.sparkSession
    first, last = F.col("path")[0], F.element_at("path", -1)
    ends = [first["lat"].alias("o_lat"), first["lon"].alias("o_lon"), last["lat"].alias("d_lat"), last["lon"].alias("d_lon")]
    month = F.trunc("trip_date", "month").alias("month")
    left, published = trips.select(month, "taxi_id", *ends, F.lit(1).cast("bigint").alias("trips")), []
    cells = [f"{end}_cell" for end in ("o_lat", "o_lon", "d_lat", "d_lon")]
    keys = ["month", *cells]
    for resolution in resolutions:
        folder = fresh_folder(spark, "unpublished-trips")
        left.write.parquet(folder)
        left = spark.read.parquet(folder)
        placed = left.select("*", *(F.floor(F.col(c.removesuffix("_cell")) * F.lit(float(resolution))).alias(c) for c in cells))
        # First by taxi, so that no task holds all taxis of a busy group.
        groups = placed.groupBy(*keys, "taxi_id").agg(F.sum("trips").alias("trips")).groupBy(*keys)
        safe = groups.agg(F.count(F.lit(1)).alias("taxis"), F.sum("trips").alias("trips")).where(F.col("taxis") >= fewest_taxis)
        published.append(safe.select("month", F.lit(resolution).alias("resolution"), *(F.col(c).try_cast("int").alias(c) for c in cells), "trips"))
        left = placed.join(safe.select(keys), keys, "left_anti").drop(*cells)
    return reduce(DataFrame.unionByName, published), left.groupBy("month").agg(F.sum("trips").alias("withheld"))
