"""Driving times to one place from every part of the region, from observed speeds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import AIRPORT_LAT, AIRPORT_LON, CELLS_PER_DEGREE, flat_km, grid_cell
from ..session import fresh_folder

_CELL = ("lat_cell", "lon_cell")


def cell_links(speeds: DataFrame) -> DataFrame:
    """One-way links between grid cells, with the ``seconds`` from centre to centre at the mean speed of all segments from one to the other.

    ``speeds`` are segments with ``km``, ``duration_s`` and ``overspeed``; those without a true speed don't count.
    """
    cells = {f"{end}_{x}_cell": grid_cell(f"{end}_{x}") for end in ("start", "end") for x in ("lat", "lon")}
    driven = speeds.where((F.col("duration_s") > 0) & ~F.col("overspeed")).withColumns(cells)
    driven = driven.where("start_lat_cell <> end_lat_cell OR start_lon_cell <> end_lon_cell")
    totals = driven.groupBy(*cells).agg(F.sum("km").alias("km"), F.sum("duration_s").alias("duration_s"))
    centres = flat_km(*((F.col(c) + 0.5) / CELLS_PER_DEGREE for c in cells))
    return totals.select(*cells, (centres * F.col("duration_s") / F.col("km")).alias("seconds"))


def travel_times(speeds: DataFrame, lat: float = AIRPORT_LAT, lon: float = AIRPORT_LON) -> DataFrame:
    """Least ``seconds`` from each grid cell to the one that holds a place, over any number of links; cells without a way are absent.

    Each round extends the ways that the last one found or shortened by one link. Rounds grow with
    the number of cells on the longest way, and their tables with the number of cells, not of segments.
    """
    spark = speeds.sparkSession
    folder = fresh_folder(spark, "cell-links")
    cell_links(speeds).write.parquet(folder)
    links = spark.read.parquet(folder)
    ends = links.select(*(F.col(f"start_{c}").alias(c) for c in _CELL)).union(links.select(*(f"end_{c}" for c in _CELL)))
    goal = [math.floor(x * CELLS_PER_DEGREE) for x in (lat, lon)]
    here = ends.where((F.col("lat_cell") == goal[0]) & (F.col("lon_cell") == goal[1])).distinct()
    found = here.select(*_CELL, F.lit(0.0).alias("seconds"), F.lit(True).alias("shorter"))
    while True:
        folder = fresh_folder(spark, "travel-times")
        found.write.parquet(folder)
        known = spark.read.parquet(folder)
        if known.where("shorter").isEmpty():
            return known.drop("shorter")
        last = known.where("shorter").select(*(F.col(c).alias(f"end_{c}") for c in _CELL), F.col("seconds").alias("onwards"))
        ways = links.join(last, [f"end_{c}" for c in _CELL])
        ways = ways.select(*(F.col(f"start_{c}").alias(c) for c in _CELL), (F.col("seconds") + F.col("onwards")).alias("seconds"), F.lit(None).cast("double").alias("before"))
        both = known.select(*_CELL, "seconds", F.col("seconds").alias("before")).union(ways).groupBy(*_CELL)
        best = both.agg(F.min("seconds").alias("seconds"), F.min("before").alias("before"))
        found = best.select(*_CELL, "seconds", (F.col("before").isNull() | (F.col("seconds") < F.col("before"))).alias("shorter"))
