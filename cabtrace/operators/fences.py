"""Named circular zones: ride revenue per zone, rides entering and leaving, and time spent inside.

Neither trips nor segments are paired with every zone. Both sides are put on one grid of
several levels, each with cells four times as wide as the one below, and joined on equal
cells; the exact geometric test follows.

* If a leg of length ``a`` touches a circle of radius ``r``, one of its end points lies within
  ``a / 2 + r`` of the centre. So a leg needs only the cells of its two end points, on a level
  whose cells are at least that wide, and a zone the nine cells around its centre.
* The wider of leg and circle fixes the level, so long legs (GPS jumps) and large zones cost
  no more cells than short ones.
* Cells get wider in longitude towards the poles; close to them a cell spans all longitudes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, flat_km, leg_hits_circle_spec, path_touches_circle
from ..functions.text import where_parsed
from .pricing import fare, with_legs

# Height in degrees of the cells of level 0, and how much larger those of each next level are.
FINEST_CELL = 0.02
CELL_GROWTH = 4
# On the last level, one cell holds everything.
LAST_LEVEL = 7
# Nearer to a pole than this latitude, cells span all longitudes.
POLAR_LATITUDE = 89.0


def _level(km: Column) -> Column:
    """The lowest level whose cells are at least ``km`` high (with a small margin)."""
    cells = F.degrees(km * F.lit(1.001) / F.lit(EARTH_RADIUS_KM)) / F.lit(FINEST_CELL)
    needed = F.ceil(F.log(cells) / F.log(F.lit(float(CELL_GROWTH))))
    return F.least(F.greatest(needed, F.lit(0)), F.lit(LAST_LEVEL)).cast("int")


def _height(level: Column) -> Column:
    return F.lit(FINEST_CELL) * F.pow(F.lit(float(CELL_GROWTH)), level)


def _cell(level: Column, band: Column, lon: Column, step: int = 0) -> Column:
    """Key of the cell ``step`` cells east of the one that holds ``lon`` in a latitude band.

    A cell is wide enough for every pair of latitudes in its band and the two beside it.
    Keys are hashes: two cells that share one only give more pairs to test.
    """
    height = _height(level)
    farthest = F.greatest(F.abs((band - 1) * height), F.abs((band + 2) * height))
    column = F.when(farthest < F.lit(POLAR_LATITUDE), F.floor(lon * F.cos(F.radians(farthest)) / height) + F.lit(step))
    last = level == F.lit(LAST_LEVEL)
    return F.xxhash64(level, F.when(~last, band), F.when(~last, column))


def _point_cell(level: Column, lat: Column, lon: Column) -> Column:
    return _cell(level, F.floor(lat / _height(level)), lon)


def _zone_cells(level: Column) -> Column:
    """The distinct cells of a level that hold a zone's centre or lie beside it."""
    band = F.floor(F.col("center_lat") / _height(level))
    around = [_cell(level, band + F.lit(up), F.col("center_lon"), east) for up in (-1, 0, 1) for east in (-1, 0, 1)]
    return F.array_distinct(F.array(*around))


def cell_of(km: float, lat: Column, lon: Column) -> Column:
    """The cell of a point on a grid for finding others within ``km``."""
    return _point_cell(_level(F.lit(km)), lat, lon)


def cells_around(km: float, lat: Column, lon: Column) -> Column:
    """The distinct cells in which all points within ``km`` of a point lie, by :func:`cell_of`."""
    level = _level(F.lit(km))
    band = F.floor(lat / _height(level))
    return F.array_distinct(F.array(*(_cell(level, band + F.lit(up), lon, east) for up in (-1, 0, 1) for east in (-1, 0, 1))))


def _zones(fences: DataFrame) -> tuple[DataFrame, Column]:
    """Zones with their ``level``, and the levels that occur (eight at most) as an array constant."""
    zones = fences.select("fence_id", "center_lat", "center_lon", "radius_km", _level(F.col("radius_km") * 2).alias("level"))
    levels = sorted(row.level for row in zones.select("level").distinct().collect())
    return zones, F.array(*[F.lit(level) for level in levels]).cast("array<int>")


def trips_near_fences(trips: DataFrame, fences: DataFrame) -> DataFrame:
    """Each trip with each zone that it may pass, once: the trip's columns, ``legs``, ``path_km`` and the zone's.

    ``trips`` needs ``path``. A path of one point counts as a leg without length.
    """
    zones, zone_levels = _zones(fences)
    legged = with_legs(trips)
    point = F.struct(
        F.col("path")[0]["lat"].alias("start_lat"), F.col("path")[0]["lon"].alias("start_lon"),
        F.col("path")[0]["lat"].alias("end_lat"), F.col("path")[0]["lon"].alias("end_lon"), F.lit(0.0).alias("km"),
    )

    def leg_cells(leg):
        own = _level(leg["km"])
        levels = F.concat(F.array(own), F.filter(zone_levels, lambda level: level > own))
        return F.flatten(F.transform(levels, lambda level: F.array(
            _point_cell(level, leg["start_lat"], leg["start_lon"]), _point_cell(level, leg["end_lat"], leg["end_lon"]))))

    legs = F.when(F.size("path") == 1, F.array(point)).otherwise(F.col("legs"))
    located = legged.withColumn("_trip_cells", F.array_distinct(F.flatten(F.transform(legs, leg_cells))))
    located = located.select("*", F.explode("_trip_cells").alias("_cell"))
    higher = F.sequence(F.col("level"), F.lit(LAST_LEVEL))
    reached = zones.withColumn("_zone_cells", F.array_distinct(F.flatten(F.transform(higher, _zone_cells))))
    reached = reached.select("*", F.explode("_zone_cells").alias("_cell"))
    # A pair that shares several cells is kept in the smallest of them only.
    first = F.array_min(F.array_intersect("_trip_cells", "_zone_cells"))
    return located.join(reached, "_cell").where(F.col("_cell") == first).drop("_cell", "_trip_cells", "_zone_cells", "level")


def fence_revenue(trips: DataFrame, fences: DataFrame) -> DataFrame:
    """Per zone (all zones, also those nothing passes): billed trips and revenue of passing trips.

    ``trips`` has ``path`` and ``copies`` (stored trajectories count one copy each).
    """
    passing = trips_near_fences(trips, fences).where(path_touches_circle("path", "legs", "center_lat", "center_lon", "radius_km"))
    per_zone = passing.groupBy("fence_id").agg(
        F.sum("copies").cast("bigint").alias("_trips"),
        F.sum(fare(F.col("path_km")) * F.col("copies")).alias("_revenue"),
    )
    return fences.select("fence_id", "name").join(per_zone, "fence_id", "left").select(
        "fence_id",
        "name",
        F.coalesce(F.col("_trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("revenue"),
    )


def _legs_near_fences(trips: DataFrame, fences: DataFrame, ride: list[str]) -> DataFrame:
    """Each leg with each zone that it may touch: the columns ``ride`` of its trip, its ``km``, the distances ``start``
    and ``end`` of its end points from the centre, ``fence_id`` and ``radius_km``. A pair may come more than once.

    Legs are rows here, as Spark compiles expressions on rows but not those inside array functions.
    """
    zones, _ = _zones(fences)
    levels = sorted(row.level for row in zones.select("level").distinct().collect())
    n = F.size("path") - F.lit(1)
    pairs = F.arrays_zip(F.slice("path", 1, n).alias("start"), F.slice("path", 2, n).alias("end"))
    ends = {f"{end}_{c}": F.col(f"_leg.{end}.{c}") for end in ("start", "end") for c in ("lat", "lon")}
    legs = trips.select(*ride, F.explode(pairs).alias("_leg")).select(*ride, *(c.alias(name) for name, c in ends.items()))
    legs = legs.withColumn("km", flat_km("start_lat", "start_lon", "end_lat", "end_lon")).withColumn("_own", _level(F.col("km")))
    # No zone has cells below the lowest level of all.
    lowest = F.greatest(F.col("_own"), F.lit(levels[0] if levels else LAST_LEVEL))
    reached = F.array_distinct(F.array(lowest, *(F.greatest(lowest, F.lit(level)) for level in levels[1:])))
    located = legs.select("*", F.explode(reached).alias("_at"))
    cells = [_point_cell(F.col("_at"), F.col(f"{end}_lat"), F.col(f"{end}_lon")) for end in ("start", "end")]
    located = located.select("*", F.explode(F.array_distinct(F.array(*cells))).alias("_cell"))
    higher = F.sequence(F.col("level"), F.lit(LAST_LEVEL))
    around = zones.select("*", F.explode(F.array_distinct(F.flatten(F.transform(higher, _zone_cells)))).alias("_cell"))
    distances = [flat_km(f"{end}_lat", f"{end}_lon", "center_lat", "center_lon").alias(end) for end in ("start", "end")]
    # Zones have cells on all higher levels, but the wider of leg and circle fixes the one that counts.
    met = located.join(around, "_cell").where(F.col("_at") == F.greatest("_own", "level"))
    return met.select(*ride, "km", *distances, "fence_id", "radius_km")


def fence_crossings(trips: DataFrame, fences: DataFrame) -> DataFrame:
    """Per zone and trip date: rides with a leg that enters the zone and rides with a leg that leaves it.

    An entering leg touches the circle and starts outside, a leaving one ends outside. A ride, told
    from others by all columns but ``path`` and ``copies``, counts once in each column, whatever its
    copies; days without either are absent.
    """
    ride = [c for c in trips.columns if c not in ("path", "copies")]
    touches = leg_hits_circle_spec(F.col("km"), F.col("start"), F.col("end"), F.col("radius_km"))
    outside = (F.col("start") > F.col("radius_km")) | (F.col("end") > F.col("radius_km"))
    # An ordinary filter would compute the distances again wherever the test names them.
    crossing = where_parsed(_legs_near_fences(trips, fences, ride), outside & touches)
    rides = crossing.groupBy("fence_id", *ride).agg(
        F.max(F.col("start") > F.col("radius_km")).alias("_enters"), F.max(F.col("end") > F.col("radius_km")).alias("_leaves")
    )
    counts = rides.groupBy("fence_id", "trip_date").agg(
        F.count_if("_enters").alias("entering"), F.count_if("_leaves").alias("leaving")
    )
    return counts.join(fences.select("fence_id", "name"), "fence_id").select(
        "fence_id", "trip_date", "name", "entering", "leaving"
    )


def fence_dwell_times(speeds: DataFrame, fences: DataFrame) -> DataFrame:
    """Per zone and start date: distinct taxis and seconds inside, vacant, occupied and other."""
    zones, zone_levels = _zones(fences)
    start_cells = F.transform(zone_levels, lambda level: _point_cell(level, F.col("start_lat"), F.col("start_lon")))
    reached = zones.select("*", F.explode(_zone_cells(F.col("level"))).alias("_cell"))
    joined = speeds.select("*", F.explode(start_cells).alias("_cell")).join(reached, "_cell")
    inside = (flat_km("start_lat", "start_lon", "center_lat", "center_lon") <= F.col("radius_km")) & (
        flat_km("end_lat", "end_lon", "center_lat", "center_lon") <= F.col("radius_km")
    )
    s, e = F.col("start_status"), F.col("end_status")
    vacant = (s == "E") & (e == "E")
    occupied = (s == "M") & (e == "M")
    d = F.col("duration_s")
    return (
        joined.where(inside)
        .groupBy("fence_id", F.to_date("start_ts").alias("visit_date"))
        .agg(
            F.countDistinct("taxi_id").alias("taxis"),
            F.sum(F.when(vacant, d).otherwise(F.lit(0))).cast("bigint").alias("vacant_s"),
            F.sum(F.when(occupied, d).otherwise(F.lit(0))).cast("bigint").alias("occupied_s"),
            F.sum(F.when(~vacant & ~occupied, d).otherwise(F.lit(0))).cast("bigint").alias("other_s"),
        )
    )
