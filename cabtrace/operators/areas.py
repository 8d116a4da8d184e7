"""Areas where pickups are dense, whatever their number, size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components

CELLS_PER_DEGREE = 1000
# A cell is busy if one pickup in so many falls into it and its neighbours. As each pickup
# counts for nine cells at most, there are never more than nine times as many busy cells.
BUSY_SHARE = 1000
_NODE = "((lat_cell + 90000L) * 1048576L + lon_cell + 180000L)"


def busy_areas(pickups: DataFrame) -> DataFrame:
    """Join busy cells that touch, also at a corner, into areas.

    ``pickups`` have ``lat`` and ``lon``. Returns one row per area: ``lat_cell`` and ``lon_cell``
    of its first cell, the number of its busy ``cells``, and the ``pickups`` in them.
    """
    placed = pickups.where((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    cell = [F.floor(F.col(x) * CELLS_PER_DEGREE).cast("int").alias(f"{x}_cell") for x in ("lat", "lon")]
    counts = placed.groupBy(*cell).agg(F.count("*").alias("pickups")).checkpoint()
    total = counts.agg(F.sum("pickups")).first()[0] or 0

    def around(cells: DataFrame) -> DataFrame:
        steps = F.array(*(F.struct(F.lit(a).alias("up"), F.lit(b).alias("east")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
        moved = cells.withColumn("step", F.explode(steps))
        return moved.withColumns({"lat_cell": F.col("lat_cell") + F.col("step.up"), "lon_cell": F.col("lon_cell") + F.col("step.east")})

    near = around(counts).groupBy("lat_cell", "lon_cell").agg(F.sum("pickups").alias("near")).where(F.col("near") * BUSY_SHARE >= total)
    busy = counts.join(near, ["lat_cell", "lon_cell"]).select("lat_cell", "lon_cell", "pickups", F.expr(_NODE).alias("node")).checkpoint()
    links = around(busy.select("lat_cell", "lon_cell", F.col("node").alias("a"))).select("a", F.expr(_NODE).alias("b"))
    areas = connected_components(links.join(busy.select(F.col("node").alias("b")), "b", "left_semi"))
    joined = busy.join(areas, "node", "left").withColumn("area", F.coalesce("component", "node"))
    return joined.groupBy("area").agg(
        F.min_by("lat_cell", "node").alias("lat_cell"), F.min_by("lon_cell", "node").alias("lon_cell"),
        F.count("*").alias("cells"), F.sum("pickups").alias("pickups"),
    ).drop("area")
