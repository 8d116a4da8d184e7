"""Routes of rides: pairs of trips along one way, stretches of way that many trips drive, and thinner paths."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import AIRPORT_LAT, CELLS_PER_DEGREE, EARTH_RADIUS_KM
from ..session import fresh_folder

# Stretches that one Arrow batch holds at most.
BATCH_ROWS = 20_000
# Distances between points and legs that are computed at once.
BLOCK = 1 << 15
# Trips on one start and end that one task compares with others.
BUSY = 4_000


def on_map(path) -> Column:
    """The points of a path as ``x`` and ``y`` in km on a flat map, true to scale at the airport's latitude."""
    scale = F.cos(F.radians(F.lit(AIRPORT_LAT))) * F.lit(EARTH_RADIUS_KM)
    return F.transform(path, lambda p: F.struct((F.radians(p["lon"]) * scale).alias("x"), (F.radians(p["lat"]) * F.lit(EARTH_RADIUS_KM)).alias("y")))


def farthest_points(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, path_x: np.ndarray, path_y: np.ndarray, path_sizes: np.ndarray) -> np.ndarray:
    """How far the points of each row lie from the path of that row at most, each measured to the nearest place on a leg.

    The rows follow one another in the flat arrays; none may have fewer than one point or a path of fewer than two.
    """
    dx, dy = np.diff(path_x, append=0.0), np.diff(path_y, append=0.0)
    squared = dx * dx + dy * dy
    legs = np.repeat(path_sizes - 1, sizes)
    first = np.repeat(np.cumsum(path_sizes) - path_sizes, sizes)
    ends = np.cumsum(legs)
    nearest = np.empty(len(x))
    a = 0
    while a < len(x):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - legs[a] + BLOCK, "right")))
        n = legs[a:b]
        starts = np.cumsum(n) - n
        leg = np.arange(n.sum()) + np.repeat(first[a:b] - starts, n)
        from_x, from_y, to_x, to_y = path_x[leg] - np.repeat(x[a:b], n), path_y[leg] - np.repeat(y[a:b], n), dx[leg], dy[leg]
        # A leg without length gives no number here, which ``fmin`` passes over.
        share = np.maximum(np.fmin(-(from_x * to_x + from_y * to_y) / squared[leg], 1.0), 0.0)
        from_x += share * to_x
        from_y += share * to_y
        nearest[a:b] = np.minimum.reduceat(from_x * from_x + from_y * from_y, starts)
        a = b
    return np.sqrt(np.maximum.reduceat(nearest, np.cumsum(sizes) - sizes)) if len(x) else nearest


def _compare(max_km: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs of paths no point of which lies farther than ``max_km`` from the other path."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([*(batch.column(f"{axis}_{side}").flatten().to_numpy() for axis in "xy"), batch.column(f"x_{side}").value_lengths().to_numpy()] for side in "ab")
            with np.errstate(all="ignore"):
                gap = np.maximum(farthest_points(*a, *b), farthest_points(*b, *a))
            found = pa.RecordBatch.from_arrays([batch.column("line_id_a"), batch.column("line_id_b"), pa.array(gap)], ["line_id_a", "line_id_b", "gap_km"])
            yield found.filter(pa.array(gap <= max_km))

    return scan


def same_route(trips: DataFrame, max_km: float = 0.3, busy: int = BUSY) -> DataFrame:
    """Find all pairs of trips that follow the same route in the same direction.

    ``trips`` have ``line_id``, ``taxi_id``, ``trip_date`` and ``path``; repeats of a trip count once,
    trips of fewer than two points not at all. Both starts, both ends, and every point of either path
    and the other path lie at most ``max_km`` apart. Returns ``line_id_a < line_id_b`` and ``gap_km``,
    the largest distance of a point from the other path.

    Trips meet on equal cells of their start and end. Outlines of one route differ by no more than
    ``max_km`` on any side, which leaves few pairs whose paths are then compared. No pair is missed.
    The trips of a cell with more than ``busy`` of them are dealt to several tasks.
    """
    spark = trips.sparkSession
    once = trips.where(F.size("path") > 1).groupBy("taxi_id", "trip_date", "path").agg(F.min("line_id").alias("line_id"))
    folder = fresh_folder(spark, "trip-outlines")
    points = once.select("line_id", on_map("path").alias("points"))
    placed = points.select("line_id", *(F.transform("points", lambda p: p[axis]).alias(axis) for axis in "xy"))
    ends = {f"{name}_{axis}": F.element_at(axis, i) for name, i in (("start", 1), ("end", -1)) for axis in "xy"}
    sides = {f"{name}_{axis}": f(axis) for name, f in (("least", F.array_min), ("most", F.array_max)) for axis in "xy"}
    placed.withColumns(ends | sides).write.parquet(folder)
    stored = spark.read.parquet(folder)

    # Cells are four times as wide as the distance, so most ends reach into few of them.
    reach = max_km * 1.001
    low, high = ([F.floor((F.col(end) + way * reach) / (4 * max_km)) for end in ends] for way in (-1, 1))
    cells = F.array_distinct(F.array(*(F.xxhash64(*corner) for corner in product(*zip(low, high)))))
    own = F.xxhash64(*(F.floor(F.col(end) / (4 * max_km)) for end in ends))
    a, b = (stored.select(*(F.col(c).alias(f"{c}_{side}") for c in stored.columns), cell.alias("cell")) for side, cell in (("a", F.explode(cells)), ("b", own)))
    parts = F.broadcast(b.groupBy("cell").agg(F.ceil(F.count("*") / busy).alias("parts")).where("parts > 1"))
    a = a.join(parts, "cell", "left").withColumn("part", F.explode(F.sequence(F.lit(1), F.coalesce("parts", F.lit(1)))))
    b = b.join(parts, "cell", "left").withColumn("part", F.pmod(F.xxhash64("line_id_b"), F.coalesce("parts", F.lit(1))) + 1)
    near = F.col("line_id_a") < F.col("line_id_b")
    for c in (*ends, *sides):
        near &= F.abs(F.col(f"{c}_a") - F.col(f"{c}_b")) <= reach
    for end in ("start", "end"):
        near &= F.hypot(*(F.col(f"{end}_{axis}_a") - F.col(f"{end}_{axis}_b") for axis in "xy")) <= max_km
    pairs = a.join(b, ["cell", "part"]).where(near).select("line_id_a", "line_id_b", "x_a", "y_a", "x_b", "y_b")
    kind = stored.schema["line_id"].dataType.simpleString()
    return pairs.mapInArrow(_compare(max_km), f"line_id_a {kind}, line_id_b {kind}, gap_km double")


def _stretches(known: set[str] | None, length: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """List the stretches of each trip once that may be frequent: those whose every part of ``length`` cells is ``known``.

    They have more than ``length`` and up to ``longest`` cells; if nothing is known yet, exactly ``length``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for way in batch.column("way"):
                cells = way.as_py()
                # How many known parts follow one another from each cell on.
                run = [0] * (len(cells) + 1)
                for i in range(len(cells) - length, -1, -1):
                    if known is None or " ".join(cells[i : i + length]) in known:
                        run[i] = run[i + 1] + 1
                for size in range(length if known is None else length + 1, longest + 1):
                    found = list({" ".join(cells[i : i + size]) for i, n in enumerate(run) if n > size - length})
                    for at in range(0, len(found), BATCH_ROWS):
                        routes = pa.array(found[at : at + BATCH_ROWS], pa.string())
                        yield pa.RecordBatch.from_arrays([routes, pa.array([size] * len(routes), pa.int32())], ["route", "cells"])

    return scan


def frequent_stretches(trips: DataFrame, one_in: int = 200, shortest: int = 3) -> DataFrame:
    """Find all sequences of ``shortest`` or more grid cells that at least one in ``one_in`` trips drives, and two at least.

    ``trips`` need ``path``. Returns ``route`` (``lat_cell,lon_cell`` of each cell, separated by spaces),
    ``cells`` and ``trips``. A trip counts once for each stretch.

    Every part of a frequent stretch is frequent too, so each pass over the trips only counts stretches
    made of frequent parts, up to twice as long as those of the pass before. What a pass has to know are
    the frequent stretches of one length. There are at most ``one_in`` times as many as a trip has
    cells on average, whatever the number of trips.
    """
    spark = trips.sparkSession
    place = lambda p: F.concat_ws(",", *(F.floor(p[x] * F.lit(float(CELLS_PER_DEGREE))).cast("string") for x in ("lat", "lon")))
    cells = trips.select(F.transform("path", place).alias("cells"))
    folder = fresh_folder(spark, "trip-cells")
    cells.select(F.filter("cells", lambda c, i: (i == 0) | (c != F.get("cells", i - 1))).alias("way")).write.parquet(folder)
    ways = spark.read.parquet(folder)
    total = ways.count()
    least = max(2, -(-total // one_in))

    known, length, longest, found = None, shortest, shortest, []
    while known is None or known:
        counted = ways.where(F.size("way") >= length).mapInArrow(_stretches(known, length, longest), "route string, cells int")
        found.append(fresh_folder(spark, "stretches"))
        counted.groupBy("route", "cells").agg(F.count(F.lit(1)).alias("trips")).where(F.col("trips") >= least).write.parquet(found[-1])
        known = {r.route for r in spark.read.parquet(found[-1]).where(F.col("cells") == longest).select("route").toLocalIterator()}
        length, longest = longest, 2 * longest
    return spark.read.parquet(*found)


def _kept_points(max_km: float):
    """A function of the coordinates of paths that gives the positions of the points to keep."""

    def keep(xs: pd.Series, ys: pd.Series) -> pd.Series:
        kept = []
        for x, y in zip(xs, ys):
            stay = np.zeros(len(x), bool)
            stay[[0, -1]] = True
            parts = [(0, len(x) - 1)]
            while parts:
                a, b = parts.pop()
                if b - a < 2:
                    continue
                dx, dy, px, py = x[b] - x[a], y[b] - y[a], x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
                squared = dx * dx + dy * dy
                share = np.clip((px * dx + py * dy) / squared, 0, 1) if squared else 0.0
                far = np.hypot(px - share * dx, py - share * dy)
                worst = int(far.argmax())
                if far[worst] > max_km:
                    middle = a + 1 + worst
                    stay[middle] = True
                    parts += [(a, middle), (middle, b)]
            kept.append(np.flatnonzero(stay).astype(np.int32))
        return pd.Series(kept)

    return F.pandas_udf(keep, "array<int>")


def thin_paths(trips: DataFrame, max_km: float = 0.05) -> DataFrame:
    """Drop points of each ``path`` that lie within ``max_km`` of the leg between the kept points around them.

    The first and last points stay. Between two kept points, the farthest dropped one is kept too if it lies
    farther away, until none does. Adds ``points`` and ``kept``, the number of points before and after.
    """
    placed = trips.withColumn("_at", on_map("path"))
    positions = placed.withColumn("_kept", _kept_points(max_km)(F.col("_at")["x"], F.col("_at")["y"]))
    thinned = F.transform("_kept", lambda i: F.get("path", i))
    return positions.withColumns({"points": F.size("path"), "kept": F.size("_kept"), "path": thinned}).drop("_at", "_kept")
