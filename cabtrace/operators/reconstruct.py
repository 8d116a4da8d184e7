"""Trip reconstruction: from numbered segments to one ordered point path per ride.

Two behaviours are offered:

* ``compat`` keeps the long-standing rules of the revenue job exactly. A trip opens at the
  taxi's first row and at each pickup; a drop-off emits the whole trip (which stays
  open, so later rides still extend it and each further valid drop-off emits it
  again); an overspeed row voids the rest of the trip, except the speed of an
  opening pickup, which is ignored; a trip still open at the end is never emitted.
* ``spec`` follows the written description: a drop-off ends its trip, every segment
  speed counts (200 km/h), and each trip is emitted at most once.

After numbering, each trip is one aggregation group keyed by (taxi_id, trip_no),
so rows are combined map-side before the shuffle and no per-taxi state is needed.
The result keeps one row per trip with ``copies``; :func:`expand_copies` turns it
into one row per emitted copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.segments import drop_vacant
from .sessions import number_trips
from .speeds import SEGMENT_SPEED_LIMIT_KMPS, SPEC_SPEED_LIMIT_KMPS, overspeed_flag, with_speeds

# What is known of a trip's first row, and the column that tells it.
OPENING = {"line": "line_id", "kind": "kind", "time": "start_ts"}
POINT_TYPE = "struct<lat:double,lon:double>"


def _point(lat: str, lon: str):
    return F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))


def _numbered_rows(valid: DataFrame, spec: bool, limit_kmps: float, bucket_unit: str) -> DataFrame:
    occupied = drop_vacant(valid).select(
        "line_id", "taxi_id", "start_ts", "start_lat", "start_lon", "start_status",
        "end_ts", "end_lat", "end_lon", "end_status",
    )
    return with_speeds(number_trips(occupied, open_after_dropoff=spec, bucket_unit=bucket_unit), limit_kmps)


def _voiding(spec: bool, overspeed):
    """Rows that void their trip: every overspeed row in ``spec``; in ``compat`` not an opening pickup."""
    if spec:
        return overspeed
    return overspeed & ~((F.col("kind") == "pickup") & (F.col("seq") > 1))


def _closings_before(bound):
    """Number of closing drop-offs positioned before ``bound``."""
    return F.size(F.filter("_closings", lambda s: s < bound))


def _trip_groups(rows: DataFrame, spec: bool, voids: dict) -> DataFrame:
    """Aggregate numbered rows per (taxi_id, trip_no) into date, path and one copy count per void rule."""
    kind, opens, seq = F.col("kind"), F.col("opens"), F.col("seq")
    ride = kind == "ride"
    start_pt, end_pt = _point("start_lat", "start_lon"), _point("end_lat", "end_lon")
    points = F.when(opens & ride, F.array(start_pt, end_pt)).when(opens | ride, F.array(end_pt))
    closing = (kind == "dropoff") & ~opens
    opening_time = F.when(ride, F.col("start_ts")).otherwise(F.col("end_ts"))
    void_aggs = [F.min(F.when(v, seq)).alias(f"_fv_{name}") for name, v in voids.items()]
    grouped = rows.groupBy("taxi_id", "trip_no").agg(
        F.min_by(opening_time, seq).alias("trip_start"),
        F.max_by("end_ts", F.when(points.isNotNull(), seq)).alias("trip_end"),
        *(F.min_by(c, seq).alias(f"opening_{name}") for name, c in OPENING.items()),
        F.array_sort(F.collect_list(F.when(points.isNotNull(), F.struct(seq.alias("seq"), points.alias("pts"))))).alias(
            "_parts"
        ),
        F.collect_list(F.when(closing, seq)).alias("_closings"),
        *void_aggs,
    )
    derived = {"trip_date": F.to_date("trip_start")}
    for name in voids:
        first_void = F.col(f"_fv_{name}")
        if spec:
            copies = F.when((F.size("_closings") > 0) & first_void.isNull(), F.lit(1)).otherwise(F.lit(0))
        else:
            copies = _closings_before(F.coalesce(first_void, F.lit(2**62).cast("bigint")))
        derived[f"copies_{name}"] = copies.cast("bigint")
    derived["path"] = F.flatten(F.transform("_parts", lambda p: p["pts"]))
    return grouped.withColumns(derived)


def trips_with_copies(
    valid: DataFrame,
    mode: str = "compat",
    limit_kmps: float | None = None,
    bucket_unit: str = "hour",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Reconstructed trips, one row per (taxi_id, trip_no) that is emitted at least once.

    ``valid`` holds validated segments (already strict for ``spec``). Columns:
    ``taxi_id, trip_no, trip_date, path, copies`` and those named in ``extra``. These may be
    ``trip_start`` and ``trip_end``, the times of the first and last path point; ``opening_line``,
    ``opening_kind`` and ``opening_time``, the line id, transition and start time of the trip's first
    row; and ``next_pickup``, the start time of the taxi's next pickup, whether or not that ride is emitted.
    """
    if mode not in ("compat", "spec"):
        raise ValueError(f"unknown reconstruction mode {mode!r}")
    spec = mode == "spec"
    if limit_kmps is None:
        limit_kmps = SPEC_SPEED_LIMIT_KMPS if spec else SEGMENT_SPEED_LIMIT_KMPS
    rows = _numbered_rows(valid, spec, limit_kmps, bucket_unit)
    grouped = _trip_groups(rows, spec, {"all": _voiding(spec, F.col("overspeed"))})
    if "next_pickup" in extra:
        # Backwards, as the last known value before a row is cheaper to find than the next one after it.
        later = Window.partitionBy("taxi_id").orderBy(F.col("trip_no").desc()).rowsBetween(Window.unboundedPreceding, -1)
        pickup = F.when(F.col("opening_kind") == "pickup", F.col("opening_time"))
        grouped = grouped.withColumn("next_pickup", F.last(pickup, ignorenulls=True).over(later))
    return grouped.where(F.col("copies_all") > 0).select(
        "taxi_id", "trip_no", "trip_date", "path", F.col("copies_all").alias("copies"), *extra
    )


def trips_with_copies_by_limit(valid: DataFrame, limits, bucket_unit: str = "hour") -> DataFrame:
    """Compat reconstruction evaluated for several segment speed limits in one pass.

    Trip numbering does not depend on the limit, so the track is ordered once and each
    limit only changes which rows void a trip. Columns: ``taxi_id, trip_no, trip_date,
    path, copies`` where ``copies`` is an array aligned with ``limits``; trips emitted
    under no limit are dropped.
    """
    limits = [float(x) for x in limits]
    rows = _numbered_rows(valid, False, SEGMENT_SPEED_LIMIT_KMPS, bucket_unit)
    voids = {
        str(i): _voiding(False, overspeed_flag(F.col("km"), F.col("duration_s"), limit))
        for i, limit in enumerate(limits)
    }
    grouped = _trip_groups(rows, False, voids)
    copies = F.array(*[F.col(f"copies_{i}") for i in range(len(limits))])
    return grouped.select("taxi_id", "trip_no", "trip_date", "path", copies.alias("copies")).where(
        F.array_max("copies") > 0
    )


def expand_copies(trips: DataFrame) -> DataFrame:
    """One row per emitted copy: ``taxi_id, trip_no, trip_date, path``."""
    return trips.select(
        "taxi_id",
        "trip_no",
        "trip_date",
        "path",
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def reconstruct_trips(valid: DataFrame, mode: str = "compat", bucket_unit: str = "hour") -> DataFrame:
    """Emitted trips, one row per copy (``spec`` emits each trip once)."""
    return expand_copies(trips_with_copies(valid, mode=mode, bucket_unit=bucket_unit))
