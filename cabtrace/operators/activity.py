"""Fleet and taxi activity over cleaned segments: daily summaries, occupancy, gaps, hotspots, speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import flat_km, grid_cell
from .revenue import company_key
from .tracks import with_next_row

def with_grand_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """Attach the sum of ``column`` over all rows as ``name``.

    The one-row total is joined on a constant key and broadcast: its size is exactly
    one row, so nothing is gathered into a single partition.
    """
    total = df.agg(F.sum(column).alias(name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def _statuses(start: str, end: str):
    return (F.col("start_status") == start) & (F.col("end_status") == end)


def _sum_if(cond, value, zero):
    return F.sum(F.when(cond, value).otherwise(zero))


def taxi_daily_activity(speeds: DataFrame) -> DataFrame:
    """Per taxi and start date: segments, occupied and vacant km, pickups, drop-offs, covered seconds."""
    return speeds.groupBy("taxi_id", F.to_date("start_ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("segments"),
        _sum_if(_statuses("M", "M"), F.col("km"), F.lit(0.0)).alias("occupied_km"),
        _sum_if(_statuses("E", "E"), F.col("km"), F.lit(0.0)).alias("vacant_km"),
        F.count_if(_statuses("E", "M")).alias("pickups"),
        F.count_if(_statuses("M", "E")).alias("dropoffs"),
        F.sum("duration_s").cast("bigint").alias("covered_s"),
    )


def _hour_start(ts: str):
    """A wall-clock time without its minutes and seconds, whatever the session's time zone."""
    return F.expr(f"{ts} - make_dt_interval(0, 0, minute({ts}), second({ts}))")


def fleet_hourly_occupancy(speeds: DataFrame) -> DataFrame:
    """Per clock hour: reporting taxis, tracked and occupied seconds and their ratio."""
    agg = speeds.groupBy(_hour_start("start_ts").alias("hour")).agg(
        F.countDistinct("taxi_id").alias("taxis"),
        F.sum("duration_s").cast("bigint").alias("tracked_s"),
        _sum_if(_statuses("M", "M"), F.col("duration_s"), F.lit(0)).cast("bigint").alias("occupied_s"),
    )
    return agg.withColumn(
        "occupancy", F.when(F.col("tracked_s") != 0, F.col("occupied_s") / F.col("tracked_s").cast("double"))
    )


def pickup_dropoff_events(segments: DataFrame) -> DataFrame:
    """Pickups at their end point and drop-offs at their start point, as (event, lat, lon) rows."""
    pickups = segments.where(_statuses("E", "M")).select(F.lit("pickup").alias("event"), F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"))
    dropoffs = segments.where(_statuses("M", "E")).select(
        F.lit("dropoff").alias("event"), F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon")
    )
    return pickups.unionByName(dropoffs)


def hotspots(segments: DataFrame) -> DataFrame:
    """Pickups and drop-offs per 0.01-degree cell."""
    events = pickup_dropoff_events(segments)
    return events.groupBy("event", grid_cell("lat").alias("lat_cell"), grid_cell("lon").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("events")
    )


def top_pickup_cells(spots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cells with most pickups (ties by cell), ranked from 1.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of
    ``n`` rows per partition, so no full sort happens.
    """
    top = (
        spots.where(F.col("event") == "pickup")
        .orderBy(F.col("events").desc(), "lat_cell", "lon_cell")
        .limit(n)
        .select("lat_cell", "lon_cell", F.col("events").alias("pickups"))
    )
    rank = F.row_number().over(Window.orderBy(F.col("pickups").desc(), "lat_cell", "lon_cell"))
    return top.select(rank.cast("int").alias("rank"), "lat_cell", "lon_cell", "pickups")


def heavy_hitter_cells(segments: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup cells holding at least ``share`` of all pickups.

    Counts are exact: a hash aggregate with map-side combine keeps one counter per
    cell and partition and spills beyond memory, so the estimate error is zero.
    """
    cells = hotspots(segments).where(F.col("event") == "pickup").select("lat_cell", "lon_cell", "events")
    return (
        with_grand_total(cells, "events", "_total")
        .where(F.col("events") >= F.lit(share) * F.col("_total"))
        .select("lat_cell", "lon_cell", F.col("events").cast("bigint").alias("pickups_estimate"))
    )


def gps_gaps(segments: DataFrame, min_gap_s: int = 300, bucket_unit: str = "hour") -> DataFrame:
    """Breaks longer than ``min_gap_s`` between consecutive rows of a taxi's track."""
    nxt = with_next_row(
        segments.select(
            "line_id", "taxi_id", "start_ts", "end_ts", "start_status", "end_status",
            "start_lat", "start_lon", "end_lat", "end_lon",
        ),
        ["start_ts", "start_lat", "start_lon", "start_status"],
        bucket_unit=bucket_unit,
    )
    gap = F.expr("timestampdiff(SECOND, end_ts, next_start_ts)").cast("bigint")
    return (
        nxt.where(F.col("next_start_ts").isNotNull())
        .withColumn("gap_s", gap)
        .where(F.col("gap_s") > min_gap_s)
        .select(
            "taxi_id",
            F.col("end_ts").alias("gap_start"),
            F.col("next_start_ts").alias("gap_end"),
            "gap_s",
            F.col("end_status").alias("status_before"),
            F.col("next_start_status").alias("status_after"),
            flat_km("end_lat", "end_lon", "next_start_lat", "next_start_lon").alias("jump_km"),
        )
    )


def cell_speed_map(speeds: DataFrame, bin_kmh: float = 0.1) -> DataFrame:
    """Exact lower median driving speed (km/h) per start cell and hour of day.

    The ``ceil(n / 2)``-th value of a group is found in two steps so that no group's
    values are ever sorted in one task: counts per ``bin_kmh`` speed bin (an
    aggregation) locate the bin holding that rank and the rank inside it; then only
    the distinct values of that one bin are ranked.
    """
    moving = speeds.where((F.col("duration_s") > 0) & ~F.col("overspeed"))
    keys = ["lat_cell", "lon_cell", "hour"]
    located = moving.select(
        grid_cell("start_lat").alias("lat_cell"),
        grid_cell("start_lon").alias("lon_cell"),
        F.hour("start_ts").alias("hour"),
        "speed_kmps",
    )
    counted = located.groupBy(*keys, "speed_kmps").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_bin", F.floor(F.col("speed_kmps") * F.lit(3600.0 / bin_kmh)).cast("long")
    )
    bins = counted.groupBy(*keys, "_bin").agg(F.sum("_c").alias("_bc"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = bins.withColumn("_n", F.sum("_bc").over(group)).withColumn("_upto", F.sum("_bc").over(upto))
    target = F.ceil(F.col("_n") / F.lit(2.0))
    chosen = bins.where((F.col("_upto") >= target) & (F.col("_upto") - F.col("_bc") < target)).select(
        *keys, "_bin", "_n", (target - (F.col("_upto") - F.col("_bc"))).alias("_rank")
    )
    inside = counted.join(chosen, [*keys, "_bin"])
    within = Window.partitionBy(*keys).orderBy("speed_kmps").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_cum", F.sum("_c").over(within))
    return ranked.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_c") < F.col("_rank"))).select(
        *keys,
        F.col("_n").cast("bigint").alias("segments"),
        (F.col("speed_kmps") * F.lit(3600.0)).alias("median_kmh"),
    )


# Probabilities of the one-pass speed quantiles and the summary's accuracy (rank error n / accuracy).
SPEED_QUANTILES = (0.5, 0.9, 0.99)
SPEED_QUANTILE_ACCURACY = 10000


def speed_quantiles(speeds: DataFrame, probabilities=SPEED_QUANTILES) -> DataFrame:
    """Per hour of day: exact row count and approximate speed quantiles in km/h."""
    qs = list(probabilities)
    moving = speeds.where((F.col("duration_s") > 0) & ~F.col("overspeed"))
    summary = moving.groupBy(F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("speed_kmps", qs, SPEED_QUANTILE_ACCURACY).alias("_v")
    )
    probs = F.array(*[F.lit(float(q)) for q in qs])
    return summary.select("hour", F.posexplode(probs).alias("_i", "q"), "n", "_v").select(
        "hour", "q", "n", (F.get("_v", "_i") * F.lit(3600.0)).alias("speed_kmh")
    )


def distinct_taxis_per_day(valid: DataFrame) -> DataFrame:
    """Per start date: distinct taxis and segments.

    Rows are first combined per date and taxi within each task, so only those pairs are
    shuffled. That is as cheap as a sketch and exact on days with few taxis too.
    """
    pairs = valid.groupBy(F.to_date("start_ts").alias("start_date"), "taxi_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("start_date").agg(
        F.count("taxi_id").alias("taxis_estimate"), F.sum("n").cast("bigint").alias("segments")
    )


# Size of the sketches of distinct taxis, as a power of two: 16 KB and an error of about 1%.
SKETCH_SIZE = 14


def taxi_sketches(valid: DataFrame) -> DataFrame:
    """One sketch per start date of the taxis that reported then."""
    return valid.groupBy(F.to_date("start_ts").alias("day")).agg(F.hll_sketch_agg("taxi_id", F.lit(SKETCH_SIZE)).alias("taxis"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per day for all taxis in any of its ``sketches``."""
    return sketches.groupBy("day").agg(F.hll_union_agg("taxis").alias("taxis"))


def rolling_taxis(sketches: DataFrame) -> DataFrame:
    """Estimated distinct taxis in the 7 and 28 days up to each day that has a sketch."""
    reach = sketches.select(F.explode(F.sequence(F.lit(0), F.lit(27))).alias("ago"), F.expr("date_add(day, ago)").alias("end_date"), "taxis")
    reach = reach.join(sketches.select(F.col("day").alias("end_date")), "end_date")
    return reach.groupBy("end_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < 7, F.col("taxis")))).alias("taxis_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("taxis")).alias("taxis_28d"),
    )


def taxi_activity_span(valid: DataFrame, taxis: DataFrame) -> DataFrame:
    """Registry joined with per-taxi volume; tracks are aggregated before the join."""
    per_taxi = valid.groupBy(F.col("taxi_id").cast("bigint").alias("taxi_id")).agg(
        F.count(F.lit(1)).alias("_segments"), F.min("start_ts").alias("first_ts"), F.max("end_ts").alias("last_ts")
    )
    registry = taxis.select(F.col("taxi_id").cast("bigint").alias("taxi_id"), "company", F.lit(True).alias("_reg"))
    joined = registry.join(per_taxi, "taxi_id", "full_outer")
    return joined.select(
        "taxi_id",
        F.coalesce(F.col("_reg"), F.lit(False)).alias("registered"),
        "company",
        F.coalesce(F.col("_segments"), F.lit(0)).cast("bigint").alias("segments"),
        "first_ts",
        "last_ts",
    )


def unregistered_taxi_segments(valid: DataFrame, taxis: DataFrame) -> DataFrame:
    """Tracker ids with valid segments that the registry does not list."""
    per_taxi = valid.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("segments"), F.min("start_ts").alias("first_ts"), F.max("end_ts").alias("last_ts")
    )
    registry = taxis.select(F.col("taxi_id").cast("bigint").alias("_tid"))
    return per_taxi.join(registry, per_taxi["taxi_id"].cast("bigint") == registry["_tid"], "left_anti")


def company_fleet_summary(taxis: DataFrame, daily: DataFrame) -> DataFrame:
    """Per normalised company of the registry: taxis, licences, active taxis and occupied km."""
    per_taxi = daily.groupBy(F.col("taxi_id").cast("bigint").alias("_tid")).agg(F.sum("occupied_km").alias("_km"))
    registry = taxis.select(
        F.col("taxi_id").cast("bigint").alias("_rid"), company_key(F.col("company")).alias("company_key"), "airport_permit"
    )
    joined = registry.join(per_taxi, registry["_rid"] == per_taxi["_tid"], "left")
    return joined.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("taxis"),
        F.count_if(F.col("airport_permit") == F.lit(True)).alias("permitted"),
        F.count_if(F.col("_tid").isNotNull()).alias("active_taxis"),
        F.coalesce(F.sum("_km"), F.lit(0.0)).alias("occupied_km"),
    )
