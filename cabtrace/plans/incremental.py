"""Incremental maintenance of the stored trips and daily revenue tables.

A late segment can reorder a taxi's track, so any trip of that taxi may change. The
merge therefore rebuilds the complete trips of exactly the taxis that received new
valid lines (reading only their segments), and rewrites only the
dates that held or now hold their trips.
The revenue upsert recomputes only the changed dates from the trips table.
"""

from __future__ import annotations

from math import isclose

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pricing, revenue
from ..operators.reconstruct import expand_copies, trips_with_copies
from ..session import written
from ..sources import dated
from ..sources.segments import drop_vacant, valid_segments
from .commands import TRIP_COLUMNS, JobResult

CUTOFF_KEY = "received_cutoff"


def _dates(df: DataFrame) -> list[str]:
    """Distinct trip dates as partition keys; bounded by the calendar span, not by rows."""
    return sorted(str(r[0]) for r in df.select("trip_date").distinct().collect())


def taxis_of(rows: DataFrame) -> DataFrame:
    """The distinct ``taxi_id`` of ``rows``, stored, as they are needed several times and parsing the rows takes long."""
    return written(rows.select("taxi_id").distinct(), "affected-taxis")


def replace_taxi_trips(table: str, affected: DataFrame, new_trips: DataFrame, **noted) -> JobResult:
    """Replace every stored trip of the ``affected`` taxis (from :func:`taxis_of`) with ``new_trips``.

    Only dates that hold an old or new trip of those taxis are rewritten; on them, other
    taxis' rows are carried over unchanged. The changed dates are noted with the change.
    """
    spark = affected.sparkSession
    # Read several times below; written once, they are not computed again each time.
    new_trips = written(new_trips.select(*TRIP_COLUMNS), "new-trips")
    old_affected = dated.read(spark, table).join(affected, "taxi_id", "left_semi")
    changed = sorted({*_dates(old_affected), *_dates(new_trips)})
    kept = dated.read(spark, table, changed).join(affected, "taxi_id", "left_anti")
    dated.replace(kept.select(*TRIP_COLUMNS).unionByName(new_trips), table, "trip_date", changed, changed_dates=",".join(changed), **noted)
    return JobResult(dated.read(spark, table), {"changed_dates": changed})


def merge_late_segments(spark: SparkSession, lines: DataFrame, table_folder: str, t0, t1) -> JobResult:
    """Bring a trips table built from lines received up to ``t0`` to lines received up to ``t1``.

    ``lines`` has ``line_id, received_at, line``. A rerun with the same ``t1`` finds the
    table already at that cutoff and changes nothing.
    """
    if (dated.notes(spark, table_folder) or {}).get(CUTOFF_KEY) == str(t1):
        return JobResult(dated.read(spark, table_folder), {"changed_dates": []})
    received = F.col("received_at")
    fresh = lines.where((received > F.lit(t0)) & (received <= F.lit(t1)))
    affected = taxis_of(drop_vacant(valid_segments(fresh)))
    # The first field of a valid line is its taxi, so lines of other taxis need not be parsed.
    taxi = F.split_part("line", F.lit(","), F.lit(1)).try_cast("int")
    upto = lines.where(received <= F.lit(t1)).join(affected, taxi == affected["taxi_id"], "left_semi")
    new_trips = expand_copies(trips_with_copies(valid_segments(upto), "compat")).select(*TRIP_COLUMNS)
    return replace_taxi_trips(table_folder, affected, new_trips, **{CUTOFF_KEY: t1})


def airport_revenue_of(trips: DataFrame) -> DataFrame:
    """Daily compat airport revenue of stored trip rows (one copy per row)."""
    return revenue.daily_revenue(pricing.airport_trips(trips.withColumn("copies", F.lit(1).cast("bigint"))))


def build_daily_revenue(spark: SparkSession, trips_folder: str, revenue_folder: str) -> JobResult:
    """Write the daily airport revenue of a whole trips table."""
    dated.replace(airport_revenue_of(dated.read(spark, trips_folder)), revenue_folder, "trip_date")
    return JobResult(dated.read(spark, revenue_folder))


def upsert_daily_revenue(spark: SparkSession, trips_folder: str, revenue_folder: str, changed_dates, **noted) -> JobResult:
    """Recompute revenue for ``changed_dates`` from the trips table and rewrite only dates that differ.

    Dates without airport trips any more are removed. If nothing differs, a rerun changes nothing.
    """
    dates = sorted(str(d) for d in changed_dates)
    fresh = written(airport_revenue_of(dated.read(spark, trips_folder, dates)), "new-revenue")
    new = {str(r.trip_date): r.revenue for r in fresh.collect()}
    old = {str(r.trip_date): r.revenue for r in dated.read(spark, revenue_folder, dates).collect()}
    # Sums of the same fares may differ in the last digits from run to run.
    rewritten = sorted(d for d in new if d not in old or not isclose(old[d], new[d], rel_tol=1e-9))
    removed = sorted(d for d in old if d not in new)
    if rewritten or removed or noted:
        rows = fresh.where(F.col("trip_date").cast("string").isin(rewritten))
        dated.replace(rows, revenue_folder, "trip_date", rewritten + removed, **noted)
    return JobResult(dated.read(spark, revenue_folder), {"rewritten": rewritten, "removed": removed})
