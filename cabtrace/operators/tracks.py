"""Order-dependent track operators that stay balanced when one taxi id is very large.

Like trip numbering, these cut each taxi's ordered track into time buckets, work
per (taxi, bucket) with local windows, and pass the little state that crosses a
bucket boundary through a per-bucket summary scanned in bucket order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import AIRPORT_LAT, AIRPORT_LON, AIRPORT_RADIUS_KM, flat_km
from .sessions import TRACK_ORDER
from .speeds import with_speeds

KEYS = ["taxi_id", "_bucket"]


def _bucketed(df: DataFrame, bucket_unit: str) -> DataFrame:
    # The explicit not-null filter keeps both consumers of the bucket shuffle identical,
    # so Spark reuses one exchange for the rows and their per-bucket summary.
    if "_bucket" in df.columns:
        return df
    staged = df.withColumn("_bucket", F.date_trunc(bucket_unit, F.col("start_ts")))
    return staged.where(F.col("taxi_id").isNotNull() & F.col("_bucket").isNotNull())


def _local():
    return Window.partitionBy(*KEYS).orderBy(*TRACK_ORDER)


def _by_bucket():
    return Window.partitionBy("taxi_id").orderBy("_bucket")


def with_next_row(df: DataFrame, columns, bucket_unit: str = "hour", keep_bucket: bool = False) -> DataFrame:
    """Add ``next_<c>`` for each column: its value on the taxi's next row in track order (null at the end).

    With ``keep_bucket``, the rows keep ``_bucket``, and a running count of them needs no other shuffle.
    """
    cols = list(columns)
    local = _local()
    staged = _bucketed(df, bucket_unit).withColumn("_rn", F.row_number().over(local))
    staged = staged.withColumn("_last", F.lead(F.lit(1)).over(local).isNull())
    for c in cols:
        staged = staged.withColumn(f"_lead_{c}", F.lead(c).over(local))
    firsts = staged.where(F.col("_rn") == 1).select(*KEYS, F.struct(*cols).alias("_first"))
    carry = firsts.select(*KEYS, F.lead("_first").over(_by_bucket()).alias("_next_first"))
    joined = staged.join(carry, KEYS)
    out = joined
    for c in cols:
        out = out.withColumn(
            f"next_{c}", F.when(F.col("_last"), F.col("_next_first")[c]).otherwise(F.col(f"_lead_{c}"))
        )
    return out.drop(*([] if keep_bucket else ["_bucket"]), "_rn", "_last", "_next_first", *[f"_lead_{c}" for c in cols])


def with_running_count(df: DataFrame, flag: Column, name: str, bucket_unit: str = "hour") -> DataFrame:
    """Add ``name``: how many of the taxi's rows up to and including this one have ``flag``."""
    running = _local().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = _bucketed(df, bucket_unit).withColumn("_flag", flag.cast("long"))
    staged = staged.withColumn("_flags_local", F.sum("_flag").over(running))
    before = _by_bucket().rowsBetween(Window.unboundedPreceding, -1)
    # The largest running count is the bucket's total. It needs the same columns as the rows, so both read one shuffle.
    carry = staged.groupBy(*KEYS).agg(F.max("_flags_local").alias("_flags")).select(
        *KEYS, F.coalesce(F.sum("_flags").over(before), F.lit(0)).alias("_flags_before")
    )
    return staged.join(carry, KEYS).select(
        *df.columns, (F.col("_flags_before") + F.col("_flags_local")).cast("bigint").alias(name)
    )


def vacant_runs(segments: DataFrame) -> DataFrame:
    """Empty drives from a drop-off to the taxi's next pickup, with only vacant segments between them.

    ``vacant_km`` leaves out segments that are too fast. Time gaps do not end a run.
    """
    s, e = F.col("start_status"), F.col("end_status")
    turn = ~((s == "E") & (e == "E"))
    # Speeds are added after counting, as they would otherwise be shuffled too.
    rows = with_speeds(with_running_count(segments, turn, "_run")).withColumn("_turn", turn)
    # A row other than a vacant one begins its own run and ends the one before.
    runs = F.when(F.col("_turn"), F.array(F.col("_run"), F.col("_run") - 1)).otherwise(F.array("_run"))
    placed = rows.select("*", F.posexplode(runs).alias("_ends", "_of"))
    begins, between = F.col("_turn") & (F.col("_ends") == 0), ~F.col("_turn")
    near = flat_km("start_lat", "start_lon", F.lit(AIRPORT_LAT), F.lit(AIRPORT_LON)) <= F.lit(AIRPORT_RADIUS_KM)
    dropoff = F.struct("line_id", F.col("end_ts").alias("dropoff_ts"), near.alias("from_airport"))
    found = placed.groupBy("taxi_id", "_of").agg(
        F.max(F.when(begins & (s == "M") & (e == "E"), dropoff)).alias("_dropoff"),
        F.max(F.when((F.col("_ends") == 1) & (s == "E") & (e == "M"), F.col("start_ts"))).alias("pickup_ts"),
        F.count_if(between).alias("segments"),
        F.sum(F.when(between & ~F.col("overspeed"), F.col("km")).otherwise(F.lit(0.0))).alias("vacant_km"),
    )
    return found.where(F.col("_dropoff").isNotNull() & F.col("pickup_ts").isNotNull()).select(
        "_dropoff.line_id", "taxi_id", "_dropoff.dropoff_ts", "pickup_ts", "segments", "vacant_km", "_dropoff.from_airport"
    )


def shifts(df: DataFrame, break_s: int = 4 * 3600, bucket_unit: str = "hour") -> DataFrame:
    """Split each track into shifts at breaks longer than ``break_s``.

    A row starts a shift when it is the taxi's first or its ``start_ts`` is more than
    ``break_s`` after the largest ``end_ts`` of the taxi's earlier rows. Returns one row
    per (taxi_id, shift_no) with ``shift_start, shift_end, segments, km``; the segment
    length is computed after the ordering shuffle.
    """
    local = _local()
    before_local = local.rowsBetween(Window.unboundedPreceding, -1)
    running_local = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_bucket = _by_bucket()
    before_bucket = by_bucket.rowsBetween(Window.unboundedPreceding, -1)

    staged = _bucketed(df, bucket_unit).withColumn("_prev_end_local", F.max("end_ts").over(before_local))
    bucket_max = staged.groupBy(*KEYS).agg(F.max("end_ts").alias("_bmax"))
    carry_max = bucket_max.select(*KEYS, F.max("_bmax").over(before_bucket).alias("_end_before"))
    with_max = staged.join(carry_max, KEYS)
    prev_end = F.greatest(F.col("_end_before"), F.col("_prev_end_local"))
    starts = prev_end.isNull() | (
        F.col("start_ts") > prev_end + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(break_s)))
    )
    flagged = with_max.withColumn("_start", starts.cast("long"))
    flagged = flagged.withColumn("_starts_local", F.sum("_start").over(running_local))
    bucket_starts = flagged.groupBy(*KEYS).agg(F.sum("_start").alias("_bstarts"))
    carry_starts = bucket_starts.select(
        *KEYS, F.coalesce(F.sum("_bstarts").over(before_bucket), F.lit(0)).alias("_starts_before")
    )
    numbered = flagged.join(carry_starts, KEYS).withColumn(
        "shift_no", (F.col("_starts_before") + F.col("_starts_local")).cast("bigint")
    )
    return numbered.groupBy("taxi_id", "shift_no").agg(
        F.min("start_ts").alias("shift_start"),
        F.max("end_ts").alias("shift_end"),
        F.count(F.lit(1)).alias("segments"),
        F.sum(flat_km("start_lat", "start_lon", "end_lat", "end_lon")).alias("km"),
    )
