"""Ordering of each taxi's track and numbering of its trips.

Each taxi's segments are put in time order and every row gets its position ``seq``,
its transition ``kind`` and the running ``trip_no``. Doing this with one window per
taxi would put a whole taxi in one task, and a single tracker id can carry a large
share of all rows. The track is therefore cut into time buckets (``start_ts``
truncated to ``bucket_unit``), which keep the global order because the order starts
with ``start_ts``:

1. a window per (taxi, bucket) gives local positions and local trip openings;
2. a per-bucket summary (a few numbers per bucket) is scanned per taxi in bucket
   order to give each bucket its carry: rows and openings before it, and whether the
   row just before it was a drop-off;
3. the carries are joined back on (taxi, bucket).

Only the bucket summaries are grouped per taxi, and they grow with time span, not
with row count. Adaptive execution broadcasts the summary when it is small.

Rows and summary read the same shuffle: every segment column is an ordering key, so
both need exactly the same columns from it and Spark reuses the exchange. Columns
derived from a segment (speeds) are therefore added after numbering, not before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie-breaking order of a taxi's segments: times first, then statuses, coordinates, line id.
TRACK_ORDER = (
    "start_ts",
    "end_ts",
    "start_status",
    "end_status",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "line_id",
)


def transition_kind():
    """'pickup' (E to M), 'dropoff' (M to E), 'ride' (equal statuses) or 'other'."""
    s, e = F.col("start_status"), F.col("end_status")
    return (
        F.when((s == "E") & (e == "M"), F.lit("pickup"))
        .when((s == "M") & (e == "E"), F.lit("dropoff"))
        .when(s == e, F.lit("ride"))
        .otherwise(F.lit("other"))
    )


def number_trips(
    segments: DataFrame,
    open_after_dropoff: bool = False,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Add ``kind``, ``seq``, ``opens`` and ``trip_no`` to a taxi-keyed segment table.

    A row opens a trip when it is the taxi's first row or a pickup, and also, with
    ``open_after_dropoff``, when the row before it is a drop-off. ``trip_no`` counts the
    openings of the taxi up to and including the row. Time gaps never split a trip.
    """
    base = segments.withColumn("kind", transition_kind()).withColumn(
        "_bucket", F.date_trunc(bucket_unit, F.col("start_ts"))
    )
    # Stated here so that both consumers of the shuffle carry the same filter (the join
    # would otherwise add it to one side only, and the two subplans would differ).
    base = base.where(F.col("taxi_id").isNotNull() & F.col("_bucket").isNotNull())
    local = Window.partitionBy("taxi_id", "_bucket").orderBy(*TRACK_ORDER)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    opens_local = F.col("kind") == "pickup"
    if open_after_dropoff:
        opens_local = opens_local | F.coalesce(F.lag("kind").over(local) == "dropoff", F.lit(False))
    staged = base.withColumn("_rn", F.row_number().over(local)).withColumn("_open", opens_local)
    staged = staged.withColumn("_cum", F.sum(F.col("_open").cast("long")).over(running))

    summary = staged.groupBy("taxi_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_open").cast("long")).alias("_opens"),
        F.max(F.when(F.col("_rn") == 1, F.col("_open"))).alias("_first_open"),
        F.max_by("kind", "_rn").alias("_last_kind"),
    )
    by_bucket = Window.partitionBy("taxi_id").orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    first_opens = F.col("_rows_before") == 0
    if open_after_dropoff:
        first_opens = first_opens | F.coalesce(F.lag("_last_kind").over(by_bucket) == "dropoff", F.lit(False))
    carried = carried.withColumn("_extra", (first_opens & ~F.col("_first_open")).cast("long"))
    carried = carried.withColumn(
        "_opens_before",
        F.coalesce(F.sum(F.col("_opens") + F.col("_extra")).over(before), F.lit(0)),
    ).select("taxi_id", "_bucket", "_rows_before", "_extra", "_opens_before")

    joined = staged.join(carried, ["taxi_id", "_bucket"])
    return joined.select(
        *[c for c in segments.columns],
        "kind",
        (F.col("_rows_before") + F.col("_rn")).cast("bigint").alias("seq"),
        (F.col("_open") | ((F.col("_rn") == 1) & (F.col("_extra") == 1))).alias("opens"),
        (F.col("_opens_before") + F.col("_cum") + F.col("_extra")).cast("bigint").alias("trip_no"),
    )


def trip_sessions(occupied: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """``line_id, taxi_id, seq, kind, opens, trip_no`` of the compat numbering."""
    return number_trips(occupied, bucket_unit=bucket_unit).select(
        "line_id", "taxi_id", "seq", "kind", "opens", "trip_no"
    )
