"""Data-quality views of the raw feeds: reject counts, repeated lines, deduplication, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import where_parsed
from .activity import with_grand_total

PARSED_FIELDS = (
    "taxi_id",
    "start_ts",
    "start_lat",
    "start_lon",
    "start_status",
    "end_ts",
    "end_lat",
    "end_lon",
    "end_status",
)


def segment_reject_summary(parsed: DataFrame) -> DataFrame:
    """Lines per validation outcome ('ok' for valid) and their share of all lines."""
    counts = parsed.groupBy(F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("reject_reason")).agg(
        F.count(F.lit(1)).alias("line_count")
    )
    return with_grand_total(counts, "line_count", "_all").select(
        "reject_reason", "line_count", (F.col("line_count") / F.col("_all").cast("double")).alias("share")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts received more than once, with their id and arrival ranges."""
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def dedup_segments(valid: DataFrame) -> DataFrame:
    """Each distinct parsed segment once, represented by its smallest ``line_id``.

    The nine parsed fields are the grouping key, so copies collapse in the map-side
    partial aggregate before any shuffle.
    """
    return valid.groupBy(*PARSED_FIELDS).agg(F.min("line_id").alias("line_id")).select("line_id", *PARSED_FIELDS)


def late_arrivals_by_day(valid_with_arrival: DataFrame) -> DataFrame:
    """Per end date: segments, counts later than 1 h and 1 day, and the largest lateness."""
    lateness = F.expr("timestampdiff(SECOND, end_ts, received_at)").cast("bigint")
    staged = valid_with_arrival.select(F.to_date("end_ts").alias("end_date"), lateness.alias("_late"))
    return staged.groupBy("end_date").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("_late") > 3600).alias("late_1h"),
        F.count_if(F.col("_late") > 86400).alias("late_1d"),
        F.max("_late").alias("max_lateness_s"),
    )


def repeated_trajectories(trips: DataFrame) -> DataFrame:
    """Stored trips (taxi, date, path point by point) that occur more than once."""
    return (
        trips.groupBy("taxi_id", "trip_date", "path")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") > 1)
        .select("taxi_id", "trip_date", F.size("path").alias("points"), "copies", "first_line_id")
    )


def by_month(checked: DataFrame) -> DataFrame:
    """Each raw line once for the month in which its segment starts, and once for that in which it ends if that is another.

    ``checked`` are lines with the parse of :func:`check_segment_lines`. Lines with other faults
    stay in, those without readable times are in no month.
    """
    months = F.array_distinct(F.array(*(F.trunc(F.to_date(f"_{end}_ts"), "month") for end in ("start", "end"))))
    readable = ~F.coalesce(F.col("reject_reason").isin("field_count", "timestamp"), F.lit(False))
    return where_parsed(checked, readable).select(F.explode(months).alias("month"), "line_id", "line")
