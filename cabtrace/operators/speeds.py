"""Per-segment length, duration, speed and the overspeed rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import flat_km

# Segment speed above which a trip is voided: 0.056 km/s (201.6 km/h), the compat default.
SEGMENT_SPEED_LIMIT_KMPS = 0.056
# The written specification's limit: 200 km/h.
SPEC_SPEED_LIMIT_KMPS = 200.0 / 3600.0


def segment_km() -> Column:
    return flat_km("start_lat", "start_lon", "end_lat", "end_lon")


def abs_duration_s() -> Column:
    """Whole seconds between the two fixes, reversed times allowed."""
    return F.abs(F.expr("timestampdiff(SECOND, start_ts, end_ts)")).cast("bigint")


def overspeed_flag(km: Column, duration_s: Column, limit_kmps: float | Column) -> Column:
    """Faster than the limit, or moving in zero seconds; a zero-second, zero-length segment is not."""
    limit = limit_kmps if isinstance(limit_kmps, Column) else F.lit(float(limit_kmps))
    return F.when(duration_s > 0, (km / duration_s.cast("double")) > limit).otherwise(km > F.lit(0.0))


def with_speeds(segments: DataFrame, limit_kmps: float = SEGMENT_SPEED_LIMIT_KMPS) -> DataFrame:
    """Add ``km``, ``duration_s``, ``speed_kmps`` (null at zero seconds) and ``overspeed``."""
    staged = segments.withColumns({"km": segment_km(), "duration_s": abs_duration_s()})
    return staged.withColumns(
        {
            "speed_kmps": F.when(F.col("duration_s") > 0, F.col("km") / F.col("duration_s").cast("double")),
            "overspeed": overspeed_flag(F.col("km"), F.col("duration_s"), limit_kmps),
        }
    )


def segment_speeds(valid: DataFrame, limit_kmps: float = SEGMENT_SPEED_LIMIT_KMPS) -> DataFrame:
    """``line_id, taxi_id, km, duration_s, speed_kmps, overspeed`` for every valid segment."""
    return with_speeds(valid, limit_kmps).select("line_id", "taxi_id", "km", "duration_s", "speed_kmps", "overspeed")


def overspeed_segments(valid: DataFrame, limit_kmps: float = SEGMENT_SPEED_LIMIT_KMPS) -> DataFrame:
    """Valid segments whose implied speed is implausible, with the speed in km/h."""
    return (
        with_speeds(valid, limit_kmps)
        .where("overspeed")
        .select(
            "line_id",
            "taxi_id",
            "start_ts",
            "km",
            "duration_s",
            (F.col("speed_kmps") * F.lit(3600.0)).alias("speed_kmh"),
        )
    )
