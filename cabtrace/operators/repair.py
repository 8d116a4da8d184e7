"""Mending of tracks that are broken by a single faulty GPS fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import flat_km
from .speeds import SEGMENT_SPEED_LIMIT_KMPS, overspeed_flag
from .tracks import TRACK_ORDER, with_next_row, with_running_count

END_COLUMNS = ("end_ts", "end_lat", "end_lon", "end_status")
FIXES = ("start_ts", "start_lat", "start_lon", "start_status", *END_COLUMNS)


def _overspeed(first: str, last: str):
    """Whether moving between two fixes, given by their column prefixes, breaks the speed limit."""
    km = flat_km(f"{first}_lat", f"{first}_lon", f"{last}_lat", f"{last}_lon")
    seconds = F.abs(F.expr(f"timestampdiff(SECOND, {first}_ts, {last}_ts)"))
    return overspeed_flag(km, seconds, SEGMENT_SPEED_LIMIT_KMPS)


def repair_spikes(segments: DataFrame) -> DataFrame:
    """Segments with each faulty fix between two plausible ones taken out, and the flag ``repaired``.

    Two successive segments become one if they share the fix between them, both are too fast,
    the way from the first start to the last end is not, and at most one changes status. Rows
    are joined in track order, each once; all others stay as they are.
    """
    rows = with_next_row(segments, FIXES, keep_bucket=True)
    shared = F.lit(True)
    for part in ("ts", "lat", "lon", "status"):
        shared = shared & (F.col(f"end_{part}") == F.col(f"next_start_{part}"))
    one_change = (F.col("start_status") == F.col("end_status")) | (F.col("next_start_status") == F.col("next_end_status"))
    faulty = _overspeed("start", "end") & _overspeed("next_start", "next_end") & ~_overspeed("start", "next_end")
    rows = rows.withColumn("_joins", F.coalesce(shared & one_change & faulty, F.lit(False)))
    # A stretch is a series of rows that could each join the next, up to the first that cannot.
    rows = with_running_count(rows, ~F.col("_joins"), "_ended")
    rows = rows.withColumn("_stretch", F.col("_ended") - (~F.col("_joins")).cast("long"))
    place = F.row_number().over(Window.partitionBy("taxi_id", "_stretch").orderBy(*TRACK_ORDER))
    kept = rows.withColumn("_place", place).where(F.col("_place") % 2 == 1)
    ends = {c: F.when(F.col("_joins"), F.col(f"next_{c}")).otherwise(F.col(c)) for c in END_COLUMNS}
    return kept.select(
        "line_id", "taxi_id", "start_ts", "start_lat", "start_lon", "start_status",
        *[end.alias(c) for c, end in ends.items()], F.col("_joins").alias("repaired"),
    )
