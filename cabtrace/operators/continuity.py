"""Segments of one vehicle in a row: unbroken tracks, and positions between the ends of a segment."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_folder
from .components import connected_components

# Segments that one Arrow batch holds at least.
BATCH_ROWS = 10_000

# Over a longer segment, the way between its ends is unknown.
LONGEST_KNOWN_S = 3600


def _tracks_of_hours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the segments of each taxi and hour, which come one after another, that share a fix; a track is named by its smallest line."""
    group, track, at, rows, done = None, {}, {}, [], []

    def first(line: int) -> int:
        while track[line] != line:
            track[line] = line = track[track[line]]
        return line

    def closed() -> list:
        return [(line, taxi, first(line), own, crosses) for line, taxi, own, crosses in rows]

    def packed(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_()))], ["line_id", "taxi_id", "track_id", "own", "crosses"])

    for batch in batches:
        for taxi, hour, line, own, crosses, *ends in zip(*(c.to_pylist() for c in batch.columns)):
            if (taxi, hour) != group:
                done += closed()
                group, track, at, rows = (taxi, hour), {}, {}, []
                if len(done) >= BATCH_ROWS:
                    yield packed(done)
                    done = []
            track.setdefault(line, line)
            rows.append((line, taxi, own, crosses))
            for fix in (tuple(ends[:3]), tuple(ends[3:])):
                low, high = sorted((first(line), first(at.setdefault(fix, line))))
                track[high] = low
    done += closed()
    if done:
        yield packed(done)


def continuous_tracks(segments: DataFrame) -> DataFrame:
    """Link distinct segments that share a fix: taxi, time and position of one of their ends.

    Tracks are first joined within each hour of a taxi. A segment that reaches into another hour
    counts in both, so only these few segments are left as links between the tracks of the hours.
    Returns ``line_id``, ``taxi_id`` and ``track_id``, the smallest ``line_id`` of the track.
    """
    spark = segments.sparkSession
    micros = [F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {e}_ts)") for e in ("start", "end")]
    hours = [F.floor(m / F.lit(3_600_000_000)) for m in micros]
    ends = [c for e, m in zip(("start", "end"), micros) for c in (m.alias(f"{e}_at"), F.col(f"{e}_lat"), F.col(f"{e}_lon"))]
    rows = segments.select("taxi_id", F.explode(F.array_distinct(F.array(*hours))).alias("hour"), "line_id", hours[0].alias("own"), (hours[0] != hours[1]).alias("crosses"), *ends)
    rows = rows.withColumn("own", F.col("own") == F.col("hour"))
    folder = fresh_folder(spark, "tracks-of-hours")
    placed = rows.repartition("taxi_id", "hour").sortWithinPartitions("taxi_id", "hour")
    placed.mapInArrow(_tracks_of_hours, "line_id bigint, taxi_id int, track_id bigint, own boolean, crosses boolean").write.parquet(folder)
    stored = spark.read.parquet(folder)
    tracks = connected_components(stored.where("crosses").select(F.col("track_id").alias("a"), F.col("line_id").alias("b")))
    joined = stored.where("own").join(tracks.withColumnRenamed("node", "track_id"), "track_id", "left")
    return joined.select("line_id", "taxi_id", F.coalesce("component", "track_id").alias("track_id"))


def positions_by_minute(speeds: DataFrame) -> DataFrame:
    """Where each segment's taxi was at every full minute from its start to before its end, on the straight line between both.

    ``speeds`` are segments with ``duration_s`` and ``overspeed``. Segments that end before they
    start, last over an hour or are too fast to be true give no positions.
    """
    seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {})"
    known = speeds.where((F.col("end_ts") > F.col("start_ts")) & ~F.col("overspeed") & (F.col("duration_s") <= LONGEST_KNOWN_S))
    timed = known.withColumn("_from", F.expr(seconds.format("start_ts"))).withColumn("_to", F.expr(seconds.format("end_ts")))
    first, last = F.ceil(F.col("_from") / 60), F.ceil(F.col("_to") / 60) - 1
    minutes = timed.where(first <= last).withColumn("_minute", F.explode(F.sequence(first, last)))
    share = (F.col("_minute") * 60 - F.col("_from")) / F.col("duration_s")
    return minutes.select(
        "line_id",
        F.expr("timestampadd(MINUTE, _minute, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("position_ts"),
        "taxi_id",
        *((F.col(f"start_{x}") + share * (F.col(f"end_{x}") - F.col(f"start_{x}"))).alias(x) for x in ("lat", "lon")),
        F.col("start_status").alias("status"),
    )
