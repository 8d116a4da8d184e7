"""Merging new lines into stored trips: each line is parsed as few times as the job needs."""

import os

from pyspark.sql import functions as F

from cabtrace.plans.commands import trips_table_rebuild
from cabtrace.plans.incremental import merge_late_segments, taxis_of
from cabtrace.sources.segments import valid_segments
from cabtrace.tables import read_table


def counted(lines, seen):
    """``lines`` that count how often their text is read."""

    def read(line):
        seen.add(1)
        return line

    return lines.withColumn("line", F.udf(read, "string")("line"))


def trips(table):
    return sorted(map(str, table.select("taxi_id", "trip_no", "trip_date", "path").collect()))


def test_late_lines_are_parsed_once_to_find_their_taxis(spark, data_root, scratch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "segment_lines")
    times = sorted(r.received_at for r in lines.select("received_at").collect())
    t0, t1 = times[len(times) * 9 // 10], times[-1]
    trips_table_rebuild(spark, lines.where(F.col("received_at") <= F.lit(t0)), f"{scratch}/trips")
    seen = spark.sparkContext.accumulator(0)
    late = lines.where(F.col("received_at") > F.lit(t0))
    taxis = taxis_of(valid_segments(counted(late, seen)))
    assert taxis.count() == len(taxis.collect()) > 0
    assert seen.value == late.count()
    merged = merge_late_segments(spark, lines, f"{scratch}/trips", t0, t1)
    whole = trips_table_rebuild(spark, lines, f"{scratch}/whole")
    assert trips(merged.report) == trips(whole.report)
