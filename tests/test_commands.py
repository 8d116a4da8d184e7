"""The commands on plain text, on input without trips, and edge values that once stopped a query."""

import os

import pytest
from pyspark.sql import functions as F

from cabtrace.functions.geo import grid_cell
from cabtrace.functions.text import parse_int32, parse_wall_clock
from cabtrace.operators.activity import distinct_taxis_per_day, fleet_hourly_occupancy
from cabtrace.plans import commands, trips


def test_ride_revenue_from_text_equals_query(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{root}/segment_lines.parquet").select("line").write.text(f"{scratch}/lines")
    result = commands.ride_revenue_report(spark, f"{scratch}/lines", f"{scratch}/trips", f"{scratch}/revenue")
    got = {r.trip_date: r.revenue for r in result.report.collect()}
    assert got == pytest.approx({r.trip_date: r.revenue for r in trips.daily_airport_revenue(spark, root).collect()})
    stored = spark.read.parquet(f"{scratch}/trips")
    files = stored.select("trip_date", F.input_file_name().alias("f")).distinct().groupBy("trip_date").count()
    assert files.agg(F.max("count")).first()[0] <= 2
    with pytest.raises(FileExistsError):
        commands.ride_revenue_report(spark, f"{scratch}/lines", f"{scratch}/trips", f"{scratch}/revenue")


def test_trip_length_from_text_equals_table(spark, data_root, scratch):
    table = os.path.join(data_root, "sf0.001", "trip_lines.parquet")
    spark.read.parquet(table).select("line").write.text(f"{scratch}/lines")
    reports = [commands.trip_length_report(spark, path, f"{scratch}/{i}").report.collect() for i, path in enumerate((table, f"{scratch}/lines"))]
    assert reports[0] == reports[1] and reports[0]


def test_input_without_trips_gives_an_empty_report(spark, scratch):
    spark.createDataFrame([("not a segment",)], "line string").write.text(f"{scratch}/lines")
    assert commands.ride_revenue_report(spark, f"{scratch}/lines", f"{scratch}/trips", f"{scratch}/revenue").report.collect() == []


def test_far_off_coordinates_have_no_cell(spark):
    row = spark.range(1).select(grid_cell(F.lit(3e9)).alias("far"), grid_cell(F.lit(37.625)).alias("near")).first()
    assert (row.far, row.near) == (None, 3762)


def test_trailing_line_feed_is_rejected(spark):
    row = spark.range(1).select(parse_int32(F.lit("12\n")), parse_wall_clock(F.lit("2012-09-01 00:00:00\n"))).first()
    assert tuple(row) == (None, None)


def test_hours_follow_the_wall_clock(spark):
    rows = spark.sql("SELECT 1 taxi_id, 'M' start_status, 'M' end_status, 60 duration_s, TIMESTAMP_NTZ '2010-03-14 02:30:05' start_ts")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert str(fleet_hourly_occupancy(rows).first().hour) == "2010-03-14 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_days_with_few_taxis_are_exact(spark):
    rows = spark.range(19 * 500).selectExpr("id % 19 * 7919 + id div 19 taxi_id", "timestampadd(DAY, id div 19, TIMESTAMP_NTZ '2012-01-01 00:00:00') start_ts")
    assert {r.taxis_estimate for r in distinct_taxis_per_day(rows).collect()} == {19}
