"""Geofence cases, trip-length histogram, trajectory text and plain number rendering."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cabtrace.functions.geo import AIRPORT_LAT, AIRPORT_LON, AIRPORT_RADIUS_KM, leg_hits, legs_hit_circle, path_legs
from cabtrace.functions.text import plain_decimal
from cabtrace.operators import lengths
from cabtrace.plans.stored import stored_airport_revenue
from cabtrace.sources.endpoint_trips import load_endpoint_trips
from cabtrace.sources.trajectories import load_trajectories, parse_trajectory_lines, trajectory_text

from .fixtures import GEOFENCE_CASES, HISTOGRAM, trajectory_lines_df, trip_lines_df


def test_geofence_cases(spark):
    rows = [(s[0], s[1], e[0], e[1]) for s, e, _, _ in GEOFENCE_CASES]
    df = spark.createDataFrame(rows, "slat double, slon double, elat double, elon double")
    args = ("slat", "slon", "elat", "elon", F.lit(AIRPORT_LAT), F.lit(AIRPORT_LON), F.lit(AIRPORT_RADIUS_KM))
    got = df.select(leg_hits(*args, mode="compat").alias("c"), leg_hits(*args, mode="spec").alias("s")).collect()
    assert [(r.c, r.s) for r in got] == [(c, s) for _, _, c, s in GEOFENCE_CASES]


def test_trip_length_histogram(spark):
    parsed = load_endpoint_trips(trip_lines_df(spark))
    plausible = lengths.plausible_trips(lengths.endpoint_trip_metrics(parsed))
    got = {r.distance_km: r.trip_count for r in lengths.length_histogram(plausible).collect()}
    assert got == HISTOGRAM
    outcomes = {r.outcome: r.line_count for r in lengths.reject_summary(parsed).collect()}
    assert outcomes == {"kept": 4, "too_brief": 2, "too_far": 1, "too_slow": 1, "too_fast": 1, "number": 1}


def test_stored_trajectories_parse_and_revenue(spark):
    lines = trajectory_lines_df(spark)
    parsed = {r.line_id: r.parsed for r in parse_trajectory_lines(lines).collect()}
    assert parsed == {1: True, 2: True, 3: False, 4: True, 5: False}
    trips = load_trajectories(lines).withColumn("copies", F.lit(1).cast("bigint"))
    got = [(r.trip_date, round(r.revenue, 4), r.trip_count) for r in stored_airport_revenue(trips).collect()]
    assert got == [(dt.date(2010, 3, 1), 7.3029, 1)]


def test_bad_trajectory_lines_are_skipped(spark):
    # Made-up damaged lines: semicolon, NaN point, missing points, bad date, truncated point.
    bad = [
        "3:2012-09-01:37.1;-122.1",
        "3:2012-09-01:NaN,-122.1",
        "3:2012-09-01:",
        "3:2012-02-30:37.1,-122.1",
        "3:2012-09-01:37.1,-122.1 37.2,",
        "3:2012-09-01:37.1,-122.1:",
        "",
        "3\t",
    ]
    lines = spark.createDataFrame(list(enumerate(bad)), "line_id bigint, line string")
    assert load_trajectories(lines).count() == 0


def test_plain_decimal_is_shortest_round_trip(spark):
    rng = random.Random(11)
    values = [0.0, -0.5, 37.62131, -122.37896, 1e-05, 0.000123, 1.2345e7, 999.0, 1e16, 123456789.125, 5e-324]
    values += [rng.uniform(-180, 180) for _ in range(200)] + [rng.uniform(-1e-3, 1e-3) for _ in range(50)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for (v,), row in zip([(v,) for v in values], df.select(plain_decimal(F.col("x")).alias("s")).collect()):
        text = row.s
        assert "E" not in text and "e" not in text and "." in text
        assert float(text) == v
        assert text.split(".")[1] != ""


def test_trajectory_text_round_trip(spark):
    rows = [
        (1, dt.date(2012, 9, 1), [(37.62131, -122.37896), (1e-05, 999.0)]),
        (2, dt.date(2012, 9, 2), [(0.0, -0.5)]),
    ]
    trips = spark.createDataFrame(rows, "taxi_id int, trip_date date, path array<struct<lat:double,lon:double>>")
    text = trajectory_text(trips).withColumn("line_id", F.monotonically_increasing_id())
    back = load_trajectories(text).select("taxi_id", "trip_date", "path")
    norm = lambda df: sorted((r.taxi_id, r.trip_date, tuple((p.lat, p.lon) for p in r.path)) for r in df.collect())
    assert norm(back) == norm(trips)
    assert math.isclose(back.count(), 2)


def test_distances_of_a_leg_are_computed_once(spark):
    """One distance for each end of a leg: within array functions, Spark computes repeated expressions again."""
    legs = spark.range(1).select(path_legs(F.array(F.struct(F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon")))).alias("legs"))
    for mode in ("compat", "spec"):
        hit = legs.select(legs_hit_circle("legs", F.lit(1.0), F.lit(2.0), F.lit(1.0), mode).alias("hit"))
        assert hit._jdf.queryExecution().analyzed().expressions().toString().upper().count("COS(") == 2
