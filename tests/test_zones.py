"""Zone operators find the same trips and segments as a test of every pair."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cabtrace.functions.geo import flat_km, leg_hits_circle_spec, path_touches_circle
from cabtrace.operators import fences
from cabtrace.operators.pricing import fare, with_legs

ZONES = "fence_id bigint, name string, center_lat double, center_lon double, radius_km double"
DAY = dt.date(2010, 5, 1)


@pytest.fixture(scope="module")
def zones(spark):
    rng = random.Random(1)
    rows = [(i, f"z{i}", rng.uniform(37.6, 37.9), rng.uniform(-122.6, -122.3), rng.choice([0.1, 0.4, 2.0])) for i in range(1200)]
    rows += [(2000, "polar", 89.97, 10.0, 10.0), (2001, "large", 30.0, -100.0, 3000.0), (2002, "far", -60.0, 179.0, 40.0),
             (2003, "unknown size", 37.7, -122.4, None), (2004, "edge", 88.99, -20.0, 30.0)]
    return spark.createDataFrame(rows, ZONES).cache()


@pytest.fixture(scope="module")
def trips(spark):
    rng = random.Random(2)
    rows = []
    for i in range(150):
        lat, lon, path = rng.uniform(37.6, 37.9), rng.uniform(-122.6, -122.3), []
        for _ in range(rng.choice([1, 2, 12])):
            path.append((lat, lon))
            lat, lon = lat + rng.gauss(0, 0.01), lon + rng.gauss(0, 0.01)
        rows.append((i, DAY, path, rng.choice([1, 2])))
    rows += [
        (900, DAY, [(37.7, -122.4), (52.0, 4.0)], 1),
        (901, DAY, [(89.99, -170.0), (89.98, -150.0)], 1),
        (902, DAY, [(-60.1, 178.9)], 1),
        (903, DAY, [(37.7, -122.4), (3e9, -122.4)], 1),
        (904, DAY, [(88.9, -21.0), (89.1, -19.0)], 1),
        (905, DAY, [(37.7, -122.4), (37.7, -122.4)], 3),
    ]
    rows += rows[:2]
    return spark.createDataFrame(rows, "trip_no bigint, trip_date date, path array<struct<lat:double,lon:double>>, copies bigint").cache()


def test_revenue_of_many_zones(spark, zones, trips):
    passing = with_legs(trips).join(zones, path_touches_circle("path", "legs", "center_lat", "center_lon", "radius_km"))
    expected = {r.fence_id: (r.trips, pytest.approx(r.revenue)) for r in passing.groupBy("fence_id").agg(
        F.sum("copies").alias("trips"), F.sum(fare(F.col("path_km")) * F.col("copies")).alias("revenue")).collect()}
    got = fences.fence_revenue(trips, zones).collect()
    assert {2000, 2001, 2002, 2004} <= expected.keys()
    assert len(got) == zones.count()
    assert {r.fence_id: (r.trips, r.revenue) for r in got if r.trips} == expected
    assert {(r.trips, r.revenue) for r in got if r.fence_id not in expected} == {(0, 0.0)}


def test_rides_that_enter_and_leave(spark, zones, trips):
    unique = trips.dropDuplicates(["trip_no"])
    legs = with_legs(unique).select("trip_no", F.explode("legs").alias("leg")).join(zones)
    start = flat_km("leg.start_lat", "leg.start_lon", "center_lat", "center_lon")
    end = flat_km("leg.end_lat", "leg.end_lon", "center_lat", "center_lon")
    hits = legs.where(leg_hits_circle_spec(F.col("leg.km"), start, end, F.col("radius_km")))
    expected = hits.groupBy("fence_id").agg(
        F.countDistinct(F.when(start > F.col("radius_km"), F.col("trip_no"))).alias("entering"),
        F.countDistinct(F.when(end > F.col("radius_km"), F.col("trip_no"))).alias("leaving"),
    ).where("entering + leaving > 0")
    got = fences.fence_crossings(unique, zones).cache()
    assert set(got.select("fence_id", "entering", "leaving").collect()) == set(expected.collect())
    assert {r.trip_date for r in got.collect()} == {DAY}


def test_legs_meet_only_zones_near_them(spark):
    """A large zone far away must not pair short legs with small zones that they cannot touch."""
    path = "trip_no bigint, trip_date date, path array<struct<lat:double,lon:double>>"
    trips = spark.createDataFrame([(1, DAY, [(37.7, -122.4), (37.701, -122.4)]), (2, DAY, [(37.8, -122.4), (37.801, -122.4)])], path)
    zones = spark.createDataFrame([(1, "small", 37.7, -122.4, 0.05), (2, "large", 10.0, 10.0, 40.0)], ZONES)
    met = fences._legs_near_fences(trips, zones, ["trip_no"]).select("trip_no", "fence_id").distinct().collect()
    assert [tuple(r) for r in met] == [(1, 1)]


def test_time_inside_zones(spark, zones, trips):
    legs = with_legs(trips.dropDuplicates(["trip_no"])).select("trip_no", F.posexplode("legs").alias("pos", "leg")).select(
        F.col("trip_no").alias("taxi_id"), "leg.*", F.lit("E").alias("start_status"), F.lit("E").alias("end_status"),
        F.lit(dt.datetime(2010, 5, 1, 8)).cast("timestamp_ntz").alias("start_ts"), F.lit(60).alias("duration_s"))
    inside = legs.join(zones, (flat_km("start_lat", "start_lon", "center_lat", "center_lon") <= F.col("radius_km"))
                       & (flat_km("end_lat", "end_lon", "center_lat", "center_lon") <= F.col("radius_km")))
    expected = inside.groupBy("fence_id").agg(F.countDistinct("taxi_id").alias("taxis"), F.sum("duration_s").alias("vacant_s"))
    got = fences.fence_dwell_times(legs, zones).select("fence_id", "taxis", "vacant_s")
    assert set(got.collect()) == set(expected.collect())


def test_no_zones(spark, zones, trips):
    none = zones.where("fence_id < 0")
    assert fences.fence_revenue(trips, none).collect() == []
    assert fences.fence_crossings(trips, none).collect() == []
