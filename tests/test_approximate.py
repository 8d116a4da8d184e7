"""Approximate queries stay within their stated error against exact brute-force answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cabtrace.plans import endpoints, inputs, segments

SCALES = ["sf0.01", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_taxis_estimate(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    exact = {
        r.d: (r.n, r.s)
        for r in inputs.valid(spark, root)
        .groupBy(F.to_date("start_ts").alias("d"))
        .agg(F.countDistinct("taxi_id").alias("n"), F.count("*").alias("s"))
        .collect()
    }
    got = {r.start_date: (r.taxis_estimate, r.segments) for r in segments.distinct_taxis_per_day_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for d, (est, segs) in got.items():
        n, s = exact[d]
        assert segs == s
        if n < 20:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_length_quantiles_rank_error(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    values = sorted(r.km for r in endpoints.plausible_endpoint_trips(spark, root).select("km").collect())
    n = len(values)
    for r in endpoints.trip_length_quantiles_approx(spark, root).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.km]
        assert ranks, "estimate must be an input value"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_speed_quantiles_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    speeds = inputs.deduplicated_speeds(spark, root).where((F.col("duration_s") > 0) & ~F.col("overspeed"))
    by_hour = {}
    for r in speeds.select(F.hour("start_ts").alias("h"), (F.col("speed_kmps") * 3600).alias("v")).collect():
        by_hour.setdefault(r.h, []).append(r.v)
    for r in segments.segment_speed_quantiles_approx(spark, root).collect():
        values = sorted(by_hour[r.hour])
        n = len(values)
        assert r.n == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r.speed_kmh, rel_tol=1e-12)]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    spots = segments.pickup_dropoff_hotspots(spark, root).where("event = 'pickup'").collect()
    total = sum(r.events for r in spots)
    true = {(r.lat_cell, r.lon_cell): r.events for r in spots}
    got = {(r.lat_cell, r.lon_cell): r.pickups_estimate for r in segments.heavy_hitter_cells_approx(spark, root).collect()}
    for cell, count in true.items():
        if count >= 0.01 * total:
            assert cell in got
    for cell, est in got.items():
        assert true[cell] >= 0.005 * total
        assert abs(est - true[cell]) <= 0.0025 * total


def test_cell_speed_map_lower_median(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    speeds = inputs.deduplicated_speeds(spark, root).where((F.col("duration_s") > 0) & ~F.col("overspeed"))
    groups = {}
    rows = speeds.select(
        F.floor(F.col("start_lat") * 100).cast("int").alias("a"),
        F.floor(F.col("start_lon") * 100).cast("int").alias("b"),
        F.hour("start_ts").alias("h"),
        "speed_kmps",
    ).collect()
    for r in rows:
        groups.setdefault((r.a, r.b, r.h), []).append(r.speed_kmps)
    got = {(r.lat_cell, r.lon_cell, r.hour): (r.segments, r.median_kmh) for r in segments.cell_speed_map(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n, median = got[key]
        assert n == len(values)
        assert median == values[math.ceil(n / 2) - 1] * 3600.0
