"""Vacant runs, repaired GPS spikes and the reports on them agree with plain loops over each track."""

import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cabtrace.functions.geo import AIRPORT_LAT, AIRPORT_LON, AIRPORT_RADIUS_KM, EARTH_RADIUS_KM
from cabtrace.operators.sessions import TRACK_ORDER
from cabtrace.operators.speeds import SEGMENT_SPEED_LIMIT_KMPS
from cabtrace.plans import endpoints, segments, trips
from math import cos, hypot, radians


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def tracks(spark, root):
    rows = sorted(segments.dedup_segments(spark, root).collect(), key=lambda r: (r.taxi_id, *[r[c] for c in TRACK_ORDER]))
    return [list(track) for _, track in groupby(rows, key=lambda r: r.taxi_id)]


def km(lat1, lon1, lat2, lon2):
    return EARTH_RADIUS_KM * hypot(radians(lat2 - lat1), cos(radians((lat1 + lat2) / 2)) * radians(lon2 - lon1))


def too_fast(a, b):
    """Whether the way from the start of segment ``a`` to the end of segment ``b`` breaks the speed limit."""
    length = km(a.start_lat, a.start_lon, b.end_lat, b.end_lon)
    seconds = abs((b.end_ts - a.start_ts).total_seconds())
    return length / seconds > SEGMENT_SPEED_LIMIT_KMPS if seconds else length > 0


def test_vacant_runs(spark, root, tracks):
    expected = {}
    for track in tracks:
        for i, r in enumerate(track):
            if (r.start_status, r.end_status) != ("M", "E"):
                continue
            j = i + 1
            while j < len(track) and (track[j].start_status, track[j].end_status) == ("E", "E"):
                j += 1
            if j < len(track) and (track[j].start_status, track[j].end_status) == ("E", "M"):
                driven = sum(km(*[s[c] for c in ("start_lat", "start_lon", "end_lat", "end_lon")]) for s in track[i + 1 : j] if not too_fast(s, s))
                near = km(r.start_lat, r.start_lon, AIRPORT_LAT, AIRPORT_LON) <= AIRPORT_RADIUS_KM
                expected[r.line_id] = (r.taxi_id, r.end_ts, track[j].start_ts, j - i - 1, round(driven, 6), near)
    got = segments.vacant_runs_between_rides(spark, root).collect()
    assert expected and len(got) == len(expected)
    assert {r.line_id: (r.taxi_id, r.dropoff_ts, r.pickup_ts, r.segments, round(r.vacant_km, 6), r.from_airport) for r in got} == expected


def test_repaired_spikes(spark, root, tracks):
    expected = {}
    for track in tracks:
        i = 0
        while i < len(track):
            a, b = track[i], track[i + 1] if i + 1 < len(track) else None
            joins = (
                b is not None
                and (a.end_ts, a.end_lat, a.end_lon, a.end_status) == (b.start_ts, b.start_lat, b.start_lon, b.start_status)
                and too_fast(a, a) and too_fast(b, b) and not too_fast(a, b)
                and (a.start_status == a.end_status or b.start_status == b.end_status)
            )
            end = b if joins else a
            expected[a.line_id] = (a.start_ts, a.start_lat, end.end_ts, end.end_lat, end.end_lon, end.end_status, joins)
            i += 2 if joins else 1
    got = segments.repair_gps_spikes(spark, root).collect()
    assert len(got) == len(expected)
    assert {r.line_id: (r.start_ts, r.start_lat, r.end_ts, r.end_lat, r.end_lon, r.end_status, r.repaired) for r in got} == expected


def test_new_reports_add_up_to_the_old(spark, root):
    total = trips.total_airport_revenue(spark, root).first()
    hours = trips.airport_revenue_by_hour(spark, root).collect()
    assert sum(r.trips for r in hours) == total.trip_count
    assert sum(r.revenue for r in hours) == pytest.approx(total.revenue)

    daily = {r.trip_date: r.revenue for r in trips.daily_airport_revenue_spec(spark, root).collect()}
    repaired = trips.airport_revenue_after_repair(spark, root).collect()
    assert {r.trip_date: r.raw_revenue for r in repaired if r.raw_trips} == pytest.approx(daily)

    months = endpoints.trip_length_report_by_month(spark, root)
    bins = {r.distance_km: r.n for r in months.groupBy("distance_km").agg(F.sum("trip_count").alias("n")).collect()}
    plausible = endpoints.plausible_endpoint_trips(spark, root).groupBy("distance_km").count()
    assert bins == {r.distance_km: r["count"] for r in plausible.collect()}
    assert all(r.share == pytest.approx(1) for r in months.groupBy("month").agg(F.sum("share").alias("share")).collect())
