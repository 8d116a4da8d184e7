"""Tracks, areas, shareable rides, monthly and stored datasets compared with plain loops over the same rows."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabtrace.operators import activity, areas, continuity, lengths, sharing
from cabtrace.plans import commands, endpoints, inputs, segments, trips
from cabtrace.sources import dated
from cabtrace.sources.endpoint_trips import load_endpoint_trips

EPOCH = dt.datetime(1970, 1, 1)
KM = 6371.009


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def flat_km(a, b):
    turn = math.cos(math.radians((a[0] + b[0]) / 2)) * math.radians(b[1] - a[1])
    return KM * math.hypot(math.radians(b[0] - a[0]), turn)


def groups(links, nodes):
    """The smallest node that each node reaches."""
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            top[n] = n = top[top[n]]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_tracks(rows):
    at = defaultdict(list)
    for r in rows:
        for fix in ((r.start_ts, r.start_lat, r.start_lon), (r.end_ts, r.end_lat, r.end_lon)):
            at[r.taxi_id, fix].append(r.line_id)
    return groups([(ids[0], i) for ids in at.values() for i in ids], [r.line_id for r in rows])


def test_tracks_match_plain_search(spark, root):
    want = plain_tracks(inputs.deduplicated(spark, root).collect())
    got = {r.line_id: r.track_id for r in segments.continuous_tracks(spark, root).collect()}
    assert got == want and len(set(want.values())) < len(want)


def test_a_long_track_in_any_order(spark):
    """Ten thousand made-up segments in a row, whose ids have nothing to do with their order."""
    rows = spark.range(1, 10_001).selectExpr(
        "id * 7919 % 10007 line_id", "1 taxi_id",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2012-01-01 00:00:00') start_ts", "1D start_lat", "2D start_lon",
        "timestampadd(MINUTE, id + 1, TIMESTAMP_NTZ'2012-01-01 00:00:00') end_ts", "1D end_lat", "2D end_lon",
    )
    found = continuity.continuous_tracks(rows).agg(F.count("*").alias("n"), F.min("track_id").alias("low"), F.max("track_id").alias("high")).first()
    assert (found.n, found.low, found.high) == (10_000, 1, 1)


def test_only_segments_between_hours_are_links(spark, monkeypatch):
    """180 made-up segments of a minute each, all in one row: three hours, so two segments link them."""
    rows = spark.range(180).selectExpr(
        "id + 1 line_id", "CAST(1 AS int) taxi_id",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2012-01-01 00:00:00') start_ts", "1D start_lat", "2D start_lon",
        "timestampadd(MINUTE, id + 1, TIMESTAMP_NTZ'2012-01-01 00:00:00') end_ts", "1D end_lat", "2D end_lon",
    )
    seen, search = [], continuity.connected_components
    monkeypatch.setattr(continuity, "connected_components", lambda links: seen.append(links.count()) or search(links))
    assert {r.track_id for r in continuity.continuous_tracks(rows).collect()} == {1}
    # Each counts in both of its hours; the last one ends in a fourth hour.
    assert seen == [6]


def test_positions_match_plain_loop(spark, root):
    want = []
    for r in inputs.deduplicated_speeds(spark, root).collect():
        if r.end_ts <= r.start_ts or r.overspeed or r.duration_s > 3600:
            continue
        at = r.start_ts.replace(second=0)
        while at < r.end_ts:
            if at >= r.start_ts:
                share = (at - r.start_ts).total_seconds() / r.duration_s
                lat, lon = (a + share * (b - a) for a, b in ((r.start_lat, r.end_lat), (r.start_lon, r.end_lon)))
                want.append((r.line_id, at, r.taxi_id, pytest.approx(lat), pytest.approx(lon), r.start_status))
            at += dt.timedelta(minutes=1)
    got = sorted(tuple(r) for r in segments.fleet_positions_by_minute(spark, root).collect())
    assert got == sorted(want, key=lambda w: w[:2]) and got


def plain_areas(points):
    counts = Counter((math.floor(a * 1000), math.floor(o * 1000)) for a, o in points if abs(a) <= 90 and abs(o) <= 180)
    total = sum(counts.values())
    around = lambda c: [(c[0] + i, c[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    busy = {c for c in counts if sum(counts.get(x, 0) for x in around(c)) * 1000 >= total}
    found = defaultdict(list)
    for cell, first in groups([(c, x) for c in busy for x in around(c) if x in busy], busy).items():
        found[first].append(counts[cell])
    return sorted((*first, len(ns), sum(ns)) for first, ns in found.items())


def test_areas_match_plain_search(spark, root):
    pickups = activity.pickup_dropoff_events(inputs.deduplicated(spark, root)).where("event = 'pickup'").select("lat", "lon")
    # Made-up pickups: a diagonal of busy cells, a lone cell, one beyond the pole, and many that are far apart.
    made_up = [(10.0005 + i / 1000, 20.0005 - i / 1000) for i in range(12) for _ in range(9)] + [(-0.0005, -0.0005)] * 7 + [(95.0, 0.0)] * 9
    made_up += [(30 + i / 50, 40.0) for i in range(2_000)]
    for rows in (pickups, spark.createDataFrame(made_up, "lat double, lon double")):
        got = sorted(tuple(r) for r in areas.busy_areas(rows).select("lat_cell", "lon_cell", "cells", "pickups").collect())
        assert got == plain_areas([tuple(r) for r in rows.collect()]) and got
    assert areas.busy_areas(pickups.limit(0)).collect() == []


def test_shareable_rides_match_all_pairs(spark, root):
    real = trips.shareable_rides(spark, root)
    rides = inputs.spec_trip_ends(spark, root)
    # The same rides again, as if other taxis had driven them a little later and to the side.
    moved = rides.withColumns({"taxi_id": F.col("taxi_id") + 1000, "start_epoch": F.col("start_epoch") + F.col("trip_no") % 5 * 200, "start_lon": F.col("start_lon") + 0.01 * (F.col("trip_no") % 3 - 1)})
    for table, got in ((rides, real), (rides.union(moved), None)):
        rows, want = table.collect(), []
        for a in rows:
            for b in rows:
                wait = b.start_epoch - a.start_epoch
                if a.taxi_id == b.taxi_id or not 0 <= wait <= 600 or (wait == 0 and a.taxi_id > b.taxi_id):
                    continue
                if flat_km((a.start_lat, a.start_lon), (b.start_lat, b.start_lon)) <= 1 and flat_km((a.end_lat, a.end_lon), (b.end_lat, b.end_lon)) <= 1:
                    want.append((a.taxi_id, a.trip_no, b.taxi_id, b.trip_no, wait, min(a.path_km, b.path_km)))
        got = got or sharing.shareable_rides(table)
        assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert want


def test_endpoint_trips_are_read_back(spark, root, scratch):
    trips_ = commands.endpoint_trip_dataset(spark, root, f"{scratch}/trips")
    lines = spark.read.text(f"{scratch}/trips").select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    columns = ["taxi_id", "start_epoch", "start_lat", "start_lon", "end_epoch", "end_lat", "end_lon"]
    back = load_endpoint_trips(lines)
    assert back.where("reject_reason IS NOT NULL").count() == 0
    assert sorted(map(tuple, back.select(columns).collect())) == sorted(map(tuple, trips_.select(columns).collect()))
    # Each time and place is an end of one of the taxi's segments.
    ends = {(r.taxi_id, (ts - EPOCH).total_seconds(), lat, lon) for r in inputs.valid(spark, root, strict=True).collect()
            for ts, lat, lon in ((r.start_ts, r.start_lat, r.start_lon), (r.end_ts, r.end_lat, r.end_lon))}
    rows = trips_.collect()
    assert rows and all({(r.taxi_id, r.start_epoch, r.start_lat, r.start_lon), (r.taxi_id, r.end_epoch, r.end_lat, r.end_lon)} <= ends for r in rows)


def test_months_hold_unchanged_lines(spark, root, scratch):
    lines = spark.read.parquet(f"{root}/segment_lines.parquet")
    over = "1,'2012-01-31 23:59:00',x,1,'M','2012-02-01 00:01:00',1,1,'q'"  # made up: bad place and status, good times
    lines = lines.select("line_id", "line").union(spark.createDataFrame([(-1, over)], "line_id bigint, line string"))
    got = [(str(r.month), r.line_id, r.line) for r in commands.monthly_segment_datasets(spark, lines, f"{scratch}/months").collect()]
    want = []
    for r in lines.join(segments.load_segments(spark, root).select("line_id", "reject_reason"), "line_id", "left").collect():
        if r.reject_reason not in ("field_count", "timestamp"):
            fields = r.line.replace("'", "").split(",")
            want += [(f"{m}-01", r.line_id, r.line) for m in {fields[1][:7], fields[5][:7]}]
    assert sorted(got) == sorted(want)
    stored = spark.read.text(f"{scratch}/months").selectExpr("CAST(month AS STRING) month", "value").collect()
    assert Counter(map(tuple, stored)) == Counter((m, line) for m, _, line in got)


def test_sketches_of_taxis(spark, root, scratch):
    lines, table = spark.read.parquet(f"{root}/segment_lines.parquet"), f"{scratch}/sketches"
    commands.update_taxi_sketches(spark, lines.where("line_id % 2 = 0"), table)
    got = activity.rolling_taxis(commands.update_taxi_sketches(spark, lines.where("line_id % 2 = 1"), table)).collect()
    seen = defaultdict(set)
    for r in inputs.valid(spark, root).select("taxi_id", F.to_date("start_ts").alias("day")).distinct().collect():
        seen[r.day].add(r.taxi_id)
    assert dated.parts(spark, table) == sorted(map(str, seen))
    for r in got:
        for days, estimate in ((7, r.taxis_7d), (28, r.taxis_28d)):
            exact = len(set().union(*(seen[d] for d in list(seen) if 0 <= (r.end_date - d).days < days)))
            assert estimate == exact if exact < 20 else abs(estimate - exact) <= 0.05 * exact
    assert {r.end_date for r in got} == set(seen)


def test_revenue_resumes_from_either_form_of_stored_trips(spark, root, scratch):
    want = {r.trip_date: r.revenue for r in trips.daily_airport_revenue(spark, root).collect()}
    lines = f"{root}/segment_lines.parquet"
    commands.ride_revenue_report(spark, lines, f"{scratch}/table", f"{scratch}/r1")
    whole = commands.ride_revenue_text(spark, lines, f"{scratch}/text", f"{scratch}/r2")
    assert whole.counts["skipped_lines"] == 0 and whole.counts["rejects"]["ok"] > 0
    for form in ("table", "text"):
        again = commands.revenue_from_stored_trajectories(spark, f"{scratch}/{form}", f"{scratch}/again-{form}").report
        assert {r.trip_date: r.revenue for r in again.collect()} == pytest.approx(want)
        text = [f for f in os.listdir(f"{scratch}/again-{form}") if f.startswith("part-")]
        with open(f"{scratch}/again-{form}/{text[0]}") as file:
            dates = [line.split("\t")[0] for line in file]
        assert len(text) == 1 and dates == [str(d) for d in sorted(want)]
    with pytest.raises(ValueError, match="neither trips nor lines"):
        commands.revenue_from_stored_trajectories(spark, f"{root}/taxis.parquet", f"{scratch}/none")


def test_trips_by_taxi_holds_all_trips_in_order(spark, root):
    want = defaultdict(list)
    for r in sorted(trips.reconstruct_trips(spark, root).collect(), key=lambda r: (r.taxi_id, r.trip_no)):
        want[r.taxi_id].append((r.trip_no, r.trip_date, r.path))
    got = {r.taxi_id: [(t.trip_no, t.trip_date, t.path) for t in r.trips] for r in trips.trips_by_taxi(spark, root).collect()}
    assert {k: v for k, v in got.items() if v} == want


def test_trip_at_a_far_time_still_ends_at_the_airport(spark):
    line = "1 1000000000000000 37.7 -122.4 1000000000000900 37.62131 -122.37896"
    parsed = load_endpoint_trips(spark.createDataFrame([(1, line)], "line_id bigint, line string"))
    row = lengths.trips_to_airport(lengths.plausible_trips(lengths.endpoint_trip_metrics(parsed))).first()
    assert (row.end_date, row.trip_count) == (None, 1)


def test_endpoint_queries_still_agree(spark, root):
    assert endpoints.trip_length_report_by_month(spark, root).agg(F.sum("trip_count")).first()[0] == inputs.plausible(spark, root).count()
