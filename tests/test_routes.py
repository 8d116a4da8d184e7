"""Routes, flows, earnings and silent taxis, compared with plain loops over the same rows."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from heapq import heappop, heappush

import numpy as np
import pytest

from cabtrace.operators import flows, routes
from cabtrace.plans import inputs, segments, trips
from cabtrace.sources import dated
from cabtrace.streaming import silences

KM = 6371.009
DAY = dt.date(2010, 5, 1)
TRIPS = "line_id bigint, taxi_id int, trip_date date, path array<struct<lat:double,lon:double>>"


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def flat(path):
    return [(KM * math.cos(math.radians(37.62131)) * math.radians(p[1]), KM * math.radians(p[0])) for p in path]


def to_path(p, path):
    """Distance of a point from the nearest place on a path."""
    best = math.inf
    for (ax, ay), (bx, by) in zip(path, path[1:]):
        dx, dy = bx - ax, by - ay
        t = min(1, max(0, ((p[0] - ax) * dx + (p[1] - ay) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        best = min(best, math.dist(p, (ax + t * dx, ay + t * dy)))
    return best


def plain_same_route(rows):
    first = {}
    for i, *trip in sorted(rows):
        if len(trip[2]) > 1:
            first.setdefault((trip[0], trip[1], tuple(map(tuple, trip[2]))), i)
    paths = sorted((i, flat(path)) for (_, _, path), i in first.items())
    found = {}
    for n, (i, a) in enumerate(paths):
        for j, b in paths[n + 1 :]:
            if math.dist(a[0], b[0]) <= 0.3 and math.dist(a[-1], b[-1]) <= 0.3:
                gap = max(*(to_path(p, b) for p in a), *(to_path(p, a) for p in b))
                if gap <= 0.3:
                    found[i, j] = gap
    return found


def test_trips_on_the_same_route(spark, root):
    rng = random.Random(5)
    made_up = []
    for route in range(12):
        way = [(37.7 + rng.uniform(-0.05, 0.05), -122.4 + rng.uniform(-0.05, 0.05)) for _ in range(rng.choice([2, 3, 9]))]
        for _ in range(8):
            shaken = [(a + rng.gauss(0, 0.001), b + rng.gauss(0, 0.001)) for a, b in way]
            made_up.append((len(made_up), rng.randrange(3), DAY, shaken if rng.random() < 0.8 else shaken[::-1]))
    still = [(37.7, -122.4)] * 2
    made_up += [(1000, 1, DAY, still), (1001, 1, DAY, still), (1002, 2, DAY, still), (1003, 2, DAY, still[:1]), (1004, 3, DAY, [(3e200, 1.0), (1.0, 1.0)])]
    stored = [(r.line_id, r.taxi_id, r.trip_date, r.path) for r in inputs.stored_trips(spark, root).collect()]
    for rows in (made_up, stored, []):
        want = plain_same_route(rows)
        got = routes.same_route(spark.createDataFrame(rows, TRIPS)).collect()
        assert len(got) == len(want)
        assert {(r.line_id_a, r.line_id_b): r.gap_km for r in got} == pytest.approx(want)
    assert len(plain_same_route(made_up)) > 50


def test_busy_ends_are_dealt_to_several_tasks(spark):
    rng = random.Random(8)
    # Made-up rides between two places, all on one way but for some detours of about 800 metres.
    rides = [(i, i, DAY, [(37.7 + rng.gauss(0, 0.0005), -122.4), (37.71, -122.4 + rng.choice([0, 0, 0.009])), (37.72, -122.4 + rng.gauss(0, 0.0005))]) for i in range(60)]
    want = plain_same_route(rides)
    plan = routes.same_route(spark.createDataFrame(rides, TRIPS), busy=7)
    assert {(r.line_id_a, r.line_id_b): r.gap_km for r in plan.collect()} == pytest.approx(want)
    assert plan.count() == len(want) > 600
    # Paths are compared by the batch, right after the one join that finds the pairs.
    assert "MapInArrow" in plan._jdf.queryExecution().toString()


def test_distances_do_not_depend_on_how_many_are_computed_at_once(monkeypatch):
    rng = np.random.default_rng(3)
    a, b = ([rng.normal(size=(n, 2)) for n in rng.integers(low, 9, 40)] for low in (1, 2))
    b[3][1] = b[3][0]
    flat_paths = lambda paths: (*np.concatenate(paths).T, np.array([len(p) for p in paths]))
    want = [max(to_path(p, path.tolist()) for p in points.tolist()) for points, path in zip(a, b)]
    for block in (1, 50, 1 << 15):
        monkeypatch.setattr(routes, "BLOCK", block)
        with np.errstate(all="ignore"):
            assert routes.farthest_points(*flat_paths(a), *flat_paths(b)) == pytest.approx(want)


def test_frequent_stretches(spark, root):
    rng = random.Random(6)
    # A made-up main road of 20 cells, of which each ride drives a part, some of them in a circle.
    road = [(37.005 + i / 100, -122.005) for i in range(20)]
    rides = [road[a : a + rng.randrange(1, 21)] * rng.choice([1, 1, 2]) for a in (rng.randrange(20) for _ in range(300))] + [road] * 3
    real = [r.path for r in inputs.spec_trips(spark, root).collect()]
    for paths, one_in in ((rides, 100), (rides, 10), (real, 200), ([], 200)):
        count = Counter()
        for path in paths:
            cells = [f"{math.floor(a * 100)},{math.floor(b * 100)}" for a, b in path]
            cells = [c for i, c in enumerate(cells) if not i or c != cells[i - 1]]
            count.update({tuple(cells[i:j]) for i in range(len(cells)) for j in range(i + 3, len(cells) + 1)})
        want = {(" ".join(c), len(c), n) for c, n in count.items() if n >= 2 and n * one_in >= len(paths)}
        table = spark.createDataFrame([(path,) for path in paths], "path array<struct<lat:double,lon:double>>")
        got = [tuple(r) for r in routes.frequent_stretches(table, one_in).collect()]
        assert sorted(got) == sorted(want)
        assert want or not paths or paths is real


def test_silent_taxis_in_any_order(spark, scratch):
    """Made-up lines of five taxis, read in one order and then in another, with a restart between any two batches."""
    rng = random.Random(7)
    start, hour = dt.datetime(2010, 5, 1, 20), dt.timedelta(hours=1)
    line = "{},'2010-05-01 10:00:00',37.6,-122.3,'E','2010-05-01 10:01:00',37.6,-122.3,'E'"
    rows = [(start + dt.timedelta(seconds=rng.randrange(200_000)), line.format(rng.randrange(4))) for _ in range(150)]
    rows += [(start, line.format(9)), (start + hour, line.format(9)), (start + 2 * hour + dt.timedelta(microseconds=1), line.format(9))]
    rows += [(start + dt.timedelta(days=3), "rejected"), rows[0]]
    signs = defaultdict(set)
    for at, text in rows[:-2]:
        signs[int(text.split(",")[0])].add(at)
    want = set()
    for taxi, times in signs.items():
        times = sorted(times)
        want |= {(taxi, a, a + hour, b) for a, b in zip(times, [*times[1:], None]) if b is None or b - a > hour}
    schema = "line_id bigint, received_at timestamp_ntz, line string"
    for name, ordered in (("by-time", sorted(rows)), ("mixed", rng.sample(rows, len(rows)))):
        folders = [f"{scratch}/{name}-{part}" for part in ("stretches", "alerts", "checkpoint")]
        for i in range(0, len(ordered), 40):
            part = [(i + n, *row) for n, row in enumerate(ordered[i : i + 40])]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}-lines")
            stream = spark.readStream.schema(schema).parquet(f"{scratch}/{name}-lines")
            silences.silent_taxi_alerts(stream, *folders, {"availableNow": True}).awaitTermination()
        assert {tuple(r) for r in silences.silences(spark, folders[0]).collect()} == want
        alerts = [(r.taxi_id, r.silent_since, r.alert_at) for r in dated.read(spark, folders[1]).collect()]
        assert {w[:3] for w in want} <= set(alerts)
        if name == "by-time":
            assert len(alerts) == len(want)


def plain_rides(rows):
    """Rides of one vehicle whose segments are in order: (opening row, its position, path), each closed by a drop-off."""
    found, ride, fresh = [], None, True
    for at, r in enumerate(rows):
        kind = (r.start_status, r.end_status)
        if kind == ("E", "E"):
            continue
        if fresh or kind == ("E", "M"):
            ride, opens = [r, at, [], True], True
        else:
            opens = False
        fresh = kind == ("M", "E")
        start, end = (r.start_lat, r.start_lon), (r.end_lat, r.end_lon)
        ride[2] += ([start, end] if opens and kind == ("M", "M") else [end]) if opens or kind == ("M", "M") else []
        ride[3] &= not r.overspeed
        if kind == ("M", "E") and not opens and ride[3]:
            found.append(ride[:3])
    return found


def in_order(rows):
    of = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.start_ts, r.end_ts, r.start_status, r.end_status, r.start_lat, r.start_lon, r.end_lat, r.end_lon, r.line_id)):
        if {r.start_status, r.end_status} <= {"E", "M"}:
            of[r.taxi_id].append(r)
    return of


@pytest.fixture(scope="module")
def cleaned(spark, root):
    from cabtrace.operators.speeds import SPEC_SPEED_LIMIT_KMPS, with_speeds

    return with_speeds(inputs.deduplicated(spark, root), SPEC_SPEED_LIMIT_KMPS).collect()


def test_rides_of_a_shared_tracker(spark, root, cleaned):
    track = {r.line_id: r.track_id for r in segments.continuous_tracks(spark, root).where("taxi_id = 0").collect()}
    of = defaultdict(list)
    for r in in_order(cleaned)[0]:
        of[track[r.line_id]].append(r)
    want = {(first.line_id, t): path for t, rows in of.items() for first, _, path in plain_rides(rows) if first.start_status == "E"}
    got = trips.shared_tracker_rides(spark, root).collect()
    assert {(r.line_id, r.track_id): [tuple(p) for p in r.path] for r in got} == want and len(got) == len(want) > 0
    assert all(r.fare == pytest.approx(3.5 + 1.71 * r.path_km) for r in got)


def test_earnings_per_hour(spark, root, cleaned):
    total, seconds = Counter(), 0
    for taxi, rows in in_order(cleaned).items():
        for first, at, path in plain_rides(rows) if taxi else []:
            pickup = next((r for r in rows[at + 1 :] if (r.start_status, r.end_status) == ("E", "M")), None)
            cycle = pickup and (pickup.start_ts - first.start_ts).total_seconds()
            if pickup and cycle <= 4 * 3600:
                total["trips"] += 1
                seconds += cycle
    got = trips.airport_ride_earnings(spark, root).collect()
    assert sum(r.trips for r in got) == total["trips"] > 0
    assert sum(r.cycle_hours for r in got) == pytest.approx(seconds / 3600)
    assert len({(r.company_key, r.airport) for r in got}) == len(got) and {r.airport for r in got} == {True, False}
    assert all(r.revenue_per_hour == pytest.approx(r.revenue / r.cycle_hours) for r in got if r.cycle_hours)


def test_flows_rest_on_enough_taxis(spark, root):
    rng = random.Random(8)
    made_up = [(rng.randrange(30), dt.date(2010, rng.choice([5, 6]), 3), [(37 + rng.gauss(0, 0.03), -122 + rng.gauss(0, 0.03)) for _ in range(2)]) for _ in range(800)]
    real = [(r.taxi_id, r.trip_date, r.path) for r in inputs.spec_trips(spark, root).collect()]
    for rows in (made_up, real, []):
        left, want = rows, {}
        for n in (100, 50, 20, 10):
            groups = defaultdict(list)
            for trip in left:
                groups[(trip[1].replace(day=1), n, *(math.floor(v * n) for p in (trip[2][0], trip[2][-1]) for v in p))].append(trip)
            done = {k: v for k, v in groups.items() if len({t[0] for t in v}) >= 5}
            want |= {k: len(v) for k, v in done.items()}
            left = [t for k, v in groups.items() if k not in done for t in v]
        table = spark.createDataFrame(rows, "taxi_id int, trip_date date, path array<struct<lat:double,lon:double>>")
        published, withheld = flows.publishable_flows(table)
        assert {tuple(r)[:-1]: r.trips for r in published.collect()} == want
        assert {r.month: r.withheld for r in withheld.collect()} == Counter(t[1].replace(day=1) for t in left)
        assert rows is not made_up or len({k[1] for k in want}) > 1


def test_thinner_paths(spark, root):
    rng = random.Random(9)
    walk = [(37.7, -122.4)]
    for _ in range(3000):
        walk.append((walk[-1][0] + rng.gauss(0, 0.0004), walk[-1][1] + rng.gauss(0, 0.0004)))
    made_up = [(1, 1, DAY, walk), (2, 1, DAY, walk[:1]), (3, 1, DAY, walk[:1] * 5), (4, 1, DAY, [walk[0], (37.8, -122.4), walk[0]]), (4, 1, DAY, walk[:2])]
    rows = made_up + [(r.line_id, r.taxi_id, r.trip_date, r.path) for r in inputs.stored_trips(spark, root).collect()]

    def thin(path, at):
        far = [to_path(p, [at[0], at[-1]]) for p in at[1:-1]]
        if not far or max(far) <= 0.05:
            return [path[0], path[-1]][: len(path)]
        i = far.index(max(far)) + 1
        return thin(path[: i + 1], at[: i + 1])[:-1] + thin(path[i:], at[i:])

    got = routes.thin_paths(spark.createDataFrame(rows, TRIPS)).collect()
    want = [(i, len(path), [tuple(p) for p in thin(path, flat(path))]) for i, _, _, path in rows]
    assert sorted((r.line_id, r.points, [tuple(p) for p in r.path]) for r in got) == sorted(want)
    assert all(r.kept == len(r.path) for r in got) and sum(r.kept for r in got) < sum(r.points for r in got)


def test_travel_times_to_the_airport(spark, root):
    sums = defaultdict(lambda: [0.0, 0])
    for r in inputs.deduplicated_speeds(spark, root).collect():
        a, b = ((math.floor(lat * 100), math.floor(lon * 100)) for lat, lon in ((r.start_lat, r.start_lon), (r.end_lat, r.end_lon)))
        if r.duration_s > 0 and not r.overspeed and a != b:
            sums[a, b][0] += r.km
            sums[a, b][1] += r.duration_s
    into = defaultdict(list)
    for (a, b), (km, seconds) in sums.items():
        (ay, ax), (by, bx) = (((c[0] + 0.5) / 100, (c[1] + 0.5) / 100) for c in (a, b))
        apart = KM * math.hypot(math.radians(by - ay), math.cos(math.radians((ay + by) / 2)) * math.radians(bx - ax))
        into[b].append((a, apart / (km / seconds)))
    want, heap = {}, [(0.0, (3762, -12238))]
    while heap:
        seconds, cell = heappop(heap)
        if cell not in want:
            want[cell] = seconds
            for a, cost in into[cell]:
                heappush(heap, (seconds + cost, a))
    got = segments.airport_travel_times(spark, root).collect()
    assert len(got) == len(want) > 1
    assert {(r.lat_cell, r.lon_cell): r.seconds for r in got} == pytest.approx(want)
