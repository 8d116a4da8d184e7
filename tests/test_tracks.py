"""Order-dependent track queries against a brute-force scan of each taxi's sorted rows."""

import datetime as dt
import math
import os

import pytest

from cabtrace.functions.geo import EARTH_RADIUS_KM
from cabtrace.operators.sessions import TRACK_ORDER
from cabtrace.plans import segments


def _km(a_lat, a_lon, b_lat, b_lon):
    dlat = math.radians(b_lat - a_lat)
    dlon = math.radians(b_lon - a_lon)
    mean = math.radians((a_lat + b_lat) / 2.0)
    return EARTH_RADIUS_KM * math.sqrt(dlat * dlat + math.pow(math.cos(mean) * dlon, 2))


@pytest.fixture(scope="module")
def tracks(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = segments.dedup_segments(spark, root).toPandas()
    by_taxi = {}
    for taxi, group in rows.groupby("taxi_id"):
        by_taxi[taxi] = group.sort_values(list(TRACK_ORDER)).to_dict("records")
    return root, by_taxi


def test_shifts_match_brute_force(spark, tracks):
    root, by_taxi = tracks
    want = {}
    for taxi, recs in by_taxi.items():
        shift, max_end = 0, None
        for r in recs:
            if max_end is None or r["start_ts"] > max_end + dt.timedelta(hours=4):
                shift += 1
                want[(taxi, shift)] = [r["start_ts"], r["end_ts"], 0, 0.0]
            s = want[(taxi, shift)]
            s[1] = max(s[1], r["end_ts"])
            s[2] += 1
            s[3] += _km(r["start_lat"], r["start_lon"], r["end_lat"], r["end_lon"])
            max_end = r["end_ts"] if max_end is None else max(max_end, r["end_ts"])
    got = {(r.taxi_id, r.shift_no): [r.shift_start, r.shift_end, r.segments, r.km] for r in segments.taxi_shifts(spark, root).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        g = got[k]
        assert g[:3] == v[:3]
        assert math.isclose(g[3], v[3], rel_tol=1e-9, abs_tol=1e-9)


def test_gaps_match_brute_force(spark, tracks):
    root, by_taxi = tracks
    want = []
    for taxi, recs in by_taxi.items():
        for a, b in zip(recs, recs[1:]):
            gap = (b["start_ts"] - a["end_ts"]).total_seconds()
            if gap > 300:
                want.append((taxi, a["end_ts"], b["start_ts"], int(gap), a["end_status"], b["start_status"],
                             round(_km(a["end_lat"], a["end_lon"], b["start_lat"], b["start_lon"]), 9)))
    got = [(r.taxi_id, r.gap_start, r.gap_end, r.gap_s, r.status_before, r.status_after, round(r.jump_km, 9))
           for r in segments.gps_gaps(spark, root).collect()]
    assert sorted(got) == sorted(want)
