from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cabtrace.operators.pricing import airport_trips, airport_trips_spec
from cabtrace.operators.reconstruct import reconstruct_trips, trips_with_copies
from cabtrace.operators.revenue import daily_revenue
from cabtrace.sources.segments import valid_segments

from .fixtures import COMPAT_DAILY, COMPAT_TRIPS, SPEC_DAILY, SPEC_TRIPS, segment_lines_df


def _lat_paths(df):
    out = defaultdict(list)
    for row in df.orderBy("taxi_id", "trip_no").collect():
        out[row.taxi_id].append([round(p.lat, 6) for p in row.path])
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("bucket_unit", ["hour", "minute", "day"])
def test_compat_trips_match_hand_trace(spark, bucket_unit):
    valid = valid_segments(segment_lines_df(spark))
    got = _lat_paths(reconstruct_trips(valid, "compat", bucket_unit=bucket_unit))
    assert got == {k: sorted(v) for k, v in COMPAT_TRIPS.items()}


@pytest.mark.parametrize("bucket_unit", ["hour", "minute"])
def test_spec_trips_match_hand_trace(spark, bucket_unit):
    valid = valid_segments(segment_lines_df(spark), strict=True)
    got = _lat_paths(reconstruct_trips(valid, "spec", bucket_unit=bucket_unit))
    assert got == {k: sorted(v) for k, v in SPEC_TRIPS.items()}


def test_compat_daily_revenue(spark):
    trips = trips_with_copies(valid_segments(segment_lines_df(spark)), "compat")
    got = {r.trip_date: round(r.revenue, 4) for r in daily_revenue(airport_trips(trips)).collect()}
    assert got == COMPAT_DAILY


def test_spec_daily_revenue(spark):
    trips = trips_with_copies(valid_segments(segment_lines_df(spark), strict=True), "spec")
    got = {r.trip_date: round(r.revenue, 4) for r in daily_revenue(airport_trips_spec(trips)).collect()}
    assert got == SPEC_DAILY


def test_trip_dates_follow_opening_row(spark):
    trips = trips_with_copies(valid_segments(segment_lines_df(spark)), "compat")
    dates = {r.trip_date.isoformat() for r in trips.where(F.col("taxi_id") == 9).collect()}
    assert dates == {"2010-03-02"}


def test_row_order_and_partitioning_do_not_change_trips(spark):
    lines = segment_lines_df(spark)
    shuffled = lines.repartition(7, F.rand(3)).orderBy(F.rand(5))
    a = _lat_paths(reconstruct_trips(valid_segments(lines), "compat"))
    b = _lat_paths(reconstruct_trips(valid_segments(shuffled), "compat"))
    assert a == b
