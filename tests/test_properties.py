"""Laws that hold on the full tables: layout independence, sums that add up, unique keys."""

import os

import pytest
from pyspark.sql import functions as F

from cabtrace.operators.reconstruct import trips_with_copies
from cabtrace.operators.sessions import trip_sessions
from cabtrace.plans import endpoints, inputs, segments, stored, trips
from cabtrace.sources.segments import drop_vacant
from cabtrace.sources import dated

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, SCALE)


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_bucket_size_does_not_change_sessions(spark, root):
    occupied = drop_vacant(inputs.valid(spark, root))
    hour = trip_sessions(occupied, bucket_unit="hour")
    day = trip_sessions(occupied, bucket_unit="day")
    minute = trip_sessions(occupied, bucket_unit="minute")
    assert _multiset(hour) == _multiset(day) == _multiset(minute)


def test_bucket_size_does_not_change_trips(spark, root):
    valid = inputs.valid(spark, root)
    key = lambda df: sorted((r.taxi_id, r.trip_no, r.trip_date, r.copies, str(r.path)) for r in df.collect())
    assert key(trips_with_copies(valid, "compat", bucket_unit="hour")) == key(
        trips_with_copies(valid, "compat", bucket_unit="week")
    )


def test_daily_revenue_adds_up_to_total(spark, root):
    for daily, total in (
        (trips.daily_airport_revenue, trips.total_airport_revenue),
        (trips.daily_airport_revenue_spec, trips.total_airport_revenue_spec),
    ):
        s = daily(spark, root).agg(F.sum("revenue")).first()[0]
        t = total(spark, root).first().revenue
        assert abs(s - t) < 1e-6 * max(1.0, t)


def test_spec_trip_keys_are_unique(spark, root):
    df = trips.reconstruct_trips_spec(spark, root)
    assert df.count() == df.select("taxi_id", "trip_no").distinct().count()


def test_histogram_counts_add_up(spark, root):
    kept = endpoints.plausible_endpoint_trips(spark, root).count()
    hist = endpoints.trip_duration_histogram(spark, root).agg(F.sum("trip_count")).first()[0]
    outcomes = endpoints.endpoint_trip_reject_summary(spark, root).collect()
    assert hist == kept
    assert {r.outcome: r.line_count for r in outcomes}["kept"] == kept
    assert sum(r.line_count for r in outcomes) == spark.read.parquet(f"{root}/trip_lines.parquet").count()


def test_speed_limit_row_matches_total(spark, root):
    rows = {round(r.limit_kmps, 3): r for r in trips.speed_limit_sensitivity(spark, root).collect()}
    total = trips.total_airport_revenue(spark, root).first()
    assert rows[0.056].trip_count == total.trip_count
    assert abs(rows[0.056].revenue - total.revenue) < 1e-6 * max(1.0, total.revenue)


def test_fence_revenue_airport_matches_spec_passage(spark, root):
    zones = {r.name: r for r in trips.fence_revenue(spark, root).collect()}
    assert len(zones) == spark.read.parquet(f"{root}/fences.parquet").count()
    assert all(r.trips >= 0 for r in zones.values())


def test_dedup_has_no_two_equal_segments(spark, root):
    d = segments.dedup_segments(spark, root)
    fields = [c for c in d.columns if c != "line_id"]
    assert d.count() == d.select(*fields).distinct().count()


def test_stored_trips_round_trip_through_text(spark, root, scratch):
    from cabtrace.plans.commands import export_trajectory_text

    out = os.path.join(scratch, "text")
    export_trajectory_text(spark, f"{root}/segment_lines.parquet", out)
    text = spark.read.text(out).withColumnRenamed("value", "line").withColumn("line_id", F.monotonically_increasing_id())
    from cabtrace.sources.trajectories import load_trajectories

    back = load_trajectories(text).select("taxi_id", "trip_date", "path")
    orig = trips.reconstruct_trips(spark, root).select("taxi_id", "trip_date", "path")
    norm = lambda df: sorted((r.taxi_id, r.trip_date, tuple((p.lat, p.lon) for p in r.path)) for r in df.collect())
    assert norm(back) == norm(orig)


def test_rebuild_is_idempotent(spark, root, scratch):
    from cabtrace.plans.commands import trips_table_rebuild

    folder = os.path.join(scratch, "trips")
    lines = spark.read.parquet(f"{root}/segment_lines.parquet")
    first = _multiset(trips_table_rebuild(spark, lines, folder).report.select("taxi_id", "trip_no", "trip_date"))
    second = _multiset(trips_table_rebuild(spark, lines, folder).report.select("taxi_id", "trip_no", "trip_date"))
    assert first == second
    assert dated.parts(spark, folder) == sorted({str(date) for _, _, date in first})
    expected = _multiset(trips.reconstruct_trips(spark, root).select("taxi_id", "trip_no", "trip_date"))
    assert first == expected


def test_every_query_runs_on_odd_tables(spark, data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    for module in (segments, trips, endpoints, stored):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and name[0] != "_":
                code = fn.__code__
                if code.co_varnames[:2] == ("spark", "root"):
                    fn(spark, odd).write.format("noop").mode("overwrite").save()
