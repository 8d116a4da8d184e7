"""Validation of raw lines: every dirty variant gets the expected first reason."""

import datetime as dt

import pytest

from cabtrace.sources.endpoint_trips import load_endpoint_trips
from cabtrace.sources.segments import load_segments

from .fixtures import trip_lines_df

GOOD = "1,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'"

# Each line is made up for the test: one change to a valid line, with the expected
# reason in both modes (None means the line is valid).
CASES = [
    (GOOD, None, None),
    ("1,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38", "field_count", "field_count"),
    (GOOD + ",'x'", "field_count", "field_count"),
    ("", "field_count", "field_count"),
    ("   ", "field_count", "field_count"),
    (GOOD + ",,,", None, None),
    ("1,2010-03-01 10:01:00,37.62,-122.38,M,2010-03-01 10:02:00,37.63,-122.38,M", None, None),
    ("1,NULL,37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "timestamp", "timestamp"),
    ("1,'2010-02-30 10:00:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "timestamp", "timestamp"),
    ("1,'2010-3-01 10:00:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "timestamp", "timestamp"),
    ("1,'2010-03-01 10:00:00x',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "timestamp", "timestamp"),
    ("1,'2010-03-01 10:01:00',NULL,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "coordinate", "coordinate"),
    ("1,'2010-03-01 10:01:00','37.6',-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "coordinate", "coordinate"),
    ("1,'2010-03-01 10:01:00',NaN,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "coordinate", "coordinate"),
    ("1,'2010-03-01 10:01:00',Infinity,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "coordinate", "coordinate"),
    ("1,'2010-03-01 10:01:00',1e400,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "coordinate", "coordinate"),
    ("1,'2010-03-01 10:01:00',,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "coordinate", "coordinate"),
    ("1,'2010-03-01 10:01:00',0.0,999,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", None, None),
    ("1,'2010-03-01 10:01:00', 37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", None, None),
    ("1,'2010-03-01 10:01:00',37.62,-122.38,'X','2010-03-01 10:02:00',37.63,-122.38,'M'", "status", "status"),
    ("1,'2010-03-01 10:01:00',37.62,-122.38,'m','2010-03-01 10:02:00',37.63,-122.38,'M'", "status", "status"),
    ("1,'2010-03-01 10:01:00',37.62,-122.38,'ME','2010-03-01 10:02:00',37.63,-122.38,'M'", "status", "status"),
    ("1,'2010-03-01 10:01:00',37.62,-122.38,'','2010-03-01 10:02:00',37.63,-122.38,'M'", None, "status"),
    ("1,'2010-03-01 10:01:00',37.62,-122.38,'EM','2010-03-01 10:02:00',37.63,-122.38,'M'", None, "status"),
    ("abc,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "taxi_id", "taxi_id"),
    ("1234.0,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "taxi_id", "taxi_id"),
    ("﻿7,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "taxi_id", "taxi_id"),
    ("99999999999,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", "taxi_id", "taxi_id"),
    ("-5,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'", None, None),
    ("1,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-''03-01 10:02:00',37.63,-122.38,'M'", None, None),
    ("1,'2010-03-01 10:01:00',37.62,-122.38,M',2010-03-01 10:02:00,37.63,-122.38,'M", None, None),
    ("x" * 500 + ",é", "field_count", "field_count"),
]


def _lines(spark, texts):
    rows = [(i + 1, dt.datetime(2010, 3, 3), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, received_at timestamp_ntz, line string")


@pytest.mark.parametrize("strict", [False, True])
def test_segment_reasons(spark, strict):
    lines = _lines(spark, [c[0] for c in CASES])
    got = {r.line_id: r.reject_reason for r in load_segments(lines, strict=strict).collect()}
    expected = {i + 1: (c[2] if strict else c[1]) for i, c in enumerate(CASES)}
    assert got == expected


def test_rejected_rows_have_null_fields_and_valid_rows_typed(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    for r in load_segments(lines).collect():
        values = [r.taxi_id, r.start_ts, r.start_lat, r.start_lon, r.start_status, r.end_ts, r.end_lat, r.end_lon, r.end_status]
        if r.reject_reason is None:
            assert all(v is not None for v in values)
        else:
            assert all(v is None for v in values)
    first = load_segments(lines).where("line_id = 1").first()
    assert (first.taxi_id, first.start_ts, first.start_lat, first.end_status) == (
        1, dt.datetime(2010, 3, 1, 10, 1), 37.62, "M"
    )


def test_endpoint_reasons(spark):
    rows = {r.line_id: r for r in load_endpoint_trips(trip_lines_df(spark)).collect()}
    assert rows[10].reject_reason == "number"
    assert rows[10].start_epoch is None
    assert rows[2].reject_reason is None and rows[2].start_epoch == 1267401600.0
    extra = spark.createDataFrame(
        [(1, ""), (2, "1 2 3"), (3, "x 1 2 3 4 5 6"), (4, "1 1.5e3 1 1 2e3 1 1")], "line_id bigint, line string"
    )
    got = {r.line_id: (r.reject_reason, r.taxi_id) for r in load_endpoint_trips(extra).collect()}
    assert got == {1: ("field_count", None), 2: ("field_count", 1), 3: (None, None), 4: (None, 1)}
