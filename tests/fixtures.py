"""Small hand-made inputs whose results were traced by hand from the compat and spec rules.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

# One scenario per taxi; lines are deliberately out of order for taxi 1.
SEGMENT_LINES = """\
1,'2010-03-01 10:03:00',37.64,-122.38,'M','2010-03-01 10:04:00',37.65,-122.38,'E'
1,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'
1,'2010-03-01 10:00:00',37.61,-122.38,'E','2010-03-01 10:01:00',37.62,-122.38,'M'
1,'2010-03-01 09:59:00',37.60,-122.38,'E','2010-03-01 10:00:00',37.61,-122.38,'E'
1,'2010-03-01 10:02:00',37.63,-122.38,'M','2010-03-01 10:03:00',37.64,-122.38,'M'
2,'2010-03-01 10:00:00',37.61,-122.38,'E','2010-03-01 10:01:00',37.62,-122.38,'M'
2,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.72,-122.38,'M'
2,'2010-03-01 10:02:00',37.72,-122.38,'M','2010-03-01 10:03:00',37.73,-122.38,'E'
3,'2010-03-01 10:00:00',37.61,-122.38,'M','2010-03-01 10:01:00',37.62,-122.38,'M'
3,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'E'
4,'2010-03-01 10:00:00',37.61,-122.38,'E','2010-03-01 10:01:00',37.62,-122.38,'M'
4,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'
5,'2010-03-01 10:00:00',37.61,-122.38,'E','2010-03-01 10:01:00',37.62,-122.38,'M'
5,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'
5,'2010-03-01 10:02:00',37.63,-122.38,'M','2010-03-01 10:03:00',37.64,-122.38,'E'
5,'2010-03-01 10:05:00',37.64,-122.38,'M','2010-03-01 10:06:00',37.65,-122.38,'M'
5,'2010-03-01 10:06:00',37.65,-122.38,'M','2010-03-01 10:07:00',37.66,-122.38,'E'
6,'2010-03-01 10:00:00',37.76,-122.38,'E','2010-03-01 10:01:00',37.77,-122.38,'M'
6,'2010-03-01 10:01:00',37.77,-122.38,'M','2010-03-01 10:02:00',37.78,-122.38,'M'
6,'2010-03-01 10:02:00',37.78,-122.38,'M','2010-03-01 10:03:00',37.79,-122.38,'E'
7,'2010-03-01 10:00:00',37.76,-122.48,'E','2010-03-01 10:01:00',37.77,-122.48,'M'
7,'2010-03-01 10:01:00',37.77,-122.48,'M','2010-03-01 10:02:00',37.78,-122.48,'M'
7,'2010-03-01 10:02:00',37.78,-122.48,'M','2010-03-01 10:03:00',37.79,-122.48,'E'
8,'2010-03-01 10:00:00',37.61,-122.38,'E','2010-03-01 10:01:00',37.62,-122.38,'M'
8,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'E'
9,'2010-03-01 23:50:00',37.50,-122.38,'E','2010-03-01 23:51:00',37.62,-122.38,'M'
9,'2010-03-01 23:51:00',37.62,-122.38,'M','2010-03-01 23:52:00',37.63,-122.38,'M'
9,'2010-03-01 23:52:00',37.63,-122.38,'M','2010-03-01 23:53:00',37.64,-122.38,'E'
9,'2010-03-01 23:59:30',37.50,-122.38,'E','2010-03-02 00:00:30',37.62,-122.38,'M'
9,'2010-03-02 00:00:30',37.62,-122.38,'M','2010-03-02 00:01:30',37.63,-122.38,'M'
9,'2010-03-02 00:01:30',37.63,-122.38,'M','2010-03-02 00:02:30',37.64,-122.38,'E'
10,'2010-03-01 10:00:00',37.61,-122.38,'M','2010-03-01 10:01:00',37.62,-122.38,'E'
10,'2010-03-01 10:05:00',37.64,-122.38,'M','2010-03-01 10:06:00',37.65,-122.38,'M'
10,'2010-03-01 10:06:00',37.65,-122.38,'M','2010-03-01 10:07:00',37.66,-122.38,'E'
11,'2010-03-01 10:00:00',37.61,-122.38,'E','2010-03-01 10:01:00',37.62,-122.38,'M'
11,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:01:00',37.62,-122.38,'M'
11,'2010-03-01 10:02:00',37.62,-122.38,'M','2010-03-01 10:03:00',37.63,-122.38,'E'
12,'2010-03-01 10:00:00',37.61,-122.38,'E','2010-03-01 10:01:00',37.62,-122.38,'M'
12,'2010-03-01 10:01:00',37.62,-122.38,'M','2010-03-01 10:02:00',37.63,-122.38,'M'
12,'2010-03-01 10:02:00',37.63,-122.38,'M','2010-03-01 10:02:00',37.64,-122.38,'E'
"""

# Expected trips per taxi as latitude lists (all longitudes equal the segments' ones).
COMPAT_TRIPS = {
    1: [[37.62, 37.63, 37.64]],
    3: [[37.61, 37.62]],
    5: [[37.62, 37.63, 37.65], [37.62, 37.63, 37.65]],
    6: [[37.77, 37.78]],
    7: [[37.77, 37.78]],
    8: [[37.62]],
    9: [[37.62, 37.63]],
    10: [[37.62, 37.65]],
    11: [[37.62, 37.62]],
}
SPEC_TRIPS = {
    1: [[37.62, 37.63, 37.64]],
    3: [[37.61, 37.62]],
    5: [[37.62, 37.63], [37.64, 37.65]],
    6: [[37.77, 37.78]],
    7: [[37.77, 37.78]],
    8: [[37.62]],
    10: [[37.64, 37.65]],
    11: [[37.62, 37.62]],
}
COMPAT_DAILY = {dt.date(2010, 3, 1): 49.2187, dt.date(2010, 3, 2): 5.4014}
SPEC_DAILY = {dt.date(2010, 3, 1): 25.1057}

# Endpoint trips: rows 1-4 are kept, 5 and 9 too brief, 6 too far, 7 too slow, 8 too fast,
# 10 unreadable.
TRIP_LINES = """\
1 1267401600 37.70 -122.40 1267401900 37.72 -122.40
2 1267401600.0 37.72 -122.40 1267401800.0 37.70 -122.40 extra
3 1267401600 37.7749 -122.4194 1267402800 37.62131 -122.37896
4 1267401600 37.70 -122.40 1267401605 37.7003 -122.40
5 1267401600 37.70 -122.40 1267401604 37.7003 -122.40
6 1267401600 37.70 -122.40 1267501600 60.00 -122.40
7 1267401600 37.70 -122.40 1267405200 37.72 -122.40
8 1267401600 37.70 -122.40 1267401630 37.72 -122.40
9 1267401900 37.70 -122.40 1267401600 37.72 -122.40
10 1267401600 NULL NULL 1267401900 37.72 -122.40
"""
HISTOGRAM = {0.0: 1, 2.2: 2, 17.4: 1}

# Stored trajectory text; lines 3 and 5 do not parse.
TRAJECTORY_LINES = [
    "1\t1:2010-03-01:37.62,-122.38 37.63,-122.38 37.64,-122.38",
    "1:2010-03-02:37.77,-122.48 37.78,-122.48",
    "2\t",
    "8\t8:2010-03-01:37.62,-122.38",
    "not a trip",
]

# Geofence legs around the airport: (start, end, compat, spec).
GEOFENCE_CASES = [
    ((37.625, -122.38), (37.64, -122.38), True, True),
    ((37.64, -122.38), (37.625, -122.38), True, True),
    ((37.625, -122.40), (37.625, -122.36), True, True),
    ((37.635, -122.40), (37.635, -122.36), False, False),
    ((37.77, -122.38), (37.78, -122.38), True, False),
    ((37.62, -122.38), (37.62, -122.38), True, True),
    ((37.77, -122.38), (37.77, -122.38), False, False),
]


def segment_lines_df(spark, text=SEGMENT_LINES):
    rows = [(i + 1, dt.datetime(2010, 3, 3), line) for i, line in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, "line_id bigint, received_at timestamp_ntz, line string")


def trip_lines_df(spark, text=TRIP_LINES):
    rows = [(i + 1, line) for i, line in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, "line_id bigint, line string")


def trajectory_lines_df(spark, lines=TRAJECTORY_LINES):
    rows = [(i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, line string")
