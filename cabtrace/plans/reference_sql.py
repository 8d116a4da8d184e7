"""DuckDB SQL stating what several queries return, used as an independent check.

The SQL runs over the raw tables registered as views under their own names
(``segment_lines``, ``trip_lines``, ``trajectory_lines``, ``taxis``, ``fences``). It
is written from the rules, not from the Spark plans: reconstruction here is one
plain window per taxi, and legs are built with ``lag`` over point rows.
"""

from __future__ import annotations

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _num(x: str, space: bool) -> str:
    pat = rf"^\s*{_DECIMAL}\s*$" if space else rf"^{_DECIMAL}$"
    v = f"TRY_CAST(trim({x}) AS DOUBLE)"
    return f"CASE WHEN regexp_matches({x}, '{pat}') AND isfinite({v}) THEN {v} END"


def _ts(x: str) -> str:
    u = f"replace({x}, '''', '')"
    return f"CASE WHEN regexp_matches({u}, '{_TS}') THEN try_strptime({u}, '%Y-%m-%d %H:%M:%S') END"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS INTEGER) END"


def _km(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    return (
        f"(6371.009e0 * sqrt(radians({b_lat} - {a_lat}) * radians({b_lat} - {a_lat}) + "
        f"pow(cos(radians(({a_lat} + {b_lat}) / 2.0e0)) * radians({b_lon} - {a_lon}), 2)))"
    )


def _checked(statuses: str) -> str:
    return f"""
seg_fields AS (
  SELECT line_id, received_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM segment_lines
),
seg_typed AS (
  SELECT line_id, received_at, line, len(p) AS n,
    {_int('p[1]')} AS taxi_id,
    {_ts('p[2]')} AS start_ts,
    {_num('p[3]', True)} AS start_lat,
    {_num('p[4]', True)} AS start_lon,
    replace(p[5], '''', '') AS start_status,
    {_ts('p[6]')} AS end_ts,
    {_num('p[7]', True)} AS end_lat,
    {_num('p[8]', True)} AS end_lon,
    replace(p[9], '''', '') AS end_status
  FROM seg_fields
),
seg_checked AS (
  SELECT *, CASE
    WHEN n <> 9 THEN 'field_count'
    WHEN start_ts IS NULL OR end_ts IS NULL THEN 'timestamp'
    WHEN start_lat IS NULL OR start_lon IS NULL OR end_lat IS NULL OR end_lon IS NULL THEN 'coordinate'
    WHEN NOT (coalesce(start_status IN ({statuses}), false) AND coalesce(end_status IN ({statuses}), false)) THEN 'status'
    WHEN taxi_id IS NULL THEN 'taxi_id'
  END AS reject_reason
  FROM seg_typed
),
valid AS (
  SELECT line_id, received_at, taxi_id, start_ts, start_lat, start_lon, start_status,
         end_ts, end_lat, end_lon, end_status
  FROM seg_checked WHERE reject_reason IS NULL
),
speeds AS (
  SELECT *, {_km('start_lat', 'start_lon', 'end_lat', 'end_lon')} AS km,
         abs(date_diff('second', start_ts, end_ts)) AS duration_s
  FROM valid
),
speeds2 AS (
  SELECT *, CASE WHEN duration_s > 0 THEN km / duration_s END AS speed_kmps,
         CASE WHEN duration_s > 0 THEN km / duration_s > 0.056e0 ELSE km > 0 END AS overspeed
  FROM speeds
)"""


COMPAT_BASE = _checked("'E', 'M', 'EM', ''")
SPEC_BASE = _checked("'E', 'M'")

_SEG_OUT = (
    "line_id, taxi_id, start_ts, start_lat, start_lon, start_status, end_ts, end_lat, end_lon, end_status"
)

LOAD_SEGMENTS = f"""WITH {COMPAT_BASE}
SELECT line_id,
  CASE WHEN reject_reason IS NULL THEN taxi_id END AS taxi_id,
  CASE WHEN reject_reason IS NULL THEN start_ts END AS start_ts,
  CASE WHEN reject_reason IS NULL THEN start_lat END AS start_lat,
  CASE WHEN reject_reason IS NULL THEN start_lon END AS start_lon,
  CASE WHEN reject_reason IS NULL THEN start_status END AS start_status,
  CASE WHEN reject_reason IS NULL THEN end_ts END AS end_ts,
  CASE WHEN reject_reason IS NULL THEN end_lat END AS end_lat,
  CASE WHEN reject_reason IS NULL THEN end_lon END AS end_lon,
  CASE WHEN reject_reason IS NULL THEN end_status END AS end_status,
  reject_reason
FROM seg_checked"""

LOAD_SEGMENTS_SPEC = LOAD_SEGMENTS.replace(COMPAT_BASE, SPEC_BASE)

SEGMENT_REJECT_SUMMARY = f"""WITH {COMPAT_BASE}
SELECT coalesce(reject_reason, 'ok') AS reject_reason, count(*)::BIGINT AS line_count,
       count(*) / (SELECT count(*) FROM segment_lines)::DOUBLE AS share
FROM seg_checked GROUP BY 1"""

OCCUPIED_SEGMENTS = f"""WITH {COMPAT_BASE}
SELECT {_SEG_OUT} FROM valid WHERE NOT (start_status = 'E' AND end_status = 'E')"""

SEGMENT_SPEEDS = f"""WITH {COMPAT_BASE}
SELECT line_id, taxi_id, km, duration_s::BIGINT AS duration_s, speed_kmps, overspeed FROM speeds2"""

OVERSPEED_SEGMENTS = f"""WITH {COMPAT_BASE}
SELECT line_id, taxi_id, start_ts, km, duration_s::BIGINT AS duration_s, speed_kmps * 3600 AS speed_kmh
FROM speeds2 WHERE overspeed"""

REPEATED_SEGMENT_LINES = """SELECT line, count(*)::BIGINT AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM segment_lines GROUP BY line HAVING count(*) > 1"""

DEDUP_SEGMENTS = f"""WITH {COMPAT_BASE}
SELECT min(line_id) AS line_id, taxi_id, start_ts, start_lat, start_lon, start_status, end_ts, end_lat, end_lon, end_status
FROM valid GROUP BY ALL"""

_DEDUP = f"""{COMPAT_BASE},
dedup AS (
  SELECT min(line_id) AS line_id, taxi_id, start_ts, start_lat, start_lon, start_status, end_ts, end_lat, end_lon, end_status
  FROM valid GROUP BY taxi_id, start_ts, start_lat, start_lon, start_status, end_ts, end_lat, end_lon, end_status
),
dedup_speeds AS (
  SELECT *, {_km('start_lat', 'start_lon', 'end_lat', 'end_lon')} AS km,
         abs(date_diff('second', start_ts, end_ts)) AS duration_s
  FROM dedup
)"""

LATE_ARRIVALS_BY_DAY = f"""WITH {COMPAT_BASE},
late AS (SELECT end_ts::DATE AS end_date,
  trunc((epoch_us(received_at) - epoch_us(end_ts)) / 1000000.0)::BIGINT AS lateness FROM valid)
SELECT end_date, count(*)::BIGINT AS segments, count(*) FILTER (WHERE lateness > 3600)::BIGINT AS late_1h,
       count(*) FILTER (WHERE lateness > 86400)::BIGINT AS late_1d, max(lateness)::BIGINT AS max_lateness_s
FROM late GROUP BY end_date"""

TAXI_DAILY_ACTIVITY = f"""WITH {_DEDUP}
SELECT taxi_id, start_ts::DATE AS activity_date, count(*)::BIGINT AS segments,
  coalesce(sum(km) FILTER (WHERE start_status = 'M' AND end_status = 'M'), 0.0) AS occupied_km,
  coalesce(sum(km) FILTER (WHERE start_status = 'E' AND end_status = 'E'), 0.0) AS vacant_km,
  count(*) FILTER (WHERE start_status = 'E' AND end_status = 'M')::BIGINT AS pickups,
  count(*) FILTER (WHERE start_status = 'M' AND end_status = 'E')::BIGINT AS dropoffs,
  sum(duration_s)::BIGINT AS covered_s
FROM dedup_speeds GROUP BY ALL"""

FLEET_HOURLY_OCCUPANCY = f"""WITH {_DEDUP},
h AS (
  SELECT date_trunc('hour', start_ts) AS hour, count(DISTINCT taxi_id)::BIGINT AS taxis,
    sum(duration_s)::BIGINT AS tracked_s,
    coalesce(sum(duration_s) FILTER (WHERE start_status = 'M' AND end_status = 'M'), 0)::BIGINT AS occupied_s
  FROM dedup_speeds GROUP BY 1
)
SELECT hour, taxis, tracked_s, occupied_s, CASE WHEN tracked_s <> 0 THEN occupied_s / tracked_s::DOUBLE END AS occupancy FROM h"""

_EVENTS = f"""{_DEDUP},
events AS (
  SELECT 'pickup' AS event, floor(end_lat * 100)::INTEGER AS lat_cell, floor(end_lon * 100)::INTEGER AS lon_cell
  FROM dedup WHERE start_status = 'E' AND end_status = 'M'
  UNION ALL
  SELECT 'dropoff', floor(start_lat * 100)::INTEGER, floor(start_lon * 100)::INTEGER
  FROM dedup WHERE start_status = 'M' AND end_status = 'E'
)"""

PICKUP_DROPOFF_HOTSPOTS = f"""WITH {_EVENTS}
SELECT event, lat_cell, lon_cell, count(*)::BIGINT AS events FROM events GROUP BY ALL"""

TOP_PICKUP_CELLS = f"""WITH {_EVENTS},
cells AS (SELECT lat_cell, lon_cell, count(*)::BIGINT AS pickups FROM events WHERE event = 'pickup' GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY pickups DESC, lat_cell, lon_cell))::INTEGER AS rank, lat_cell, lon_cell, pickups
FROM cells ORDER BY rank LIMIT 20"""

UNREGISTERED_TAXI_SEGMENTS = f"""WITH {COMPAT_BASE}
SELECT taxi_id, count(*)::BIGINT AS segments, min(start_ts) AS first_ts, max(end_ts) AS last_ts
FROM valid WHERE taxi_id NOT IN (SELECT taxi_id FROM taxis) GROUP BY taxi_id"""

TAXI_ACTIVITY_SPAN = f"""WITH {COMPAT_BASE},
per AS (SELECT taxi_id::BIGINT AS taxi_id, count(*) AS n, min(start_ts) AS first_ts, max(end_ts) AS last_ts FROM valid GROUP BY 1)
SELECT coalesce(t.taxi_id, p.taxi_id) AS taxi_id, t.taxi_id IS NOT NULL AS registered, t.company,
       coalesce(p.n, 0)::BIGINT AS segments, p.first_ts, p.last_ts
FROM taxis t FULL OUTER JOIN per p ON t.taxi_id = p.taxi_id"""

_TRIPS = f"""{COMPAT_BASE},
occ AS (SELECT * FROM speeds2 WHERE NOT (start_status = 'E' AND end_status = 'E')),
ord AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY start_ts, end_ts, start_status, end_status,
                                start_lat, start_lon, end_lat, end_lon, line_id) AS seq,
    CASE WHEN start_status = 'E' AND end_status = 'M' THEN 'pickup'
         WHEN start_status = 'M' AND end_status = 'E' THEN 'dropoff'
         WHEN start_status = end_status THEN 'ride' ELSE 'other' END AS kind
  FROM occ
),
num AS (
  SELECT *, (seq = 1 OR kind = 'pickup') AS opens,
    sum(CASE WHEN seq = 1 OR kind = 'pickup' THEN 1 ELSE 0 END) OVER (PARTITION BY taxi_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
  FROM ord
),
voids AS (
  SELECT taxi_id, trip_no, min(seq) FILTER (WHERE overspeed AND NOT (kind = 'pickup' AND seq > 1)) AS first_void,
    min(seq) AS open_seq
  FROM num GROUP BY taxi_id, trip_no
),
trip_rows AS (
  SELECT taxi_id, trip_no,
    count(*) FILTER (WHERE n.kind = 'dropoff' AND NOT n.opens AND n.seq < coalesce(v.first_void, 9223372036854775807)) AS copies
  FROM num n JOIN voids v USING (taxi_id, trip_no) GROUP BY taxi_id, trip_no
),
opening AS (
  SELECT taxi_id, trip_no, CASE WHEN kind = 'ride' THEN start_ts::DATE ELSE end_ts::DATE END AS trip_date
  FROM num WHERE opens
),
points AS (
  SELECT taxi_id, trip_no, seq, 0 AS sub, start_lat AS lat, start_lon AS lon FROM num WHERE opens AND kind = 'ride'
  UNION ALL
  SELECT taxi_id, trip_no, seq, 1, end_lat, end_lon FROM num WHERE opens OR kind = 'ride'
),
emitted AS (
  SELECT t.taxi_id, t.trip_no, o.trip_date, t.copies FROM trip_rows t JOIN opening o USING (taxi_id, trip_no) WHERE t.copies > 0
),
legs AS (
  SELECT p.taxi_id, p.trip_no, p.lat, p.lon,
    lag(p.lat) OVER w AS plat, lag(p.lon) OVER w AS plon, row_number() OVER w AS pos
  FROM points p JOIN emitted e USING (taxi_id, trip_no)
  WINDOW w AS (PARTITION BY p.taxi_id, p.trip_no ORDER BY p.seq, p.sub)
),
leg_geo AS (
  SELECT taxi_id, trip_no, pos, {_km('plat', 'plon', 'lat', 'lon')} AS a,
    {_km('plat', 'plon', '37.62131e0', '-122.37896e0')} AS b,
    {_km('lat', 'lon', '37.62131e0', '-122.37896e0')} AS c
  FROM legs WHERE plat IS NOT NULL
),
leg_hits AS (
  SELECT *, (a + b + c) / 2.0e0 AS p FROM leg_geo
),
trip_geo AS (
  SELECT taxi_id, trip_no, coalesce(sum(a), 0.0) AS path_km,
    coalesce(bool_or(
      (c + b = a)
      OR (c * c >= a * a + b * b AND b <= 1.0e0)
      OR (b * b >= a * a + c * c AND c <= 1.0e0)
      OR (a > 0 AND p * (p - a) * (p - b) * (p - c) >= 0 AND 2.0e0 * sqrt(p * (p - a) * (p - b) * (p - c)) / a <= 1.0e0)
    ), false) AS airport
  FROM leg_hits GROUP BY taxi_id, trip_no
),
npoints AS (SELECT taxi_id, trip_no, count(*) AS points FROM points GROUP BY ALL),
fares AS (
  SELECT e.taxi_id, e.trip_no, e.trip_date, np.points::INTEGER AS points, e.copies::BIGINT AS copies,
    coalesce(g.path_km, 0.0) AS path_km, 3.5e0 + 1.71e0 * coalesce(g.path_km, 0.0) AS fare,
    coalesce(g.airport, false) AS airport
  FROM emitted e JOIN npoints np USING (taxi_id, trip_no) LEFT JOIN trip_geo g USING (taxi_id, trip_no)
)"""

TRIP_SESSIONS = f"""WITH {_TRIPS}
SELECT line_id, taxi_id, seq::BIGINT AS seq, kind, opens, trip_no::BIGINT AS trip_no FROM num"""

TRIP_FARES = f"""WITH {_TRIPS}
SELECT taxi_id, trip_no::BIGINT AS trip_no, trip_date, points, copies, path_km, fare FROM fares"""

AIRPORT_TRIPS = f"""WITH {_TRIPS}
SELECT taxi_id, trip_no::BIGINT AS trip_no, trip_date, copies, path_km, fare FROM fares WHERE airport"""

DAILY_AIRPORT_REVENUE = f"""WITH {_TRIPS}
SELECT trip_date, sum(fare * copies) AS revenue FROM fares WHERE airport GROUP BY trip_date ORDER BY trip_date"""

TOTAL_AIRPORT_REVENUE = f"""WITH {_TRIPS}
SELECT coalesce(sum(fare * copies), 0.0) AS revenue, coalesce(sum(copies), 0)::BIGINT AS trip_count
FROM fares WHERE airport"""

TAXI_DAILY_REVENUE = f"""WITH {_TRIPS}
SELECT taxi_id, trip_date, sum(copies)::BIGINT AS trips, sum(fare * copies) AS revenue, sum(path_km * copies) AS km
FROM fares GROUP BY taxi_id, trip_date"""

_ENDPOINTS = f"""
tf AS (SELECT line_id, string_split(line, ' ') AS p FROM trip_lines),
tt AS (
  SELECT line_id, len(p) AS n, {_int('p[1]')} AS taxi_id,
    {_num('p[2]', False)} AS start_epoch, {_num('p[3]', False)} AS start_lat, {_num('p[4]', False)} AS start_lon,
    {_num('p[5]', False)} AS end_epoch, {_num('p[6]', False)} AS end_lat, {_num('p[7]', False)} AS end_lon
  FROM tf
),
tc AS (
  SELECT *, CASE WHEN n < 7 THEN 'field_count'
    WHEN start_epoch IS NULL OR start_lat IS NULL OR start_lon IS NULL OR end_epoch IS NULL
         OR end_lat IS NULL OR end_lon IS NULL THEN 'number' END AS reject_reason
  FROM tt
),
metrics AS (
  SELECT line_id, taxi_id, start_epoch, end_epoch, start_lat, start_lon, end_lat, end_lon,
    {_km('start_lat', 'start_lon', 'end_lat', 'end_lon')} AS km, end_epoch - start_epoch AS duration_s
  FROM tc WHERE reject_reason IS NULL
),
metrics2 AS (SELECT *, CASE WHEN duration_s <> 0 THEN km / duration_s END AS speed_kmps FROM metrics),
plausible AS (
  SELECT *, round(CAST(CAST(km AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS distance_km
  FROM metrics2 WHERE duration_s >= 5 AND km <= 2000 AND speed_kmps >= 0.0028e0 AND speed_kmps <= 0.056e0
)"""

LOAD_ENDPOINT_TRIPS = f"""WITH {_ENDPOINTS}
SELECT line_id, taxi_id,
  CASE WHEN reject_reason IS NULL THEN start_epoch END AS start_epoch,
  CASE WHEN reject_reason IS NULL THEN start_lat END AS start_lat,
  CASE WHEN reject_reason IS NULL THEN start_lon END AS start_lon,
  CASE WHEN reject_reason IS NULL THEN end_epoch END AS end_epoch,
  CASE WHEN reject_reason IS NULL THEN end_lat END AS end_lat,
  CASE WHEN reject_reason IS NULL THEN end_lon END AS end_lon,
  reject_reason
FROM tc"""

ENDPOINT_TRIP_METRICS = f"""WITH {_ENDPOINTS}
SELECT line_id, taxi_id, km, duration_s, speed_kmps FROM metrics2"""

PLAUSIBLE_ENDPOINT_TRIPS = f"""WITH {_ENDPOINTS}
SELECT line_id, taxi_id, km, duration_s, distance_km FROM plausible"""

TRIP_LENGTH_REPORT = f"""WITH {_ENDPOINTS}
SELECT distance_km, count(*)::BIGINT AS trip_count FROM plausible GROUP BY distance_km ORDER BY distance_km"""

ENDPOINT_TRIP_REJECT_SUMMARY = f"""WITH {_ENDPOINTS},
m AS (SELECT reject_reason, {_km('start_lat', 'start_lon', 'end_lat', 'end_lon')} AS km,
             end_epoch - start_epoch AS d FROM tc)
SELECT CASE WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN d < 5 THEN 'too_brief' WHEN km > 2000 THEN 'too_far'
            WHEN km / d < 0.0028e0 THEN 'too_slow' WHEN km / d > 0.056e0 THEN 'too_fast'
            ELSE 'kept' END AS outcome,
       count(*)::BIGINT AS line_count
FROM m GROUP BY 1"""

TRIP_DURATION_HISTOGRAM = f"""WITH {_ENDPOINTS}
SELECT floor(duration_s / 60)::BIGINT AS minute, count(*)::BIGINT AS trip_count, avg(km) AS mean_km
FROM plausible GROUP BY 1"""

HOURLY_ENDPOINT_TRIP_COUNTS = f"""WITH {_ENDPOINTS},
s AS (SELECT km, TIMESTAMP '1970-01-01 00:00:00' + to_microseconds(CAST(round(start_epoch * 1000000) AS BIGINT)) AS t FROM plausible)
SELECT isodow(t)::INTEGER AS weekday, hour(t)::INTEGER AS hour, count(*)::BIGINT AS trip_count, avg(km) AS mean_km
FROM s GROUP BY 1, 2"""

ENDPOINT_OD_MATRIX = f"""WITH {_ENDPOINTS}
SELECT floor(start_lat * 100)::INTEGER AS o_lat_cell, floor(start_lon * 100)::INTEGER AS o_lon_cell,
       floor(end_lat * 100)::INTEGER AS d_lat_cell, floor(end_lon * 100)::INTEGER AS d_lon_cell,
       count(*)::BIGINT AS trip_count, avg(km) AS mean_km, avg(duration_s) AS mean_duration_s
FROM plausible GROUP BY 1, 2, 3, 4"""

TAXI_TRIP_LENGTH_STATS = f"""WITH {_ENDPOINTS}
SELECT taxi_id, count(*)::BIGINT AS trip_count, sum(km) AS total_km, avg(km) AS mean_km, max(km) AS max_km
FROM plausible GROUP BY taxi_id"""

def _hits(a: str, b: str, c: str, r: str) -> tuple[str, str]:
    """SQL for both geofence tests on leg length ``a`` and centre distances ``b``, ``c``."""
    q = f"(({a} + {b} + {c}) / 2.0e0 * (({a} + {b} + {c}) / 2.0e0 - {a}) * (({a} + {b} + {c}) / 2.0e0 - {b}) * (({a} + {b} + {c}) / 2.0e0 - {c}))"
    compat = (
        f"(({c} + {b} = {a}) OR ({c} * {c} >= {a} * {a} + {b} * {b} AND {b} <= {r}) "
        f"OR ({b} * {b} >= {a} * {a} + {c} * {c} AND {c} <= {r}) "
        f"OR ({a} > 0 AND {q} >= 0 AND 2.0e0 * sqrt({q}) / {a} <= {r}))"
    )
    spec = (
        f"(CASE WHEN {c} * {c} >= {a} * {a} + {b} * {b} THEN {b} "
        f"WHEN {b} * {b} >= {a} * {a} + {c} * {c} THEN {c} "
        f"ELSE 2.0e0 * sqrt(greatest({q}, 0.0e0)) / {a} END <= {r})"
    )
    return compat, spec


_SEG_A = _km("start_lat", "start_lon", "end_lat", "end_lon")
_SEG_B = _km("start_lat", "start_lon", "37.62131e0", "-122.37896e0")
_SEG_C = _km("end_lat", "end_lon", "37.62131e0", "-122.37896e0")
_SEG_HITS = _hits("a", "b", "c", "1.0e0")

SEGMENT_GEOFENCE_FLAGS = f"""WITH {COMPAT_BASE},
g AS (SELECT line_id, taxi_id, {_SEG_A} AS a, {_SEG_B} AS b, {_SEG_C} AS c FROM valid)
SELECT line_id, taxi_id, {_SEG_HITS[0]} AS hit_compat, {_SEG_HITS[1]} AS hit_spec FROM g"""

GPS_GAPS = f"""WITH {_DEDUP},
nx AS (
  SELECT taxi_id, end_ts, end_status, end_lat, end_lon,
    lead(start_ts) OVER w AS n_ts, lead(start_status) OVER w AS n_status,
    lead(start_lat) OVER w AS n_lat, lead(start_lon) OVER w AS n_lon
  FROM dedup
  WINDOW w AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, start_status, end_status,
                                         start_lat, start_lon, end_lat, end_lon, line_id)
)
SELECT taxi_id, end_ts AS gap_start, n_ts AS gap_end, date_diff('second', end_ts, n_ts)::BIGINT AS gap_s,
       end_status AS status_before, n_status AS status_after, {_km('end_lat', 'end_lon', 'n_lat', 'n_lon')} AS jump_km
FROM nx WHERE n_ts IS NOT NULL AND date_diff('second', end_ts, n_ts) > 300"""

_LEG_ROWS = """,
leg_rows AS (
  SELECT l.taxi_id, l.trip_no, (l.pos - 1)::INTEGER AS leg_no, l.plat AS start_lat, l.plon AS start_lon,
         l.lat AS end_lat, l.lon AS end_lon, g.a AS km, g.b, g.c
  FROM legs l JOIN leg_geo g USING (taxi_id, trip_no, pos)
)"""

TRIP_LEGS = f"""WITH {_TRIPS}{_LEG_ROWS}
SELECT taxi_id, trip_no::BIGINT AS trip_no, leg_no, start_lat, start_lon, end_lat, end_lon, km FROM leg_rows"""

_LEG_HITS = _hits("km", "b", "c", "1.0e0")

GEOFENCE_LEGS = f"""WITH {_TRIPS}{_LEG_ROWS}
SELECT taxi_id, trip_no::BIGINT AS trip_no, leg_no, {_LEG_HITS[0]} AS hit_compat, {_LEG_HITS[1]} AS hit_spec FROM leg_rows"""

_SPEC_TRIPS = f"""{SPEC_BASE},
occ AS (
  SELECT *, CASE WHEN duration_s > 0 THEN km / duration_s > 200.0e0 / 3600.0e0 ELSE km > 0 END AS fast
  FROM speeds2 WHERE NOT (start_status = 'E' AND end_status = 'E')
),
ord AS (
  SELECT *, row_number() OVER w AS seq,
    CASE WHEN start_status = 'E' AND end_status = 'M' THEN 'pickup'
         WHEN start_status = 'M' AND end_status = 'E' THEN 'dropoff'
         WHEN start_status = end_status THEN 'ride' ELSE 'other' END AS kind
  FROM occ
  WINDOW w AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, start_status, end_status,
                                         start_lat, start_lon, end_lat, end_lon, line_id)
),
prev AS (SELECT *, lag(kind) OVER (PARTITION BY taxi_id ORDER BY seq) AS prev_kind FROM ord),
num AS (
  SELECT *, (seq = 1 OR kind = 'pickup' OR coalesce(prev_kind = 'dropoff', false)) AS opens,
    sum(CASE WHEN seq = 1 OR kind = 'pickup' OR coalesce(prev_kind = 'dropoff', false) THEN 1 ELSE 0 END)
      OVER (PARTITION BY taxi_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
  FROM prev
),
kept AS (
  SELECT taxi_id, trip_no FROM num GROUP BY taxi_id, trip_no
  HAVING count(*) FILTER (WHERE kind = 'dropoff' AND NOT opens) > 0 AND count(*) FILTER (WHERE fast) = 0
),
opening AS (
  SELECT taxi_id, trip_no, CASE WHEN kind = 'ride' THEN start_ts::DATE ELSE end_ts::DATE END AS trip_date
  FROM num WHERE opens
),
points AS (
  SELECT taxi_id, trip_no, seq, 0 AS sub, start_lat AS lat, start_lon AS lon FROM num WHERE opens AND kind = 'ride'
  UNION ALL
  SELECT taxi_id, trip_no, seq, 1, end_lat, end_lon FROM num WHERE opens OR kind = 'ride'
),
legs AS (
  SELECT p.taxi_id, p.trip_no, p.lat, p.lon, lag(p.lat) OVER w AS plat, lag(p.lon) OVER w AS plon
  FROM points p JOIN kept k USING (taxi_id, trip_no)
  WINDOW w AS (PARTITION BY p.taxi_id, p.trip_no ORDER BY p.seq, p.sub)
),
leg_geo AS (
  SELECT taxi_id, trip_no, {_km('plat', 'plon', 'lat', 'lon')} AS a,
    {_km('plat', 'plon', '37.62131e0', '-122.37896e0')} AS b, {_km('lat', 'lon', '37.62131e0', '-122.37896e0')} AS c
  FROM legs WHERE plat IS NOT NULL
),
trip_geo AS (
  SELECT taxi_id, trip_no, sum(a) AS path_km, bool_or({_hits('a', 'b', 'c', '1.0e0')[1]}) AS passes
  FROM leg_geo GROUP BY taxi_id, trip_no
),
single AS (
  SELECT p.taxi_id, p.trip_no, {_km('p.lat', 'p.lon', '37.62131e0', '-122.37896e0')} <= 1.0e0 AS inside
  FROM points p JOIN kept k USING (taxi_id, trip_no)
  WHERE (p.taxi_id, p.trip_no) IN (SELECT taxi_id, trip_no FROM points GROUP BY ALL HAVING count(*) = 1)
),
spec_fares AS (
  SELECT k.taxi_id, k.trip_no, o.trip_date, 3.5e0 + 1.71e0 * coalesce(g.path_km, 0.0) AS fare,
    coalesce(g.passes, s.inside, false) AS airport
  FROM kept k JOIN opening o USING (taxi_id, trip_no)
  LEFT JOIN trip_geo g USING (taxi_id, trip_no) LEFT JOIN single s USING (taxi_id, trip_no)
)"""

DAILY_AIRPORT_REVENUE_SPEC = f"""WITH {_SPEC_TRIPS}
SELECT trip_date, sum(fare) AS revenue FROM spec_fares WHERE airport GROUP BY trip_date ORDER BY trip_date"""

TOTAL_AIRPORT_REVENUE_SPEC = f"""WITH {_SPEC_TRIPS}
SELECT coalesce(sum(fare), 0.0) AS revenue, count(*)::BIGINT AS trip_count FROM spec_fares WHERE airport"""


_COMPANY = "lower(trim(regexp_replace(company, '\\s+', ' ', 'g')))"

REVENUE_MODE_COMPARISON = f"""WITH {_TRIPS},
compat AS (SELECT trip_date, sum(fare * copies) AS revenue FROM fares WHERE airport GROUP BY trip_date),
spec AS ({DAILY_AIRPORT_REVENUE_SPEC.replace('WITH ', 'WITH ', 1)})
SELECT coalesce(c.trip_date, s.trip_date) AS trip_date, coalesce(c.revenue, 0.0) AS compat_revenue,
       coalesce(s.revenue, 0.0) AS spec_revenue, coalesce(c.revenue, 0.0) - coalesce(s.revenue, 0.0) AS difference
FROM compat c FULL OUTER JOIN spec s ON c.trip_date = s.trip_date"""

AIRPORT_REVENUE_BY_COMPANY = f"""WITH {_TRIPS}
SELECT {_COMPANY} AS company_key, date_trunc('month', f.trip_date)::DATE AS month,
       count(DISTINCT f.taxi_id)::BIGINT AS taxis, sum(f.copies)::BIGINT AS trips, sum(f.fare * f.copies) AS revenue
FROM fares f LEFT JOIN taxis t ON f.taxi_id = t.taxi_id WHERE f.airport GROUP BY 1, 2"""

UNPERMITTED_AIRPORT_RIDES = f"""WITH {_TRIPS},
st AS (
  SELECT f.*, CASE WHEN t.taxi_id IS NULL THEN 'unregistered' WHEN t.airport_permit IS NULL THEN 'unknown'
    WHEN NOT t.airport_permit THEN 'none' WHEN t.permit_since > f.trip_date THEN 'not_yet' END AS status
  FROM fares f LEFT JOIN taxis t ON f.taxi_id = t.taxi_id WHERE f.airport
)
SELECT taxi_id, status, sum(copies)::BIGINT AS trips, sum(fare * copies) AS revenue,
       min(trip_date) AS first_date, max(trip_date) AS last_date
FROM st WHERE status IS NOT NULL GROUP BY taxi_id, status"""

ENDPOINT_TRIPS_TO_AIRPORT = f"""WITH {_ENDPOINTS}
SELECT (DATE '1970-01-01' + CAST(floor(end_epoch / 86400) AS INTEGER)) AS end_date, count(*)::BIGINT AS trip_count,
       sum(km) AS total_km, sum(3.5e0 + 1.71e0 * km) AS fare
FROM plausible WHERE {_km('end_lat', 'end_lon', '37.62131e0', '-122.37896e0')} <= 1.0e0 GROUP BY 1"""

TRIP_LENGTH_HISTOGRAM_BY_COMPANY = f"""WITH {_ENDPOINTS}
SELECT {_COMPANY} AS company_key, p.distance_km, count(*)::BIGINT AS trip_count
FROM plausible p LEFT JOIN taxis t ON p.taxi_id = t.taxi_id GROUP BY 1, 2"""

COMPANY_FLEET_SUMMARY = f"""WITH {_DEDUP},
occ AS (SELECT taxi_id, sum(km) FILTER (WHERE start_status = 'M' AND end_status = 'M') AS km, count(*) AS n
        FROM dedup_speeds GROUP BY taxi_id)
SELECT {_COMPANY} AS company_key, count(*)::BIGINT AS taxis,
       count(*) FILTER (WHERE t.airport_permit)::BIGINT AS permitted,
       count(o.taxi_id)::BIGINT AS active_taxis, coalesce(sum(coalesce(o.km, 0.0)), 0.0) AS occupied_km
FROM taxis t LEFT JOIN occ o ON t.taxi_id = o.taxi_id GROUP BY 1"""

TAXI_SHIFTS = f"""WITH {_DEDUP},
o AS (
  SELECT *, max(end_ts) OVER (PARTITION BY taxi_id ORDER BY start_ts, end_ts, start_status, end_status,
      start_lat, start_lon, end_lat, end_lon, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end,
    row_number() OVER (PARTITION BY taxi_id ORDER BY start_ts, end_ts, start_status, end_status,
      start_lat, start_lon, end_lat, end_lon, line_id) AS seq
  FROM dedup_speeds
),
s AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end + INTERVAL 4 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY taxi_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift_no
  FROM o
)
SELECT taxi_id, shift_no::BIGINT AS shift_no, min(start_ts) AS shift_start, max(end_ts) AS shift_end,
       count(*)::BIGINT AS segments, sum(km) AS km
FROM s GROUP BY taxi_id, shift_no"""

FENCE_DWELL_TIMES = f"""WITH {_DEDUP}
SELECT f.fence_id, d.start_ts::DATE AS visit_date, count(DISTINCT d.taxi_id)::BIGINT AS taxis,
  coalesce(sum(d.duration_s) FILTER (WHERE d.start_status = 'E' AND d.end_status = 'E'), 0)::BIGINT AS vacant_s,
  coalesce(sum(d.duration_s) FILTER (WHERE d.start_status = 'M' AND d.end_status = 'M'), 0)::BIGINT AS occupied_s,
  coalesce(sum(d.duration_s) FILTER (WHERE NOT ((d.start_status = 'E' AND d.end_status = 'E')
                                          OR (d.start_status = 'M' AND d.end_status = 'M'))), 0)::BIGINT AS other_s
FROM dedup_speeds d JOIN fences f
  ON {_km('d.start_lat', 'd.start_lon', 'f.center_lat', 'f.center_lon')} <= f.radius_km
 AND {_km('d.end_lat', 'd.end_lon', 'f.center_lat', 'f.center_lon')} <= f.radius_km
GROUP BY 1, 2"""


_POINT_RE = rf"^{_DECIMAL},{_DECIMAL}$"

_STORED = f"""
tl AS (SELECT line_id, string_split(regexp_replace(line, '^[0-9]+\t', ''), ':') AS p FROM trajectory_lines),
tp AS (
  SELECT line_id, {_int('p[1]')} AS taxi_id,
    CASE WHEN regexp_matches(p[2], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(p[2], '%Y-%m-%d')::DATE END AS trip_date,
    string_split(p[3], ' ') AS pts, len(p) AS n, p[3] AS raw
  FROM tl
),
stored AS (
  SELECT line_id, taxi_id, trip_date, pts FROM tp
  WHERE n = 3 AND taxi_id IS NOT NULL AND trip_date IS NOT NULL AND raw <> ''
    AND list_bool_and(list_transform(pts, lambda x: regexp_matches(x, '{_POINT_RE}')))
    AND list_bool_and(list_transform(pts, lambda x: isfinite(TRY_CAST(split_part(x, ',', 1) AS DOUBLE))
                                            AND isfinite(TRY_CAST(split_part(x, ',', 2) AS DOUBLE))))
),
spoints AS (
  SELECT line_id, taxi_id, trip_date, i,
    TRY_CAST(split_part(pts[i], ',', 1) AS DOUBLE) AS lat, TRY_CAST(split_part(pts[i], ',', 2) AS DOUBLE) AS lon
  FROM stored, range(1, len(pts) + 1) r(i)
),
slegs AS (
  SELECT line_id, lat, lon, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM spoints WINDOW w AS (PARTITION BY line_id ORDER BY i)
),
sgeo AS (
  SELECT line_id, {_km('plat', 'plon', 'lat', 'lon')} AS a,
    {_km('plat', 'plon', '37.62131e0', '-122.37896e0')} AS b, {_km('lat', 'lon', '37.62131e0', '-122.37896e0')} AS c
  FROM slegs WHERE plat IS NOT NULL
),
strips AS (
  SELECT s.line_id, s.trip_date, coalesce(sum(g.a), 0.0) AS path_km,
    coalesce(bool_or({_hits('g.a', 'g.b', 'g.c', '1.0e0')[0]}), false) AS airport
  FROM stored s LEFT JOIN sgeo g USING (line_id) GROUP BY s.line_id, s.trip_date
)"""

TRAJECTORY_PATH_LENGTH_HISTOGRAM = f"""WITH {_STORED}
SELECT round(CAST(CAST(path_km AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS distance_km, count(*)::BIGINT AS trip_count
FROM strips GROUP BY 1"""

REVENUE_FROM_STORED_TRAJECTORIES = f"""WITH {_STORED}
SELECT trip_date, sum(3.5e0 + 1.71e0 * path_km) AS revenue, count(*)::BIGINT AS trip_count
FROM strips WHERE airport GROUP BY trip_date ORDER BY trip_date"""

REPEATED_TRAJECTORIES = f"""WITH {_STORED},
keyed AS (SELECT line_id, taxi_id, trip_date, len(pts) AS points, array_to_string(pts, ' ') AS k FROM stored)
SELECT taxi_id, trip_date, points::INTEGER AS points, count(*)::BIGINT AS copies, min(line_id) AS first_line_id
FROM keyed GROUP BY taxi_id, trip_date, points, k HAVING count(*) > 1"""


def _zone_revenue(trips_cte: str, legs_cte: str, points_cte: str, weight: str) -> str:
    """Revenue per zone: a trip passes a zone if a leg is within its radius (geometric test)
    or it is one point inside; ``weight`` is the copies column."""
    ka = _km("l.plat", "l.plon", "l.lat", "l.lon")
    kb = _km("l.plat", "l.plon", "z.center_lat", "z.center_lon")
    kc = _km("l.lat", "l.lon", "z.center_lat", "z.center_lon")
    return f"""
zone_legs AS (
  SELECT l.tid, z.fence_id, {ka} AS a, {kb} AS b, {kc} AS c, z.radius_km AS r
  FROM {legs_cte} l, fences z WHERE l.plat IS NOT NULL
),
zone_hit_legs AS (
  SELECT DISTINCT tid, fence_id FROM zone_legs WHERE {_hits('a', 'b', 'c', 'r')[1]}
),
zone_single AS (
  SELECT p.tid, z.fence_id FROM {points_cte} p, fences z
  WHERE p.tid IN (SELECT tid FROM {points_cte} GROUP BY tid HAVING count(*) = 1)
    AND {_km('p.lat', 'p.lon', 'z.center_lat', 'z.center_lon')} <= z.radius_km
),
zone_hits AS (SELECT * FROM zone_hit_legs UNION SELECT * FROM zone_single),
zone_sum AS (
  SELECT h.fence_id, sum(t.{weight})::BIGINT AS trips, sum(t.fare * t.{weight}) AS revenue
  FROM zone_hits h JOIN {trips_cte} t USING (tid) GROUP BY h.fence_id
)
SELECT z.fence_id, z.name, coalesce(s.trips, 0)::BIGINT AS trips, coalesce(s.revenue, 0.0) AS revenue
FROM fences z LEFT JOIN zone_sum s USING (fence_id)"""


FENCE_REVENUE = f"""WITH {_TRIPS},
ztrips AS (SELECT taxi_id || '/' || trip_no AS tid, fare, copies FROM fares),
zpoints AS (SELECT p.taxi_id || '/' || p.trip_no AS tid, p.lat, p.lon FROM points p JOIN emitted e USING (taxi_id, trip_no)),
zlegs AS (SELECT taxi_id || '/' || trip_no AS tid, lat, lon, plat, plon FROM legs),
{_zone_revenue('ztrips', 'zlegs', 'zpoints', 'copies').lstrip()}"""

STORED_TRAJECTORY_FENCE_REVENUE = f"""WITH {_STORED},
ztrips AS (SELECT line_id AS tid, 3.5e0 + 1.71e0 * path_km AS fare, 1 AS copies FROM strips),
zpoints AS (SELECT line_id AS tid, lat, lon FROM spoints),
zlegs AS (SELECT line_id AS tid, lat, lon, plat, plon FROM slegs),
{_zone_revenue('ztrips', 'zlegs', 'zpoints', 'copies').lstrip()}"""

MODE_TRIP_COUNTS_BY_TAXI = f"""WITH
compat AS (
  WITH {_TRIPS}
  SELECT taxi_id, sum(copies) AS compat_trips, sum(CASE WHEN airport THEN copies ELSE 0 END) AS compat_airport
  FROM fares GROUP BY taxi_id
),
spec AS (
  WITH {_SPEC_TRIPS}
  SELECT taxi_id, count(*) AS spec_trips, count(*) FILTER (WHERE airport) AS spec_airport FROM spec_fares GROUP BY taxi_id
)
SELECT coalesce(c.taxi_id, s.taxi_id) AS taxi_id, coalesce(c.compat_trips, 0)::BIGINT AS compat_trips,
       coalesce(s.spec_trips, 0)::BIGINT AS spec_trips, coalesce(c.compat_airport, 0)::BIGINT AS compat_airport,
       coalesce(s.spec_airport, 0)::BIGINT AS spec_airport
FROM compat c FULL OUTER JOIN spec s ON c.taxi_id = s.taxi_id"""

# Segment speed limits (km/s) of the sensitivity report, as SQL literals.
_LIMITS = ("0.028e0", "0.042e0", "0.056e0", "0.070e0", "0.084e0")

SPEED_LIMIT_SENSITIVITY = " UNION ALL ".join(
    f"""(WITH {_TRIPS.replace("km / duration_s > 0.056e0", f"km / duration_s > {lim}")}
SELECT {lim} AS limit_kmps, coalesce(sum(fare * copies), 0.0) AS revenue, coalesce(sum(copies), 0)::BIGINT AS trip_count
FROM fares WHERE airport)"""
    for lim in _LIMITS
)


# Query name -> reference SQL.
QUERIES = {
    "load_segments": LOAD_SEGMENTS,
    "load_segments_spec": LOAD_SEGMENTS_SPEC,
    "segment_reject_summary": SEGMENT_REJECT_SUMMARY,
    "occupied_segments": OCCUPIED_SEGMENTS,
    "segment_speeds": SEGMENT_SPEEDS,
    "overspeed_segments": OVERSPEED_SEGMENTS,
    "repeated_segment_lines": REPEATED_SEGMENT_LINES,
    "dedup_segments": DEDUP_SEGMENTS,
    "late_arrivals_by_day": LATE_ARRIVALS_BY_DAY,
    "taxi_daily_activity": TAXI_DAILY_ACTIVITY,
    "fleet_hourly_occupancy": FLEET_HOURLY_OCCUPANCY,
    "pickup_dropoff_hotspots": PICKUP_DROPOFF_HOTSPOTS,
    "top_pickup_cells": TOP_PICKUP_CELLS,
    "unregistered_taxi_segments": UNREGISTERED_TAXI_SEGMENTS,
    "taxi_activity_span": TAXI_ACTIVITY_SPAN,
    "trip_sessions": TRIP_SESSIONS,
    "trip_fares": TRIP_FARES,
    "airport_trips": AIRPORT_TRIPS,
    "daily_airport_revenue": DAILY_AIRPORT_REVENUE,
    "total_airport_revenue": TOTAL_AIRPORT_REVENUE,
    "taxi_daily_revenue": TAXI_DAILY_REVENUE,
    "load_endpoint_trips": LOAD_ENDPOINT_TRIPS,
    "endpoint_trip_metrics": ENDPOINT_TRIP_METRICS,
    "plausible_endpoint_trips": PLAUSIBLE_ENDPOINT_TRIPS,
    "trip_length_report": TRIP_LENGTH_REPORT,
    "endpoint_trip_reject_summary": ENDPOINT_TRIP_REJECT_SUMMARY,
    "trip_duration_histogram": TRIP_DURATION_HISTOGRAM,
    "hourly_endpoint_trip_counts": HOURLY_ENDPOINT_TRIP_COUNTS,
    "endpoint_od_matrix": ENDPOINT_OD_MATRIX,
    "taxi_trip_length_stats": TAXI_TRIP_LENGTH_STATS,
    "segment_geofence_flags": SEGMENT_GEOFENCE_FLAGS,
    "gps_gaps": GPS_GAPS,
    "trip_legs": TRIP_LEGS,
    "geofence_legs": GEOFENCE_LEGS,
    "daily_airport_revenue_spec": DAILY_AIRPORT_REVENUE_SPEC,
    "total_airport_revenue_spec": TOTAL_AIRPORT_REVENUE_SPEC,
    "revenue_mode_comparison": REVENUE_MODE_COMPARISON,
    "airport_revenue_by_company": AIRPORT_REVENUE_BY_COMPANY,
    "unpermitted_airport_rides": UNPERMITTED_AIRPORT_RIDES,
    "endpoint_trips_to_airport": ENDPOINT_TRIPS_TO_AIRPORT,
    "trip_length_histogram_by_company": TRIP_LENGTH_HISTOGRAM_BY_COMPANY,
    "company_fleet_summary": COMPANY_FLEET_SUMMARY,
    "taxi_shifts": TAXI_SHIFTS,
    "fence_dwell_times": FENCE_DWELL_TIMES,
    "trajectory_path_length_histogram": TRAJECTORY_PATH_LENGTH_HISTOGRAM,
    "revenue_from_stored_trajectories": REVENUE_FROM_STORED_TRAJECTORIES,
    "repeated_trajectories": REPEATED_TRAJECTORIES,
    "fence_revenue": FENCE_REVENUE,
    "stored_trajectory_fence_revenue": STORED_TRAJECTORY_FENCE_REVENUE,
    "mode_trip_counts_by_taxi": MODE_TRIP_COUNTS_BY_TAXI,
    "speed_limit_sensitivity": SPEED_LIMIT_SENSITIVITY,
}
