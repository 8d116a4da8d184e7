"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from cabtrace.plans import commands, endpoints, reference_sql, segments, stored, trips
from cabtrace.tables import TABLE_COLUMNS

SCALES = ["sf0.01", "odd"]


def _query(name):
    for module in (segments, trips, endpoints, stored):
        if hasattr(module, name):
            return getattr(module, name)
    return getattr(commands, f"{name}_query")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=SCALES)
def scale_root(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for table in TABLE_COLUMNS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_query_matches_reference_sql(spark, scale_root, name):
    root, duck = scale_root
    got = _query(name)(spark, root)
    cursor = duck.execute(reference_sql.QUERIES[name])
    expected = cursor.fetchall()
    names = [d[0] for d in cursor.description]
    assert names == got.columns
    assert _rows(got.collect()) == _rows(expected)
