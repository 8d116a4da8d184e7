"""Column expressions for flat-earth geometry, geofences and grid cells.

Every function here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage codegen and also works on lambda variables inside
``transform`` / ``exists`` / ``aggregate`` over path arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the flat-surface distance formula.
EARTH_RADIUS_KM = 6371.009

# The airport circle: centre latitude, centre longitude (degrees), radius in km.
AIRPORT_LAT = 37.62131
AIRPORT_LON = -122.37896
AIRPORT_RADIUS_KM = 1.0

# Grid resolution: cells are 1 / CELLS_PER_DEGREE degrees on each side (0.01 degree).
CELLS_PER_DEGREE = 100


def _col(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def flat_km(lat1, lon1, lat2, lon2) -> Column:
    """Flat-surface distance in km between two points given in degrees.

    ``R * sqrt(dphi^2 + (cos(phi_mean) * dlambda)^2)`` with differences taken in
    degrees and then converted to radians; no date-line wrap, not great-circle.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    mean_lat = F.radians((lat1 + lat2) / F.lit(2.0))
    return F.lit(EARTH_RADIUS_KM) * F.sqrt(dlat * dlat + F.pow(F.cos(mean_lat) * dlon, F.lit(2.0)))


def _triangle(a: Column, b: Column, c: Column) -> Column:
    """Heron's product ``p(p-a)(p-b)(p-c)`` for the triangle of a leg and a centre."""
    p = (a + b + c) / F.lit(2.0)
    return p * (p - a) * (p - b) * (p - c)


def leg_hits_circle_compat(a: Column, b: Column, c: Column, radius) -> Column:
    """Compat geofence test on precomputed leg length ``a`` and centre distances ``b``, ``c``.

    True when the centre lies on the leg, when the nearer end point is inside and
    nearest, or when the *infinite line* through the leg passes within ``radius``.
    """
    r = _col(radius)
    q = _triangle(a, b, c)
    line_near = F.when(
        (a > F.lit(0.0)) & (q >= F.lit(0.0)),
        (F.lit(2.0) * F.sqrt(q) / F.when(a > F.lit(0.0), a)) <= r,
    ).otherwise(F.lit(False))
    return (
        ((c + b) == a)
        | ((c * c >= a * a + b * b) & (b <= r))
        | ((b * b >= a * a + c * c) & (c <= r))
        | line_near
    )


def leg_hits_circle_spec(a: Column, b: Column, c: Column, radius) -> Column:
    """Geometric geofence test: the distance from the centre to the leg itself is at most ``radius``."""
    r = _col(radius)
    q = _triangle(a, b, c)
    nearest = (
        F.when(c * c >= a * a + b * b, b)
        .when(b * b >= a * a + c * c, c)
        .otherwise(F.lit(2.0) * F.sqrt(F.greatest(q, F.lit(0.0))) / F.when(a > F.lit(0.0), a))
    )
    return F.coalesce(nearest <= r, F.lit(False))


def leg_hits(start_lat, start_lon, end_lat, end_lon, center_lat, center_lon, radius, mode: str = "compat") -> Column:
    """Geofence flag for the leg from start to end against a circle, ``mode`` 'compat' or 'spec'."""
    a = flat_km(start_lat, start_lon, end_lat, end_lon)
    b = flat_km(start_lat, start_lon, center_lat, center_lon)
    c = flat_km(end_lat, end_lon, center_lat, center_lon)
    if mode == "compat":
        return leg_hits_circle_compat(a, b, c, radius)
    if mode == "spec":
        return leg_hits_circle_spec(a, b, c, radius)
    raise ValueError(f"unknown geofence mode {mode!r}")


def grid_cell(deg) -> Column:
    """Integer grid index ``floor(deg * 100)`` of a latitude or longitude; null where it exceeds an integer."""
    return F.floor(_col(deg) * F.lit(float(CELLS_PER_DEGREE))).try_cast("int")


def path_legs(path) -> Column:
    """Array of consecutive point pairs of a path with their lengths.

    A path of n points gives n - 1 legs ``struct(start_lat, start_lon, end_lat, end_lon, km)``;
    a one-point path gives an empty array.
    """
    path = _col(path)
    n = F.size(path) - F.lit(1)
    return F.zip_with(
        F.slice(path, 1, n),
        F.slice(path, 2, n),
        lambda p, q: F.struct(
            p["lat"].alias("start_lat"),
            p["lon"].alias("start_lon"),
            q["lat"].alias("end_lat"),
            q["lon"].alias("end_lon"),
            flat_km(p["lat"], p["lon"], q["lat"], q["lon"]).alias("km"),
        ),
    )


def legs_length_km(legs) -> Column:
    """Sum of leg lengths, folded in leg order (0.0 for no legs)."""
    return F.aggregate(_col(legs), F.lit(0.0), lambda acc, leg: acc + leg["km"])


def leg_distances(legs, center_lat, center_lon) -> Column:
    """Each leg's ``km`` and the distances of its ``start`` and ``end`` from a centre.

    The geofence tests use each of them many times, and Spark computes an expression inside
    an array function again for every use. As fields they are computed once.
    """
    clat, clon = _col(center_lat), _col(center_lon)
    return F.transform(
        _col(legs),
        lambda leg: F.struct(
            leg["km"].alias("km"),
            flat_km(leg["start_lat"], leg["start_lon"], clat, clon).alias("start"),
            flat_km(leg["end_lat"], leg["end_lon"], clat, clon).alias("end"),
        ),
    )


def legs_hit_circle(legs, center_lat, center_lon, radius, mode: str = "compat") -> Column:
    """True if any leg of the array passes the circle."""
    test = leg_hits_circle_compat if mode == "compat" else leg_hits_circle_spec
    return F.exists(leg_distances(legs, center_lat, center_lon), lambda leg: test(leg["km"], leg["start"], leg["end"], radius))


def path_touches_circle(path, legs, center_lat, center_lon, radius) -> Column:
    """Geometric passage test for a whole path.

    A path passes when a leg comes within the radius, or when it is a single point
    lying within the radius of the centre.
    """
    path = _col(path)
    clat, clon = _col(center_lat), _col(center_lon)
    single_inside = (F.size(path) == F.lit(1)) & (
        flat_km(path[0]["lat"], path[0]["lon"], clat, clon) <= _col(radius)
    )
    return legs_hit_circle(legs, clat, clon, radius, mode="spec") | single_inside
