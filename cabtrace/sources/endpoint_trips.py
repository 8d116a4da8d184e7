"""Parsing of endpoint-trip lines: ``taxi_id start_epoch start_lat start_lon end_epoch end_lat end_lon``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_decimal, parse_int32, plain_decimal

NUMERIC_COLUMNS = ("start_epoch", "start_lat", "start_lon", "end_epoch", "end_lat", "end_lon")


def load_endpoint_trips(trip_lines: DataFrame) -> DataFrame:
    """One typed row per line with ``reject_reason`` 'field_count' or 'number' (else null).

    The line is split on single spaces; fields 1-6 must be finite decimal numbers and
    later fields are ignored. The taxi id is informative only: a bad one becomes null
    and never rejects the row.
    """
    staged = trip_lines.select("line_id", F.split(F.col("line"), " ").alias("_f"))
    f = F.col("_f")
    numbers = [parse_decimal(F.get(f, i)) for i in range(1, 7)]
    any_bad = numbers[0].isNull()
    for n in numbers[1:]:
        any_bad = any_bad | n.isNull()
    reason = F.when(F.size(f) < 7, F.lit("field_count")).when(any_bad, F.lit("number"))
    typed = staged.select(
        "line_id",
        parse_int32(F.get(f, 0)).alias("taxi_id"),
        reason.alias("reject_reason"),
        *[n.alias(name) for n, name in zip(numbers, NUMERIC_COLUMNS)],
    )
    ok = F.col("reject_reason").isNull()
    return typed.select(
        "line_id",
        "taxi_id",
        *[F.when(ok, F.col(c)).alias(c) for c in NUMERIC_COLUMNS],
        "reject_reason",
    )


def endpoint_trip_text(trips: DataFrame) -> DataFrame:
    """One ``line`` per trip, from which :func:`load_endpoint_trips` reads the same numbers."""
    fields = ["taxi_id", *NUMERIC_COLUMNS]
    text = [plain_decimal(F.col(c)) if c.endswith(("lat", "lon")) else F.col(c).cast("string") for c in fields]
    return trips.select(F.concat_ws(" ", *text).alias("line"))
