"""Parsing and validation of raw tracker segment lines.

A segment line is ``taxi_id,'start_ts',start_lat,start_lon,'start_status','end_ts',end_lat,end_lon,'end_status'``.
Each line is checked in a fixed order and the first failing check is recorded in
``reject_reason``; rejected rows keep their ``line_id`` but have every parsed column null.
Parsing is a single projection over the scan, so it pipelines with the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    finite,
    where_parsed,
)

# Statuses accepted by the compat reconstruction (empty and 'EM' slip through its test).
COMPAT_STATUSES = ("E", "M", "EM", "")
# Statuses accepted under the written specification: vacant and occupied only.
SPEC_STATUSES = ("E", "M")

SEGMENT_COLUMNS = (
    "line_id",
    "taxi_id",
    "start_ts",
    "start_lat",
    "start_lon",
    "start_status",
    "end_ts",
    "end_lat",
    "end_lon",
    "end_status",
)


def _unquote(c: Column) -> Column:
    return F.replace(c, F.lit("'"))


def _fast_shape() -> str:
    """Regex of a well-formed line: plain fields, optional quotes around times and statuses."""
    dec = r" *" + DECIMAL_PATTERN + r" *"
    ts = r"'?" + TIMESTAMP_PATTERN + r"'?"
    st = r"'?(E|M|EM)?'?"
    return "^" + ",".join([INTEGER_PATTERN, ts, dec, dec, st, ts, dec, dec, st]) + r",*\z"


def check_segment_lines(lines: DataFrame, statuses=COMPAT_STATUSES, keep=("line_id",)) -> DataFrame:
    """Parse ``line`` of every row into ``_``-prefixed typed columns plus ``reject_reason``.

    Checks, first failure wins: 'field_count' (exactly nine fields once trailing commas
    are dropped), 'timestamp', 'coordinate', 'status' (must be one of ``statuses``),
    'taxi_id'. ``keep`` names input columns carried through unchanged.

    A line whose whole shape matches one anchored pattern only needs plain casts (a
    cast can still fail on an impossible date or an overflowing number); the per-field
    pattern checks run only for the other lines.
    """
    fields = F.split(F.rtrim(F.col("line"), F.lit(",")), ",")
    f = F.col("_f")
    fast = F.col("_fast")
    allowed = list(statuses)

    def checked(text, pattern, kind):
        # One cast for both kinds of line: a second one makes the generated method too long for the JVM to compile.
        return F.when(fast | text.rlike("^" + pattern + r"\z"), text.try_cast(kind))

    def dec(i):
        # The cast itself passes over white space around the number.
        return checked(F.get(f, i), r"\s*" + DECIMAL_PATTERN + r"\s*", "double")

    def ts(i):
        return checked(_unquote(F.get(f, i)), TIMESTAMP_PATTERN, "timestamp_ntz")

    # Each field is parsed once into its own column; the checks below only reference
    # those columns, which keeps the generated code small enough to compile.
    typed = lines.select(*keep, fields.alias("_f"), F.col("line").rlike(_fast_shape()).alias("_fast")).select(
        *keep,
        F.size(f).alias("_n"),
        checked(F.get(f, 0), INTEGER_PATTERN, "int").alias("_taxi_id"),
        ts(1).alias("_start_ts"),
        dec(2).alias("_start_lat"),
        dec(3).alias("_start_lon"),
        _unquote(F.get(f, 4)).alias("_start_status"),
        ts(5).alias("_end_ts"),
        dec(6).alias("_end_lat"),
        dec(7).alias("_end_lon"),
        _unquote(F.get(f, 8)).alias("_end_status"),
    )
    c = {name: F.col("_" + name) for name in SEGMENT_COLUMNS if name != "line_id"}
    located = finite(c["start_lat"]) & finite(c["start_lon"]) & finite(c["end_lat"]) & finite(c["end_lon"])
    reason = (
        F.when(F.col("_n") != 9, F.lit("field_count"))
        .when(c["start_ts"].isNull() | c["end_ts"].isNull(), F.lit("timestamp"))
        .when(~F.coalesce(located, F.lit(False)), F.lit("coordinate"))
        .when(~(c["start_status"].isin(allowed) & c["end_status"].isin(allowed)), F.lit("status"))
        .when(c["taxi_id"].isNull(), F.lit("taxi_id"))
    )
    return typed.withColumn("reject_reason", reason)


def _nulled(checked: DataFrame, keep) -> DataFrame:
    ok = F.col("reject_reason").isNull()
    parsed = [F.when(ok, F.col("_" + name)).alias(name) for name in SEGMENT_COLUMNS if name != "line_id"]
    return checked.select(*keep, *parsed, "reject_reason")


def _valid_only(checked: DataFrame, keep) -> DataFrame:
    parsed = [F.col("_" + name).alias(name) for name in SEGMENT_COLUMNS if name != "line_id"]
    return where_parsed(checked, F.col("reject_reason").isNull()).select(*keep, *parsed)


def parse_segment_lines(lines: DataFrame, statuses=COMPAT_STATUSES, keep=("line_id",)) -> DataFrame:
    """Typed segment columns plus ``reject_reason``; rejected rows have every parsed column null."""
    return _nulled(check_segment_lines(lines, statuses, keep), keep)


def load_segments(segment_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed segments with ``reject_reason``, one row per received line (repeats stay separate)."""
    return parse_segment_lines(segment_lines, SPEC_STATUSES if strict else COMPAT_STATUSES)


def valid_segments(segment_lines: DataFrame, strict: bool = False, keep=("line_id",)) -> DataFrame:
    """Only the rows that pass validation, with the parsed columns."""
    return _valid_only(check_segment_lines(segment_lines, SPEC_STATUSES if strict else COMPAT_STATUSES, keep), keep)


def drop_vacant(segments: DataFrame) -> DataFrame:
    """Remove vacant-to-vacant segments (both statuses exactly 'E'); everything else stays."""
    return segments.where(~((F.col("start_status") == "E") & (F.col("end_status") == "E")))
