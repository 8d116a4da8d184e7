"""Column expressions for strict parsing and plain number formatting of text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as NaN or Infinity do not match.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# An integer: optional sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"[+-]?[0-9]+"
# A wall-clock timestamp without zone.
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# A calendar date.
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

_INF = float("inf")


def finite(c: Column) -> Column:
    """True for a double that is neither NaN nor infinite (NaN sorts above +inf in Spark)."""
    return F.abs(c) < F.lit(_INF)


def parse_decimal(s: Column, allow_surrounding_space: bool = False) -> Column:
    """Double value of a finite decimal text, else null."""
    pattern = DECIMAL_PATTERN
    if allow_surrounding_space:
        pattern = r"\s*" + pattern + r"\s*"
    value = F.regexp_replace(s, r"^\s+|\s+$", "").try_cast("double")
    return F.when(s.rlike("^" + pattern + r"\z") & finite(value), value)


def parse_int32(s: Column) -> Column:
    """Integer value of a plain signed integer text within 32-bit range, else null."""
    return F.when(s.rlike("^" + INTEGER_PATTERN + r"\z"), s.try_cast("int"))


def parse_wall_clock(s: Column) -> Column:
    """``timestamp_ntz`` of an exact ``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time, else null."""
    return F.when(s.rlike("^" + TIMESTAMP_PATTERN + r"\z"), s.try_cast("timestamp_ntz"))


def parse_calendar_date(s: Column) -> Column:
    """``date`` of an exact ``yyyy-MM-dd`` text naming a real day, else null."""
    return F.when(s.rlike("^" + DATE_PATTERN + r"\z"), s.try_cast("date"))


def plain_decimal(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, without exponent, with a fractional digit.

    Spark renders doubles like Java (``37.62``, ``1.0E-5``, ``1.2345E7``); the scientific
    forms are rewritten by moving the decimal point, so the digits stay the round-trip ones.
    """
    s = x.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.split_part(body, F.lit("E"), F.lit(1))
    exp = F.split_part(body, F.lit("E"), F.lit(2)).try_cast("int")
    int_digits = F.split_part(mantissa, F.lit("."), F.lit(1))
    frac_digits = F.regexp_replace(F.split_part(mantissa, F.lit("."), F.lit(2)), "0+$", "")
    digits = F.concat(int_digits, frac_digits)
    # position of the decimal point inside `digits` after applying the exponent
    point = F.length(int_digits) + exp
    pad = F.greatest(point - F.length(digits), F.lit(0))
    padded = F.concat(digits, F.repeat(F.lit("0"), pad))
    int_part = F.when(point > 0, F.substring(padded, F.lit(1), point)).otherwise(F.lit("0"))
    frac_part = F.when(point > 0, F.substr(padded, point + 1)).otherwise(
        F.concat(F.repeat(F.lit("0"), -point), digits)
    )
    frac_part = F.regexp_replace(frac_part, "0+$", "")
    frac_part = F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    scientific = F.concat(sign, int_part, F.lit("."), frac_part)
    return F.when(exp.isNull(), s).otherwise(scientific)


def where_parsed(df, condition: Column):
    """Filter rows on columns that a parsing projection just computed, parsing each row once.

    Catalyst pushes an ordinary filter below the projection and inlines every parse
    expression into it, evaluating the parse twice per row (and the line split once
    per field). Expressed as a generator instead (a one-element array of the row, null
    when the condition fails, expanded with ``inline``), the test stays above the
    projection, and the plan stays deterministic so equal subplans share one shuffle.
    """
    cols = df.columns
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    return df.select(F.inline(F.when(condition, F.array(row))))
