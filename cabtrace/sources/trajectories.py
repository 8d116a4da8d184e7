"""Reading and writing stored trajectory text: ``[id<TAB>]taxi_id:yyyy-MM-dd:lat,lon lat,lon ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import DECIMAL_PATTERN, finite, parse_calendar_date, parse_int32, plain_decimal, where_parsed

_POINT = "^" + DECIMAL_PATTERN + "," + DECIMAL_PATTERN + r"\z"


def parse_trajectory_lines(trajectory_lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``taxi_id``, ``trip_date``, ``path`` and a ``parsed`` flag.

    An optional ``digits<TAB>`` prefix is removed; the rest must split on ':' into
    exactly three non-empty parts (32-bit taxi id, real date, points). Points are
    separated by single spaces and each must be ``lat,lon`` with finite numbers.
    """
    body = F.regexp_replace(F.col("line"), r"^[0-9]+\t", "")
    staged = trajectory_lines.select("line_id", F.split(body, ":").alias("_p"))
    p = F.col("_p")
    three = F.size(p) == 3
    taxi_id = parse_int32(F.get(p, 0))
    trip_date = parse_calendar_date(F.get(p, 1))
    raw_points = F.split(F.get(p, 2), " ")
    shaped = F.forall(raw_points, lambda s: s.rlike(_POINT))
    path = F.transform(
        raw_points,
        lambda s: F.struct(
            F.split_part(s, F.lit(","), F.lit(1)).try_cast("double").alias("lat"),
            F.split_part(s, F.lit(","), F.lit(2)).try_cast("double").alias("lon"),
        ),
    )
    typed = staged.select(
        "line_id",
        three.alias("_three"),
        taxi_id.alias("taxi_id"),
        trip_date.alias("trip_date"),
        F.when(three & (F.get(p, 2) != "") & shaped, path).alias("path"),
    )
    good = (
        F.col("_three")
        & F.col("taxi_id").isNotNull()
        & F.col("trip_date").isNotNull()
        & F.col("path").isNotNull()
        & F.forall("path", lambda q: finite(q["lat"]) & finite(q["lon"]))
    )
    return typed.select("line_id", "taxi_id", "trip_date", "path", F.coalesce(good, F.lit(False)).alias("parsed"))


def load_trajectories(trajectory_lines: DataFrame) -> DataFrame:
    """Trips read back from text; lines that do not parse are skipped."""
    return where_parsed(parse_trajectory_lines(trajectory_lines), F.col("parsed")).drop("parsed")


def trajectory_text(trips: DataFrame) -> DataFrame:
    """One ``line`` per trip row: ``taxi_id:yyyy-MM-dd:lat,lon lat,lon ...`` in plain decimals."""
    points = F.array_join(
        F.transform("path", lambda q: F.concat(plain_decimal(q["lat"]), F.lit(","), plain_decimal(q["lon"]))),
        " ",
    )
    return trips.select(
        F.concat(
            F.col("taxi_id").cast("string"),
            F.lit(":"),
            F.date_format("trip_date", "yyyy-MM-dd"),
            F.lit(":"),
            points,
        ).alias("line")
    )


def write_trajectory_text(trips: DataFrame, folder: str) -> None:
    """Write the text form of ``trips`` as text files into ``folder`` (which must not exist)."""
    trajectory_text(trips).write.mode("errorifexists").text(folder)
