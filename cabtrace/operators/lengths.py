"""Straight-line endpoint trips: metrics, plausibility rules and length distributions.

Everything here is a projection plus one aggregation, so each query is a single
scan with a map-side partial aggregate and a small final shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import AIRPORT_LAT, AIRPORT_LON, AIRPORT_RADIUS_KM, flat_km, grid_cell, legs_length_km, path_legs
from ..functions.text import where_parsed
from .pricing import fare
from .revenue import company_key

# Plausibility rules of the trip-length distribution.
MIN_DURATION_S = 5.0
MAX_TRIP_KM = 2000.0
MIN_SPEED_KMPS = 0.0028
MAX_SPEED_KMPS = 0.056

SECONDS_PER_DAY = 86400
# First and last day of the years 1 to 9999, counted from 1970-01-01.
CALENDAR_DAYS = (-719162, 2932896)


def endpoint_trip_metrics(parsed: DataFrame) -> DataFrame:
    """``km``, signed ``duration_s`` and ``speed_kmps`` (null at zero duration) per valid trip."""
    valid = where_parsed(parsed, F.col("reject_reason").isNull())
    km = flat_km("start_lat", "start_lon", "end_lat", "end_lon")
    duration = F.col("end_epoch") - F.col("start_epoch")
    return valid.select(
        "line_id",
        "taxi_id",
        "start_epoch",
        "start_lat",
        "start_lon",
        "end_epoch",
        "end_lat",
        "end_lon",
        km.alias("km"),
        duration.alias("duration_s"),
    ).withColumn("speed_kmps", F.when(F.col("duration_s") != 0, F.col("km") / F.col("duration_s")))


def failed_rule() -> Column:
    """First plausibility rule a trip fails ('too_brief', 'too_far', 'too_slow', 'too_fast'), else null."""
    speed = F.col("speed_kmps")
    return (
        F.when(F.col("duration_s") < MIN_DURATION_S, F.lit("too_brief"))
        .when(F.col("km") > MAX_TRIP_KM, F.lit("too_far"))
        .when(speed < MIN_SPEED_KMPS, F.lit("too_slow"))
        .when(speed > MAX_SPEED_KMPS, F.lit("too_fast"))
    )


def length_bin(km: Column) -> Column:
    """0.1 km bin: half-up rounding of the shortest decimal form of ``km``."""
    return F.round(km, 1)


def plausible_trips(metrics: DataFrame) -> DataFrame:
    """Trips passing every rule (bounds inclusive, on unrounded values), with ``distance_km``."""
    return metrics.where(failed_rule().isNull()).withColumn("distance_km", length_bin(F.col("km")))


def length_histogram(plausible: DataFrame) -> DataFrame:
    """``distance_km, trip_count`` ascending by bin; empty bins are absent."""
    return plausible.groupBy("distance_km").agg(F.count(F.lit(1)).alias("trip_count")).orderBy("distance_km")


def trip_ends(trips: DataFrame) -> DataFrame:
    """Reduce reconstructed trips to their ends: one row per trip with the columns of an endpoint trip and ``path_km``.

    ``trips`` have ``trip_start`` and ``trip_end``. Epochs are whole seconds of the local wall clock.
    """
    seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {})"
    last = F.element_at("path", -1)
    return trips.select(
        "taxi_id",
        "trip_no",
        F.expr(seconds.format("trip_start")).cast("bigint").alias("start_epoch"),
        F.col("path")[0]["lat"].alias("start_lat"),
        F.col("path")[0]["lon"].alias("start_lon"),
        F.expr(seconds.format("trip_end")).cast("bigint").alias("end_epoch"),
        last["lat"].alias("end_lat"),
        last["lon"].alias("end_lon"),
        legs_length_km(path_legs("path")).alias("path_km"),
    )


def monthly_length_histogram(plausible: DataFrame) -> DataFrame:
    """``month, distance_km, trip_count`` and the bin's ``share`` of the month's trips.

    ``month`` is the first day of the month in which a trip starts, null outside the years 1 to 9999.
    """
    month = F.trunc(epoch_date(F.col("start_epoch")), "month")
    bins = plausible.groupBy(month.alias("month"), "distance_km").agg(F.count(F.lit(1)).alias("trip_count"))
    return bins.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("month")))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Lines per outcome: the parse reason, the first failed rule, or 'kept'."""
    km = flat_km("start_lat", "start_lon", "end_lat", "end_lon")
    duration = F.col("end_epoch") - F.col("start_epoch")
    staged = parsed.select(
        "reject_reason", km.alias("km"), duration.alias("duration_s")
    ).withColumn("speed_kmps", F.when(F.col("duration_s") != 0, F.col("km") / F.col("duration_s")))
    outcome = F.coalesce(F.col("reject_reason"), failed_rule(), F.lit("kept"))
    return staged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("line_count"))


def duration_histogram(plausible: DataFrame) -> DataFrame:
    """Trips per whole minute of duration with their mean length."""
    minute = F.floor(F.col("duration_s") / F.lit(60.0)).cast("bigint")
    return plausible.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("km").alias("mean_km")
    )


def epoch_day(epoch: Column) -> Column:
    return F.floor(epoch / F.lit(float(SECONDS_PER_DAY)))


def epoch_date(epoch: Column) -> Column:
    """Calendar date of an epoch read as wall-clock seconds (no zone shift), null outside the years 1 to 9999."""
    day = epoch_day(epoch)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.when(day.between(*CALENDAR_DAYS), day).cast("int"))


def epoch_hour(epoch: Column) -> Column:
    return F.floor(F.pmod(epoch, F.lit(float(SECONDS_PER_DAY))) / F.lit(3600.0)).cast("int")


def epoch_weekday(epoch: Column) -> Column:
    """ISO weekday 1 (Monday) .. 7 (Sunday); 1970-01-01 was a Thursday."""
    return (F.pmod(epoch_day(epoch) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def hourly_counts(plausible: DataFrame) -> DataFrame:
    """Trips by weekday and hour of their start, with mean length."""
    return plausible.groupBy(
        epoch_weekday(F.col("start_epoch")).alias("weekday"), epoch_hour(F.col("start_epoch")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.avg("km").alias("mean_km"))


def od_matrix(plausible: DataFrame) -> DataFrame:
    """Trips between origin and destination 0.01-degree cells."""
    return plausible.groupBy(
        grid_cell("start_lat").alias("o_lat_cell"),
        grid_cell("start_lon").alias("o_lon_cell"),
        grid_cell("end_lat").alias("d_lat_cell"),
        grid_cell("end_lon").alias("d_lon_cell"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("km").alias("mean_km"),
        F.avg("duration_s").alias("mean_duration_s"),
    )


def trips_to_airport(plausible: DataFrame) -> DataFrame:
    """Per end date: trips ending within the airport radius, their km and estimated fares."""
    at_airport = flat_km("end_lat", "end_lon", F.lit(AIRPORT_LAT), F.lit(AIRPORT_LON)) <= F.lit(AIRPORT_RADIUS_KM)
    return (
        plausible.where(at_airport)
        .groupBy(epoch_date(F.col("end_epoch")).alias("end_date"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("km").alias("total_km"),
            F.sum(fare(F.col("km"))).alias("fare"),
        )
    )


def taxi_length_stats(plausible: DataFrame) -> DataFrame:
    """Per taxi id (null ids form one group): count, total, mean and max length."""
    return plausible.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("km").alias("total_km"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
    )


def histogram_by_company(plausible: DataFrame, taxis: DataFrame) -> DataFrame:
    """Length histogram per normalised company; unknown taxis and null ids form the null group.

    Trips are pre-aggregated per (taxi_id, bin) before the join, so the join input is
    bounded by taxis times bins rather than by trips.
    """
    per_taxi = plausible.groupBy("taxi_id", "distance_km").agg(F.count(F.lit(1)).alias("_n"))
    registry = taxis.select(F.col("taxi_id").alias("_tid"), company_key(F.col("company")).alias("company_key"))
    joined = per_taxi.join(registry, per_taxi["taxi_id"] == registry["_tid"], "left")
    return joined.groupBy("company_key", "distance_km").agg(F.sum("_n").cast("bigint").alias("trip_count"))


# Probabilities reported by the one-pass length quantiles.
LENGTH_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Accuracy of the streaming quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def length_quantiles(plausible: DataFrame, probabilities=LENGTH_QUANTILES) -> DataFrame:
    """One row per probability with an input km whose rank is within 1e-4 * n of the exact one."""
    qs = list(probabilities)
    summary = plausible.agg(F.percentile_approx("km", qs, QUANTILE_ACCURACY).alias("_v"))
    probs = F.array(*[F.lit(float(q)) for q in qs])
    return summary.select(F.posexplode(probs).alias("_i", "q"), "_v").select("q", F.get("_v", "_i").alias("km"))
