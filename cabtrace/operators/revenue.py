"""Revenue totals of priced trips: per day, overall, per taxi, per company and per licence status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def company_key(company: Column) -> Column:
    """Company name normalised for grouping: trimmed, inner white space collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(company, r"\s+", " ")))


def billed(df: DataFrame) -> Column:
    """Fare times the number of emitted copies (each emitted copy is billed)."""
    return F.col("fare") * F.col("copies")


def daily_revenue(priced: DataFrame) -> DataFrame:
    """``trip_date, revenue`` over priced trips with copies, ascending by date."""
    return priced.groupBy("trip_date").agg(F.sum(billed(priced)).alias("revenue")).orderBy("trip_date")


def hourly_revenue(priced: DataFrame) -> DataFrame:
    """``hour`` of day of ``trip_start``, with the trips and revenue of all dates; hours without trips are absent."""
    return priced.groupBy(F.hour("trip_start").alias("hour")).agg(
        F.sum("copies").cast("bigint").alias("trips"), F.sum(billed(priced)).alias("revenue")
    )


def total_revenue(priced: DataFrame) -> DataFrame:
    """Exactly one row ``revenue, trip_count`` (0.0 and 0 for no trips)."""
    return priced.agg(
        F.coalesce(F.sum(billed(priced)), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("trip_count"),
    )


def repair_gain(raw: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per date with priced trips on either side: trips and revenue of both (0 and 0.0 where absent)."""
    both = raw.select("trip_date", "copies", "fare", F.lit("raw").alias("side")).unionByName(
        repaired.select("trip_date", "copies", "fare", F.lit("repaired").alias("side"))
    )
    totals = []
    for side in ("raw", "repaired"):
        counted = F.when(F.col("side") == side, F.col("copies")).otherwise(F.lit(0))
        totals += [
            F.sum(counted).cast("bigint").alias(f"{side}_trips"),
            F.sum(F.col("fare") * counted).alias(f"{side}_revenue"),
        ]
    return both.groupBy("trip_date").agg(*totals).select(
        "trip_date", "raw_trips", "raw_revenue", "repaired_trips", "repaired_revenue"
    )


def taxi_daily_revenue(priced: DataFrame) -> DataFrame:
    """Per taxi and day: trips, billed revenue and billed km."""
    return priced.groupBy("taxi_id", "trip_date").agg(
        F.sum("copies").cast("bigint").alias("trips"),
        F.sum(billed(priced)).alias("revenue"),
        F.sum(F.col("path_km") * F.col("copies")).alias("km"),
    )


def revenue_mode_comparison(compat_daily: DataFrame, spec_daily: DataFrame) -> DataFrame:
    """Per date in either report: both revenues (0.0 where absent) and their difference."""
    joined = compat_daily.withColumnRenamed("revenue", "compat_revenue").join(
        spec_daily.withColumnRenamed("revenue", "spec_revenue"), "trip_date", "full_outer"
    )
    compat = F.coalesce(F.col("compat_revenue"), F.lit(0.0))
    spec = F.coalesce(F.col("spec_revenue"), F.lit(0.0))
    return joined.select(
        "trip_date",
        compat.alias("compat_revenue"),
        spec.alias("spec_revenue"),
        (compat - spec).alias("difference"),
    ).orderBy("trip_date")


def revenue_by_company(airport: DataFrame, taxis: DataFrame) -> DataFrame:
    """Airport revenue per normalised company and month; unknown taxis form the null group.

    The registry is a dimension table keyed by taxi_id; the join is planned by size
    (broadcast when small under adaptive execution, a shuffle join otherwise).
    """
    registry = taxis.select(F.col("taxi_id").alias("_tid"), company_key(F.col("company")).alias("company_key"))
    joined = airport.join(registry, airport["taxi_id"] == registry["_tid"], "left")
    return joined.groupBy("company_key", F.trunc("trip_date", "month").alias("month")).agg(
        F.countDistinct("taxi_id").alias("taxis"),
        F.sum("copies").cast("bigint").alias("trips"),
        F.sum(billed(joined)).alias("revenue"),
    )


def unpermitted_airport_rides(airport: DataFrame, taxis: DataFrame) -> DataFrame:
    """Airport rides of taxis without an airport licence valid on the ride date."""
    registry = taxis.select(
        F.col("taxi_id").alias("_tid"), "airport_permit", "permit_since", F.lit(True).alias("_registered")
    )
    joined = airport.join(registry, airport["taxi_id"] == registry["_tid"], "left")
    status = (
        F.when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("airport_permit").isNull(), F.lit("unknown"))
        .when(~F.col("airport_permit"), F.lit("none"))
        .when(F.col("permit_since") > F.col("trip_date"), F.lit("not_yet"))
    )
    flagged = joined.withColumn("status", status).where(F.col("status").isNotNull())
    return flagged.groupBy("taxi_id", "status").agg(
        F.sum("copies").cast("bigint").alias("trips"),
        F.sum(billed(flagged)).alias("revenue"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
    )


def earnings_per_hour(priced: DataFrame, taxis: DataFrame, longest_cycle_s: int = 4 * 3600) -> DataFrame:
    """What the taxis of each company earn per hour on airport rides and on others, the empty drive afterwards included.

    ``priced`` rides have ``fare``, ``passes_spec``, ``opening_time`` and ``next_pickup``. A ride's cycle lasts until
    the taxi's next pickup. Rides without one, or with a cycle longer than ``longest_cycle_s`` (a break
    between shifts), are left out. Unknown taxis and companies form the null group.
    """
    registry = taxis.select("taxi_id", company_key(F.col("company")).alias("company_key"))
    cycle = F.expr("timestampdiff(SECOND, opening_time, next_pickup)")
    rides = priced.withColumn("_cycle_s", cycle).where(F.col("_cycle_s") <= longest_cycle_s)
    groups = rides.join(registry, "taxi_id", "left").groupBy("company_key", F.col("passes_spec").alias("airport"))
    totals = groups.agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("revenue"), (F.sum("_cycle_s") / F.lit(3600.0)).alias("cycle_hours"))
    return totals.withColumn("revenue_per_hour", F.col("revenue") / F.nullif("cycle_hours", F.lit(0.0)))
