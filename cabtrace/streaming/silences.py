"""Alerts for taxis whose tracker has fallen silent, from a stream of raw segment lines.

What is stored of each taxi are its unbroken stretches of signs of life, by the date on which
they end. Within one clock hour no silence of an hour fits, so a batch is first reduced to the
first and last sign of each taxi and hour, and then joined with the stretches that it may touch.
The order in which lines arrive makes no difference: a late line mends the silence it falls into.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import dated
from ..sources.segments import check_segment_lines
from .jobs import BATCH_KEY, already_applied

# A silence lasts longer than this. It may not be shorter than the clock hour that signs are reduced to.
SILENCE = dt.timedelta(hours=1)
STRETCHES = "taxi_id int, first timestamp_ntz, last timestamp_ntz, last_date date"


def unbroken(signs: DataFrame) -> DataFrame:
    """Join spans of life (``taxi_id``, ``first``, ``last``) that no silence separates."""
    in_order = Window.partitionBy("taxi_id").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = signs.withColumn("_new", F.coalesce(F.col("first") > before + F.lit(SILENCE), F.lit(False)).cast("int"))
    numbered = numbered.withColumn("_no", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = numbered.groupBy("taxi_id", "_no").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.select("taxi_id", "first", "last", F.to_date("last").alias("last_date"))


def _overdue(clock: dt.datetime) -> Column:
    return F.col("last") < F.lit(clock - SILENCE).cast("timestamp_ntz")


def silent_taxi_alerts(lines: DataFrame, stretches_folder: str, alerts_folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Raise an alert as soon as the stream's clock shows that a taxi has been silent for over an hour.

    The clock is the latest ``received_at`` of any line, rejected ones too, so an alert doesn't wait
    for the taxi's next line. Alerts go to the table in ``alerts_folder``, one part for each batch; a
    batch that is repeated after a restart replaces its own part. :func:`silences` gives the
    silences as they stand, with the time at which each taxi came back.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if already_applied(stretches_folder, spark, batch_id):
            return
        checked = check_segment_lines(batch, keep=("received_at",))
        # Rejected lines only move the clock. They count under no taxi.
        taxi = F.when(F.col("reject_reason").isNull(), F.col("_taxi_id")).alias("taxi_id")
        hours = checked.groupBy(taxi, F.date_trunc("hour", "received_at").alias("hour"))
        hours = hours.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("hour").persist()
        seen = hours.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
        if seen.last is None:
            hours.unpersist()
            return
        noted = dated.notes(spark, stretches_folder)
        before = dt.datetime.fromisoformat(noted["clock"]) if noted else seen.first
        clock = max(before, seen.last)
        # Stretches that ended earlier neither touch a new sign nor become overdue only now.
        since = str((min(before, seen.first) - SILENCE).date())
        recent = [part for part in dated.parts(spark, stretches_folder) if part >= since]
        old = dated.read(spark, stretches_folder, recent) if noted else spark.createDataFrame([], STRETCHES)
        signs = old.select("taxi_id", "first", "last").unionByName(hours.where("taxi_id IS NOT NULL"))
        current = unbroken(signs).persist()

        raised = current.where(_overdue(clock)).join(old.where(_overdue(before)).select("taxi_id", "last"), ["taxi_id", "last"], "left_anti")
        alerts = raised.select("taxi_id", F.col("last").alias("silent_since"), (F.col("last") + F.lit(SILENCE)).alias("alert_at"), F.lit(str(batch_id)).alias("batch"))
        dated.replace(alerts, alerts_folder, "batch", [str(batch_id)])
        dated.replace(current, stretches_folder, "last_date", recent, clock=clock.isoformat(), **{BATCH_KEY: batch_id})
        current.unpersist()
        hours.unpersist()

    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .queryName("silent_taxi_alerts")
        .trigger(**trigger)
        .foreachBatch(apply)
        .start()
    )


def silences(spark: SparkSession, stretches_folder: str) -> DataFrame:
    """All silences up to the last batch: ``taxi_id``, ``silent_since``, ``alert_at`` and ``back_at`` (null while it lasts)."""
    clock = dt.datetime.fromisoformat(dated.notes(spark, stretches_folder)["clock"])
    back = F.lead("first").over(Window.partitionBy("taxi_id").orderBy("last"))
    found = dated.read(spark, stretches_folder).withColumn("back_at", back).where(F.col("back_at").isNotNull() | _overdue(clock))
    return found.select("taxi_id", F.col("last").alias("silent_since"), (F.col("last") + F.lit(SILENCE)).alias("alert_at"), "back_at")
