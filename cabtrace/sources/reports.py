"""Small keyed reports written as ``key<TAB>value`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def report_lines(report: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` lines in ascending key order; dates print as ``yyyy-MM-dd``."""
    key_text = F.col(key).cast("string")
    return report.repartition(1).sortWithinPartitions(key).select(F.concat_ws("\t", key_text, F.col(value).cast("string")).alias("value"))


def write_report(report: DataFrame, key: str, value: str, folder: str) -> None:
    """Write a report as one ordered text file; fails if ``folder`` already exists.

    A report has one row per bin or date, so one task can sort and write it.
    """
    report_lines(report, key, value).write.mode("errorifexists").text(folder)


def read_report(spark: SparkSession, folder: str, key_type: str, value_type: str, key: str, value: str) -> DataFrame:
    """Read a report written by :func:`write_report` back into typed columns."""
    lines = spark.read.text(folder)
    return lines.select(
        F.split_part("value", F.lit("\t"), F.lit(1)).cast(key_type).alias(key),
        F.split_part("value", F.lit("\t"), F.lit(2)).cast(value_type).alias(value),
    )
