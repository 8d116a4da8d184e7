"""Tables that are replaced part by part, such as trips by date, while others read them.

Spark writes the new parts to a fresh folder beside the old ones. A small table then gets one
row for each of them, in a single file, and from then on readers use the new parts. A job that
fails before leaves the table as it was. One job at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One row per part and change: the folder that holds the part since then (null if the part is
# gone), the columns of the table, and what the job noted about the change.
CHANGES = "change bigint, part string, folder string, columns string, notes map<string,string>"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def _changes(spark: SparkSession, table: str) -> list:
    """The latest change of each part, and of the table as a whole under the part null."""
    if not exists(spark, f"{table}/changes"):
        return []
    changes = spark.read.schema(CHANGES).parquet(f"{table}/changes")
    latest = F.max_by(F.struct("change", "folder", "columns", "notes"), "change").alias("latest")
    return changes.groupBy("part").agg(latest).select("part", "latest.*").collect()


def _last(changes: list):
    return max(changes, key=lambda c: c.change, default=None)


def notes(spark: SparkSession, table: str) -> dict[str, str] | None:
    """What the last change of a table noted, or None without a table."""
    last = _last(_changes(spark, table))
    return last and dict(last.notes)


def parts(spark: SparkSession, table: str) -> list[str]:
    """The values that the table has parts for."""
    return sorted(c.part for c in _changes(spark, table) if c.folder)


def read(spark: SparkSession, table: str, only=None) -> DataFrame:
    """The current rows of a table, or those of the parts named in ``only``; other parts aren't read."""
    changes = _changes(spark, table)
    if not changes:
        raise FileNotFoundError(f"no table in {table}")
    wanted = None if only is None else {str(p) for p in only}
    folders = [f"{table}/{c.folder}/_part={c.part}" for c in changes if c.folder and (wanted is None or c.part in wanted)]
    columns = _last(changes).columns
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


def replace(rows: DataFrame, table: str, by: str, only=None, **noted) -> None:
    """Make ``rows`` the content of a table, or of the parts named in ``only``: values of the column ``by``.

    Parts without rows are gone afterwards, and parts not in ``only`` stay as they are. The
    values of ``by`` are dates or plain words. ``noted`` is kept with the change.
    """
    spark = rows.sparkSession
    before = _changes(spark, table)
    folder = f"rows-{uuid.uuid4().hex}"
    # Rows of one part go to few tasks, so each part gets few files; large parts are split.
    keyed = rows.withColumn("_part", F.col(by).cast("string")).hint("rebalance", "_part")
    keyed.write.partitionBy("_part").parquet(f"{table}/{folder}")
    written = {r[0] for r in spark.read.schema("_part string").parquet(f"{table}/{folder}").distinct().collect()}
    touched = {c.part for c in before if c.folder} if only is None else {str(p) for p in only}
    change = _last(before).change + 1 if before else 0
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    noted = {k: str(v) for k, v in noted.items()}
    found = [(change, part, folder if part in written else None, columns, noted) for part in [None, *sorted(touched | written)]]
    spark.createDataFrame(found, CHANGES).coalesce(1).write.mode("append").parquet(f"{table}/changes")
