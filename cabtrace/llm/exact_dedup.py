"""Exact duplicate detection that stays balanced when one text makes up much of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrace.session import shared_root


def sha256_hex(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, salts: int = 64, digest=sha256_hex) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to its group of identical texts.

    Copies are combined in three steps, each of which compares the full text beside its
    digest: within a map task (the partial aggregate), within a salted digest group, and
    globally over the winners of the salted groups. A text held by a third of all rows
    therefore reaches any one task as at most one row per map task or per salt.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the
    group), ``group_size``, ``kept`` and ``text_sha256`` (of the UTF-8 text). Null counts as
    the empty text, other columns are ignored, and an empty table gives an empty result.
    Rows that repeat a ``doc_id`` each get a row and count as copies if their texts agree.
    ``digest`` may be any function of the text; collisions cost time, not correctness.
    """
    shared_root(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        digest(F.col("text")).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("top"), F.count("*").alias("n"))
    groups = (
        salted.groupBy("digest", "text")
        .agg(F.max("top").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_set("salt").alias("salts"))
        .drop("text")
        .checkpoint()
    )
    # Rows find their group by digest alone, unless different texts share it.
    shared = groups.groupBy("digest").count().where("count > 1").select("digest").checkpoint()
    members = rows.withColumn("text_sha256", sha256_hex(F.col("text")))
    found = members.drop("text").join(groups.withColumn("salt", F.explode("salts")), ["digest", "salt"])
    columns = ["doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"]
    if shared.isEmpty():
        return found.select(columns)
    unclear = members.join(shared, "digest", "left_semi")
    by_text = unclear.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return found.join(shared, "digest", "left_anti").select(columns).union(unclear.join(by_text, "text").select(columns))
