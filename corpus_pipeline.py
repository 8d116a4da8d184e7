"""From raw documents to the pieces of a clean training corpus, in stages that can each be rerun.

A stage takes the session, the documents that its predecessor kept, and the folder of the
tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrace.llm import decontaminate, exact_dedup, language, pieces, queries, simhash
from cabtrace.session import fresh_folder

# Ids that may be sent to every executor, about 16 MB. More are matched by a shuffle.
BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, found: DataFrame, rejected: Column) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` has a ``rejected`` row in ``found``. Rows that share an id share its fate."""
    ids = found.where(rejected).select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with a language, mixtures of several too; texts without letters go."""
    found = language.identify(docs, language.train(docs.where(~queries.held_out())))
    return without(docs, found, F.col("lang_pred") == language.UNDETERMINED)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return without(docs, exact_dedup.exact_duplicates(docs), ~F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of nearly identical texts."""
    return without(docs, simhash.near_duplicates(docs, shingle=3, distance=3), F.col("doc_id") != F.col("component_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = decontaminate.find_passages(docs, queries.read(spark, sf_dir, "benchmark"), window=10)
    return without(docs, found, F.col("n_hit") > 0)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into pieces, with the next best segmentations and the text that the pieces decode to."""
    path = queries.vocabulary("piece_bpe_32k.model")
    return pieces.decode(pieces.encode_n_best(docs, path, n=3), path)


STAGES = [
    ("language", keep_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its result under the shared folder for the next to read."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
