"""Each operator applied to its whole table, with production parameters.

Functions take the session and the folder that holds the tables. Vocabulary files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrace.llm import (
    byte_pairs,
    cross_entropy,
    decontaminate,
    exact_dedup,
    language,
    main_text,
    pieces,
    ranked_search,
    simhash,
    token_counts,
    token_store,
    toxicity,
)
from cabtrace.session import fresh_folder

# Texts with a toxicity score from here on are called toxic.
TOXIC_FROM = 0.7


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of all documents, from which no model learns labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from documents that aren't held out."""
    docs = read(spark, root, "documents")
    found = language.identify(docs, language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "n_switches")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of identical texts that each document belongs to."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents"))


def document_quality_losses(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document resembles those labelled as good than the whole corpus."""
    labels = read(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    docs = read(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id", "left")
    scores = cross_entropy.score_documents(docs.withColumn("target", (F.col("quality") == 1) & ~held_out()))
    return scores.withColumn("held_out", held_out())


def document_benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = decontaminate.find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
        "longest_at",
        "longest_item",
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score of every document, learned from labels of documents that aren't held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")
    found = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "worst_word"
    )


def document_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document to a new store under the shared folder, and read them back."""
    folder = fresh_folder(spark, "token-store")
    token_store.write_store(read(spark, root, "documents"), vocabulary("word_bpe_49k.json"), folder, end_id=2)
    return token_store.read_summary(spark, folder)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in three bits at most."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, distance=3)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The three best segmentations of every document into pieces, and the text decoded from the best."""
    path = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_n_best(read(spark, root, "documents"), path, n=3)
    return pieces.decode(encoded, path).withColumn("n_pieces", F.size("ids").cast("bigint"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, root, "pages"))


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document, and of the text decoded from them."""
    path = vocabulary("byte_bpe_50k.json")
    decoded = byte_pairs.decode(byte_pairs.encode(read(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match the terms of each benchmark item best."""
    docs, folder = read(spark, root, "documents"), fresh_folder(spark, "search-index")
    size = ranked_search.corpus_size(docs)
    ranked_search.build_index(docs, size).write.parquet(folder)
    return ranked_search.search(spark.read.parquet(folder), read(spark, root, "benchmark"), size, k=50)
