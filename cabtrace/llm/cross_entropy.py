"""Document scores by cross-entropy difference between a target and a background model of words and word pairs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrace.llm.ragged import WordTable, segment_sums, text_slices
from cabtrace.session import fresh_folder

# Runs of letters and digits, and every other character but white space. Scripts written without
# spaces (Thai, Lao, Burmese, Khmer, Chinese, Japanese) count by character.
UNSPACED = "฀-໿က-႟ក-៿⺀-鿿\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|\S")
SMOOTHING = 4.0
SLICE = 4 << 20
# Pairs at most whose losses every task holds. Any other one is too rare to burden a task of the join.
FREQUENT = 500_000


def word_hashes(words: list[str]) -> np.ndarray:
    """Words as 64-bit numbers, so many that different words don't share one in practice. Zero stands for no word."""
    digests = b"".join(blake2b(w.encode(errors="replace"), digest_size=8).digest() for w in words)
    return np.frombuffer(digests, np.int64)


def word_pairs(texts: list[bytes], table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each word (zero at the start of a text), the words, and how many each text has."""
    words = [WORD.findall(t.decode(errors="replace").lower()) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    word = table([w for ws in words for w in ws])
    before = np.r_[0, word][: len(word)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
    return before, word, lengths


def pair_codes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)


def count_pairs(docs: DataFrame) -> DataFrame:
    """Count every pair of words in the texts of ``docs`` (``text``, ``target``: boolean).

    Returns ``before``, ``word``, and how often the pair occurs in ``target`` texts and in ``every`` text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_hashes)
        for batch, texts in text_slices(batches, SLICE):
            before, word, lengths = word_pairs(texts, table)
            own = np.repeat(np.array([bool(x) for x in batch.column("target").to_pylist()]), lengths)
            _, at, pair = np.unique(pair_codes(before, word), return_index=True, return_inverse=True)
            columns = [before[at], word[at], np.bincount(pair[own], minlength=len(at)), np.bincount(pair, minlength=len(at))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["before", "word", "target", "every"])

    rows = docs.select(F.col("text").cast("binary").alias("text"), F.col("target").cast("boolean").alias("target"))
    found = rows.mapInArrow(scan, "before bigint, word bigint, target bigint, every bigint")
    return found.groupBy("before", "word").agg(F.sum("target").alias("target"), F.sum("every").alias("every"))


def pair_losses(counts: DataFrame) -> DataFrame:
    """The loss of the second word of each pair under both models, interpolated from the pair down to the single word."""

    def sums(key: str) -> DataFrame:
        return counts.groupBy(key).agg(F.sum("target").alias(f"{key}_target"), F.sum("every").alias(f"{key}_every"))

    words = sums("word")
    total = words.agg(F.count("*").alias("words"), F.sum("word_target").alias("target"), F.sum("word_every").alias("every")).first()

    def loss(model: str) -> Column:
        single = (F.col(f"word_{model}") + 1) / F.lit(float((total[model] or 0) + total["words"]))
        return -F.log((F.col(model) + SMOOTHING * single) / (F.col(f"before_{model}") + SMOOTHING))

    joined = counts.join(words, "word").join(sums("before"), "before")
    return joined.select("before", "word", "every", loss("target").alias("target_loss"), loss("every").alias("background_loss"))


def score_documents(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``, ``target``) by how much it resembles the target texts.

    ``target`` marks the texts of the wanted kind; null counts as false. One model learns
    from them, the other from all texts, with the same vocabulary, order and smoothing. Both
    know every pair of words in the corpus; their tables are written under the shared folder
    and grow with it. The losses of up to ``frequent`` of the most frequent pairs are sent to
    all tasks, the others are joined to the documents that hold them.
    Returns ``doc_id``, ``n_words``, ``target_loss`` and ``background_loss`` (nats a word) and
    ``difference``, which is lower the more a text is like the target. Texts without a
    word, null ones too, have null losses. Other columns are ignored.
    """
    spark = docs.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        table.write.parquet(folder)
        return spark.read.parquet(folder)

    losses = written(pair_losses(written(count_pairs(docs), "pair-counts")), "pair-losses")
    total = losses.agg(F.sum("every")).first()[0] or 0
    # No more than ``frequent`` pairs can occur this often.
    known = losses.where(F.col("every") * frequent >= total).drop("every").toArrow() if frequent else losses.limit(0).drop("every").toArrow()
    before, word, *both = (known.column(i).to_numpy() for i in range(4))
    codes = pair_codes(before, word)
    order = np.argsort(codes)
    shared = spark.sparkContext.broadcast((codes[order], np.stack(both, axis=1)[order]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, losses = shared.value
        codes, losses = np.r_[codes, np.uint64(0)], np.r_[losses, np.zeros((1, 2))]
        table = WordTable(word_hashes)
        for batch, texts in text_slices(batches, SLICE):
            before, word, lengths = word_pairs(texts, table)
            code = pair_codes(before, word)
            place = np.searchsorted(codes[:-1], code)
            rare = (codes[place] != code) | (place == len(codes) - 1)
            place[rare] = len(codes) - 1
            sums = segment_sums(losses[place], lengths)
            # A row for each text, whose key is no pair, and one for each rare pair in it.
            row = batch.column("row").to_numpy()
            owner = np.repeat(np.arange(len(texts)), lengths)[rare]
            ids = pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(owner), batch.column("doc_id").type)])
            none = np.zeros(len(owner))
            columns = [
                np.r_[row, row[owner]],
                np.r_[row, before[rare]],
                np.r_[np.zeros(len(row), np.int64), word[rare]],
                np.r_[lengths, none.astype(np.int64)],
                np.r_[sums[:, 0], none],
                np.r_[sums[:, 1], none],
            ]
            names = ["doc_id", "row", "before", "word", "n_words", "target_sum", "background_sum"]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c) for c in columns)], names)

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row bigint, before bigint, word bigint, n_words bigint, target_sum double, background_sum double"
    found = rows.mapInArrow(scan, schema).join(losses.drop("every"), ["before", "word"], "left")

    def mean(model: str) -> Column:
        total = F.sum(F.col(f"{model}_sum") + F.coalesce(f"{model}_loss", F.lit(0.0)))
        return F.when(F.sum("n_words") > 0, total / F.sum("n_words")).alias(f"{model}_loss")

    scores = found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), mean("target"), mean("background"))
    return scores.drop("row").withColumn("difference", F.expr("target_loss - background_loss"))
