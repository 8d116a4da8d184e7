"""Spelling variants: words one letter apart, found in tries over the counts of their letters."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product
from math import ceil, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrace.llm.ragged import text_slices

LETTERS = "a-zÀ-ÿ"
# Counts of different words that a task holds before it hands them on.
COUNTED_WORDS = 300_000
# Words of one trie.
TRIE_WORDS = 100_000
# Letter groups of a trie's levels, in sections. The counts of whole sections, and of all letters
# in none but the last, say which tries a word can have neighbours in.
SECTIONS = [["e", "a", "i", "o", "u"], ["n", "r", "t", "s"], ["h", "l", "d", "cg", "m", "bfkpvw"]]
# How the counts of the sections of two words one letter apart can differ, seen from one of the two.
STEPS = [s for s in product((0, 1, -1), repeat=len(SECTIONS)) if s.count(1) < 2 and s.count(-1) < 2 and s >= tuple(-x for x in s)]
# A branch with this many words or fewer isn't divided further.
LEAF_WORDS = 16


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Count the words of all ``docs`` (``text``): runs of Latin letters, of which A-Z are lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for _, texts in text_slices(batches):
            for text in texts:
                counts.update(word.findall(text.lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield found()
                    counts.clear()
        yield found()

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scan, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def one_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    same = 0
    for x, y in zip(a, b):
        if x != y:
            break
        same += 1
    if len(a) == len(b):
        return same < len(a) and a[same + 1 :] == b[same + 1 :]
    return a[same + 1 :] == b[same:] if len(a) == len(b) + 1 else a[same:] == b[same + 1 :] and len(b) == len(a) + 1


def letter_counts(word: bytes, groups: list[bytes] = [g.encode() for section in SECTIONS for g in section]) -> list[int]:
    """How often the letters of each group occur. Letters of no group don't count."""
    count = word.count
    return [count(g) if len(g) == 1 else sum(map(count, g)) for g in groups]


def ways_to_differ() -> list[list[tuple[list[bool], list[bool]]]]:
    """For each of ``STEPS`` the levels at which a word may have one letter more, and those at which it may have one less.

    A letter replaced by another of its section changes no count of a section, so there is one
    way for each section then.
    """
    levels = [i for i, section in enumerate(SECTIONS) for _ in section]
    found = []
    for step in STEPS:
        ends = [(i, i) for i in range(len(SECTIONS))]
        if any(step):
            ends = [(step.index(1) if 1 in step else None, step.index(-1) if -1 in step else None)]
        found.append([([x == more for x in levels], [x == less for x in levels]) for more, less in ends])
    return found


class Trie:
    """Words arranged by their counts of one letter group after the other."""

    def __init__(self, min_length: int):
        self.root: dict = {}
        self.half = min_length // 2

    def add(self, word: bytes, n: int) -> None:
        counts, node = letter_counts(word), self.root
        for level, count in enumerate(counts, 1):
            child = node.setdefault(count, [])
            if isinstance(child, dict):
                node = child
                continue
            child.append((word, n, counts, word[: self.half], word[-self.half :]))
            if len(child) > LEAF_WORDS and level < len(counts):
                node[count] = parts = {}
                for one in child:
                    parts.setdefault(one[2][level], []).append(one)
            return

    def near(self, word: bytes, ways: list[tuple[list[bool], list[bool]]]) -> set[tuple[int, bytes]]:
        """The words one letter apart that differ in one of the given ways, as (-n, word).

        Depth first, each path through the trie may take one surplus and one deficit, and the
        words at its end are compared letter by letter.
        """
        counts, found, head, tail = letter_counts(word), set(), word[: self.half], word[-self.half :]
        for more, less in ways:
            paths = [(self.root, 0, True, True)]
            while paths:
                node, level, surplus, deficit = paths.pop()
                while type(node) is dict:
                    count = counts[level]
                    if surplus and more[level] and count + 1 in node:
                        paths.append((node[count + 1], level + 1, False, deficit))
                    if deficit and less[level] and count - 1 in node:
                        paths.append((node[count - 1], level + 1, surplus, False))
                    node, level = node.get(count), level + 1
                if node:
                    # One letter can't change both ends of a word.
                    found.update([(-n, w) for w, n, _, h, t in node if (h == head or t == tail) and one_apart(word, w)])
        return found


def _shard(step: tuple[int, ...]) -> Column:
    """The number of the shard for words whose sections have so many letters more."""
    length = F.length("word")
    counts = [length - F.length(F.translate("word", "".join(section), "")) for section in SECTIONS[:-1]]
    code = F.lit(0).cast("bigint")
    for count, more in zip([*counts, length - sum(counts[1:], counts[0])], step):
        code = F.shiftleft(code, 21) + count + more
    return code


def _text(words: tuple[bytes, ...]) -> pa.Array:
    return pa.array([w.decode("latin-1") for w in words], pa.string())


def find_near(words: DataFrame, min_length: int) -> DataFrame:
    """For all ``words`` (``word``, ``n``) of ``min_length`` letters or more with others one letter apart: their number, and the most frequent one of each trie.

    A word stands in one trie, by its counts of some letters, and searches the tries whose
    counts are within reach. Counts with too many words have several tries, and are searched in
    all of them, so that each trie fits into a task; the searching words pass by in a stream.
    Of two words in different shards only one searches, and what it finds counts for both.
    """
    placed = words.withColumn("shard", _shard(STEPS[0]))
    tries = placed.groupBy("shard").agg(F.ceil(F.count("*") / TRIE_WORDS).cast("int").alias("tries"))
    members = placed.join(tries, "shard").select("shard", F.expr("pmod(hash(word), tries)").alias("trie"), F.lit(-1).alias("step"), "word", "n")
    asking = words.select("word", "n", F.posexplode(F.array(*map(_shard, STEPS))).alias("step", "shard")).join(tries, "shard")
    asking = asking.select("shard", F.explode(F.sequence(F.lit(0), F.col("tries") - 1)).alias("trie"), "step", "word", "n")
    ways = ways_to_differ()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, trie = None, Trie(min_length)
        for batch in batches:
            rows, found_by = [], {}
            for shard, number, step, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (shard, number) != at:
                    at, trie = (shard, number), Trie(min_length)
                word = word.encode("latin-1")
                if step < 0:
                    trie.add(word, n)
                elif near := trie.near(word, ways[step]):
                    rows.append((word, n, len(near), *min(near)))
                    for minus_n, other in near if any(STEPS[step]) else ():
                        _, count, best = found_by.get(other, (0, 0, (0, b"")))
                        found_by[other] = -minus_n, count + 1, min(best, (-n, word))
            rows += [(word, n, count, *best) for word, (n, count, best) in found_by.items()]
            if rows:
                words, n, n_near, minus_n, forms = zip(*rows)
                columns = [_text(words), pa.array(n), pa.array(n_near), pa.array([-x for x in minus_n]), _text(forms)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "n_near", "form_n", "form"])

    placed = members.union(asking).repartition("shard", "trie").sortWithinPartitions("shard", "trie", "step")
    return placed.mapInArrow(scan, "word string, n bigint, n_near bigint, form_n bigint, form string")


def group_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of ``docs`` (``text``) with the spellings that they are probably variants of.

    Words are runs of Latin letters (A-Z lower-cased) of ``min_length`` letters or more that occur
    ``min_count`` times or more in all texts. Two are near each other if one inserted, deleted or
    replaced letter makes one of the other. The ``form`` of a word is its most frequent near word
    (of equal ones the first in code-point order), if that is at least ``ratio`` times as frequent.

    Returns one row per word: ``word``, ``n``, ``n_near`` (near words), ``form``, ``form_n`` (both
    null without a form) and ``root``, where the forms of forms end; a word without a form is its
    own root. Null and empty texts have no words, repeated rows count again, other columns are ignored.
    """
    words = count_words(docs, min_length, min_count).checkpoint()
    alone = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("bigint").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form")))
    grouped = find_near(words, min_length).union(alone).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.col1") >= ratio * F.col("n")
    forms = grouped.select(
        "word", "n", "n_near", F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.col1")).alias("form_n")
    ).checkpoint()
    # Each form is ``ratio`` times as frequent as the one before, which bounds their number in a row.
    most = words.agg(F.max("n")).first()[0] or min_count
    steps = log(most / min_count, ratio) if most > min_count else 0
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(steps + 1, 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
