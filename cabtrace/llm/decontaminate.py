"""Benchmark decontamination: verbatim passages of test items found by suffix arrays over the training texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrace.llm.ragged import text_slices

# Word characters: ASCII letters (in lower case), digits and every non-ASCII character.
WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
# Test items held by a worker at a time.
BLOCK_BYTES = 32 << 20
RESULT = (
    "doc_id {id}, text binary, n_words bigint, covered array<bigint>, item_ids array<string>, "
    "longest bigint, longest_at bigint, longest_item string"
)


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A-Z in lower case."""
    return text.translate(WORDS).split()


class TestSet:
    """Suffixes of a block of test items, as word numbers. Number 0 stands for every other word."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.items: list[str | None] = []
        tokens, owner, left = [], [], []
        for item_id, text in items:
            words = split_words(text)
            if words:
                tokens += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words] + [0]
                owner += [len(self.items)] * (len(words) + 1)
                left += range(len(words), -1, -1)
                self.items.append(item_id)
        self.tokens, self.owner, self.left = (np.array(x, np.int64) for x in (tokens, owner, left))
        lengths = np.bincount(self.owner)[: len(self.items)] - 1 if len(self.items) else np.zeros(0, np.int64)
        # Words of the window that starts at each suffix; 0 where the rest of the item is too short.
        need = np.minimum(window, lengths)[self.owner] if len(self.items) else self.left
        self.need = np.where(self.left >= need, need, 0)
        self.shortest = int(need.min(initial=window))
        self.depth = int(max(lengths, default=0))


def suffix_array(tokens: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes of ``tokens`` there, compared over ``depth`` words at least.

    Sorts by doubling: ranks over 1, 2, 4, ... words. The order also ends at a zero token.
    """
    rank, span = tokens, 1
    while span < depth:
        after = np.zeros_like(rank)
        after[:-span] = rank[span:]
        pairs = np.where(rank > 0, rank * (rank.max(initial=0) + after.max(initial=0) + 1) + after, 0)
        rank = np.unique(pairs, return_inverse=True)[1] + (pairs.min(initial=1) > 0)
        span *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def _bound(tokens: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, word: np.ndarray, at: int) -> np.ndarray:
    """Binary search in each range of ``order`` for the first suffix whose word ``at`` is ``word`` or greater."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = open_ & (tokens[np.minimum(order[np.minimum(middle, len(order) - 1)] + at, len(tokens) - 1)] < word)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def matches(tests: TestSet, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up every suffix of the test items in the suffix array of one shard.

    ``tokens`` holds the shard's word numbers, a zero after each text. Returns every place
    where a suffix matches at least a passage, with the words that agree from there on and
    the item, as three arrays.
    """
    found = [np.zeros((3, 0), np.int64)]
    # A match needs enough test words in a row; other suffixes can't have one.
    zeros = np.flatnonzero(np.r_[tokens, 0] == 0)
    run = zeros[np.searchsorted(zeros, np.arange(len(tokens)))] - np.arange(len(tokens))
    starts = np.flatnonzero(run >= max(1, tests.shortest))
    if len(starts) and tests.items:
        ends = np.zeros(len(tokens) + 1, np.int64)
        np.add.at(ends, starts, 1)
        np.add.at(ends, starts + run[starts], -1)
        inside = np.cumsum(ends)[:-1] > 0
        kept = np.flatnonzero(inside | np.r_[False, inside[:-1]])
        short = np.append(tokens[kept], 0)
        order = suffix_array(short, np.searchsorted(kept, starts), tests.depth)

        def leave(low: np.ndarray, high: np.ndarray, words: int, query: np.ndarray) -> None:
            some = (high > low) & (tests.need[query] <= words)
            n = (high - low)[some]
            rows = np.repeat(low[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append(np.stack([kept[order[rows]], np.full(len(rows), words), np.repeat(tests.owner[query[some]], n)]))

        query = np.flatnonzero(tests.need > 0)
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order))
        for at in range(tests.depth):
            word = tests.tokens[query + at]
            first = _bound(short, order, low, high, word, at)
            last = np.where(word > 0, _bound(short, order, first, high, word + 1, at), first)
            leave(low, first, at, query)
            leave(last, high, at, query)
            alive = last > first
            query, low, high = query[alive], first[alive], last[alive]
        leave(low, high, tests.depth, query)
    return tuple(np.concatenate(found, axis=1))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the passages of test ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or a whole item with fewer words.
    Each shard of texts gets a suffix array over its words, in which every suffix of every
    item is located by binary search. Items are read in blocks of ``block_bytes``, each of
    which passes over the texts once, so a large test set needs no more memory.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    passage), ``item_ids`` (sorted as strings, without repeats), and the longest verbatim match
    of at least a passage's length: ``longest`` words from word ``longest_at`` (from 0), in
    ``longest_item``; 0 and null without one. Null texts have no words, items without words
    match nothing, items without an id count towards ``n_hit`` only, other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<bigint>").alias("covered"),
        F.array().cast("array<string>").alias("item_ids"),
        F.lit(0).cast("bigint").alias("longest"),
        F.lit(None).cast("bigint").alias("longest_at"),
        F.lit(None).cast("string").alias("longest_item"),
    )
    for block in _blocks(items, block_bytes):
        rows = _scan(rows, docs.sparkSession.sparkContext.broadcast(TestSet(block, window)), RESULT.format(id=kind))
    return rows.select(
        "doc_id", "n_words", F.size("covered").cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct("item_ids")).alias("item_ids"), "longest", "longest_at", "longest_item",
    )


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str | None, bytes]]]:
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        block.append((item_id, bytes(text or b"")))
        size += len(block[-1][1])
        if size > limit:
            yield block
            block, size = [], 0
    yield block


def _scan(rows: DataFrame, tests, schema: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: TestSet = tests.value
        for batch, texts in text_slices(batches):
            words = [split_words(t) for t in texts]
            lengths = np.array([len(w) + 1 for w in words])
            flat = (w for ws in words for w in (*ws, b""))
            tokens = np.fromiter(map(known.numbers.get, flat, repeat(0)), np.int64, lengths.sum())
            start, size, item = matches(known, tokens)
            before = np.cumsum(lengths) - lengths
            old = {c: batch.column(c).to_pylist() for c in ("covered", "item_ids", "longest", "longest_at", "longest_item")}
            marks = np.zeros(len(tokens) + 1, np.int64)
            np.add.at(marks, start, 1)
            np.add.at(marks, start + size, -1)
            hit = np.flatnonzero(np.cumsum(marks[:-1]))
            doc = np.searchsorted(before, hit, "right") - 1
            for places in np.split(hit, np.flatnonzero(np.diff(doc)) + 1) if len(hit) else []:
                d = int(np.searchsorted(before, places[0], "right")) - 1
                old["covered"][d] = sorted({*old["covered"][d], *(places - before[d]).tolist()})
            doc = np.searchsorted(before, start, "right") - 1
            for d, i in np.unique(np.stack([doc, item]), axis=1).T.tolist():
                if known.items[i] is not None:
                    old["item_ids"][d] = [*old["item_ids"][d], known.items[i]]
            best = np.lexsort((item, start, -size, doc))
            for i in best[np.unique(doc[best], return_index=True)[1]].tolist():
                d = int(doc[i])
                if size[i] > old["longest"][d]:
                    old["longest"][d], old["longest_at"][d] = int(size[i]), int(start[i] - before[d])
                    old["longest_item"][d] = known.items[item[i]]
            new = {**old, "n_words": lengths - 1}
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return rows.mapInArrow(scan, schema)
