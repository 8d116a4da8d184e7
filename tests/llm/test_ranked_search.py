"""Ranked search compared with scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cabtrace.llm import ranked_search
from cabtrace.llm.ranked_search import NO_ID

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, k):
    """Every document's score for every query, by the formula in the docstring."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for w, d in df.items()}
    texts = {}
    for item, text in queries:
        texts.setdefault(item, set()).update(terms(text))
    out = []
    for item, asked in texts.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = sum(weight[w] * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * m)) for w in asked & c.keys())
            scores.append((-score, NO_ID if i is None else i))
        out += [(str(item), r, None if i == NO_ID else i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(out)


def search(spark, docs, queries, k, folder):
    size = ranked_search.corpus_size(docs)
    ranked_search.build_index(docs, size).write.parquet(folder)
    found = ranked_search.search(spark.read.parquet(folder), queries, size, k)
    return sorted((str(r.item_id), r["rank"], r.doc_id, r.score) for r in found.collect())


@pytest.fixture
def small_shards(monkeypatch):
    """Shards of two kilobytes, each searched with the best scores of those before it."""
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 5)


def test_equals_scoring_everything(spark, documents, scratch, small_shards):
    rng = random.Random(4)
    words = [f"W{i}" if i % 3 else f"é{i}" for i in range(60)]
    text = lambda n: " ".join(words[int(60 * rng.random() ** 3)] for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(400)]
    docs += [(900 + i, docs[7][1]) for i in range(9)] + [(5, "w1 w2"), (None, "w1 w1"), (1000, None), (1001, "w1, " * 30_000), (1002, "?!"), (1003, "")]
    queries = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(3, "w59"), (None, "w1 é0"), (20, None), (21, "unknown"), (22, "")]
    frame = spark.createDataFrame(queries, "item_id int, text string")
    got = search(spark, documents(docs).coalesce(3), frame, 10, scratch + "/index")
    assert got == plain_search(docs, queries, 10)


def test_empty_tables(spark, documents, scratch):
    queries = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert search(spark, documents([]), queries, 5, scratch + "/none") == []
    assert search(spark, documents([(1, "some words")]), queries.limit(0), 5, scratch + "/one") == []


def test_blocks_below_the_least_score_stay_packed():
    """1,280 documents hold "common"; the two with "rare" decide, so one block of "common" is enough."""
    texts = [b"common"] * 1_280
    texts[5] = texts[9] = b"common rare"
    ids, size = np.arange(1_280), (1_280, 1_282)
    columns = ranked_search.shard_columns(ids, texts, size)
    rows = [dict(zip(("term", "n_docs", "starts", "first", "best", "postings"), r)) for r in zip(*(c.to_pylist() for c in columns))]
    share = ranked_search.length_share(np.array([len(t.split()) for t in texts]), size)
    common, rare = (ranked_search.Postings({**row, "weight": w}, share) for row, w in zip(rows[1:], (1, 5)))
    read = []
    common.read = lambda blocks, read_blocks=common.read: read.append(blocks.tolist()) or read_blocks(blocks)
    docs, _ = ranked_search.search_shard([common, rare], 1_280, rare.bound)
    assert docs.tolist() == [5, 9] and read == [[0]] and len(common.first) == 10


def test_packed_numbers():
    numbers = np.array([0, 1, 127, 128, 16_383, 16_384, 1 << 21, 1 << 28, (1 << 35) - 1])
    data, sizes = ranked_search.pack(numbers)
    assert ranked_search.unpack(data).tolist() == numbers.tolist() and sizes.sum() == len(data)
