"""Exact duplicates compared with a plain dictionary."""

import hashlib

from pyspark.sql import functions as F

from cabtrace.llm.exact_dedup import exact_duplicates

PAIRS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "A"), (7, "a "), (8, "é" * 50_000), (9, "é" * 50_000)]
PAIRS += [(i, "copied text") for i in range(100, 400)]


def expected(pairs):
    groups = {}
    for i, t in pairs:
        groups.setdefault(t or "", []).append(i)
    return sorted(
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in pairs
    )


def test_matches_dictionary(documents):
    assert sorted(map(tuple, exact_duplicates(documents(PAIRS).repartition(5)).collect())) == expected(PAIRS)


def test_colliding_digests_are_told_apart_by_text(documents):
    got = exact_duplicates(documents(PAIRS), digest=lambda text: F.substring(text, 1, 1))
    assert sorted(map(tuple, got.collect())) == expected(PAIRS)


def test_repeated_ids_and_other_columns(documents):
    docs = documents([(1, "x"), (1, "x"), (2, "y")]).withColumns({"digest": F.lit(0), "salt": F.lit("s"), "n": F.lit(1)})
    rows = sorted((r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(docs).collect())
    assert rows == [(1, 1, 2), (1, 1, 2), (2, 2, 1)]


def test_empty_table(documents):
    assert exact_duplicates(documents([])).collect() == []
