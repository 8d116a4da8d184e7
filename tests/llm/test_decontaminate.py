"""Passages of test items found in texts, compared with a search by plain loops."""

import random
import re

from pyspark.sql import functions as F

from cabtrace.llm.decontaminate import find_passages


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, window):
    out = {}
    for doc_id, text in docs:
        doc, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(window, len(item))
            parts = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(doc) - n + 1):
                if tuple(doc[i : i + n]) in parts:
                    hit.update(range(i, i + n))
                    ids.add(item_id)
        out[doc_id] = (len(doc), len(hit), sorted(map(str, ids - {None})))
    return out


def made_up_tables():
    rng = random.Random(11)
    vocabulary = ["the", "of", "Él", "a1", "x", "y"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([2, 4, 9, 30]))) for i in range(12)] + [(90, None), (91, " .. "), (92, "only"), (None, "x y x y x y the")]
    items.append((3, items[5][1]))
    docs = [(i, text(rng.choice([0, 1, 5, 40, 300]))) for i in range(40)]
    docs += [(100, None), (101, "the " * 5000), (102, f"unseen, {items[3][1].upper()}! unseen"), (103, "ONLY"), (104, items[4][1])]
    return docs, items


def check(spark, documents, docs, items, window, **options):
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_passages(documents(docs).repartition(3), table, window, **options).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == expected(docs, items, window)
    return got


def test_matches_plain_search(spark, documents):
    docs, items = made_up_tables()
    for window in (3, 10):
        rows = check(spark, documents, docs, items, window)
        assert all((r.longest > 0) == (r.n_hit > 0) for r in rows)


def test_items_in_several_blocks(spark, documents):
    docs, items = made_up_tables()
    check(spark, documents, docs[:12], items[:5], 5, block_bytes=60)


def test_longest_match_and_place(spark, documents):
    items = spark.createDataFrame([(7, "a b c d e f g")], "item_id bigint, text string")
    docs = documents([(1, "q a b c d q b c d e f g"), (2, "a b c d e f g"), (3, "a b")]).withColumn("covered", F.lit(1))
    got = {r.doc_id: (r.longest, r.longest_at, r.longest_item) for r in find_passages(docs, items, 3).collect()}
    assert got == {1: (6, 6, "7"), 2: (7, 0, "7"), 3: (0, None, None)}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r)[:4] for r in find_passages(documents([(1, "a b")]), none).collect()] == [(1, 2, 0, [])]
    assert find_passages(documents([]), none).collect() == []
