"""Fingerprints, probe plans and near-duplicate groups compared with brute force."""

import random
import re

import numpy as np
import xxhash

from cabtrace.operators.components import connected_components
from cabtrace.llm.simhash import fingerprint, near_duplicates, near_links, plan_probes


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance=3):
    names = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    names[a] = names[b] = min(names[a], names[b])
    return names


def texts():
    rng = random.Random(7)
    words = ["Word%d" % i for i in range(300)] + ["É", "x.y", "ÀB"]
    out = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "a b c"), (8, "a\x0bb c d")]
    for i in range(10, 40, 3):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        out += [(i, " ".join(base)), (i + 1, "\n".join(base)), (i + 2, " ".join([*base[:-1], "changed"]))]
    return out


def test_fingerprint_matches_definition():
    for _, text in texts():
        assert fingerprint((text or "").encode()) == slow_fingerprint(text)


def test_groups_match_brute_force(documents):
    names = slow_components({i: slow_fingerprint(t) for i, t in texts()})
    rows = near_duplicates(documents(texts())).collect()
    assert {r.doc_id: r.component_id for r in rows} == names
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == {i: slow_fingerprint(t) for i, t in texts()}


def test_dense_buckets_are_divided_without_losing_links(spark):
    rng = random.Random(3)
    prints = {}
    for i in range(120):
        base = 0 if i < 80 else rng.getrandbits(64)
        prints[i] = base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    masks = plan_probes(np.array(list(prints.values()), np.uint64), len(prints), 3)
    links = near_links(spark.createDataFrame(rows, "fp bigint, node bigint"), masks, 3, bucket_rows=8)
    names = {i: i for i in prints} | {r.node: r.component for r in connected_components(links).collect()}
    assert names == slow_components(prints)


def test_every_close_pair_agrees_on_a_mask():
    rng = random.Random(5)
    sample = np.array([rng.getrandbits(64) for _ in range(500)], np.uint64)
    for rows in (500, 10**6, 10**9):
        masks = plan_probes(sample, rows, 3)
        for _ in range(2000):
            apart = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(not apart & m for m in masks)


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []
