"""Spelling variants compared with a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from cabtrace.llm import spelling


def edits(a, b):
    """Number of inserted, deleted or replaced letters between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_variants(texts, length, least, ratio):
    """All pairs compared, by the definition in the docstring."""
    found = Counter()
    for t in texts:
        found.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in found.items() if len(w) >= length and c >= least}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and edits(w, v) == 1] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, n[w], len(near[w]), form.get(w), n[form[w]] if w in form else None, root))
    return sorted(rows)


def variants(docs, *args):
    return sorted(tuple(r) for r in spelling.group_variants(docs, *args).select("word", "n", "n_near", "form", "form_n", "root").collect())


@pytest.mark.parametrize("trie_words", [5, 100_000])
def test_equals_all_pairs(documents, monkeypatch, trie_words):
    monkeypatch.setattr(spelling, "TRIE_WORDS", trie_words)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 20)
    rng = random.Random(3)
    letters = "aenrstbkéÉ÷"
    words = list({"".join(rng.choice(letters) for _ in range(rng.randint(3, 5))) for _ in range(150)})
    # Chains of ever rarer forms, made up of one letter more each.
    texts = [" ".join(["kettle"] * 130 + ["kettles"] * 26 + ["kettless"] * 5 + ["ketttless"]), "b" * 40 + " " + "b" * 41 + " " + "b" * 40 + "a"]
    texts += [" ".join(rng.choice(words) for _ in range(40)) + ", A1b" for _ in range(60)] + [None, "", "Abcdāefgh", "abcd ABCD"]
    assert variants(documents(list(enumerate(texts))), 3, 1, 2) == plain_variants(texts, 3, 1, 2)
    rows = {r[0]: r for r in variants(documents(list(enumerate(texts))), 4, 5, 5)}
    assert rows["kettless"][3:] == ("kettles", 26, "kettle") and "ketttless" not in rows


def test_no_words(documents):
    assert variants(documents([])) == variants(documents([(1, None), (2, "short 123456 words")])) == []


def test_one_apart():
    rng = random.Random(5)
    words = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 5))) for _ in range(80)]
    assert all(spelling.one_apart(a.encode(), b.encode()) == (edits(a, b) == 1) for a in words for b in words)
