"""Models judged on texts that they haven't learned from, and on odd rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabtrace.llm import cross_entropy, language, queries, toxicity
from cabtrace.llm.ragged import WordTable

ODD = [(1, None), (2, ""), (3, "123 !?"), (4, "x" * 50_000), (5, "word " * 20_000), (6, "日本語"), (6, "日本語")]


def area(good, bad):
    """Chance that a score of ``good`` exceeds one of ``bad``."""
    return float(np.mean(np.array(good)[:, None] > np.array(bad)[None]))


def test_forward_backward_matches_enumeration():
    from itertools import product

    rng = np.random.default_rng(3)
    lengths, moves = np.array([3, 0, 1, 4]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(8, 2))
    got, expected_moves = language.forward_backward(scores, lengths, moves)
    at, total_moves = 0, np.zeros((2, 2))
    for n in lengths:
        paths = list(product(range(2), repeat=n))
        weights = np.array([np.exp(sum(scores[at + i, k] for i, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        weights /= weights.sum()
        for i in range(n):
            assert np.allclose(got[at + i], [sum(w for w, p in zip(weights, paths) if p[i] == k) for k in range(2)])
        for w, p in zip(weights, paths):
            for a, b in zip(p, p[1:]):
                total_moves[a, b] += w
        at += n
    assert np.allclose(expected_moves, total_moves)


def test_scoring_many_new_words_takes_little_memory():
    import tracemalloc

    model = language.LanguageModel(list("abcdefgh"))
    words = [b"word%08d" % i for i in range(60_000)]
    tracemalloc.start()
    scores = model.score(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.shape == (60_000, 9) and peak < 100 << 20
    assert np.allclose(scores[-3:], model.score(words[-3:]))


def test_languages_of_held_out_documents(spark, data_root, documents):
    root = os.path.join(data_root, "sf0.01")
    docs = queries.read(spark, root, "documents")
    rows = queries.document_languages(spark, root).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    model = language.train(docs)
    texts = {r.lang: r.text for r in docs.where("n_chars > 1500").groupBy("lang").agg(F.max("text").alias("text")).collect()}
    mixed = b" ".join(w for k in ("fr", "de") for w in language.letter_words(texts[k].encode())[-60:])
    labels = model.label([mixed], WordTable(model.score))[2]
    truth = np.repeat([model.languages.index("fr"), model.languages.index("de")], 60)
    assert (labels == truth).mean() > 0.9
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(documents(ODD), model).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert all(got[i][0] in model.languages and 0 < got[i][1] <= 1 for i in (4, 5, 6))
    assert language.identify(documents([]), model).collect() == []
    untrained = language.train(documents([]))
    assert {r.lang_pred for r in language.identify(documents(ODD), untrained).collect()} == {"und"}


def made_up_labels(seed):
    """Invented sentences; the toxic ones hold one of a few insults, some with a character put in."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter san du re pol in ve".split()
    rows = []
    for i in range(400):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(30)]
        if i % 4 == 0:
            word = rng.choice(["blockhead", "nitwit", "dimwit"])
            words[7] = word if seed == 1 or i % 8 else word[:3] + "-" + word[3:]
            words[19] = rng.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_of_unseen_texts(spark, documents):
    learned = spark.createDataFrame(made_up_labels(1), "doc_id bigint, text string, toxic int")
    model = toxicity.train(learned, learned)
    unseen = spark.createDataFrame(made_up_labels(2), "doc_id bigint, text string, toxic int")
    rows = toxicity.score_toxicity(unseen, model).join(unseen, "doc_id").collect()
    assert area([r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]) > 0.97
    plain, gapped, clean = model.score_words([b"blockhead", b"block-head", b"kalomi"])
    assert plain > gapped > clean
    odd = toxicity.score_toxicity(documents(ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(documents([]), toxicity.train(learned, learned.limit(0))).collect() == []


def test_kernel_counts_gapped_subsequences():
    """The kernel of two words is the product of the weights of their common triples of letters, found by plain loops."""

    def triples(word):
        word, found = f"\x02{word}\x03", {}
        for i in range(len(word)):
            for j in range(i + 1, len(word)):
                for k in range(j + 1, min(i + 5, len(word))):
                    key = word[i] + word[j] + word[k]
                    found.setdefault(key, []).append(toxicity.DECAY ** (k - i - 2))
        norm = sum(w * w for ws in found.values() for w in ws) ** 0.5
        return {key: sum(ws) / norm for key, ws in found.items()}

    words = ["idiot", "id-iot", "i.d.i.o.t", "banana", "x", "toidi"]
    basis = np.zeros((toxicity.FEATURES, len(words)))
    codes, weights, counts = toxicity.subsequences([w.encode() for w in words])
    np.add.at(basis, (codes, np.repeat(np.arange(len(words)), counts)), weights)
    plain = [triples(w) for w in words]
    want = [[sum(v * b.get(key, 0) for key, v in a.items()) for b in plain] for a in plain]
    assert np.allclose(basis.T @ basis, want)


def test_disguised_insults(spark, documents):
    """Made-up sentences with one insult, written in ways that hide it."""
    learned = spark.createDataFrame(made_up_labels(1), "doc_id bigint, text string, toxic int")
    model = toxicity.train(learned, learned)
    clean = next(text for _, text, toxic in made_up_labels(2) if not toxic)
    ways = ["bl*ckhead", "b.l.o.c.k.h.e.a.d", "b l o c k h e a d", "$lockhead", "block:head", "B*L*O*C*K*H*E*A*D", "kalo.Blockhead"]
    rows = toxicity.score_toxicity(documents([(0, clean), *((i, f"{clean}, {w}! {clean}") for i, w in enumerate(ways, 1))]), model).collect()
    got = {r.doc_id: r for r in rows}
    words = ["bl*ckhead", "blockhead", "blockhead", "lockhead", "block:head", "blockhead", "blockhead"]
    assert [got[i].worst_word for i in range(1, len(ways) + 1)] == words
    assert got[0].score < 0.5 < min(got[i].score for i in range(1, len(ways) + 1))


@pytest.mark.parametrize("frequent", [0, 10, 1000])
def test_losses_match_plain_counts(documents, frequent):
    """Plain dictionaries of words and word pairs give the same losses, however many pairs are joined."""
    rng = random.Random(3)
    many = " ".join(f"é{rng.randrange(3000)}" for _ in range(5000))
    docs = [(1, "a b a b"), (2, "A b, b a"), (3, "a a b b 日本"), (4, None), (5, " "), (6, many), (6, "a b")]
    table = documents(docs).withColumn("target", F.col("doc_id") == 1)
    rows = cross_entropy.score_documents(table, frequent).collect()
    got = {(r.doc_id, r.n_words): r for r in rows}
    assert len(rows) == len(docs) and got[4, 0].difference is None and got[5, 0].target_loss is None
    words = [["a", "b", "a", "b"], ["a", "b", ",", "b", "a"], ["a", "a", "b", "b", "日", "本"], [], [], many.split(), ["a", "b"]]
    vocabulary = {w for ws in words for w in ws}

    def losses(corpus):
        pairs = Counter(p for ws in corpus for p in zip(["", *ws], ws))
        before, single = Counter(), Counter()
        for (a, b), n in pairs.items():
            before[a] += n
            single[b] += n
        chance = lambda a, b: (pairs[a, b] + 4 * (single[b] + 1) / (single.total() + len(vocabulary))) / (before[a] + 4)
        return [-sum(np.log(chance(a, b)) for a, b in zip(["", *ws], ws)) / max(1, len(ws)) for ws in words]

    for (i, _), ws, target, background in zip(docs, words, losses(words[:1]), losses(words)):
        if ws:
            assert np.isclose(got[i, len(ws)].target_loss, target) and np.isclose(got[i, len(ws)].background_loss, background)


def test_target_like_documents_score_lower(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = queries.document_quality_losses(spark, root).join(queries.read(spark, root, "labels"), "doc_id").where("held_out").collect()
    assert area([r.difference for r in rows if r.quality == 0], [r.difference for r in rows if r.quality == 1]) > 0.8
