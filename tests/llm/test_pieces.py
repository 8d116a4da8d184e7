"""Segmentations compared with enumeration, and texts with what their pieces decode to."""

import gc
import os
import random
import weakref

import pytest
from sentencepiece import SentencePieceProcessor

from cabtrace.llm import pieces, queries

TEXTS = [None, "", " ", "  a  b ", "The cat.\nsat\ton it", "▁a▁ b▁", "日本 🙂 é\x00", "word " * 20_000, "unbroken" * 4000, "same", "same"]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def all_ways(model, word, start=0):
    if start == len(word):
        return [(0.0, [])]
    return [
        (score + rest, model.ids(word[start:end]) + ids)
        for end, score in model.edges(word, start)
        for rest, ids in all_ways(model, word, end)
    ]


def test_n_best_matches_enumeration(path):
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    rng = random.Random(4)
    for _ in range(60):
        word = pieces.SPACE + "".join(rng.choice("theanr.é🙂") for _ in range(rng.randint(0, 9)))
        ways = sorted((s for s, _ in all_ways(model, word)), reverse=True)
        found = model.n_best(word, 5)
        assert [s for s, _ in found] == pytest.approx(ways[:5])
        assert len({tuple(ids) for _, ids in found}) == len(found)
        _, score, gap = model.best(word)
        assert score == pytest.approx(ways[0]) and gap == pytest.approx(ways[0] - ways[1] if len(ways) > 1 else float("inf"))


def test_words_side_by_side_match_single_words(path):
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    rng = random.Random(5)
    words = ["".join(rng.choice("theanrzo.,é\n🙂▁日") for _ in range(rng.choice([0, 1, 3, 9, 20, 63, 64, 200]))) for _ in range(400)]
    words = list(dict.fromkeys(w.encode() for w in words))
    for word, (start, number, score, gap) in zip(words, model.segment(words).tolist()):
        assert (model.flat[int(start) : int(start + number)].tolist(), score, gap) == model.best(pieces.marked(word))


def test_whole_texts(documents, path):
    rows = pieces.decode(pieces.encode_n_best(documents(list(enumerate(TEXTS))), path, n=4), path).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    for r in rows:
        scores = [r.score, *(a.score for a in r.alternatives)]
        assert scores == sorted(scores, reverse=True)


def test_ids_are_those_of_the_tokenizer(spark, data_root, documents, path):
    library = SentencePieceProcessor(model_file=path)
    odd = [t for t in TEXTS if pieces.SPACE not in (t or "")] + ["Elle  1  2   ", "   1", "a\n\n  b \U0010ffff", "<s> </s>"]
    real = [r.text for r in queries.read(spark, os.path.join(data_root, "sf0.01"), "documents").select("text").collect()]
    texts = dict(enumerate(odd + real))
    found = pieces.encode_n_best(documents(list(texts.items())), path).select("doc_id", "ids").collect()
    assert len(found) == len(texts)
    assert [r.doc_id for r in found if list(r.ids) != library.encode(texts[r.doc_id] or "")] == []


def test_alternatives_of_a_short_text(documents, path):
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    row = pieces.encode_n_best(documents([(1, "then an at")]), path, n=6).first()
    ways = [(0.0, [])]
    for word in ("then", "an", "at"):
        ways = [(a + b, x + y) for a, x in ways for b, y in all_ways(model, pieces.SPACE + word)]
    ways.sort(key=lambda w: -w[0])
    got = [(row.score, list(row.best_ids))]
    for other in row.alternatives:
        ids = list(row.best_ids)
        for edit in reversed(other.edits):
            ids[edit["at"] : edit["at"] + edit["n"]] = edit["ids"]
        got.append((other.score, ids))
    assert [s for s, _ in got] == pytest.approx([s for s, _ in ways[:6]])
    assert all(ids in [w for _, w in ways] for _, ids in got) and len({tuple(i) for _, i in got}) == 6


def test_empty_table(documents, path):
    assert pieces.decode(pieces.encode_n_best(documents([]), path), path).collect() == []


def test_decoding_sends_only_ids_to_python(spark, path):
    """Segmentations in the same batch would take several times the memory of the ids."""
    rows = spark.createDataFrame([(1, [5, 6], [7] * 100), (2, None, None)], "doc_id bigint, ids array<int>, best_ids array<int>")
    decoded = pieces.decode(rows, path)
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython [text(ids#" in plan and "MapInArrow" not in plan
    assert [(r.doc_id, r.text is None, r.best_ids) for r in decoded.collect()] == [(1, False, [7] * 100), (2, True, None)]


def test_model_goes_with_its_last_reference(path):
    """Workers run many tasks, so a model must not wait for the garbage collector with all its words."""
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    model.table([b"some", b"words"]), model.n_best("some", 2)
    gone = weakref.ref(model)
    gc.disable()
    try:
        del model
        assert gone() is None
    finally:
        gc.enable()
