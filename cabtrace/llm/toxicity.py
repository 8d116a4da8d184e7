"""Toxicity scores from a support vector machine on a string kernel of gapped subsequences."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrace.llm.language import gram_features
from cabtrace.llm.ragged import WordTable, segment_sums, text_slices

# Letters in lower case; white space and the sentence marks that end words separate them. Other
# characters stay, as insults are often written with some inserted.
SPACES = bytes(c + 32 if 65 <= c <= 90 else 32 if chr(c) in "\t\n\v\f\r .,;:!?\"()[]{}|&%$#*" else c for c in range(256))
# Sentence marks can disguise a word, too: inside it, as a dollar sign for its first letter, or
# between all letters, as spaces can.
MARKS = rb".,;:!?\"()\[\]{}|&%$#*"
PLAIN = rb"[^\s" + MARKS + rb"]"
MARKED_WORD = re.compile(rb"(?<!%b)(?:(?<!\$)\$++%b++|%b++(?=[%b]++%b))(?:[%b]++%b++)*+" % (PLAIN, PLAIN, PLAIN, MARKS, PLAIN, MARKS, PLAIN))
LETTER = rb"(?:[a-z]|[\xc3-\xd4][\x80-\xbf])"
SPACED_LETTERS = re.compile(rb"(?<![^ ])%b(?: +%b(?![^ ])){2,}" % (LETTER, LETTER))
FEATURES = 1 << 17
# Steps between the three characters of a subsequence, and how much a skipped character discounts it.
STEPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a + b <= 4]
DECAY = 0.6
# Words of clean texts to train on (twice that number at most), and candidates in each toxic text.
NEGATIVES = 5_000
SUSPECTS = 20
# Words at first taken to make a text toxic: their excess, as a logarithm.
TELLING = 2.0
# Word scores run from about -1 (clean) to 1 (toxic).
SURE = 0.7


def candidates(text: bytes) -> list[bytes]:
    """The words of a text, then those with sentence marks inside as a whole, and runs of single letters as one word."""
    plain = text.translate(SPACES)
    return plain.split() + MARKED_WORD.findall(text.lower()) + [w.replace(b" ", b"") for w in SPACED_LETTERS.findall(plain)]


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-character subsequences of each word between end marks, with weights, and how many each has.

    The weights of a word have unit length, so the kernel of two words is at most about one.
    """
    flat = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(flat))
    padded = np.r_[flat, np.zeros(4, np.uint64)]
    codes, keep = [], []
    for a, b in STEPS:
        code = (flat << np.uint64(16)) + (padded[a : a + len(flat)] << np.uint64(8)) + padded[a + b : a + b + len(flat)]
        codes.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47))
        keep.append(left > a + b)
    keep = np.stack(keep, axis=1)
    weights = np.broadcast_to([DECAY ** (a + b - 2) for a, b in STEPS], keep.shape)
    counts = segment_sums(keep.sum(axis=1), lengths)
    norms = np.sqrt(segment_sums((keep * weights**2).sum(axis=1), lengths))
    return np.stack(codes, axis=1)[keep].astype(np.int64), weights[keep] / np.repeat(norms, counts), counts


class ToxicityModel:
    """One weight per subsequence, and a logistic curve over the words of a text."""

    def __init__(self):
        self.weights = np.zeros(FEATURES, np.float32)
        self.bias = 0.0
        self.curve = np.array([0.0, 0.0, -3.0])

    def score_words(self, words: list[bytes]) -> np.ndarray:
        codes, weights, counts = subsequences(words)
        return (segment_sums(self.weights[codes] * weights, counts) + self.bias).astype(np.float32)

    def summarise(self, texts: list[bytes], table: WordTable) -> tuple[np.ndarray, list[str | None]]:
        """What the curve looks at in each text, and the word that scored highest.

        That is the highest score, the number of words that score above ``SURE`` (as a logarithm) and a constant.
        """
        words = [candidates(t) for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        scores = table([w for ws in words for w in ws])
        ends = np.cumsum(lengths)
        tops = [int(scores[e - n : e].argmax()) if n else -1 for n, e in zip(lengths.tolist(), ends.tolist())]
        top = np.array([scores[e - n + i] if n else -1.0 for n, e, i in zip(lengths, ends, tops)])
        worst = [ws[i].decode() if ws else None for ws, i in zip(words, tops)]
        return np.c_[np.clip(top, -1, 2), np.log1p(segment_sums(scores > SURE, lengths)), np.ones(len(texts))], worst

    def chance(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary @ self.curve, -30, 30)))


def fit(texts: list[bytes], toxic: np.ndarray, landmarks: int = 256, rounds: int = 3, seed: int = 1) -> ToxicityModel:
    """Train on labelled texts, of which only some words make the toxic ones toxic.

    Kernel values to a set of landmark words (Nyström) give each word its features. Every
    round trains a linear machine on them, with words of clean texts against the words of
    toxic texts that scored highest in the round before; the first round goes by how much
    more often toxic texts hold a word or one of its n-grams. As the kernel is an inner
    product of subsequence weights, the trained machine collapses into one weight for each.
    """
    model = ToxicityModel()
    bags = [sorted(set(candidates(t))) for t in texts]
    clean = Counter(w for ws, y in zip(bags, toxic) if not y for w in ws)
    rude = Counter(w for ws, y in zip(bags, toxic) if y for w in ws)
    if not clean or not rude:
        return model
    score = dict(zip(rude, _excess(list(rude), rude, clean)))
    suspects = [sorted(ws, key=lambda w: (-score[w], w))[:SUSPECTS] for ws, y in zip(bags, toxic) if y and ws]
    others = sorted(clean)
    threat, bar = _excess(others, rude, clean), TELLING
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        # The words of clean texts that look worst now, and some at random.
        hard = [others[i] for i in np.argsort(-threat, kind="stable")[:NEGATIVES]]
        negative = sorted({*hard, *(others[i] for i in rng.permutation(len(others))[:NEGATIVES])})
        positive = [w for ws in suspects for w in [w for w in ws if score[w] > bar] or [max(ws, key=lambda w: (score[w], w))]]
        common = [w for w, _ in Counter(positive).most_common(landmarks // 2)]
        positive += [v for w in common for v in _disguised(w, rng)]
        basis, root = _landmarks(sorted({*common, *hard[: landmarks - len(common)]}))
        words = positive + negative
        points = np.concatenate([_kernel(basis, words[i : i + 500]) for i in range(0, len(words), 500)]) @ root
        weight = np.r_[np.ones(len(positive)), [float(clean[w]) for w in negative]]
        machine = _separate(np.c_[points, np.ones(len(words))], len(positive), weight)
        model.weights, model.bias = (basis @ (root @ machine[:-1])).astype(np.float32), float(machine[-1])
        threat, bar = model.score_words(others), 0.0
        score = dict(zip(rude, model.score_words(list(rude)).tolist()))
    _calibrate(model, texts, toxic)
    return model


def _landmarks(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subsequence weights of the landmark words, and the inverse square root of their kernel matrix."""
    basis = np.zeros((FEATURES, len(words)), np.float32)
    codes, weights, counts = subsequences(words)
    np.add.at(basis, (codes, np.repeat(np.arange(len(words)), counts)), weights)
    values, vectors = np.linalg.eigh(basis.T @ basis)
    return basis, vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])


def _disguised(word: bytes, rng: np.random.Generator) -> list[bytes]:
    """The word with a character put in somewhere, with one between all letters, and with a mark for one of its letters."""
    letters, mark = list(word.decode()), "-_'x1+~="[rng.integers(8)]
    at = int(rng.integers(1, len(letters) + 1))
    hidden = "".join([*letters[: at - 1], "*$.#!"[rng.integers(5)], *letters[at:]])
    return ["".join([*letters[:at], mark, *letters[at:]]).encode(), "-_'+.*"[rng.integers(6)].join(letters).encode(), hidden.encode()]


def _excess(words: list[bytes], rude: Counter, clean: Counter) -> np.ndarray:
    """How much more often toxic texts hold a word, or the most telling n-gram in it, than clean ones (a logarithm)."""
    every = sorted({*rude, *clean})
    codes, counts = gram_features(every)
    hits = [np.bincount(codes, np.repeat([c[w] for w in every], counts), FEATURES) for c in (rude, clean)]
    ratio = sum(rude.values()) / sum(clean.values())
    excess = np.log((hits[0] + 1) / (ratio * hits[1] + 1))
    codes, counts = gram_features(words)
    own = np.array([np.log((rude[w] + 1) / (ratio * clean[w] + 1)) for w in words])
    return np.maximum(own, np.maximum.reduceat(excess[codes], np.cumsum(counts) - counts))


def _kernel(basis: np.ndarray, words: list[bytes]) -> np.ndarray:
    codes, weights, counts = subsequences(words)
    return segment_sums(basis[codes] * weights[:, None].astype(np.float32), counts)


def _separate(x: np.ndarray, positives: int, share: np.ndarray, steps: int = 400) -> np.ndarray:
    """Linear machine with squared hinge loss, both classes weighing the same, ``share`` within each, by accelerated descent."""
    first = np.arange(len(x)) < positives
    y = np.where(first, 1.0, -1.0)
    share = share / np.where(first, 2 * share[first].sum(), 2 * share[~first].sum())
    now = ahead = np.zeros(x.shape[1])
    rate = 0.5 / max(1e-9, np.linalg.eigvalsh((x * share[:, None]).T @ x)[-1])
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + rate * ((share * slack * y) @ x - 1e-5 * ahead)
        ahead, now = new + t / (t + 3) * (new - now), new
    return now


def _calibrate(model: ToxicityModel, texts: list[bytes], toxic: np.ndarray, steps: int = 60) -> None:
    """Logistic regression of the labels on the summaries of the texts, by Newton steps."""
    x, y = model.summarise(texts, WordTable(model.score_words))[0], toxic.astype(float)
    model.curve = np.zeros(x.shape[1])
    for _ in range(steps):
        p = model.chance(x)
        slope = x.T @ (y - p) - 1e-2 * model.curve
        model.curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1]), slope)


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 800, seed: int = 1) -> ToxicityModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    About ``texts_per_label`` labels of each kind are chosen by a hash of ``doc_id``, and only
    their texts are fetched. Rows without text or label don't count.
    """
    labels = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, texts_per_label / sizes.get(1, 1)).otherwise(texts_per_label / sizes.get(0, 1))
    # The hash keeps the chosen labels close to their number, whatever that of all labels.
    chosen = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(labels.where(chance < share)), "doc_id")
    rows = sorted(chosen.collect())
    return fit([r.text.encode() for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``score`` (0 to 1, the chance that the text is toxic) and
    ``worst_word``, the word that scored highest (null in a text without words). Null counts
    as the empty text, which gets the model's score for nothing found. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = shared.value
        table = WordTable(model.score_words)
        for batch, texts in text_slices(batches):
            summary, worst = model.summarise(texts, table)
            columns = [batch.column("doc_id"), pa.array(model.chance(summary)), pa.array(worst, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "worst_word"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, worst_word string")
