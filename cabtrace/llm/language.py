"""Language identification of words in mixed text with a linear-chain conditional random field."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrace.llm.ragged import WordTable, segment_sums, text_slices

# ASCII letters in lower case; other ASCII characters separate words, non-ASCII ones are looked at later.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
LONGEST_GRAM = 5
FEATURES = 1 << 17
UNDETERMINED = "und"
# Words scored at once. Their n-grams take about 50 times the memory of the scores.
WORDS_AT_ONCE = 8192
# Bytes of text labelled together, which take about 100 times that memory.
SLICE = 4 << 20


def letter_words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def gram_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of 2 to 5 of each word between end marks, and how many each word has.

    N-grams that hold an end mark are the word's affixes.
    """
    flat = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(flat))
    codes, keep, code = [], [], flat.copy()
    for n in range(2, LONGEST_GRAM + 1):
        after = np.zeros_like(flat)
        after[: 1 - n] = flat[n - 1 :]
        code = code * np.uint64(1_000_003) + after + np.uint64(n)
        codes.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47))
        keep.append(left >= n)
    keep = np.stack(keep, axis=1)
    return np.stack(codes, axis=1)[keep].astype(np.int64), segment_sums(keep.sum(axis=1), lengths)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``scores`` holds the words of all sequences in a row. Sequences advance together, the
    longest first, so that a step costs as much as the sequences that still run.
    """
    labels = scores.shape[1]
    fit, step = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)), np.exp(transitions)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    ahead, moves = np.empty_like(fit), np.zeros((labels, labels))
    now = np.ones((len(lengths), labels))
    for t, n in enumerate(running.tolist()):
        rows = starts[:n] + t
        now = fit[rows] * (now[:n] @ step if t else 1)
        now /= now.sum(axis=1, keepdims=True)
        ahead[rows] = now
    after = np.zeros((0, labels))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        rows = starts[:n] + t
        back = np.ones((n, labels))
        back[: len(after)] = after @ step.T
        if len(after):
            before = ahead[rows[: len(after)]]
            moves += before.T @ (after / (before * back[: len(after)]).sum(axis=1, keepdims=True)) * step
        back /= back.sum(axis=1, keepdims=True)
        after = fit[rows] * back
        ahead[rows] *= back
    return ahead / ahead.sum(axis=1, keepdims=True), moves


class LanguageModel:
    """Word scores from affixes, n-grams and a lexicon, and learned transitions between languages."""

    def __init__(self, languages: list[str]):
        k = len(languages)
        self.languages = languages
        self.grams = np.zeros((FEATURES, k), np.float32)
        self.lexicon: dict[bytes, int] = {}
        self.known = np.zeros((1, k), np.float32)
        self.lexicon_weight = np.zeros((k, k))
        self.transitions = np.zeros((k, k))

    def learn_lexicon(self, words: list[bytes], labels: np.ndarray, least: int = 3) -> None:
        """Keep the words seen ``least`` times, with the share of each language."""
        counts = Counter(zip(words, labels.tolist()))
        total = Counter(words)
        self.lexicon = {w: i + 1 for i, w in enumerate(w for w, n in total.items() if n >= least)}
        self.known = np.zeros((len(self.lexicon) + 1, len(self.languages)), np.float32)
        for (word, label), n in counts.items():
            if word in self.lexicon:
                self.known[self.lexicon[word], label] = n / total[word]

    def score(self, words: list[bytes]) -> np.ndarray:
        """A score per language for each word; the last column tells whether it has a letter."""
        if len(words) > WORDS_AT_ONCE:
            return np.concatenate([self.score(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)])
        texts = [w if w.isascii() else w.decode().lower().encode() for w in words]
        codes, counts = gram_features(texts)
        found = self.known[[self.lexicon.get(w, 0) for w in texts]]
        scores = segment_sums(self.grams[codes], counts) + found @ self.lexicon_weight
        letters = [w.isascii() or any(map(str.isalpha, w.decode())) for w in texts]
        return np.c_[scores, letters].astype(np.float32)

    def fit(self, words: list[bytes], labels: np.ndarray, lengths: np.ndarray, rounds: int = 6, batch: int = 64) -> None:
        """Maximise the likelihood of labelled sequences by adaptive gradient steps."""
        self.learn_lexicon(words, labels)
        codes, counts = gram_features(words)
        found = self.known[[self.lexicon.get(w, 0) for w in words]]
        ends, gram_ends = np.r_[0, np.cumsum(lengths)], np.r_[0, np.cumsum(counts)]
        weights = [self.grams, self.lexicon_weight, self.transitions]
        squares = [np.full(w.shape, 1e-3) for w in weights]
        truth = np.eye(len(self.languages))[labels]
        for _ in range(rounds):
            for i in range(0, len(lengths), batch):
                a, b = ends[i], ends[min(i + batch, len(lengths))]
                own, n = codes[gram_ends[a] : gram_ends[b]], counts[a:b]
                scores = segment_sums(self.grams[own], n) + found[a:b] @ self.lexicon_weight
                chances, moves = forward_backward(scores, lengths[i : i + batch], self.transitions)
                wrong = truth[a:b] - chances
                inner = np.ones(b - a, bool)
                inner[ends[i : min(i + batch, len(lengths))] - a] = False
                seen = truth[a:b][:-1].T @ (truth[a:b][1:] * inner[1:, None])
                spread = np.repeat(wrong, n, axis=0)
                grams = np.stack([np.bincount(own, spread[:, k], FEATURES) for k in range(wrong.shape[1])], axis=1)
                for weight, square, slope in zip(weights, squares, (grams, found[a:b].T @ wrong, seen - moves)):
                    square += slope**2
                    weight += 0.1 * slope / np.sqrt(square)

    def label(self, texts: list[bytes], table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Label probabilities of the words with letters, how many each text has, and each word's language."""
        words = [letter_words(t) for t in texts]
        scores = table([w for ws in words for w in ws]).astype(np.float64)
        real = scores[:, -1] > 0
        lengths = segment_sums(real, np.array([len(w) for w in words]))
        chances, _ = forward_backward(scores[real, :-1], lengths, self.transitions)
        return chances, lengths, chances.argmax(axis=1) if len(chances) else np.zeros(0, np.int64)


def train(labelled: DataFrame, texts_per_language: int = 500, words_per_text: int = 80, seed: int = 1) -> LanguageModel:
    """Fit a model to ``labelled`` (``doc_id``, ``text``, ``lang``), from a bounded sample.

    About ``texts_per_language`` texts of each language, chosen by a hash of ``doc_id``, give
    ``words_per_text`` words each from a place chosen likewise. Half of the training sequences
    are such passages, the others join short runs of several languages, so that the
    transitions learn how text changes between languages. Rows without text or language don't count.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    model = LanguageModel(sorted(sizes))
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    parts = F.split("text", r"\s+")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size(parts) - words_per_text)) + 1
    rows = labelled.where(chance < shares[F.col("lang")])
    rows = rows.select("lang", F.array_join(F.slice(parts, start.cast("int"), words_per_text), " ").alias("text")).collect()
    rng = np.random.default_rng(seed)
    passages = [(letter_words(r.text.encode()), model.languages.index(r.lang)) for r in sorted(rows)]
    runs = []
    for words, label in passages:
        at = 0
        while at < len(words):
            size = int(rng.integers(3, 20))
            runs.append((words[at : at + size], label))
            at += size
    mixed = [runs[i] for i in rng.permutation(len(runs))]
    sequences = [[p] for p in passages if p[0]] + [mixed[i : i + 6] for i in range(0, len(mixed), 6)]
    sequences = [sequences[i] for i in rng.permutation(len(sequences))]
    if sequences:
        words = [w for s in sequences for ws, _ in s for w in ws]
        labels = np.repeat([k for s in sequences for _, k in s], [len(ws) for s in sequences for ws, _ in s])
        model.fit(words, labels, np.array([sum(len(ws) for ws, _ in s) for s in sequences]))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label the words of every whole text of ``docs`` (``doc_id``, ``text``) and sum them up per text.

    Returns ``doc_id``, ``lang_pred`` (the language with the largest mean probability over the
    words), ``score`` (that mean) and ``n_switches`` (changes of language from word to word).
    A text without a letter, a null text, and every text under a model without languages get
    ``und`` with score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        table, names = WordTable(model.score), np.array([*model.languages, UNDETERMINED], object)
        for batch, texts in text_slices(batches, SLICE):
            best, score, changes = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            if model.languages:
                chances, lengths, labels = model.label(texts, table)
                means = segment_sums(chances, lengths) / np.maximum(lengths, 1)[:, None]
                best = np.where(lengths > 0, means.argmax(axis=1), -1)
                score = np.where(lengths > 0, np.clip(means.max(axis=1), 0, 1), 0.0)
                change = np.r_[False, labels[1:] != labels[:-1]][: len(labels)]
                change[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
                changes = segment_sums(change, lengths)
            columns = [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(changes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "n_switches"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double, n_switches bigint")
