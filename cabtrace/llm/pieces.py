"""SentencePiece encoding in the tokenizer's own merge order, and the n best segmentations by score.

Forward Viterbi scores guide a backward A* search over the piece lattice for the latter.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nlargest
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabtrace.llm.ragged import WordTable, gather, segment_sums, text_slices, weakly

SPACE = "▁"
# A character without a piece costs this much more than the worst piece.
UNKNOWN_COST = 10.0
PREFIX = 1.0
# A code point that no text and no vocabulary uses.
INNER_SPACE = "\U0010ffff"
# Pieces that score below this, such as runs of spaces, are never part of a good segmentation.
OUT_OF_REACH = -1e8
# Text segmented at a time; its pieces take about thirty times as much memory.
SLICE_BYTES = 1 << 20
# Words up to this length are segmented side by side, this many characters at a time.
SHORT_WORD = 64
JOINED_CHARACTERS = 50_000
# Different words of which a task keeps the pieces.
KNOWN_WORDS = 250_000
# Words with all spaces before them, as these can form pieces of their own.
SPACED_WORD = re.compile(rb" +[^ ]*")
# Where the columns of ``merge`` begin in a row of the word table.
MERGED = 4
EDITS = "array<struct<score:double,edits:array<struct<at:int,n:int,ids:array<int>>>>>"


def marked(word: bytes) -> str:
    """A word with the sign of the space before it. The same sign inside the word is none, so another takes its place."""
    return SPACE + word.decode().replace(SPACE, INNER_SPACE)


def spaced_words(text: bytes, words: list[bytes]) -> list[bytes]:
    """The parts of a text that no piece reaches over: its ``words`` with the spaces before them, but for one that each part has."""
    if text and b"  " not in text and text[0] != 32 and text[-1] != 32:
        return words
    return [w[1:] for w in SPACED_WORD.findall(b" " + text)] if text else []


def piece_bytes(library: SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for in a text, by id."""
    raw = []
    for i in range(library.get_piece_size()):
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            raw.append(bytes([int(piece[3:5], 16)]))
        else:
            special = library.is_control(i) or library.is_unknown(i) or library.is_unused(i)
            raw.append(b"" if special else piece.replace(SPACE, " ").encode())
    return raw


class PieceModel:
    """Pieces and scores of a SentencePiece model, read from the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.piece: dict[str, int] = {}
        self.bytes: list[int] = [0] * 256
        # Score of every piece, and PREFIX for every other beginning of one.
        self.known: dict[str, float] = {}
        for i in range(library.get_piece_size()):
            piece, score = library.id_to_piece(i), library.get_score(i)
            special = library.is_control(i) or library.is_unknown(i) or library.is_unused(i)
            if library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not special and (score > OUT_OF_REACH or piece == SPACE) and SPACE not in piece[1:]:
                self.piece[piece], self.known[piece] = i, score
                for end in range(1, len(piece)):
                    self.known.setdefault(piece[:end], PREFIX)
        self.unknown = min((s for s in self.known.values() if s > OUT_OF_REACH), default=0.0) - UNKNOWN_COST
        # Any one character can stand alone: as a piece, or else spelled in bytes.
        self.known |= {c: self.unknown for c, s in self.known.items() if len(c) == 1 and (s == PREFIX or s < OUT_OF_REACH)}
        # The closest words of different texts are often the same ones.
        self.n_best = lru_cache(20_000)(weakly(self.n_best))
        # Of each word what ``segment`` and then what ``merge`` returns.
        self.table = WordTable(weakly(self.look_up), KNOWN_WORDS)
        self.flat = np.zeros(0, np.int32)
        self.merged = np.zeros(0, np.int32)
        # Beginnings of pieces as a tree: a node and the next character lead to the next node.
        self.longest = max(map(len, self.known))
        nodes = sorted(self.known, key=len)
        number = {text: i for i, text in enumerate(nodes, 1)}
        steps = np.array([(number.get(text[:-1], 0) << 21) | ord(text[-1]) for text in nodes], np.int64)
        order = np.argsort(steps)
        self.steps, self.targets = steps[order], order + 1
        self.node_id = np.array([-1, *(self.piece.get(text, -1) for text in nodes)], np.int32)
        self.node_score = np.array([-inf, *(self.known[text] if text in self.piece else -inf for text in nodes)])

    def look_up(self, words: list[bytes]) -> np.ndarray:
        return np.column_stack([self.segment(words), self.merge(words)])

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Start and number in ``merged`` of the ids that the tokenizer gives each new part of a text."""
        start = self.table.end(MERGED)
        texts = [w.decode() for w in words]
        found = self.library.encode(texts, num_threads=1) if texts else []
        for i, text in enumerate(texts):
            if not text or SPACE in text:
                found[i] = self.merge_signs(text)
        numbers = np.array([len(ids) for ids in found], np.int64)
        self.merged = np.concatenate([self.merged[:start], np.array([x for ids in found for x in ids], np.int32)])
        return np.stack([start + np.cumsum(numbers) - numbers, numbers], axis=1)

    def merge_signs(self, text: str) -> list[int]:
        """The ids of a part that is only a space, or that holds the sign of a space, which is spelled in bytes to differ from one."""
        first, *rest = text.split(SPACE)
        ids = self.library.encode(first) or [self.piece[SPACE]]
        # With a character before it that is in no piece, a part doesn't begin with a space.
        before = len(self.library.encode(INNER_SPACE))
        for part in rest:
            ids += [self.bytes[b] for b in SPACE.encode()] + self.library.encode(INNER_SPACE + part)[before:]
        return ids

    def edges(self, word: str, start: int) -> list[tuple[int, float]]:
        """Pieces of ``word`` from ``start`` on, as end and score."""
        found = []
        for end in range(start + 1, len(word) + 1):
            score = self.known.get(word[start:end])
            if score is None:
                break
            if score != PREFIX:
                found.append((end, score))
        return found or [(start + 1, self.unknown)]

    def ids(self, part: str) -> list[int]:
        """The id of a piece, or those of the bytes of a character without one."""
        piece = self.piece.get(part)
        return [piece] if piece is not None else [self.bytes[b] for b in part.replace(INNER_SPACE, SPACE).encode()]

    def viterbi(self, word: str) -> tuple[list[float], list[float], list[int]]:
        """Best and second-best score up to each position, and where the last piece of the best way there starts."""
        n, get, unknown = len(word), self.known.get, self.unknown
        best, second, last = [0.0] + [-inf] * n, [-inf] * (n + 1), [0] * (n + 1)
        for start in range(n):
            first, other = best[start], second[start]
            # The pieces that ``edges`` lists, without a list, as this runs for every distinct word.
            for end in range(start + 1, n + 1):
                score = get(word[start:end])
                if score is None:
                    if end > start + 1:
                        break
                    score = unknown
                elif score == PREFIX:
                    continue
                new = first + score
                if new > best[end]:
                    second[end] = best[end] if best[end] > other + score else other + score
                    best[end], last[end] = new, start
                elif new > second[end]:
                    second[end] = new
        return best, second, last

    def best(self, word: str) -> tuple[list[int], float, float]:
        """The best segmentation, its score, and how far the next one is behind."""
        best, second, last = self.viterbi(word)
        parts, end = [], len(word)
        while end:
            parts.append(word[last[end] : end])
            end = last[end]
        return [i for part in reversed(parts) for i in self.ids(part)], best[-1], best[-1] - second[-1]

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations with their scores.

        Searches from the end. The forward score of a position is exactly what the rest of
        the way will add, so complete segmentations come out in order of their scores.
        """
        ahead, _, _ = self.viterbi(word)
        into: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            for end, score in self.edges(word, start):
                into[end].append((start, score))
        heap, found, order = [(-ahead[-1], 0, len(word), 0.0, None)], [], 1
        while heap and len(found) < n:
            total, _, at, behind, path = heappop(heap)
            if not at:
                ids = []
                while path:
                    part, path = path
                    ids += self.ids(part)
                found.append((-total, ids))
                continue
            for start, score in into[at]:
                heappush(heap, (-(ahead[start] + score + behind), order, start, score + behind, (word[start:at], path)))
                order += 1
        return found

    def best_of_many(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``best`` returns, for many words at once: all ids in a row, their number, the score and the gap of each word."""
        sizes = np.array([len(w) for w in words])
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(text))
        # Row k: the piece of longest - k characters that ends at each character.
        ids = np.full((self.longest, len(text)), -1, np.int32)
        scores = np.full(ids.shape, -inf)
        at, node = np.arange(len(text)), np.zeros(len(text), np.int64)
        for size in range(1, self.longest + 1):
            step = (node << 21) | text[at + size - 1]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            found = self.steps[place] == step
            at, node = at[found], self.targets[place[found]]
            ids[-size, at + size - 1], scores[-size, at + size - 1] = self.node_id[node], self.node_score[node]
            more = left[at] > size
            at, node = at[more], node[more]
        scores[-1, ids[-1] < 0] = self.unknown

        # Scores up to each character; each word has one more place, for its beginning.
        shift = np.arange(len(words))
        best, second = np.full(len(text) + len(words), -inf), np.full(len(text) + len(words), -inf)
        last = np.zeros(len(text), np.int64)
        begin = ends - sizes
        best[begin + shift] = 0.0
        for position in range(1, int(sizes.max()) + 1):
            now = np.flatnonzero(sizes >= position)
            reach = min(position, self.longest)
            end, to = begin[now] + position - 1, begin[now] + shift[now] + position
            back = np.arange(reach, 0, -1)[:, None]
            own = scores[-reach:, end]
            ways = best[to - back] + own
            first, column = ways.argmax(axis=0), np.arange(len(now))
            best[to], last[end] = ways[first, column], reach - first
            other = second[to - last[end]] + own[first, column]
            ways[first, column] = -inf
            second[to] = np.maximum(ways.max(axis=0), other)

        chosen, end, start = np.zeros(len(text), bool), ends - 1, begin
        while len(end):
            chosen[end] = True
            end = end - last[end]
            end, start = end[end >= start], start[end >= start]
        path = np.flatnonzero(chosen)
        found = ids[-last[path], path]
        spelled = [self.ids(chr(c)) for c in text[path[found < 0]].tolist()]
        counts = np.ones(len(path), np.int64)
        counts[found < 0] = [len(x) for x in spelled]
        out = np.repeat(found, counts)
        out[out < 0] = [i for x in spelled for i in x]
        numbers = np.zeros(len(text), np.int64)
        numbers[path] = counts
        totals = ends + shift
        return out, np.add.reduceat(numbers, begin), best[totals], best[totals] - second[totals]

    def segment(self, words: list[bytes]) -> np.ndarray:
        """Start and number of the ids of each new word in ``flat``, its score, and its distance to the next best."""
        start = self.table.end()
        out, parts = np.zeros((len(words), 4)), [self.flat[:start]]
        texts = [marked(w) for w in words]
        short = np.array([i for i, t in enumerate(texts) if len(t) <= SHORT_WORD], np.int64)
        group = np.cumsum([len(texts[i]) for i in short.tolist()]) // JOINED_CHARACTERS
        for some in np.split(short, np.flatnonzero(np.diff(group)) + 1) if len(short) else []:
            ids, numbers, score, gap = self.best_of_many([texts[i] for i in some.tolist()])
            out[some] = np.stack([start + np.cumsum(numbers) - numbers, numbers, score, gap], axis=1)
            parts.append(ids)
            start += len(ids)
        rest = array("i")
        for i in [i for i, t in enumerate(texts) if len(t) > SHORT_WORD]:
            ids, score, gap = self.best(texts[i])
            out[i] = start + len(rest), len(ids), score, gap
            rest.extend(ids)
        self.flat = np.concatenate([*parts, np.array(rest, np.int32)])
        return out


def _whole_text(model: PieceModel, words: list[bytes], rows: np.ndarray, n: int) -> list[dict]:
    """The segmentations of a text after the best one: score, and which ids of the best are replaced by others.

    Words are segmented on their own, as no piece reaches over a space. So the ``n`` best of
    the text differ from the best only in the ``n - 1`` words whose next best is closest.
    """
    ways = [(0.0, ())]
    starts = np.cumsum(rows[:, 1]) - rows[:, 1]
    for i in np.argsort(rows[:, 3], kind="stable")[: n - 1].tolist():
        best = model.flat[int(rows[i, 0]) : int(rows[i, 0] + rows[i, 1])].tolist()
        options = [(s - rows[i, 2], ids) for s, ids in model.n_best(marked(words[i]), n) if ids != best]
        edits = [(d, ({"at": int(starts[i]), "n": len(best), "ids": ids},)) for d, ids in options]
        ways = nlargest(n, [(a + d, x + y) for a, x in ways for d, y in [(0.0, ()), *edits]], key=lambda w: w[0])
    total = float(rows[:, 2].sum())
    return [{"score": total + float(d), "edits": sorted(e, key=lambda x: x["at"])} for d, e in ways if e][: n - 1]


def id_lists(flat: np.ndarray, rows: np.ndarray, words: np.ndarray) -> pa.ListArray:
    """The ids of each text, whose number of ``words`` have their start and number in ``flat`` in the next ``rows``."""
    ids = gather(flat, rows[:, 0].astype(np.int64), rows[:, 1].astype(np.int64))
    bounds = np.r_[0, np.cumsum(segment_sums(rows[:, 1], words))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))


def encode_n_best(docs: DataFrame, model_path: str, n: int = 3) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``), and segment it in its ``n`` best ways.

    ``ids`` are those of the tokenizer, which merges pieces in the order of the model. The
    score of a segmentation is the sum of its pieces' scores, by which another one is mostly
    better. Returns ``doc_id``, ``ids``, ``best_ids`` (the segmentation with the best score),
    its ``score``, and ``alternatives`` in descending order of score, each given by its changes:
    ``n`` ids from position ``at`` of ``best_ids`` make way for others. There are fewer where a
    text has no other segmentation. Characters without a piece are spelled in byte pieces, and
    so is the sign that stands for a space in pieces, so nothing is lost. Null counts as the
    empty text, which has no ``ids``; its best segmentation is the space before the text. Other
    columns are ignored.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(shared.value)
        for batch, texts in text_slices(batches, SLICE_BYTES):
            words = [t.split(b" ") for t in texts]
            lengths = np.array([len(w) for w in words], np.int64)
            parts = list(map(spaced_words, texts, words))
            odd = [p for p, ws in zip(parts, words) if p is not ws]
            found = model.table([w for ws in (*words, *odd) for w in ws])
            rows = found[: lengths.sum()]
            best = id_lists(model.flat, rows, lengths)
            ends = np.cumsum(lengths)
            others = [_whole_text(model, ws, rows[e - len(ws) : e], n) for ws, e in zip(words, ends.tolist())]
            # The parts of most texts are their words; those of the others come after all words.
            counts, moved = np.array([len(p) for p in parts], np.int64), np.array([p is not ws for p, ws in zip(parts, words)])
            starts = np.where(moved, len(rows) + np.cumsum(counts * moved) - counts, ends - lengths)
            merged = found[gather(np.arange(len(found)), starts, counts), MERGED:]
            columns = [
                batch.column("doc_id"),
                id_lists(model.merged, merged, counts),
                best,
                pa.array(segment_sums(rows[:, 2], lengths)),
                pa.array(others, ALTERNATIVES),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "best_ids", "score", "alternatives"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, ids array<int>, best_ids array<int>, score double, alternatives {EDITS}")


ALTERNATIVES = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])))])
)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of each row stand for. Null ids give a null text."""
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    # Only the ids go to Python, as the other columns of a batch of rows take several times their memory.
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        raw = piece_bytes(SentencePieceProcessor(model_proto=shared.value))
        for column in batches:
            texts = []
            for row in column:
                ids = row.values
                texts.append(None if ids is None else b"".join([raw[x] for x in ids.to_numpy().tolist()])[1:].decode(errors="replace"))
            yield pa.array(texts, pa.string())

    return encoded.drop("text").withColumn("text", text("ids"))
