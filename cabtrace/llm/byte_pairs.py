"""Byte-level BPE encoding by a queue of merges over a linked list of symbols, and the decoding of its ids."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrace.llm.ragged import text_slices
from cabtrace.llm.token_counts import SPLIT, byte_letters

# Unicode white space. Python's own class also has control characters that don't part words here.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Parts of a text that no merge reaches over: a plain word and the space before it, other text between
# white space, and the rest of the white space.
PART = re.compile(f" ?[A-Za-z\\xe0-\\xf6]+(?=[ .,\\n])| ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]")
# A worker keeps the ids of up to so many different parts.
KNOWN_PARTS = 500_000


class BytePairs:
    """Merges and strings of a byte-level BPE vocabulary, from the text of its JSON file."""

    def __init__(self, definition: str):
        import regex

        self.definition = definition
        content = json.loads(definition)
        letters = byte_letters()
        number = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings = [b""] * (max([*number.values(), *self.special.values()]) + 1)
        for piece, i in number.items():
            self.strings[i] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
        for piece, i in self.special.items():
            self.strings[i] = piece.encode()
        self.first = [number[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        # Rank of each pair of ids, and the id that they merge into, by rank.
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for merge in content["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.rank[number[left], number[right]] = len(self.merged)
            self.merged.append(number[left + right])
        self.split = regex.compile(SPLIT).findall
        names = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        # Ids of parts met before. The first ones stay, as frequent ones are met early.
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return BytePairs, (self.definition,)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one pre-token: the pair of lowest rank merges first, the leftmost of equal ones.

        Merging leaves entries of pairs that no longer exist in the queue. They are skipped
        when they come up, as the pair that now starts at their place has another rank.
        """
        if len(word) == 1:
            return [self.first[word[0]]]
        rank, merged, end = self.rank.get, self.merged, len(word)
        ids = [self.first[b] for b in word]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = [rank(pair, -1) for pair in zip(ids, ids[1:])]
        ranks.append(-1)
        # Rank and place in one number, so that the queue compares numbers only.
        queue = [r * end + i for i, r in enumerate(ranks) if r >= 0]
        heapify(queue)
        while queue:
            r, at = divmod(heappop(queue), end)
            if ranks[at] != r:
                continue
            right = after[at]
            after[at] = far = after[right]
            ids[at] = joined = merged[r]
            ids[right] = ranks[right] = ranks[at] = -1
            if far < end:
                before[far] = at
                ranks[at] = r = rank((joined, ids[far]), -1)
                if r >= 0:
                    heappush(queue, r * end + at)
            near = before[at]
            if near >= 0:
                ranks[near] = r = rank((ids[near], joined), -1)
                if r >= 0:
                    heappush(queue, r * end + near)
        return [i for i in ids if i >= 0]

    def part(self, text: str) -> bytes:
        """Ids of a part of a text as little-endian 32-bit integers."""
        # A word of letters, with a space or without, is one pre-token.
        words = [text] if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()) else self.split(text)
        ids = b"".join([i.to_bytes(4, "little") for word in words for i in self.merge(word.encode())])
        if len(self.known) < KNOWN_PARTS:
            self.known[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. A special string in it is one id and ends the text before it."""
        found, get, part = [], self.known.get, self.part
        for i, plain in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                found.append(self.special[plain].to_bytes(4, "little"))
            else:
                found += [get(p) or part(p) for p in PART.findall(plain)]
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """Concatenate the strings of all ids. Bytes that form no character come out as U+FFFD."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def _shared(df: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(BytePairs(file.read()))


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) as the tokenizers library does, without adding special tokens.

    ``tokenizer_path`` is a byte-level BPE definition in that library's JSON format. Returns
    ``doc_id``, ``n_tokens`` and ``ids``, the ids as little-endian unsigned 32-bit integers in
    one binary value, for every row. Null counts as the empty text, which has no ids. Other
    columns are ignored.
    """
    shared = _shared(docs, tokenizer_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: BytePairs = shared.value
        for batch, texts in text_slices(batches):
            ids = [pairs.encode(t.decode()) for t in texts]
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of each row stand for, special tokens included. Null ids give a null text.

    A column ``text`` that is already there is replaced.
    """
    shared = _shared(encoded, tokenizer_path)
    encoded = encoded.drop("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: BytePairs = shared.value
        for batch in batches:
            texts = [None if ids is None else pairs.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(scan, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))
