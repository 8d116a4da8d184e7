"""Token counts of whole texts under a byte-level BPE vocabulary, merging only what isn't a token by itself."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrace.llm.ragged import WordTable, segment_sums, text_slices

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Marks the first chunk of a text, which has no space before it. The byte never occurs in UTF-8.
FIRST = b"\xff"
EDGE_START, EDGE_END, BLANK = 1, 2, 4


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies, as character to byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts tokens as the vocabulary's own library does; built from the text of its JSON file."""

    def __init__(self, definition: str, whole: frozenset[str] | None = None):
        self.definition = definition
        self.whole = self.prove_whole() if whole is None else whole

    def __reduce__(self):
        return TokenCounter, (self.definition, self.whole)

    def prove_whole(self) -> frozenset[str]:
        """Vocabulary strings that the library encodes as exactly one token when they stand alone."""
        from tokenizers import Tokenizer

        letters = byte_letters()
        texts = []
        for piece in json.loads(self.definition)["model"]["vocab"]:
            try:
                texts.append(bytes(letters[c] for c in piece).decode())
            except (KeyError, UnicodeDecodeError):
                continue
        encoded = Tokenizer.from_str(self.definition).encode_batch_fast(texts, add_special_tokens=False)
        return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)

    @cached_property
    def split(self):
        import regex

        return regex.compile(SPLIT).findall

    @cached_property
    def special_names(self) -> list[str]:
        return [t["content"] for t in json.loads(self.definition)["added_tokens"]]

    @cached_property
    def specials(self) -> re.Pattern | None:
        """Special strings, which count as one token each and end the text before them."""
        names = sorted(self.special_names, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, names))) if names else None

    @cached_property
    def merge(self):
        """Merges one pre-token. Merged tokens rank in the order in which the vocabulary lists the merges."""
        import tiktoken

        letters = byte_letters()
        ranks = {bytes([b]): b for b in range(256)}
        for merge in json.loads(self.definition)["model"]["merges"]:
            pair = merge.split(" ") if isinstance(merge, str) else merge
            ranks.setdefault(bytes(letters[c] for c in "".join(pair)), len(ranks))
        return tiktoken.Encoding("merges", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def count(self, text: str) -> int:
        """Tokens of a text without special strings."""
        whole, merge = self.whole, self.merge
        return sum(1 if part in whole else len(merge(part)) for part in self.split(text))

    def count_any(self, text: str) -> int:
        """Tokens of any text."""
        parts = self.specials.split(text) if self.specials else [text]
        return sum(map(self.count, parts)) + len(parts) - 1

    def chunks(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each chunk with the space before it, and how white space touches its ends."""
        out = np.empty((len(words), 2), np.int64)
        for i, word in enumerate(words):
            text = (word[1:] if word[:1] == FIRST else b" " + word).decode()
            body = text if word[:1] == FIRST else text[1:]
            edges = BLANK if not body.strip() else EDGE_START * body[0].isspace() | EDGE_END * body[-1].isspace()
            out[i] = self.count(text), edges
        return out


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_path`` is a byte-level BPE definition in the JSON format of the tokenizers
    library. Special strings inside a text count as the library counts them; none are added.
    Texts are cut at single spaces, and a chunk is counted once per worker: pre-tokens that
    are known to encode as one token count directly, only the others are merged. Texts in
    which white space meets white space are counted in one piece, as a cut would change them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) for every row. Null counts as the empty text, which has no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(file.read()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter: TokenCounter = shared.value
        table = WordTable(counter.chunks)
        names = [n.encode() for n in counter.special_names]
        for batch, texts in text_slices(batches):
            words = [(FIRST + t).split(b" ") for t in texts]
            lengths = np.array([len(w) for w in words])
            tokens, edges = table([w for ws in words for w in ws]).T
            unsafe = (edges & BLANK) > 0
            unsafe[:-1] |= ((edges[:-1] & EDGE_END) > 0) & ((edges[1:] & EDGE_START) > 0)
            counts = segment_sums(tokens, lengths)
            whole = segment_sums(unsafe, lengths) > 0
            for i, text in enumerate(texts):
                if whole[i] or any(n in text for n in names):
                    counts[i] = counter.count_any(text.decode())
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return rows.mapInArrow(scan, schema).withColumn("over_limit", F.col("n_tokens") > limit)
