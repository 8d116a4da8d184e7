"""Token ids of documents as raw payloads in Parquet shards, with a minimal perfect hash index for keyed access."""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrace.llm.ragged import WordTable, gather, text_slices, weakly
from cabtrace.llm.token_counts import byte_letters

BLOCK_TEXT_BYTES = 4 << 20
# A character that vocabularies of this kind encode as one token, apart from its neighbours.
SEPARATOR = "½"
JOINED_WORDS = 200
# Western letters only. Such a word is one pre-token, which normalising merely turns into lower case.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
LETTERS_PROBE = "ABCdefthe\u00c0\u00c9\u00df\u00fftion"
# A full stop or comma after a word is encoded apart from it, so that the word is known with and without.
STOP = re.compile(rb"[.,](?<=[A-Za-z].)(?=\s)")
# shard, block: position in the key order; payload: ids as little-endian unsigned integers of
# ``width`` bytes; keys and ends: each document's key and the end of its ids, in order.
BLOCK_SCHEMA = (
    "shard int, block int, first_key bigint, last_key bigint, n_ids bigint, width int, payload binary, "
    "keys array<bigint>, ends array<bigint>, seeds array<int>, slots binary"
)
SLOT = np.dtype([("fingerprint", "<u4"), ("document", "<u4")])


def _mix(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """64-bit hash of integer keys under a seed."""
    x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct ``keys``: a seed per group of about four keys, and one slot per key.

    The largest groups first look for a seed that sends their keys to free slots. A slot
    holds the key's 32-bit fingerprint and its position in ``keys``.
    """
    n = len(keys)
    groups = (_mix(keys, 0) % np.uint64(max(1, (n + 3) // 4))).astype(np.int64)
    seeds = np.zeros(max(1, (n + 3) // 4), np.int32)
    slots, free = np.zeros(n, SLOT), np.ones(n, bool)
    order = np.argsort(groups, kind="stable")
    members = np.split(order, np.cumsum(np.bincount(groups, minlength=len(seeds)))[:-1])
    tries = np.arange(1, 65)
    for group in sorted(range(len(seeds)), key=lambda g: -len(members[g])):
        own, base = members[group], 0
        while len(own):
            places = (_mix(keys[own][:, None], base + tries) % np.uint64(n)).astype(np.int64)
            fits = free[places].all(axis=0) & (np.diff(np.sort(places, axis=0), axis=0) > 0).all(axis=0)
            if fits.any():
                first = int(np.argmax(fits))
                seeds[group] = base + tries[first]
                free[places[:, first]] = False
                slots["document"][places[:, first]] = own
                slots["fingerprint"][places[:, first]] = _fingerprints(keys[own])
                break
            base += len(tries)
    return seeds, slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32)


def find(keys: np.ndarray, seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Position of each key in the indexed list, or -1 where the stored fingerprint shows that it isn't there."""
    if not len(slots):
        return np.full(len(keys), -1)
    seed = seeds[(_mix(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    slot = slots[(_mix(keys, seed) % np.uint64(len(slots))).astype(np.int64)]
    return np.where(slot["fingerprint"] == _fingerprints(keys), slot["document"].astype(np.int64), -1)


class Encoder:
    """Encodes texts with the tokenizers library, each distinct chunk between white space once.

    Holds for vocabularies that drop white space, so that a text's ids are those of its
    chunks in order. ``whole_only`` is set for any other; their texts are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        separator = self.ids([SEPARATOR])[0]
        a, stop, b, both = self.ids(["ab", ".", "cd!", f"ab. {SEPARATOR} \n cd!"])
        self.whole_only = len(separator) != 1 or [*a, *stop, *separator, *b] != [*both]
        self.letters = {b: c for c, b in byte_letters().items()}
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges_letters = self.merge(LETTERS_PROBE) == [*self.ids([LETTERS_PROBE])[0]] and not any(map(str.isalpha, added))
        self.separator = separator[0] if len(separator) else -1
        self.table = WordTable(weakly(self.chunks), 600_000)
        self.flat: list[np.ndarray] = []
        self.size = 0

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def merge(self, word: str) -> list[int]:
        """Ids of a word of western letters, from the library's merging step alone."""
        return [t.id for t in self.tokenizer.model.tokenize(word.lower().encode().decode("latin-1").translate(self.letters))]

    def chunks(self, words: list[bytes]) -> np.ndarray:
        """Encode new chunks; returns where their ids start in ``flat``, and how many there are."""
        self.size = self.table.end()
        self.flat = [self.flat[0][: self.size]] if self.flat else []
        texts = [w.decode() for w in words]
        out, merged = np.zeros((len(words), 2), np.int64), array("I")
        letters = [self.merges_letters and LETTERS.fullmatch(w) is not None for w in words]
        for i in np.flatnonzero(letters).tolist():
            ids = self.merge(texts[i])
            out[i] = self.size + len(merged), len(ids)
            merged.extend(ids)
        self._add(np.array(merged, np.uint32))
        plain = [i for i, t in enumerate(texts) if not letters[i] and SEPARATOR not in t]
        joined = [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        # One group at a time: the library's results take far more memory than the ids.
        for group in joined:
            (ids,) = self.ids([f" {SEPARATOR} ".join(texts[i] for i in group)])
            cuts = np.r_[-1, np.flatnonzero(ids == self.separator), len(ids)]
            out[group, 0], out[group, 1] = self.size + cuts[:-1] + 1, np.diff(cuts) - 1
            self._add(ids)
        others = [i for i, t in enumerate(texts) if SEPARATOR in t]
        for i, ids in zip(others, self.ids([texts[i] for i in others])):
            out[i] = self.size, len(ids)
            self._add(ids)
        self.flat = [np.concatenate(self.flat)] if self.flat else [np.zeros(0, np.uint32)]
        return out

    def _add(self, ids: np.ndarray) -> None:
        self.flat.append(ids)
        self.size += len(ids)

    def __reduce__(self):
        return Encoder, (self.definition,)

    def __call__(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, each text followed by ``end_id``, and the end of each text."""
        if self.whole_only:
            ids = [np.append(x, np.uint32(end_id)) for x in self.ids([t.decode() for t in texts])]
            return np.concatenate(ids), np.cumsum([len(x) for x in ids])
        words = [STOP.sub(rb" \g<0>", t).split() for t in texts]
        counts = np.array([len(w) for w in words])
        starts, lengths = self.table([w for ws in words for w in ws]).T
        bounds = np.r_[0, np.cumsum(lengths)]
        ends = bounds[np.cumsum(counts)]
        ids = np.insert(gather(self.flat[0], starts, lengths), ends, end_id)
        return ids, ends + np.arange(1, len(texts) + 1)


def write_store(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``: integer, ``text``) and write their ids to a new ``folder`` in ascending key order.

    The store is a Parquet table whose rows are blocks of a few megabytes: the raw id
    payload of consecutive documents, where each ends, and a minimal perfect hash from key to
    document. Any store that Spark can write to will do, and Spark's committer keeps lost or
    repeated tasks from leaving partial files. Null counts as the empty text, which is stored
    as ``end_id`` alone. The index finds the first copy of a repeated key in each block.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # Workers keep a broadcast object between tasks, and with it the words that it has met.
        shared = docs.sparkSession.sparkContext.broadcast(Encoder(file.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = shared.value, TaskContext.get().partitionId()
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        for number, (batch, texts) in enumerate(text_slices(batches, BLOCK_TEXT_BYTES)):
            keys = batch.column("doc_id").to_numpy()
            ids, ends = encoder(texts, end_id)
            distinct, first = np.unique(keys, return_index=True)
            seeds, slots = build_index(distinct)
            slots["document"] = first[slots["document"]]
            row = [shard, number, keys[0], keys[-1], len(ids), width, ids.astype(f"<u{width}").tobytes(), keys, ends, seeds, slots.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, blocks)], schema=blocks)

    blocks = _arrow_schema(BLOCK_SCHEMA)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, BLOCK_SCHEMA).write.parquet(folder)


def _arrow_schema(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(T._parse_datatype_string(ddl))


def _documents(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a block as 32-bit integers, and where each document's ids start and end."""
    ends = np.array(row["ends"], np.int64)
    return np.frombuffer(row["payload"], f"<u{row['width']}").astype("<u4"), np.r_[0, ends[:-1]], ends


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store back: ``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids_crc32`` per document.

    Every document is found through the index by its key; copies of a repeated key come from
    their own place. ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id bigint, shard int, block int, start bigint, n_tokens bigint, ids_crc32 bigint"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys = np.array(row["keys"], np.int64)
                at = find(keys, np.array(row["seeds"]), np.frombuffer(row["slots"], SLOT))
                if not np.array_equal(keys[at], keys):
                    raise ValueError(f"the index of block {row['shard']}/{row['block']} doesn't match its keys")
                at = np.where(np.r_[False, keys[1:] == keys[:-1]], np.arange(len(keys)), at)
                ids, starts, ends = _documents(row)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                n = len(keys)
                columns = [keys, np.full(n, row["shard"], np.int32), np.full(n, row["block"], np.int32), starts[at], (ends - starts)[at], np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "shard", "block", "start", "n_tokens", "ids_crc32"])

    table = spark.read.parquet(folder)
    # Ids before each shard come from one total per shard; those before each block from its own shard.
    sizes = table.select("shard", "block", "n_ids")
    totals = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).sort("shard").collect()
    before = np.r_[0, np.cumsum([r.n for r in totals])].tolist()
    shards = spark.createDataFrame([(r.shard, b) for r, b in zip(totals, before)], "shard int, shard_start bigint")
    inside = "coalesce(sum(n_ids) OVER (PARTITION BY shard ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    starts = sizes.withColumn("inside", F.expr(inside)).join(shards, "shard")
    return (
        table.mapInArrow(decode, schema)
        .join(starts.select("shard", "block", (F.col("inside") + F.col("shard_start")).alias("base")), ["shard", "block"])
        .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
    )


def lookup(spark: SparkSession, folder: str, key: int) -> list[int] | None:
    """Ids stored under one key, or None. Parquet statistics leave out the blocks whose key range excludes it."""
    for row in spark.read.parquet(folder).where((F.col("first_key") <= key) & (F.col("last_key") >= key)).toLocalIterator():
        row = row.asDict()
        at = int(find(np.array([key]), np.array(row["seeds"]), np.frombuffer(row["slots"], SLOT))[0])
        if at >= 0 and row["keys"][at] == key:
            ids, starts, ends = _documents(row)
            return ids[starts[at] : ends[at]].tolist()
    return None
