"""Ranked lexical search: an inverted index in shards, searched with score bounds of whole lists and of their blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cabtrace.llm.ragged import gather, text_slices

# Letters and digits of ASCII and all other characters form terms; only A-Z is lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Text whose documents form one shard, and postings in a block.
SHARD_BYTES = 8 << 20
BLOCK = 128
# Queries that a task works on at a time.
QUERY_BLOCK = 5_000
# The row of a shard that lists its documents stands under the empty term, which no text has.
DOCUMENTS = b""
# Documents without an id come last.
NO_ID = (1 << 63) - 1
# Of each block: where it starts in ``postings``, its first document, and the highest impact in it.
INDEX_SCHEMA = "shard bigint, term binary, n_docs bigint, starts array<int>, first array<int>, best array<int>, postings binary"


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**35 in seven bits a byte, the last byte of each marked; and the bytes of each."""
    sizes = 1 + sum((numbers >> s > 0).astype(np.int64) for s in (7, 14, 21, 28))
    ends = np.cumsum(sizes)
    place = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
    out = (np.repeat(numbers, sizes) >> 7 * place) & 127
    out[ends - 1] |= 128
    return out.astype(np.uint8), sizes


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` made ``data`` of."""
    ends = np.flatnonzero(data & 128)
    sizes = np.diff(ends, prepend=-1)
    place = np.arange(len(data)) - np.repeat(ends + 1 - sizes, sizes)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, ends + 1 - sizes)


def length_share(sizes: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """What the length of documents of ``sizes`` terms takes from the impact of their terms."""
    n, total = size
    return 20 * (50 + 50 * sizes * n // max(total, 1))


def impact(tf: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What a term of weight one adds to the score of documents in which it occurs ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + share)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with a term, and all their terms with repeats."""
    n = F.regexp_count("text", F.lit(TERM))
    row = docs.select(n.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    return int(row[0]), int(row[1])


def shard_columns(ids: np.ndarray, texts: list[bytes], size: tuple[int, int]) -> list[pa.Array]:
    """The index of one shard but for its number: for each term its postings in document order, packed in blocks."""
    words = [t.translate(TO_TERMS).split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    words = [w for ws in words for w in ws]
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    pairs = np.fromiter(map(number.__getitem__, words), np.int64, len(words)) * len(texts) + np.repeat(np.arange(len(texts)), sizes)
    pairs, tf = np.unique(pairs, return_counts=True)
    term, doc = np.divmod(pairs, len(texts))
    lists = np.flatnonzero(np.diff(term, prepend=-1))
    lengths = np.diff(lists, append=len(doc))
    blocks = np.flatnonzero((np.arange(len(doc)) - np.repeat(lists, lengths)) % BLOCK == 0)
    # A document is stored as its distance to the one before it in the block.
    gaps = np.diff(doc, prepend=0)
    gaps[blocks] = 0
    data, n_bytes = pack(np.stack([gaps, tf], axis=1).ravel())
    place = np.r_[0, np.cumsum(n_bytes)][::2]
    best = np.maximum.reduceat(impact(tf, length_share(sizes, size)[doc]), blocks) if len(doc) else blocks
    bounds = np.searchsorted(blocks, np.r_[lists, len(doc)])
    starts = place[blocks] - np.repeat(place[lists], np.diff(bounds))
    cuts = place[np.r_[lists, len(doc)]].tolist()
    bounds = pa.array(np.r_[0, bounds], pa.int32())
    return [
        pa.array([DOCUMENTS, *number], pa.binary()),
        pa.array(np.r_[len(texts), lengths]),
        *(pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32())) for values in (starts, doc[blocks], best)),
        pa.array([np.stack([ids, sizes]).tobytes(), *(data[a:b].tobytes() for a, b in zip(cuts, cuts[1:]))], pa.binary()),
    ]


def build_index(docs: DataFrame, size: tuple[int, int]) -> DataFrame:
    """Index every term of every whole text of ``docs`` (``doc_id``: integer, ``text``), in shards of about 8 MB of text.

    ``size`` is what ``corpus_size`` gives for ``docs``, as the highest impact in each block
    depends on it. Write the result and read it again, as ``search`` needs it twice. Null and
    empty texts have no terms. Rows that share an id count as documents of their own. Other
    columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() << 32
        for batch, texts in text_slices(batches, SHARD_BYTES):
            columns = shard_columns(batch.column("doc_id").to_numpy(), texts, size)
            shard += 1
            numbers = pa.array(np.full(len(columns[0]), shard))
            yield pa.RecordBatch.from_arrays([numbers, *columns], ["shard", "term", "n_docs", "starts", "first", "best", "postings"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, INDEX_SCHEMA)


class Postings:
    """The list of one term in a shard. Its blocks stay packed until a search needs them."""

    def __init__(self, row: dict, share: np.ndarray):
        self.weight, self.share, self.n_docs = row["weight"], share, row["n_docs"]
        self.starts = np.array([*row["starts"], len(row["postings"])])
        self.first, self.best = np.array(row["first"]), np.array(row["best"], np.int64) * self.weight
        self.bound = int(self.best.max())
        self.data = np.frombuffer(row["postings"], np.uint8)
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some blocks in order, and what the term adds to their scores."""
        gaps, tf = unpack(gather(self.data, self.starts[blocks], self.starts[blocks + 1] - self.starts[blocks])).reshape(-1, 2).T
        counts = np.minimum(self.n_docs - BLOCK * blocks, BLOCK)
        steps = np.cumsum(gaps)
        docs = steps + np.repeat(self.first[blocks] - steps[np.cumsum(counts) - counts], counts)
        return docs, self.weight * impact(tf, self.share[docs])

    def read_all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.read(np.arange(len(self.first)))
        return self.whole


def search_shard(lists: list[Postings], n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard whose score is above zero and at least ``least``, and their scores.

    Lists whose highest scores together stay below ``least`` can't bring up a document by
    themselves. Only documents of the other, essential lists are looked at. From the largest
    of the rest on, the highest score of the block that could hold a document decides whether
    that block is unpacked at all.
    """
    lists = sorted(lists, key=lambda x: x.bound)
    reach = np.cumsum([x.bound for x in lists])
    essential = int(np.searchsorted(reach, least))
    total = np.zeros(n_docs, np.int64)
    for one in lists[essential:]:
        docs, scores = one.read_all()
        total[docs] += scores
    docs = np.flatnonzero(total)
    scores = total[docs]
    for i in range(essential - 1, -1, -1):
        one, rest = lists[i], int(reach[i - 1]) if i else 0
        block = np.searchsorted(one.first, docs, "right") - 1
        highest = np.where(block >= 0, one.best[block], 0)
        stay = scores + highest + rest >= least
        docs, scores, block = docs[stay], scores[stay], block[stay]
        wanted = np.unique(block[block >= 0])
        if len(wanted):
            held, more = one.whole or one.read(wanted)
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores = scores + np.where(held[at] == docs, more[at], 0)
    stay = scores >= max(least, 1)
    return docs[stay], scores[stay]


class Heaps:
    """The ``k`` best documents of each query over all shards that a task has searched."""

    def __init__(self, k: int):
        self.k = k
        self.best: dict = {}

    def search(self, rows: list[dict], size: tuple[int, int]) -> None:
        """Search one shard for all queries that its ``rows`` name. The first row lists its documents."""
        ids, sizes = np.frombuffer(rows[0]["postings"], np.int64).reshape(2, -1)
        share = length_share(sizes, size)
        queries: dict = {}
        for row in rows[1:]:
            postings = Postings(row, share)
            for item in row["items"]:
                queries.setdefault(item["item_id"], []).append(postings)
        for item, lists in queries.items():
            old_ids, old_scores = self.best.get(item, (ids[:0], sizes[:0]))
            docs, scores = search_shard(lists, len(ids), int(old_scores[-1]) if len(old_scores) == self.k else 0)
            if len(docs):
                new_ids, new_scores = np.r_[old_ids, ids[docs]], np.r_[old_scores, scores]
                order = np.lexsort((new_ids, -new_scores))[: self.k]
                self.best[item] = new_ids[order], new_scores[order]


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query (``item_id``, ``text``), as the index spells them."""
    terms = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    return queries.select("item_id", F.explode(terms.cast("array<binary>")).alias("term")).distinct()


def search(index: DataFrame, queries: DataFrame, size: tuple[int, int], k: int = 50) -> DataFrame:
    """Find the ``k`` documents of ``index`` that score highest for each of ``queries`` (``item_id``, ``text``).

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``, where ``df`` of ``N`` documents hold
    it, and adds more the more often it occurs in a document, and the shorter the document is.
    Queries travel to the shards with the lists of their terms, in blocks of a few thousand, so
    no task holds all of them. A task carries the best of its shards on, which lets it pass over
    most lists of later shards, and the results of all tasks are merged.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, best first, equal scores by
    ascending ``doc_id``, documents without an id last. Documents without any term of the query
    aren't listed. Queries that share an id count as one text, queries without terms give no rows.
    """
    n_blocks = -(-queries.select("item_id").distinct().count() // QUERY_BLOCK) or 1
    terms = query_terms(queries).withColumn("query_block", F.expr(f"pmod(hash(item_id), {n_blocks})"))
    asked = terms.groupBy("query_block", "term").agg(F.collect_list(F.struct("item_id")).alias("items"))
    held = index.select("term", "n_docs").join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * size[0] + 2) / (2.0 * F.col("df") + 1))).cast("bigint")
    asked = asked.join(held.select("term", weight.alias("weight")), "term")
    headers = terms.select(F.lit(DOCUMENTS).alias("term"), "query_block").distinct()
    asked = asked.unionByName(headers, allowMissingColumns=True)
    kind = queries.schema["item_id"].dataType
    result = T.StructType([T.StructField("item_id", kind), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps, rows, at = Heaps(k), [], None

        def found() -> Iterator[pa.RecordBatch]:
            for item, (ids, scores) in heaps.best.items():
                columns = [pa.array([item] * len(ids), to_arrow_type(kind)), pa.array(ids), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, result.names)

        for batch in batches:
            for row in batch.to_pylist():
                key = row["query_block"], row["shard"]
                if key != at:
                    if rows:
                        heaps.search(rows, size)
                    if at and key[0] != at[0]:
                        yield from found()
                        heaps = Heaps(k)
                    rows, at = [], key
                rows.append(row)
        if rows:
            heaps.search(rows, size)
        yield from found()

    shards = index.join(asked, "term").repartition("query_block", "shard").sortWithinPartitions("query_block", "shard", "term")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    best = shards.mapInArrow(scan, result).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
