"""Near-duplicate detection on 64-bit SimHash fingerprints with a cost-based pigeonhole search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrace.operators.components import connected_components
from cabtrace.llm.ragged import text_slices
from cabtrace.session import shared_root

BITS = 64
SEED = 42
SAMPLE_ROWS = 4096
BUCKET_ROWS = 16_384
# Cost of shuffling one probe row, in pair comparisons.
PROBE_COST = 200
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Hashes expanded into bits at a time, so that one long text needs bounded memory.
HASH_ROWS = 1 << 17


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: each bit is the strict majority over the hashes of its word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Fewer words
    than ``shingle`` count as one shingle; a text without words has fingerprint zero.
    """
    import xxhash

    joined = b" ".join(text.translate(LOWER).split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.append(gaps, len(joined))
    n = max(1, len(starts) - shingle + 1)
    ends = ends[-n:]
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, HASH_ROWS):
        part = zip(starts[i : min(n, i + HASH_ROWS)].tolist(), ends[i : i + HASH_ROWS].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a bigint) of every row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            fps = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp bigint")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bit positions into equal parts, gathering positions that agree or differ together.

    ``bits`` is a sample, one row of 0/1 per fingerprint. Correlated positions say little
    about each other, so keeping them together leaves the parts more selective.
    """
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    tie = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        part = [free.pop(0)]
        while len(part) < size:
            part.append(free.pop(int(np.argmax(tie[np.ix_(free, part)].sum(axis=1)))))
        out.append(sorted(part))
    return out


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, one per part, that let no pair within ``distance`` escape.

    ``costs[i][t + 1]`` is the cost of finding the pairs that differ in at most ``t`` bits of
    part ``i``; ``t = -1`` leaves the part out. If ``t + 1`` sums to ``distance + 1`` over the
    parts, every pair within ``distance`` bits meets the threshold of some part.
    """
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for units in range(min(len(part), distance + 2 - spent)):
                option = (cost + part[units], [*chosen, units - 1])
                if spent + units not in step or option < step[spent + units]:
                    step[spent + units] = option
        best = step
    return best[distance + 1]


def plan_probes(sample: np.ndarray, rows: int, distance: int) -> list[int]:
    """Bit masks to probe: fingerprints that agree on all bits of some mask are candidates.

    Tries several numbers of parts. The candidates of each part and threshold are estimated
    from the pairs of the sample, scaled to ``rows`` fingerprints.
    """
    rows, sample = max(1, rows), sample if len(sample) else np.zeros(1, np.uint64)
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    scale = (rows / len(sample)) ** 2
    options = []
    for parts in range(1, distance + 3):
        groups = correlated_parts(bits, parts)
        costs = []
        for group in groups:
            own = bits[:, group]
            ones = own.sum(axis=1)
            apart = np.rint(ones[:, None] + ones[None] - 2 * own @ own.T).astype(np.int64)
            seen = np.bincount(np.minimum(apart, distance + 1).ravel(), minlength=distance + 2) / 2.0
            seen[0] = max(seen[0] - len(sample) / 2, len(sample) ** 2 / 2.0 ** (len(group) + 1))
            pairs = [sum(seen[d] * comb(len(group) - d, t - d) for d in range(t + 1)) for t in range(distance + 1)]
            costs.append([0.0] + [PROBE_COST * rows * comb(len(group), t) + scale * n for t, n in enumerate(pairs)])
        cost, limits = allocate(costs, distance)
        options.append((cost, [(group, t) for group, t in zip(groups, limits) if t >= 0]))
    # Leaving out each choice of t bits finds all pairs that differ in at most t of them.
    return [
        sum(1 << bit for bit in group if bit not in left_out)
        for group, t in min(options)[1]
        for left_out in combinations(group, t)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows over the links ``a``-``b``."""
    label = np.arange(n)
    while len(a):
        x, y = label[a], label[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, label[label]):
            label = label[label]
    return label


def bucket_links(key: np.ndarray, fp: np.ndarray, distance: int, links_at_once: int = 1 << 20) -> np.ndarray:
    """For rows sorted by bucket key: the first row that each is linked to, directly or over others of its bucket."""
    n = len(key)
    edges = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if n else np.zeros(0, np.int64)
    ends = np.repeat(np.r_[edges[1:], n], np.diff(np.r_[edges, n])) if n else edges
    label, held, size = np.arange(n), [], 0
    rows, step = np.arange(n), 1
    while len(rows := rows[rows + step < ends[rows]]):
        near = rows[np.bitwise_count(fp[rows] ^ fp[rows + step]) <= distance]
        held.append((near, near + step))
        size += len(near)
        if size > links_at_once:
            held, size = _contracted(n, label, held), 0
            label = held.pop()
        step += 1
    return _contracted(n, label, held).pop()


def _contracted(n: int, label: np.ndarray, held: list) -> list:
    a = np.concatenate([np.arange(n), *(x for x, _ in held)])
    b = np.concatenate([label, *(y for _, y in held)])
    return [_labels(n, a, b)]


def near_links(prints: DataFrame, masks: list[int], distance: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` rows of ``prints`` whose ``fp`` lie within ``distance`` bits.

    Rows meet in buckets of fingerprints that agree on a mask. A bucket links its rows as a
    tree, never as all pairs. One with more than ``bucket_rows`` rows is divided into blocks,
    and each pair of blocks is a bucket of its own, so that every task stays small.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("bucket", "fp", "node")])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
            last = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            if last:
                yield linked(held[:, :last])
                held = held[:, last:]
        if held is not None and held.shape[1]:
            yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        first = bucket_links(rows[0], rows[1].view(np.uint64), distance)
        other = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(rows[2][other]), pa.array(rows[2][first[other]])], ["a", "b"])

    every = F.explode(F.array(*(F.lit(_signed(m)).cast("bigint") for m in masks))).alias("mask")
    probes = prints.select("fp", "node", every).select(
        F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket"), "fp", "node"
    )
    large = (
        probes.groupBy("bucket")
        .agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("blocks"))
        .where("blocks > 1")
        .checkpoint()
    )
    if not large.isEmpty():
        own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
        divided = probes.join(large, "bucket").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        divided = divided.withColumn("bucket", F.xxhash64("bucket", F.least(own, "other"), F.greatest(own, "other")))
        probes = probes.join(large, "bucket", "left_anti").union(divided.select("bucket", "fp", "node"))
    return probes.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``: integer, ``text``) whose fingerprints differ in at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over such links. Copies share a fingerprint and are
    searched once. Texts without words, null ones too, have fingerprint zero and link like
    any other. Other columns are ignored; an empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")), shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    rows = distinct.count()
    every = max(1, rows // SAMPLE_ROWS)
    sample = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(every)) == 0).select("fp").limit(2 * SAMPLE_ROWS).collect()
    masks = plan_probes(np.array([r.fp for r in sample], np.int64).view(np.uint64), rows, distance)
    groups = connected_components(near_links(distinct, masks, distance))
    named = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
