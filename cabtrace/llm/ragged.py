"""Helpers for the Arrow-batched operators: bounded slices of texts, and a bounded table of values per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches with a binary column ``text`` into runs of at most ``limit`` bytes, whole rows at a time.

    A longer text forms a run of its own. Null texts come out empty.
    """
    for batch in batches:
        column = batch.column("text")
        start, size = 0, 0
        for i, length in enumerate([*pc.binary_length(column).fill_null(0).to_pylist(), limit + 1]):
            if i == len(column) or size and size + length > limit:
                if i > start:
                    yield batch.slice(start, i - start), [t or b"" for t in column.slice(start, i - start).to_pylist()]
                start, size = i, 0
            size += length


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start:start + length]`` of every row."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[shift + np.arange(len(shift))]


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values`` (rows); an empty run sums to zero."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def weakly(method: Callable) -> Callable:
    """Call a method without keeping its object alive, so that the object can hold the result and still go with its last reference."""
    ref = WeakMethod(method)
    return lambda *args: ref()(*args)


class WordTable:
    """Values of distinct words, computed once and kept for up to ``limit`` words.

    ``compute`` takes a list of distinct words and returns one row of values for each.
    The table only saves repeated work, and results do not depend on what it holds. A full
    table keeps its words, as the first ones met are mostly the frequent ones, and starts
    anew when it lacks over a quarter of the words asked for.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 250_000):
        self.compute, self.limit = compute, limit
        self.index: dict[bytes, int] = {}
        self.values: np.ndarray | None = None

    def clear(self) -> None:
        self.index, self.values = {}, None

    def end(self, column: int = 0) -> int:
        """Where the last run ends, if values hold the start of a run in ``column`` and its length in the next one."""
        return int((self.values[:, column] + self.values[:, column + 1]).max()) if self.index else 0

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """One row of values for each word, in order."""
        rows = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        if len(missing) or self.values is None:
            new = list(dict.fromkeys(map(words.__getitem__, missing.tolist())))
            full = bool(self.index) and len(self.index) + len(new) > self.limit
            if full and 4 * len(missing) > len(words):
                self.clear()
                return self(words)
            values = self.compute(new)
            first = len(self.index)
            if full:
                place = dict(zip(new, range(first, first + len(new))))
                rows[missing] = [place[words[i]] for i in missing.tolist()]
                return np.concatenate([self.values, values])[rows]
            self.index.update(zip(new, range(first, first + len(new))))
            self.values = values if self.values is None else np.concatenate([self.values, values])
            rows[missing] = np.fromiter(
                map(self.index.__getitem__, map(words.__getitem__, missing.tolist())), np.int64, len(missing)
            )
        return self.values[rows]
