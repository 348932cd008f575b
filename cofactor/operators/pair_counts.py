"""Sums over pairs of ids, packed so that they take little room between tasks.

A task adds up equal pairs before it passes them on. What is left is dealt into
cells: each holds the pairs whose ids leave the same two remainders, so a frequent
id is spread over many cells. A cell's pairs travel as ascending numbers, of which
only the differences are kept, byte by byte: the leading bytes are nearly all zero
and cost nothing once compressed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENDING_PAIRS = 1 << 23  # that a task adds up at a time
CELL_PAIRS = 1 << 22  # of a cell, on average, before equal ones are added up
OUTPUT_ROWS = 1 << 17  # of one batch
PACKED = "cell int, pairs binary, n binary"
COUNTS = "i long, j long, n long"


def pack(values: np.ndarray) -> bytes:
    """64-bit integers with their first bytes together, then their second bytes, and so on."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def add_up(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, ascending, and the sum of ``n`` for each."""
    order = np.argsort(pairs)
    pairs = pairs[order]
    firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[firsts], np.add.reduceat(n[order], firsts) if len(firsts) else n


class PairCells:
    """Pairs of ids ``0..n_ids`` as numbers that are ordered by cell, then by first and second id."""

    def __init__(self, n_pairs: int, n_ids: int):
        self.blocks = max(1, math.ceil(math.sqrt(n_pairs / CELL_PAIRS)))
        self.span = n_ids // self.blocks + 1

    def numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        (a, i), (b, j) = np.divmod(first, self.blocks), np.divmod(second, self.blocks)
        return ((i * self.blocks + j) * self.span + a) * self.span + b

    def ids(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest, b = np.divmod(pairs, self.span)
        cell, a = np.divmod(rest, self.span)
        return a * self.blocks + cell // self.blocks, b * self.blocks + cell % self.blocks

    def packed(self, parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """Add up ``(pairs, n)`` and pack them by cell. Sums are held back as long as there is room, to meet more equal pairs."""
        held, size = [], 0
        for part in parts:
            held.append(part)
            size += len(part[0])
            if size >= PENDING_PAIRS:
                held = [add_up(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size >= PENDING_PAIRS // 2:
                    yield self._batch(*held[0])
                    held, size = [], 0
        if size:
            yield self._batch(*add_up(*map(np.concatenate, zip(*held))))

    def _batch(self, pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        cells = pairs // self.span ** 2
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        slices = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(pairs)])]
        return pa.RecordBatch.from_arrays([pa.array(cells[starts], pa.int32()), pa.array([pack(np.diff(pairs[s], prepend=0)) for s in slices]),
                                           pa.array([pack(n[s]) for s in slices])], names=["cell", "pairs", "n"])

    def totals(self, packed: DataFrame) -> DataFrame:
        """``(i, j, n)`` summed over all tasks, for each pair and its mirror image. An id paired with itself counts both ways."""
        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell, held = None, []
            for batch in batches:
                for at, pairs, n in zip(*batch.columns):
                    if at.as_py() != cell and held:
                        yield from self._rows(held)
                        held = []
                    cell = at.as_py()
                    held.append((np.cumsum(unpack(pairs.as_buffer())), unpack(n.as_buffer())))
            if held:
                yield from self._rows(held)

        n_cells = self.blocks ** 2
        return packed.repartition(n_cells, "cell").sortWithinPartitions("cell").mapInArrow(merged, COUNTS)

    def _rows(self, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, n = add_up(*map(np.concatenate, zip(*held)))
        i, j = self.ids(pairs)
        same = i == j
        yield from _batches(i, j, np.where(same, 2 * n, n))
        # Ordered too: columns with long runs of one id are written small.
        mirrored = np.flatnonzero(~same)
        mirrored = mirrored[np.argsort(j[mirrored], kind="stable")]
        yield from _batches(j[mirrored], i[mirrored], n[mirrored])


def _batches(*columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(columns[0]), OUTPUT_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + OUTPUT_ROWS]) for c in columns], names=["i", "j", "n"])
