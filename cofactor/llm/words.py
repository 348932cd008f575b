"""Words of many texts, found and hashed together inside Arrow tasks.

The UTF-8 bytes of a column are hashed with NumPy: a running polynomial gives the
hash of any stretch of bytes from two of its prefix sums, so words, affixes and
n-grams cost a few array operations and no Python object each. A-Z are hashed as
a-z; other letters as they are.

Texts are taken in pieces of about ``PIECE_BYTES``, so the memory a task needs
does not follow the size of its batch; one longer text is a piece of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Functions of this module run in Python workers; they travel by value, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 20
SEED = 20_240
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLANKS = bytes([9, 10, 11, 12, 13, 32])
ALNUM = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
NOT_ALNUM = bytes(b for b in range(128) if b not in ALNUM)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its offsets; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, offsets


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(start, stop, bytes, offsets)`` for stretches of rows with about ``size`` bytes of text."""
    raw, offsets = text_buffers(column)
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        yield start, stop, raw[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


@dataclass
class Words:
    """Where the words of some texts are: word ``w`` is ``raw[starts[w]:ends[w]]``, and text ``t`` has
    the words ``first[t]`` to ``first[t + 1] - 1``."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray


class WordHasher:
    """Finds words between the bytes ``separators`` and hashes stretches of bytes.

    With ``cut_punctuation``, words are also cut between an ASCII letter or digit and
    an ASCII sign other than the apostrophe.
    """

    def __init__(self, separators: bytes = BLANKS, cut_punctuation: bool = False, seed: int = SEED):
        lower = np.arange(256)
        lower[65:91] += 32
        self.table = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)[lower]
        self.separator = np.zeros(256, bool)
        self.separator[list(separators)] = True
        self.sign = None
        if cut_punctuation:
            self.sign = np.zeros(256, np.uint8)
            self.sign[33:127] = 2
            self.sign[list(ALNUM)] = 1
            self.sign[39] = 0
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def find(self, raw: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(raw)
        if n + 1 > len(self.powers):
            size = max(n + 1, 2 * PIECE_BYTES)
            self.powers, self.inverses = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        word = ~self.separator[raw]
        first, last = word.copy(), word.copy()
        if self.sign is None:
            first[1:] &= ~word[:-1]
            last[:-1] &= ~word[1:]
        else:
            kind = self.sign[raw]
            cut = kind[1:] * kind[:-1] == 2
            first[1:] &= ~word[:-1] | cut
            last[:-1] &= ~word[1:] | cut
        filled = offsets[1:] > offsets[:-1]
        begin, end = offsets[:-1][filled], offsets[1:][filled] - 1
        first[begin], last[end] = word[begin], word[end]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.table[raw] * self.powers[:n], out=sums[1:])
        return Words(raw, starts, ends, np.searchsorted(starts, offsets), sums)

    def hashes(self, words: Words, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
        """64-bit hashes of the bytes from ``starts`` to ``ends``; ``kind`` gives each use its own hashes."""
        value = (words.sums[ends] - words.sums[starts]) * self.inverses[starts]
        return mix(value + (ends - starts).astype(np.uint64) + np.uint64(kind << 32))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``starts[i], starts[i] + 1, ...``, ``counts[i]`` of each, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
