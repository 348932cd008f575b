"""Sets of hashed word shingles and their MinHash signatures, for whole texts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from cofactor.llm.words import SEED, WordHasher, mix, pieces

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ShingleHasher:
    """Distinct hashes of ``size`` neighbouring words; words lie between ``[\\x20\\x09-\\x0D]``."""

    def __init__(self, size: int):
        self.words = WordHasher()
        self.places = np.random.default_rng(SEED + 1).integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Each text's sorted set. A text of fewer words is one shingle; one without words has none."""
        k = len(self.places)
        for _, _, raw, offsets in pieces(column):
            words = self.words.find(raw, offsets)
            hashes = self.words.hashes(words, words.starts, words.ends)
            rolled = np.zeros(max(0, len(hashes) - k + 1), np.uint64)
            for j in range(k):
                rolled += hashes[j:j + len(rolled)] * self.places[j]
            rolled = mix(rolled)
            cuts = words.first.tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a >= k:
                    yield np.unique(rolled[a:b - k + 1])
                elif b > a:
                    short = (hashes[a:b] * self.places[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                    yield mix(np.array([short], np.uint64))
                else:
                    yield np.zeros(0, np.uint64)


_KEY = np.random.default_rng(SEED + 4).integers(1, 1 << 63, 2, dtype=np.uint64) | np.uint64(1)


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """Two hashes of a whole set: sums over its elements, which do not depend on their order."""
    one, two = (mix(shingles * factor).sum(dtype=np.uint64) for factor in _KEY)
    return int(one.view(np.int64)), int(two.view(np.int64))


class MinHasher:
    """``n_hashes`` minima of universal hashes ``a * x + b`` over a shingle set."""

    def __init__(self, n_hashes: int):
        rng = np.random.default_rng(SEED + 2)
        self.a = rng.integers(0, 1 << 32, (n_hashes, 1), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
        self.b = rng.integers(0, 1 << 32, (n_hashes, 1), dtype=np.uint64).astype(np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The minima, as 32-bit numbers, of a set that is not empty."""
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        low = None
        for i in range(0, len(x), 4096):
            part = (x[i:i + 4096] * self.a + self.b).min(axis=1)
            low = part if low is None else np.minimum(low, part)
        return low
