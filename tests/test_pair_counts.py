import zlib

import numpy as np
from cofactor.operators import pair_counts as P


def test_pairs_of_large_ids_keep_their_numbers():
    cells = P.PairCells(P.CELL_PAIRS * 900, 2_000_000_000)
    first, second = np.array([1, 5, 1_999_999_999, 2_000_000_000]), np.array([2_000_000_000, 5, 2_000_000_000, 2_000_000_000])
    i, j = cells.ids(cells.numbers(first, second))
    assert i.tolist() == first.tolist() and j.tolist() == second.tolist()


def test_packed_pairs_take_few_bytes():
    rng = np.random.default_rng(5)
    ids = np.minimum(rng.zipf(1.2, 400_000), 60_000)
    cells = P.PairCells(len(ids), 60_000)
    lo, hi = np.minimum(ids[1:], ids[:-1]), np.maximum(ids[1:], ids[:-1])
    pairs = len(np.unique(cells.numbers(lo, hi)))
    batches = cells.packed([(cells.numbers(lo, hi), np.full(len(lo), 60))])
    size = sum(len(zlib.compress(c.as_py(), 1)) for b in batches for column in b.columns[1:] for c in column)
    assert size < 6 * pairs
