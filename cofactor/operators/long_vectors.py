"""Training steps on blocks of entries, for vectors of any length and any number of ids.

Ids are dealt into blocks by their hash. Entries whose row word is in one block and
whose context word is in another form a cell, written once as one row of packed
arrays (:func:`entry_cells`). In a step, each cell meets the parameters of its two
blocks, and a task works out the gradients of the whole cell with NumPy, one vector
element at a time. The sums of a block are then added over its cells. So neither
entries with their vectors nor single gradients are ever shuffled, only packed
blocks of the model, and a frequent word costs no more than its entries.

Packed arrays are binary columns: 64-bit ids, and doubles with one line for each vector element.

The results are those of the unrolled ``batch`` rule, but for the order of sums.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofactor.functions.weights import ALPHA, ETA, X_MAX
from cofactor.operators.model import MODEL_COLUMNS
from cofactor.operators.pair_counts import pack, unpack
from cofactor.session import sized_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every block meets every other one, so what a step passes between tasks grows with the number of blocks.
CELL_ENTRIES = 1 << 22  # of a cell, on average
BLOCK_BYTES = 32 << 20  # of one side of a block's parameters
DEALT_ENTRIES = 1 << 21  # that a task deals out to cells at a time
SCORED_ENTRIES = 1 << 19  # at a time

CELLS = "row int, column int, i binary, j binary, x binary, held binary"
BLOCKS = "block int, ids binary, word binary, context binary"
PARTIAL = "block int, context boolean, ids binary, sums binary"
SUMS = "id long, gw array<double>, gb double, cost double, held_cost double, gwc array<double>, gbc double"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _block(ids: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(ids).cast("long")), F.lit(blocks)).cast("int")


def block_count(n_entries: int, n_ids: int, d: int) -> int:
    """How many blocks of ids keep both cells and blocks small."""
    return max(1, math.ceil(math.sqrt(n_entries / CELL_ENTRIES)), math.ceil(8 * (d + 2) * n_ids / BLOCK_BYTES))


def entry_cells(entries: DataFrame, blocks: int) -> DataFrame:
    """One row for each cell of the entries ``(i, j, x)`` and their optional ``held``, ordered by ``i`` and ``j``."""
    held = F.col("held") if "held" in entries.columns else F.lit(False)
    placed = entries.where("i IS NOT NULL AND j IS NOT NULL").select(
        _block("i", blocks).alias("row"), _block("j", blocks).alias("column"), F.col("i").cast("long"), F.col("j").cast("long"),
        F.col("x").cast("double"), F.coalesce(held, F.lit(False)).alias("held"))

    def dealt(columns: list[np.ndarray]) -> pa.RecordBatch:
        """The entries of each cell as one packed row: they take far less room between tasks than as rows of their own."""
        cells = columns[0].astype(np.int64) * blocks + columns[1]
        order = np.lexsort((columns[3], columns[2], cells))  # small differences pack best
        row, column, i, j, x, held = (c[order] for c in columns)
        starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
        slices = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(order)])]
        return pa.RecordBatch.from_arrays([
            pa.array(row[starts]), pa.array(column[starts]), *(pa.array([pack(np.diff(c[s], prepend=0)) for s in slices], pa.binary()) for c in (i, j)),
            pa.array([x[s].tobytes() for s in slices], pa.binary()), pa.array([held[s].tobytes() for s in slices], pa.binary())], names=_names(CELLS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            size += len(batch)
            if size >= DEALT_ENTRIES:
                yield dealt([np.concatenate(c) for c in zip(*waiting)])
                waiting, size = [], 0
        if size:
            yield dealt([np.concatenate(c) for c in zip(*waiting)])

    def packed(key, cell):
        i, j = (np.concatenate([np.cumsum(unpack(part.as_buffer())) for part in cell[c]]) for c in "ij")
        x = np.concatenate([np.frombuffer(part.as_buffer()) for part in cell["x"]])
        held = np.concatenate([np.frombuffer(part.as_buffer(), bool) for part in cell["held"]])
        order = np.lexsort((j, i))
        return pa.table([[key[0]], [key[1]], *([c[order].tobytes()] for c in (i, j, x, held))], schema=pa.schema(
            [("row", pa.int32()), ("column", pa.int32()), *((c, pa.binary()) for c in ("i", "j", "x", "held"))]))

    # As many partitions as cells, however small they are: the cells are what later tasks share.
    return placed.mapInArrow(run, CELLS).repartition(blocks * blocks, "row", "column").groupBy("row", "column").applyInArrow(packed, CELLS)


def model_blocks(model: DataFrame, blocks: int) -> DataFrame:
    """``(block, ids, word, context)``: the parameters of each block, by ascending id; biases follow the vectors."""
    def packed(key, rows):
        rows = rows.sort_by("id").combine_chunks()

        def side(vectors: str, biases: str) -> bytes:
            v = rows[vectors].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            return np.column_stack([v, rows[biases].to_numpy()]).T.tobytes()

        return pa.table([[key[0]], [rows["id"].to_numpy().tobytes()], [side("w", "b")], [side("wc", "bc")]], schema=pa.schema(
            [("block", pa.int32()), *((c, pa.binary()) for c in ("ids", "word", "context"))]))

    return model.select(_block("id", blocks).alias("block"), F.col("id").cast("long"), "w", "wc", "b", "bc").groupBy("block").applyInArrow(packed, BLOCKS)


def _places(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted id is in the ascending ``ids``, and whether it is there."""
    at = np.searchsorted(ids, wanted)
    at[at == len(ids)] = 0
    return at, ids[at] == wanted


def cell_sums(i: np.ndarray, j: np.ndarray, x: np.ndarray, held: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray,
              word: np.ndarray, context: np.ndarray, x_max: float, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the row words, with their entries' costs, and of the context words: a line for each parameter."""
    (i, known_i), (j, known_j) = _places(row_ids, i), _places(column_ids, j)
    known = known_i & known_j
    if not known.all():
        i, j, x, held = i[known], j[known], x[known], held[known]
    d = len(word) - 1
    r = word[d][i] + context[d][j] - np.log(x)
    for k in range(d):
        r += word[k][i] * context[k][j]
    f = np.minimum(x / x_max, 1.0) ** alpha
    cost = 0.5 * f * r * r
    g = np.where(held, 0.0, f * r)
    by_row = lambda values: np.bincount(i, values, len(row_ids))
    by_column = lambda values: np.bincount(j, values, len(column_ids))
    rows = [*(by_row(g * context[k][j]) for k in range(d)), by_row(g), by_row(np.where(held, 0.0, cost)), by_row(np.where(held, cost, 0.0))]
    return np.array(rows), np.array([*(by_column(g * word[k][i]) for k in range(d)), by_column(g)])


def _arrays(lines: np.ndarray) -> pa.Array:
    """The columns of ``lines`` as one array each."""
    offsets = np.arange(lines.shape[1] + 1, dtype=np.int32) * len(lines)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(lines.T).ravel()))


def total_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each id of the blocks in this partition, from the sums of all their cells."""
    totals: dict[int, list] = {}
    for batch in batches:
        for block, context, ids, sums in zip(*batch.columns):
            sides = totals.setdefault(block.as_py(), [np.frombuffer(ids.as_buffer(), np.int64).copy(), None, None])
            side, new = 1 + context.as_py(), np.frombuffer(sums.as_buffer()).reshape(-1, len(sides[0]))
            sides[side] = new.copy() if sides[side] is None else sides[side] + new
    for ids, word, context in totals.values():
        d = len(word) - 3 if word is not None else len(context) - 1
        word = np.zeros((d + 3, len(ids))) if word is None else word
        context = np.zeros((d + 1, len(ids))) if context is None else context
        yield pa.RecordBatch.from_arrays([pa.array(ids), _arrays(word[:d]), *map(pa.array, word[d:]), _arrays(context[:d]), pa.array(context[d])],
                                         names=_names(SUMS))


def gradient_sums(cells: DataFrame, model: DataFrame, n_ids: int, blocks: int, d: int, x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """Per id, the summed gradients of its parameters and the costs of its entries as row word."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in zip(*batch.columns):
                row, column = cell[0].as_py(), cell[1].as_py()
                i, j, x, held, row_ids, column_ids, word, context = (
                    np.frombuffer(c.as_buffer(), kind) for c, kind in zip(cell[2:], ("i8", "i8", "f8", "?", "i8", "i8", "f8", "f8")))
                word, context = word.reshape(d + 1, -1), context.reshape(d + 1, -1)
                parts = (cell_sums(*(c[at:at + SCORED_ENTRIES] for c in (i, j, x, held)), row_ids, column_ids, word, context, x_max, alpha)
                         for at in range(0, len(i), SCORED_ENTRIES))
                sums = reduce(lambda total, part: (total[0] + part[0], total[1] + part[1]), parts)
                yield pa.RecordBatch.from_arrays([pa.array([row, column], pa.int32()), pa.array([False, True]), pa.array(
                    [row_ids.tobytes(), column_ids.tobytes()]), pa.array([s.tobytes() for s in sums])], names=_names(PARTIAL))

    parameters = model_blocks(model, blocks)
    side = lambda block, name: sized_broadcast(parameters.select(F.col("block").alias(block), F.col("ids").alias(f"{block}_ids"), name), n_ids, 8 * (d + 2))
    met = cells.join(side("row", "word"), "row").join(side("column", "context"), "column")
    sums = met.select("row", "column", "i", "j", "x", "held", "row_ids", "column_ids", "word", "context").mapInArrow(partial, PARTIAL)
    return sums.repartition(blocks, "block").mapInArrow(total_sums, SUMS)


def block_step(cells: DataFrame, model: DataFrame, n_ids: int, blocks: int, d: int, eta: float = ETA, x_max: float = X_MAX,
               alpha: float = ALPHA, keep_cost: bool = False) -> DataFrame:
    """One diagonal AdaGrad step on the :func:`entry_cells` of as many ``blocks``."""
    joined = model.select(*MODEL_COLUMNS).join(gradient_sums(cells, model, n_ids, blocks, d, x_max, alpha), "id", "left")
    new = {}
    for p, acc, grad in (("w", "acc_w", "gw"), ("wc", "acc_wc", "gwc")):
        g = F.coalesce(F.col(grad), F.array_repeat(F.lit(0.0), d))
        new[acc] = F.zip_with(acc, g, lambda a, x: a + x * x)
        moved = F.zip_with(g, new[acc], lambda x, a: F.lit(float(eta)) * x / F.sqrt(a))
        new[p] = F.zip_with(p, moved, lambda x, m: x - m)
    for p, acc, grad in (("b", "acc_b", "gb"), ("bc", "acc_bc", "gbc")):
        g = F.coalesce(F.col(grad), F.lit(0.0))
        new[acc] = F.col(acc) + g * g
        new[p] = F.col(p) - F.lit(float(eta)) * g / F.sqrt(new[acc])
    costs = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("cost", "held_cost")] if keep_cost else []
    return joined.select("id", *(new[c].alias(c) for c in MODEL_COLUMNS[1:]), *costs)


def long_step(entries: DataFrame, model: DataFrame, n_ids: int, d: int, eta: float = ETA, x_max: float = X_MAX,
              alpha: float = ALPHA, keep_cost: bool = False) -> DataFrame:
    """One diagonal AdaGrad step for vectors of ``d`` elements."""
    blocks = block_count(entries.count(), n_ids, d)
    return block_step(entry_cells(entries, blocks), model, n_ids, blocks, d, eta, x_max, alpha, keep_cost)
