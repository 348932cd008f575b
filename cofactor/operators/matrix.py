"""Distributed matrix operators over two layouts.

- **cells** ``(i, j, value)``: a sparse matrix; an absent cell is 0.
- **rows** ``(id, vec)``: one dense vector per row.

Operators whose output is every ordered pair of rows (``matmul``,
``broadcast_vector``, ``matrix_residuals``, ``gram``) have ``n**2`` output rows
by definition. They never use a cartesian product: the pair space is generated
by ``spark.range``, which Spark splits evenly over tasks, and each pair looks up
its two sides with equi-joins on consecutive positions. ``gram`` and
``matrix_residuals`` pair blocks of rows, which tasks multiply as matrices, so
only blocks are shuffled, never pairs of rows. A block of ``gram`` is as large as a task can
hold, since each is sent once for every other; products leave the task a few rows at a time.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cofactor.functions.vectors import D, dot
from cofactor.functions.weights import count_weight
from cofactor.session import new_run_dir, sized_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per bucket when numbering rows; a bucket is numbered by one window task.
INDEX_BUCKET_ROWS = 1 << 20

# Rows in a block, and the bytes of its vectors; two blocks make up to BLOCK_ROWS**2 pairs.
BLOCK_ROWS = 512
BLOCK_BYTES = 4 << 20
PRODUCTS = 1 << 19  # pairs given out at a time
TASK_PAIRS = 8  # pairs of large blocks in a task


def coordinate_matrix(entries: DataFrame, value: str = "x") -> DataFrame:
    """The entries as cells ``(i, j, value)``."""
    return entries.select("i", "j", F.col(value).alias("value"))


def inferred_shape(cells: DataFrame) -> DataFrame:
    """One row ``(n_rows, n_cols, nnz)``: the largest index plus one, and the cell count."""
    return cells.agg(
        (F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"), F.count(F.lit(1)).alias("nnz"))


def rows_to_cells(rows: DataFrame, vec: str = "vec") -> DataFrame:
    """One cell per vector element: ``i = id``, ``j = position`` (from 0), ``value``."""
    return rows.select(F.col("id").alias("i"), F.posexplode(vec).alias("j", "value")).select(
        "i", F.col("j").cast("long").alias("j"), "value")


def cells_to_rows(cells: DataFrame, n_cols: int, col_base: int = 0) -> DataFrame:
    """Gather each row's cells into one dense vector of ``n_cols`` elements.

    Element ``k`` holds the cell of column ``k + col_base``; missing cells are
    0.0, and cells of other columns are left out. Rows without cells are absent.
    ``(i, j)`` must be unique. Each row must fit in memory.
    """
    column = (F.col("j") - F.lit(col_base)).cast("int")
    inside = F.when(column.between(0, n_cols - 1), F.struct(column.alias("k"), F.coalesce("value", F.lit(0.0)).alias("value")))
    gathered = cells.groupBy("i").agg(F.sort_array(F.collect_list(inside)).alias("cells"))

    def zeros_between(last, following):
        return F.array_repeat(F.lit(0.0), (following - last - 1).cast("int"))

    def last_column(n):
        return F.coalesce(F.get("cells", n - 1)["k"], F.lit(-1))

    # Each cell follows the zeros between it and the cell before.
    filled = F.flatten(F.transform("cells", lambda c, n: F.concat(zeros_between(last_column(n), c["k"]), F.array(c["value"]))))
    dense = F.concat(filled, zeros_between(last_column(F.size("cells")), F.lit(n_cols)))
    return gathered.select(F.col("i").alias("id"), dense.alias("vec"))


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def matrix_add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-by-cell sum; a cell present on either side is present in the result."""
    return a.select("i", "j", "value").unionByName(b.select("i", "j", "value")).groupBy("i", "j").agg(
        F.sum("value").alias("value"))


def hadamard(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-by-cell product on the cells both sides hold (elsewhere it is 0)."""
    return a.select("i", "j", F.col("value").alias("va")).join(
        b.select("i", "j", F.col("value").alias("vb")), ["i", "j"], "inner").select(
        "i", "j", (F.col("va") * F.col("vb")).alias("value"))


def vector_elementwise(a: DataFrame, b: DataFrame, op: str = "product") -> DataFrame:
    """Combine two vectors ``(id, value)`` by id, never by position: ``product`` or ``sum``."""
    j = a.select("id", F.col("value").alias("va")).join(b.select("id", F.col("value").alias("vb")), "id")
    if op == "product":
        v = F.col("va") * F.col("vb")
    elif op == "sum":
        v = F.col("va") + F.col("vb")
    else:
        raise ValueError(f"unknown op {op!r}")
    return j.select("id", v.alias("value"))


def index_rows(spark: SparkSession, rows: DataFrame, order: str | list[str] = "id",
               work_dir: str | None = None, bucket_rows: int = INDEX_BUCKET_ROWS) -> DataFrame:
    """Add ``pos``: consecutive positions from 0 in ascending ``order``.

    A plain ``row_number`` over the whole table would run in one task. Instead
    rows are range-partitioned into buckets of at most about ``bucket_rows``; the bucket
    of each row is written out, so it is fixed; per-bucket counts give offsets
    (one small row per bucket reaches the driver); a window per bucket numbers
    the rows inside it.
    """
    keys = [order] if isinstance(order, str) else list(order)
    work = work_dir or new_run_dir(spark, "index-rows")
    # The input is evaluated once, into a staging table; the count and the
    # range partitioning both read that table.
    staged_path = os.path.join(work, "staged")
    rows.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    n_buckets = max(-(-staged.count() // bucket_rows), int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = os.path.join(work, "bucketed")
    staged.repartitionByRange(n_buckets, *keys).withColumn("_bucket", F.spark_partition_id()).write.mode(
        "overwrite").parquet(path)
    bucketed = spark.read.parquet(path)
    counts = bucketed.groupBy("_bucket").count().orderBy("_bucket").collect()
    offsets, total = [], 0
    for r in counts:
        offsets.append((int(r["_bucket"]), total))
        total += int(r["count"])
    offs = spark.createDataFrame(offsets, "_bucket int, _offset long")
    w = Window.partitionBy("_bucket").orderBy(*keys)
    numbered = bucketed.join(F.broadcast(offs), "_bucket").withColumn(
        "pos", (F.col("_offset") + F.row_number().over(w) - 1).cast("long"))
    return numbered.drop("_bucket", "_offset")


def pair_space(spark: SparkSession, n: int, tasks: int | None = None) -> DataFrame:
    """Every ordered pair of positions ``(pa, pb)`` in ``0..n-1``, split evenly."""
    return spark.range(0, n * n, 1, tasks and max(tasks, spark.sparkContext.defaultParallelism)).select(
        (F.col("id") / F.lit(n)).cast("long").alias("pa"), F.pmod(F.col("id"), F.lit(n)).alias("pb"))


def pairwise(spark: SparkSession, left: DataFrame, right: DataFrame, n: int, row_bytes: int) -> DataFrame:
    """Join every pair ``(pa, pb)`` with row ``pa`` of ``left`` and row ``pb`` of ``right``.

    ``left`` and ``right`` must carry ``pos`` in ``0..n-1``; their columns are
    suffixed ``_a`` and ``_b``.
    """
    la = left.select([F.col(c).alias("pa" if c == "pos" else f"{c}_a") for c in left.columns])
    rb = right.select([F.col(c).alias("pb" if c == "pos" else f"{c}_b") for c in right.columns])
    pairs = pair_space(spark, n)
    return pairs.join(sized_broadcast(la, n, row_bytes), "pa").join(sized_broadcast(rb, n, row_bytes), "pb")


def matmul(spark: SparkSession, a: DataFrame, b: DataFrame, d: int = D) -> DataFrame:
    """``A · Bᵀ`` for two row tables over the same ids: every ordered pair of
    ids ``(i, j)`` with ``value = a_i · b_j``. Zero products are kept."""
    ids = index_rows(spark, a.select("id", F.col("vec").alias("va")).join(
        b.select("id", F.col("vec").alias("vb")), "id"))
    n = ids.count()
    p = pairwise(spark, ids.select("pos", "id", "va"), ids.select("pos", "id", "vb"), n, 48 + 16 * d)
    return p.select(F.col("id_a").alias("i"), F.col("id_b").alias("j"), dot("va_a", "vb_b", d).alias("value"))


def broadcast_vector(spark: SparkSession, vector: DataFrame) -> DataFrame:
    """Repeat a vector ``(id, value)`` as every row of a square matrix over its ids:
    ``M[i][j] = value[j]`` for every ordered pair."""
    ids = index_rows(spark, vector.select("id", "value"))
    n = ids.count()
    p = pairwise(spark, ids.select("pos", "id"), ids.select("pos", "id", "value"), n, 48)
    return p.select(F.col("id_a").alias("i"), F.col("id_b").alias("j"), F.col("value_b").alias("value"))


def row_blocks(ids: DataFrame, size: int, *columns: str) -> DataFrame:
    """``(block, rows)``: ``size`` rows with consecutive ``pos`` each, as an array of ``(pos, id, columns)``."""
    return ids.groupBy(F.floor(F.col("pos") / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "id", *columns))).alias("rows"))


def large_block_size(n: int, width: int) -> int:
    """Rows in a block when ``n`` rows are paired: a sixteenth of them, within what blocks may hold."""
    return max(1, min(max(BLOCK_ROWS, -(-n // 16)), BLOCK_BYTES // (8 * max(1, width))))


def with_blocks(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """``pairs`` of block numbers ``(pa, pb)`` with the rows of both blocks as ``left`` and ``right``."""
    return pairs.join(
        left.select(F.col("block").alias("pa"), F.col("rows").alias("left")), "pa").join(
        right.select(F.col("block").alias("pb"), F.col("rows").alias("right")), "pb")


def block_size(width: int) -> int:
    """Rows in a block for vectors of ``width`` doubles."""
    return max(1, min(BLOCK_ROWS, BLOCK_BYTES // (8 * max(1, width))))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors))


def _pair_columns(a: np.ndarray, b: np.ndarray) -> list[pa.Array]:
    return [pa.array(np.repeat(a, len(b))), pa.array(np.tile(b, len(a)))]


def gram(spark: SparkSession, rows: DataFrame, vec: str = "vec") -> DataFrame:
    """All-pairs dot products of a dense row table with itself.

    A pair is computed only when both vectors are non-null, free of null
    elements and of equal length; other pairs give no row.
    """
    valid = rows.where(F.col(vec).isNotNull() & ~F.exists(vec, lambda e: e.isNull())).select(
        "id", F.col(vec).cast("array<double>").alias("v"))
    ids = index_rows(spark, valid)
    stats = ids.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("width")).first()
    n, width = int(stats["n"]), int(stats["width"] or 0)
    size = large_block_size(n, width)
    blocks = sized_broadcast(row_blocks(ids, size, "v"), n, 8 * width + 24)
    per_side = -(-n // size)

    def products(batches):
        for batch in batches:
            for left, right in zip(batch[0], batch[1]):
                (_, a, va), (_, b, vb) = left.values.flatten(), right.values.flatten()
                widths = [np.diff(v.offsets.to_numpy()) for v in (va, vb)]
                for width in np.intersect1d(*widths):
                    of_a, of_b = (pa.array(w == width) for w in widths)
                    i, j = a.filter(of_a).to_numpy(), b.filter(of_b).to_numpy()
                    rows, columns = _matrix(va.filter(of_a)), _matrix(vb.filter(of_b)).T
                    step = max(1, PRODUCTS // len(j))
                    for k in range(0, len(i), step):
                        yield pa.RecordBatch.from_arrays([*_pair_columns(i[k:k + step], j), pa.array((rows[k:k + step] @ columns).ravel())],
                                                         names=["i", "j", "value"])

    return with_blocks(pair_space(spark, per_side, -(-per_side ** 2 // TASK_PAIRS)), blocks, blocks).select("left", "right").mapInArrow(
        products, "i long, j long, value double")


def check_shape(model: DataFrame, n_ids: int) -> DataFrame:
    """Rows and columns of the product ``W · Wcᵀ`` and of both repeated bias
    matrices, each compared with ``n_ids``: ``(name, n_rows, n_cols, expected, ok)``.

    Every one of these matrices is indexed by the model's ids on both axes, so
    one aggregate over the model gives the shapes without building ``V**2`` cells.
    """
    def ids_with(c):
        return F.count_distinct(F.when(F.col(c).isNotNull(), F.col("id")))

    stats = model.agg(ids_with("w").alias("w_ids"), ids_with("wc").alias("wc_ids"), ids_with("b").alias("b_ids"),
                      ids_with("bc").alias("bc_ids"), F.count_distinct("id").alias("ids"))
    shapes = stats.select(F.inline(F.array(
        F.struct(F.lit("product").alias("name"), F.col("w_ids").alias("n_rows"), F.col("wc_ids").alias("n_cols")),
        F.struct(F.lit("word_bias").alias("name"), F.col("ids").alias("n_rows"), F.col("b_ids").alias("n_cols")),
        F.struct(F.lit("context_bias").alias("name"), F.col("ids").alias("n_rows"), F.col("bc_ids").alias("n_cols")),
    )))
    return shapes.select("name", F.col("n_rows").cast("long"), F.col("n_cols").cast("long"),
                         F.lit(n_ids).cast("long").alias("expected"),
                         ((F.col("n_rows") == n_ids) & (F.col("n_cols") == n_ids)).alias("ok"))


def matrix_residuals(spark: SparkSession, model: DataFrame, entries: DataFrame, d: int = D) -> DataFrame:
    """``(i, j, r, fr)`` for every ordered pair of the model's ids.

    ``p = w_i · wc_j + b_i + bc_j``; on an observed cell ``r = p - ln x`` and
    ``fr = f(x) * r``, elsewhere ``r = p`` and ``fr = 0``. Observed cells are
    gathered for the pair of blocks they lie in, which bounds their number.
    """
    ids = index_rows(spark, model.select("id", "w", "wc", "b", "bc"))
    n, size = ids.count(), block_size(d)
    places = sized_broadcast(ids.select("id", "pos"), n, 32)

    def placed(side: str) -> DataFrame:
        return places.select(F.col("id").alias(side), F.col("pos").alias(f"pos_{side}"))

    observed = entries.join(placed("i"), "i").join(placed("j"), "j").groupBy(
        F.floor(F.col("pos_i") / size).alias("pa"), F.floor(F.col("pos_j") / size).alias("pb")).agg(F.collect_list(F.struct(
            (F.col("pos_i") % size).alias("row"), (F.col("pos_j") % size).alias("col"), F.log("x").alias("log_x"),
            count_weight("x").alias("weight"))).alias("cells"))

    def residuals(batches):
        for batch in batches:
            for left, right, cells in zip(*batch.columns):
                (_, i, w, b), (_, j, wc, bc) = left.values.flatten(), right.values.flatten()
                r = _matrix(w) @ _matrix(wc).T + b.to_numpy()[:, None] + bc.to_numpy()
                fr = np.zeros_like(r)
                if cells.is_valid:
                    row, col, log_x, weight = (c.to_numpy() for c in cells.values.flatten())
                    r[row, col] -= log_x
                    fr[row, col] = weight * r[row, col]
                yield pa.RecordBatch.from_arrays([*_pair_columns(i.to_numpy(), j.to_numpy()), pa.array(r.ravel()), pa.array(fr.ravel())],
                                                 names=["i", "j", "r", "fr"])

    pairs = pair_space(spark, -(-n // size)).join(observed, ["pa", "pb"], "left")
    return with_blocks(pairs, row_blocks(ids, size, "w", "b"), row_blocks(ids, size, "wc", "bc")).select("left", "right", "cells").mapInArrow(
        residuals, "i long, j long, r double, fr double")
