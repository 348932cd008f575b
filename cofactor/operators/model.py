"""Starting model tables.

A model has one row per id:
``(id, w, wc, b, bc, acc_w, acc_wc, acc_b, acc_bc)`` with word and context
vectors ``w``, ``wc`` of ``d`` doubles, biases ``b``, ``bc`` and the optimizer's
running totals of squared gradients. Every value is a hash of ``(tag, id, k)``,
so a model is reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.functions.random import SEED, hash_normal, hash_uniform
from cofactor.functions.vectors import UNROLLED, D, ones

MODEL_COLUMNS = ["id", "w", "wc", "b", "bc", "acc_w", "acc_wc", "acc_b", "acc_bc"]


def id_range(spark: SparkSession, n_ids: int, id_base: int = 1) -> DataFrame:
    """Ids ``id_base .. id_base + n_ids - 1`` as a column ``id``."""
    return spark.range(id_base, id_base + n_ids).select(F.col("id").cast("long").alias("id"))


def _by_place(value, d: int):
    """``[value(0), ..., value(d - 1)]``; for long vectors, without an expression for each."""
    if d > UNROLLED:
        return F.transform(F.sequence(F.lit(0), F.lit(d - 1)), value)
    return F.array(*[value(F.lit(k)) for k in range(d)])


def _uniform_vector(tag: str, d: int, seed: int):
    return _by_place(lambda k: hash_uniform(tag, F.col("id"), k, seed), d)


def _normal_vector(tag1: str, tag2: str, d: int, seed: int):
    return _by_place(lambda k: hash_normal(tag1, tag2, F.col("id"), k, seed), d)


def init_uniform(ids: DataFrame, d: int = D, seed: int = SEED) -> DataFrame:
    """``w[k] = u("w", id, k)`` and ``wc[k] = u("wc", id, k)``, uniform on (0, 1)."""
    return ids.select("id", _uniform_vector("w", d, seed).alias("w"),
                      _uniform_vector("wc", d, seed).alias("wc"))


def init_normal(ids: DataFrame, d: int = D, seed: int = SEED) -> DataFrame:
    """Standard normal vectors; ``w`` uses tags ``w1``/``w2``, ``wc`` uses ``wc1``/``wc2``."""
    return ids.select("id", _normal_vector("w1", "w2", d, seed).alias("w"),
                      _normal_vector("wc1", "wc2", d, seed).alias("wc"))


def init_biases(ids: DataFrame) -> DataFrame:
    return ids.select("id", F.lit(0.0).alias("b"), F.lit(0.0).alias("bc"))


def init_accumulators(ids: DataFrame, d: int = D) -> DataFrame:
    """Every squared-gradient total starts at one."""
    return ids.select("id", ones(d).alias("acc_w"), ones(d).alias("acc_wc"),
                      F.lit(1.0).alias("acc_b"), F.lit(1.0).alias("acc_bc"))


def init_model(ids: DataFrame, d: int = D, seed: int = SEED, vectors: str = "uniform") -> DataFrame:
    """A complete starting model: seeded vectors, zero biases, unit totals.

    All columns are computed in one projection over the ids; no join is needed.
    """
    if vectors == "uniform":
        w, wc = _uniform_vector("w", d, seed), _uniform_vector("wc", d, seed)
    elif vectors == "normal":
        w, wc = _normal_vector("w1", "w2", d, seed), _normal_vector("wc1", "wc2", d, seed)
    else:
        raise ValueError(f"unknown initialisation {vectors!r}")
    return ids.select(
        "id", w.alias("w"), wc.alias("wc"), F.lit(0.0).alias("b"), F.lit(0.0).alias("bc"),
        ones(d).alias("acc_w"), ones(d).alias("acc_wc"),
        F.lit(1.0).alias("acc_b"), F.lit(1.0).alias("acc_bc"),
    )
