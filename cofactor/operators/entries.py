"""Projections and the reproducible sample of co-occurrence entries ``(i, j, x)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofactor.functions.random import SEED, hash_uniform
from cofactor.functions.weights import ALPHA, X_MAX, count_weight, neg_log


def sample_entries(entries: DataFrame, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """Keep an entry iff ``u("sample", i, j) < fraction``.

    Membership depends on ``(i, j)`` alone, never on partitioning or order, and a
    larger fraction keeps a superset. It is an ordinary filter, so Catalyst
    pushes it down to the scan that produces the entries.
    """
    return entries.where(hash_uniform("sample", F.col("i"), F.col("j"), seed) < F.lit(float(fraction)))


def neg_log_counts(entries: DataFrame) -> DataFrame:
    """``(i, j, value = -ln x)``."""
    return entries.select("i", "j", neg_log("x").alias("value"))


def weight_counts(entries: DataFrame, x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """``(i, j, f)`` with the capped power weight of each count."""
    return entries.select("i", "j", count_weight("x", x_max, alpha).alias("f"))


def symmetrize_pairs(entries: DataFrame) -> DataFrame:
    """Every entry's pair in both directions, as a bag that keeps duplicates.

    One scan and a generator, instead of a union of two scans.
    """
    both = F.array(
        F.struct(F.col("i").alias("i"), F.col("j").alias("j")),
        F.struct(F.col("j").alias("i"), F.col("i").alias("j")),
    )
    return entries.select(F.inline(both))


def mirror_entries(entries: DataFrame) -> DataFrame:
    """Entries in both directions with their counts carried along, summed per pair."""
    both = F.array(
        F.struct(F.col("i").alias("i"), F.col("j").alias("j"), F.col("x").alias("x")),
        F.struct(F.col("j").alias("i"), F.col("i").alias("j"), F.col("x").alias("x")),
    )
    return entries.select(F.inline(both)).groupBy("i", "j").agg(F.sum("x").alias("x"))
