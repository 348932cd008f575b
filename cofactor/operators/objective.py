"""The weighted least-squares objective over observed entries.

For an entry ``(i, j, x)``: score ``s = w_i · wc_j + b_i + bc_j``, residual
``r = s - ln x``, weight ``f`` (capped power of ``x``), weighted residual
``g = f * r`` and cost ``0.5 * f * r**2``. Only observed entries are scored, so
the work is ``O(entries * d)``, never ``O(V**2 * d)``.

Scoring joins every entry to the model twice, on ``i`` for the word side and on
``j`` for the context side. The two model sides are projected first (column
pruning keeps the optimizer state out of the join) and broadcast when the model
size, known from the id count, fits; otherwise Spark shuffles them and adaptive
execution splits skewed ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofactor.functions.vectors import D, dot
from cofactor.functions.weights import ALPHA, X_MAX, count_weight
from cofactor.session import model_row_bytes, sized_broadcast


def word_side(model: DataFrame) -> DataFrame:
    return model.select(F.col("id").alias("i"), F.col("w").alias("w_i"), F.col("b").alias("b_i"))


def context_side(model: DataFrame) -> DataFrame:
    return model.select(F.col("id").alias("j"), F.col("wc").alias("wc_j"), F.col("bc").alias("bc_j"))


def attach_model(entries: DataFrame, model: DataFrame, n_ids: int, d: int = D) -> DataFrame:
    """Entries with ``w_i, b_i`` and ``wc_j, bc_j`` of the model attached."""
    row = model_row_bytes(d) // 2
    return (
        entries.join(sized_broadcast(word_side(model), n_ids, row), "i")
        .join(sized_broadcast(context_side(model), n_ids, row), "j")
    )


def score_expr(d: int = D):
    return dot("w_i", "wc_j", d) + F.col("b_i") + F.col("bc_j")


def prepare_entries(entries: DataFrame, x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """Entries with the terms ``ln x`` and ``f``, which do not depend on the model. Entries that are ``held`` out keep that mark."""
    return entries.select("i", "j", "x", F.log("x").alias("lnx"), count_weight("x", x_max, alpha).alias("f"), *_held(entries))


def _held(entries: DataFrame) -> list[str]:
    return [c for c in entries.columns if c == "held"]


def with_terms(entries: DataFrame, x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """The same entries if they carry ``lnx`` and ``f`` already."""
    return entries if {"lnx", "f"} <= set(entries.columns) else prepare_entries(entries, x_max, alpha)


def forward(entries: DataFrame, model: DataFrame, n_ids: int, d: int = D,
            x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """Entries with the model attached and ``s, r, f, g, cost`` computed, in one projection.

    ``entries`` may already carry ``lnx`` and ``f`` (see :func:`prepare_entries`).
    """
    entries = with_terms(entries, x_max, alpha)
    scored = attach_model(entries.select("i", "j", "x", "lnx", "f", *_held(entries)), model, n_ids, d)
    return scored.withColumn("s", score_expr(d)).withColumn("r", F.col("s") - F.col("lnx")).withColumn(
        "g", F.col("f") * F.col("r")).withColumn("cost", F.lit(0.5) * F.col("g") * F.col("r"))


def score_pairs(entries: DataFrame, model: DataFrame, n_ids: int, d: int = D) -> DataFrame:
    scored = attach_model(entries.select("i", "j"), model, n_ids, d)
    return scored.select("i", "j", score_expr(d).alias("s"))


def residuals(entries: DataFrame, model: DataFrame, n_ids: int, d: int = D) -> DataFrame:
    return forward(entries, model, n_ids, d).select("i", "j", "r")


def weighted_residuals(entries: DataFrame, model: DataFrame, n_ids: int, d: int = D,
                       x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    return forward(entries, model, n_ids, d, x_max, alpha).select("i", "j", "g")


def total_cost(entries: DataFrame, model: DataFrame, n_ids: int, d: int = D,
               x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """One row: ``cost`` (the sum over entries) and ``entries`` (their number)."""
    return forward(entries, model, n_ids, d, x_max, alpha).agg(
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"), F.count(F.lit(1)).alias("entries"))


def cost_by_word(entries: DataFrame, model: DataFrame, n_ids: int, d: int = D,
                 x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """Per row word ``i``: its number of entries and their summed cost."""
    return forward(entries, model, n_ids, d, x_max, alpha).groupBy("i").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("cost").alias("cost"))
