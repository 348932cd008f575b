"""Gradients and adaptive-gradient updates of a model.

Per entry with weighted residual ``g``, the terms are ``g * wc_j`` for ``w_i``,
``g * w_i`` for ``wc_j`` and ``g`` for both biases (times the learning rate
``eta`` where a rule says so). All terms use the old parameters.

Two rules:

- ``"batch"`` (default, diagonal AdaGrad): with ``G`` the summed gradient
  without ``eta``, ``acc <- acc + G**2`` and then ``theta <- theta - eta * G /
  sqrt(acc)`` with the new total. No element moves by more than ``eta``.
- ``"per_entry"``: ``theta <- theta - (sum of eta*terms) / sqrt(acc)`` with the
  old total, and ``acc <- acc + sum of (eta*term)**2``, each entry's term
  squared. This rule can diverge on large unsampled inputs.

Plan shape. Every entry emits two rows from one scan (a word-side row keyed by
``i`` and a context-side row keyed by ``j``), and one hash aggregate by id sums
every gradient, square and cost column at once. Partial aggregation collapses
hot ids before the shuffle, so a word with a third of all entries costs no more
shuffle than any other. The update is one left join of the model with those
sums: ids without entries keep their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofactor.functions.vectors import UNROLLED, D, elem
from cofactor.functions.weights import ALPHA, ETA, X_MAX
from cofactor.operators.long_vectors import long_step
from cofactor.operators.model import MODEL_COLUMNS
from cofactor.operators.objective import forward
from cofactor.session import sized_broadcast

RULES = ("batch", "per_entry")


def _gsum_columns(d: int) -> list[str]:
    cols = [f"gw{k}" for k in range(d)] + ["gb"] + [f"gwc{k}" for k in range(d)] + ["gbc"]
    return cols + [f"s{c}" for c in cols]


def gradient_sums(scored: DataFrame, d: int = D, squares: bool = True) -> DataFrame:
    """Per id: summed terms and, with ``squares``, summed squared terms (both
    without ``eta``) for each parameter, and the cost of the id's entries as row word.

    Columns ``id, gw0.., gb, gwc0.., gbc``, the same prefixed with ``s`` for
    the sums of squares, and ``cost``. Entries that are ``held`` out add to
    ``held_cost`` only.
    """
    zero = F.lit(0.0)
    held = F.col("held") if "held" in scored.columns else F.lit(False)
    g = F.when(held, zero).otherwise(F.col("g")) if "held" in scored.columns else F.col("g")
    word_terms = [g * elem("wc_j", k) for k in range(d)] + [g]
    ctx_terms = [g * elem("w_i", k) for k in range(d)] + [g]
    names = _gsum_columns(d)
    n = d + 1
    if not squares:
        names = names[: 2 * n]

    def side(id_col, terms, is_word):
        vals = (terms + [zero] * n) if is_word else ([zero] * n + terms)
        if squares:
            vals = vals + [v * v for v in vals]
        fields = [id_col.alias("id")] + [v.alias(c) for v, c in zip(vals, names)]
        fields.append((F.when(held, zero).otherwise(F.col("cost")) if is_word else zero).alias("cost"))
        fields.append((F.when(held, F.col("cost")).otherwise(zero) if is_word else zero).alias("held_cost"))
        return F.struct(*fields)

    both = F.array(side(F.col("i"), word_terms, True), side(F.col("j"), ctx_terms, False))
    return scored.select(F.inline(both)).groupBy("id").agg(
        *[F.sum(c).alias(c) for c in [*names, "cost", "held_cost"]])


def _scalar(name: str):
    return F.coalesce(F.col(name), F.lit(0.0))


def apply_update(model: DataFrame, sums: DataFrame, n_ids: int, rule: str = "batch",
                 eta: float = ETA, d: int = D, keep_cost: bool = False) -> DataFrame:
    """The model after one step of ``rule`` from per-id gradient sums."""
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")
    m = model.join(sized_broadcast(sums, n_ids, 8 * (4 * d + 6) + 32), "id", "left")
    e = F.lit(float(eta))
    cols = {}
    for p, acc, prefix in (("w", "acc_w", "gw"), ("wc", "acc_wc", "gwc")):
        new_p, new_acc = [], []
        for k in range(d):
            G = F.coalesce(F.col(f"{prefix}{k}"), F.lit(0.0))
            S = F.coalesce(F.col(f"s{prefix}{k}"), F.lit(0.0))
            a = elem(acc, k)
            if rule == "batch":
                a_new = a + G * G
                new_p.append(elem(p, k) - e * G / F.sqrt(a_new))
            else:
                a_new = a + e * e * S
                new_p.append(elem(p, k) - e * G / F.sqrt(a))
            new_acc.append(a_new)
        cols[p], cols[acc] = F.array(*new_p), F.array(*new_acc)
    for p, acc, name in (("b", "acc_b", "gb"), ("bc", "acc_bc", "gbc")):
        G, S, a = _scalar(name), _scalar(f"s{name}"), F.col(acc)
        if rule == "batch":
            a_new = a + G * G
            cols[p] = F.col(p) - e * G / F.sqrt(a_new)
        else:
            a_new = a + e * e * S
            cols[p] = F.col(p) - e * G / F.sqrt(a)
        cols[acc] = a_new
    out = [F.col("id")] + [cols[c].alias(c) for c in MODEL_COLUMNS[1:]]
    if keep_cost:
        out += [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("cost", "held_cost")]
    return m.select(*out)


def step(entries: DataFrame, model: DataFrame, n_ids: int, rule: str = "batch", eta: float = ETA,
         x_max: float = X_MAX, alpha: float = ALPHA, d: int = D, keep_cost: bool = False) -> DataFrame:
    """One simultaneous update of every parameter and total of ``model``."""
    model = model.select(*MODEL_COLUMNS)
    if d > UNROLLED and rule == "batch":
        return long_step(entries, model, n_ids, d, eta, x_max, alpha, keep_cost)
    sums = gradient_sums(forward(entries, model, n_ids, d, x_max, alpha), d, squares=rule == "per_entry")
    return apply_update(model, sums, n_ids, rule, eta, d, keep_cost)


def adagrad_step(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """One diagonal AdaGrad step (the ``batch`` rule), the default of training."""
    return step(entries, model, n_ids, "batch", eta, x_max, alpha, d)


def per_entry_step(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """One step of the ``per_entry`` rule."""
    return step(entries, model, n_ids, "per_entry", eta, x_max, alpha, d)


# Per-entry terms and per-id sums, each a view of the same computation.

def scale_gradients(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(i, j, h = eta * g)``."""
    return forward(entries, model, n_ids, d, x_max, alpha).select(
        "i", "j", (F.lit(float(eta)) * F.col("g")).alias("h"))


def word_gradient_terms(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(id = i, j, t = h * wc_j)``, the word-vector term of every entry."""
    h = F.lit(float(eta)) * F.col("g")
    return forward(entries, model, n_ids, d, x_max, alpha).select(
        F.col("i").alias("id"), "j", F.array(*[h * elem("wc_j", k) for k in range(d)]).alias("t"))


def context_gradient_terms(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(id = j, i, t = h * w_i)``, the context-vector term, keyed by the context word."""
    h = F.lit(float(eta)) * F.col("g")
    return forward(entries, model, n_ids, d, x_max, alpha).select(
        F.col("j").alias("id"), "i", F.array(*[h * elem("w_i", k) for k in range(d)]).alias("t"))


def _sums_for_model(entries, model, n_ids, x_max, alpha, d) -> DataFrame:
    """Gradient sums for every id of ``model``; ids without entries get nulls."""
    sums = gradient_sums(forward(entries, model, n_ids, d, x_max, alpha), d)
    return model.select("id").join(sized_broadcast(sums, n_ids, 8 * (4 * d + 6) + 32), "id", "left")


def sum_vector_gradients(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(id, gw, gwc)``: summed scaled vector terms by row id and by context id."""
    e = F.lit(float(eta))
    s = _sums_for_model(entries, model, n_ids, x_max, alpha, d)
    return s.select("id",
                    F.array(*[e * F.coalesce(F.col(f"gw{k}"), F.lit(0.0)) for k in range(d)]).alias("gw"),
                    F.array(*[e * F.coalesce(F.col(f"gwc{k}"), F.lit(0.0)) for k in range(d)]).alias("gwc"))


def sum_squared_gradients(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(id, sw, swc)``: summed squares of the scaled vector terms, entry by entry."""
    e2 = F.lit(float(eta) * float(eta))
    s = _sums_for_model(entries, model, n_ids, x_max, alpha, d)
    return s.select("id",
                    F.array(*[e2 * F.coalesce(F.col(f"sgw{k}"), F.lit(0.0)) for k in range(d)]).alias("sw"),
                    F.array(*[e2 * F.coalesce(F.col(f"sgwc{k}"), F.lit(0.0)) for k in range(d)]).alias("swc"))


def sum_bias_gradients(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(id, gb, gbc)``: summed scaled residuals by row id and by context id."""
    e = F.lit(float(eta))
    s = _sums_for_model(entries, model, n_ids, x_max, alpha, d)
    return s.select("id", (e * _scalar("gb")).alias("gb"), (e * _scalar("gbc")).alias("gbc"))


def update_vectors(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(id, w, wc)`` after the ``per_entry`` step, dividing by the old totals."""
    return per_entry_step(entries, model, n_ids, eta, x_max, alpha, d).select("id", "w", "wc")


def update_biases(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    return per_entry_step(entries, model, n_ids, eta, x_max, alpha, d).select("id", "b", "bc")


def update_vector_accumulators(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(id, acc_w, acc_wc)`` grown by the summed squared scaled vector terms."""
    return per_entry_step(entries, model, n_ids, eta, x_max, alpha, d).select("id", "acc_w", "acc_wc")


def update_bias_accumulators(entries, model, n_ids, eta=ETA, x_max=X_MAX, alpha=ALPHA, d=D) -> DataFrame:
    """``(id, acc_b, acc_bc)``: exactly one row per id, grown by summed ``h**2``."""
    return per_entry_step(entries, model, n_ids, eta, x_max, alpha, d).select("id", "acc_b", "acc_bc")
