"""Jobs that fit word vectors to the binary shard counts.

``train_from_records`` is the main training job: validated entries of all
records, a seeded uniform start and three batch AdaGrad iterations. Its model
is saved after every iteration in its run folder, so a stopped job resumes.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.functions.random import hash_uniform
from cofactor.functions.weights import ALPHA, ETA, X_MAX
from cofactor.operators import objective as O
from cofactor.operators import optimizer as P
from cofactor.operators.model import id_range, init_model
from cofactor.plans.common import model_of, record_entries, vocab_size
from cofactor.plans.ingest import build_entries
from cofactor.plans.sql import (ENTRIES_CTE, MODEL_CTE, SCORED_CTE, VOCAB_IDS, training_ctes, uniform_model_sql,
                                with_)
from cofactor.plans.training import DivergedError, TrainResult, model_path, train
from cofactor.session import new_run_dir, write_table


def _records_training(spark: SparkSession, tables_dir: str, iterations: int = 3) -> TrainResult:
    run = new_run_dir(spark, "train-records")
    entries = build_entries(spark, tables_dir, run)
    n_ids = vocab_size(spark, tables_dir)
    start = init_model(id_range(spark, n_ids))
    result = train(entries, start, n_ids, run, iterations, rule="batch", eta=ETA, x_max=X_MAX, alpha=ALPHA)
    result.model.write.mode("overwrite").parquet(os.path.join(run, "final_model"))
    return result


def records_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of each of three batch AdaGrad iterations on all record entries."""
    return _records_training(spark, tables_dir).history


def records_final_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model, with optimizer state, after three iterations on all record entries."""
    result = _records_training(spark, tables_dir)
    return spark.read.parquet(os.path.join(result.run_dir, "final_model"))


VECTOR_SIZES = ((50, 5), (100, 3))


def vector_size_histories(spark: SparkSession, tables_dir: str, settings=VECTOR_SIZES, eta: float = ETA, x_max: float = X_MAX,
                          alpha: float = ALPHA) -> DataFrame:
    """``(vector_size, iteration, cost)`` of training on all record entries with each ``(vector size, iterations)`` of ``settings``.

    Writes each setting's models and the history of all."""
    run = new_run_dir(spark, "vector-sizes")
    entries = build_entries(spark, tables_dir, run)
    n_ids = vocab_size(spark, tables_dir)
    histories = []
    for d, iterations in settings:
        result = train(entries, init_model(id_range(spark, n_ids), d=d), n_ids, os.path.join(run, f"vector_size={d}"), iterations,
                       eta=eta, x_max=x_max, alpha=alpha, d=d)
        histories.append(result.history.select(F.lit(d).alias("vector_size"), "iteration", "cost"))
    return write_table(reduce(DataFrame.unionByName, histories), os.path.join(run, "history"))


def held_out_costs(spark: SparkSession, tables_dir: str, iterations: int = 10, share: float = 0.1) -> DataFrame:
    """``(iteration, train_cost, heldout_cost)``: mean costs after so many updates, from 0, of the entries learned from and of a ``share``
    of word pairs that is held out in both directions. Both come from the scan that also makes the next update."""
    run = new_run_dir(spark, "held-out")
    n_ids = vocab_size(spark, tables_dir)
    held = hash_uniform("holdout", F.least("i", "j"), F.greatest("i", "j")) < share
    entries = write_table(build_entries(spark, tables_dir, run).withColumn("held", held), os.path.join(run, "marked-entries"))
    last = train(entries, init_model(id_range(spark, n_ids)), n_ids, run, iterations).model
    saved = spark.read.option("basePath", os.path.join(run, "model")).parquet(*(model_path(run, k) for k in range(1, iterations + 1)))
    # Each saved model carries the costs before its update.
    before = saved.groupBy((F.col("iteration") - 1).cast("int").alias("iteration")).agg(
        F.sum("cost").alias("cost"), F.sum("held_cost").alias("held_cost"))
    side = lambda value, held: F.coalesce(F.sum(F.when(F.col("held") == held, value)), F.lit(0.0))
    after = O.forward(entries, last, n_ids).select(F.lit(iterations).alias("iteration"), "held", "cost").groupBy("iteration").agg(
        side(F.col("cost"), False).alias("cost"), side(F.col("cost"), True).alias("held_cost"))
    sizes = entries.agg(F.count_if(~F.col("held")).alias("n"), F.count_if("held").alias("n_held"))
    costs = write_table(before.unionByName(after).crossJoin(F.broadcast(sizes)).select(
        "iteration", F.when(F.col("n") > 0, F.col("cost") / F.col("n")).alias("train_cost"),
        F.when(F.col("n_held") > 0, F.col("held_cost") / F.col("n_held")).alias("heldout_cost")), os.path.join(run, "history"))
    if not costs.where("isnan(train_cost + heldout_cost) OR abs(train_cost + heldout_cost) = double('Infinity')").isEmpty():
        raise DivergedError(f"a cost in {run} is not finite")
    return costs


# Views of one forward or backward pass of the current model M over the entries.

def _inputs(spark, tables_dir):
    n_ids = vocab_size(spark, tables_dir)
    return record_entries(spark, tables_dir, n_ids), model_of(spark, tables_dir, n_ids), n_ids


def entry_scores(spark, tables_dir):
    """Score of every entry under M: ``w_i · wc_j + b_i + bc_j``."""
    return O.score_pairs(*_inputs(spark, tables_dir))


def entry_residuals(spark, tables_dir):
    """Per entry, the score minus ``ln x``."""
    return O.residuals(*_inputs(spark, tables_dir))


def entry_weighted_residuals(spark, tables_dir):
    """Per entry, the residual times the capped count weight."""
    return O.weighted_residuals(*_inputs(spark, tables_dir))


def model_total_cost(spark, tables_dir):
    """The weighted least-squares cost of M over all entries, and the entry count."""
    return O.total_cost(*_inputs(spark, tables_dir))


def model_cost_by_word(spark, tables_dir):
    """The cost of M per row word, to find the words it fits worst."""
    return O.cost_by_word(*_inputs(spark, tables_dir))


def entry_scaled_gradients(spark, tables_dir):
    """Per entry, the weighted residual times the learning rate."""
    return P.scale_gradients(*_inputs(spark, tables_dir))


def entry_word_terms(spark, tables_dir):
    """Per entry, the gradient term of the row word's vector."""
    return P.word_gradient_terms(*_inputs(spark, tables_dir))


def entry_context_terms(spark, tables_dir):
    """Per entry, the gradient term of the context word's vector, keyed by the context id."""
    return P.context_gradient_terms(*_inputs(spark, tables_dir))


def id_vector_gradients(spark, tables_dir):
    """Summed scaled vector gradient terms per id, by row and by context."""
    return P.sum_vector_gradients(*_inputs(spark, tables_dir))


def id_squared_gradients(spark, tables_dir):
    """Summed squares of the scaled vector terms per id, entry by entry."""
    return P.sum_squared_gradients(*_inputs(spark, tables_dir))


def id_bias_gradients(spark, tables_dir):
    """Summed scaled residuals per id, by row and by context."""
    return P.sum_bias_gradients(*_inputs(spark, tables_dir))


def stepped_vectors(spark, tables_dir):
    """Vectors of M after one step of the per-entry rule."""
    return P.update_vectors(*_inputs(spark, tables_dir))


def stepped_biases(spark, tables_dir):
    """Biases of M after one step of the per-entry rule."""
    return P.update_biases(*_inputs(spark, tables_dir))


def stepped_vector_totals(spark, tables_dir):
    """Vector squared-gradient totals of M after one per-entry step."""
    return P.update_vector_accumulators(*_inputs(spark, tables_dir))


def stepped_bias_totals(spark, tables_dir):
    """Bias squared-gradient totals of M after one per-entry step, one row per id."""
    return P.update_bias_accumulators(*_inputs(spark, tables_dir))


def adagrad_updated_model(spark, tables_dir):
    """M after one diagonal AdaGrad step, the default training rule."""
    return P.adagrad_step(*_inputs(spark, tables_dir))


def per_entry_updated_model(spark, tables_dir):
    """M after one step of the per-entry rule."""
    return P.per_entry_step(*_inputs(spark, tables_dir))


# Reference SQL of the views of one pass of M over the entries.

_PASS = with_(ENTRIES_CTE, MODEL_CTE, SCORED_CTE)
_SUMS_CTE = f""",
word_sums AS (
  SELECT i AS id, {", ".join(f"sum(g * wc_j[{k + 1}]) AS gw{k}" for k in range(4))},
    {", ".join(f"sum((g * wc_j[{k + 1}]) * (g * wc_j[{k + 1}])) AS sgw{k}" for k in range(4))},
    sum(g) AS gb, sum(g * g) AS sgb
  FROM terms GROUP BY i),
ctx_sums AS (
  SELECT j AS id, {", ".join(f"sum(g * w_i[{k + 1}]) AS gwc{k}" for k in range(4))},
    {", ".join(f"sum((g * w_i[{k + 1}]) * (g * w_i[{k + 1}])) AS sgwc{k}" for k in range(4))},
    sum(g) AS gbc, sum(g * g) AS sgbc
  FROM terms GROUP BY j),
sums AS (
  SELECT m.*, {", ".join(f"coalesce(ws.gw{k}, 0.0) AS gw{k}, coalesce(ws.sgw{k}, 0.0) AS sgw{k}" for k in range(4))},
    {", ".join(f"coalesce(cs.gwc{k}, 0.0) AS gwc{k}, coalesce(cs.sgwc{k}, 0.0) AS sgwc{k}" for k in range(4))},
    coalesce(ws.gb, 0.0) AS gb, coalesce(ws.sgb, 0.0) AS sgb, coalesce(cs.gbc, 0.0) AS gbc, coalesce(cs.sgbc, 0.0) AS sgbc
  FROM model m LEFT JOIN word_sums ws ON ws.id = m.id LEFT JOIN ctx_sums cs ON cs.id = m.id)"""
_STEP = with_(ENTRIES_CTE, MODEL_CTE, SCORED_CTE, _SUMS_CTE)


def _vec(fmt: str) -> str:
    return "[" + ", ".join(fmt.format(k=k, k1=k + 1) for k in range(4)) + "]"


SCORES_SQL = _PASS + "SELECT i, j, s FROM scored"
RESIDUALS_SQL = _PASS + "SELECT i, j, r FROM terms"
WEIGHTED_RESIDUALS_SQL = _PASS + "SELECT i, j, g FROM terms"
TOTAL_COST_SQL = _PASS + "SELECT coalesce(sum(cost), 0.0) AS cost, count(*) AS entries FROM terms"
COST_BY_WORD_SQL = _PASS + "SELECT i, count(*) AS entries, sum(cost) AS cost FROM terms GROUP BY i"
SCALED_GRADIENTS_SQL = _PASS + "SELECT i, j, 0.05 * g AS h FROM terms"
WORD_TERMS_SQL = _PASS + "SELECT i AS id, j, " + _vec("(0.05 * g) * wc_j[{k1}]") + " AS t FROM terms"
CONTEXT_TERMS_SQL = _PASS + "SELECT j AS id, i, " + _vec("(0.05 * g) * w_i[{k1}]") + " AS t FROM terms"
VECTOR_GRADIENTS_SQL = _STEP + ("SELECT id, " + _vec("0.05 * gw{k}") + " AS gw, " + _vec("0.05 * gwc{k}")
                                + " AS gwc FROM sums")
SQUARED_GRADIENTS_SQL = _STEP + ("SELECT id, " + _vec("(0.05::DOUBLE * 0.05::DOUBLE) * sgw{k}") + " AS sw, " + _vec("(0.05::DOUBLE * 0.05::DOUBLE) * sgwc{k}")
                                 + " AS swc FROM sums")
BIAS_GRADIENTS_SQL = _STEP + "SELECT id, 0.05 * gb AS gb, 0.05 * gbc AS gbc FROM sums"
_PER_ENTRY = {
    "w": _vec("w[{k1}] - 0.05 * gw{k} / sqrt(acc_w[{k1}])"),
    "wc": _vec("wc[{k1}] - 0.05 * gwc{k} / sqrt(acc_wc[{k1}])"),
    "b": "b - 0.05 * gb / sqrt(acc_b)",
    "bc": "bc - 0.05 * gbc / sqrt(acc_bc)",
    "acc_w": _vec("acc_w[{k1}] + (0.05::DOUBLE * 0.05::DOUBLE) * sgw{k}"),
    "acc_wc": _vec("acc_wc[{k1}] + (0.05::DOUBLE * 0.05::DOUBLE) * sgwc{k}"),
    "acc_b": "acc_b + (0.05::DOUBLE * 0.05::DOUBLE) * sgb",
    "acc_bc": "acc_bc + (0.05::DOUBLE * 0.05::DOUBLE) * sgbc",
}
_BATCH = {
    "acc_w": _vec("acc_w[{k1}] + gw{k} * gw{k}"),
    "acc_wc": _vec("acc_wc[{k1}] + gwc{k} * gwc{k}"),
    "acc_b": "acc_b + gb * gb",
    "acc_bc": "acc_bc + gbc * gbc",
    "w": _vec("w[{k1}] - 0.05 * gw{k} / sqrt(acc_w[{k1}] + gw{k} * gw{k})"),
    "wc": _vec("wc[{k1}] - 0.05 * gwc{k} / sqrt(acc_wc[{k1}] + gwc{k} * gwc{k})"),
    "b": "b - 0.05 * gb / sqrt(acc_b + gb * gb)",
    "bc": "bc - 0.05 * gbc / sqrt(acc_bc + gbc * gbc)",
}
_MODEL_ORDER = ["w", "wc", "b", "bc", "acc_w", "acc_wc", "acc_b", "acc_bc"]
PER_ENTRY_STEP_SQL = _STEP + "SELECT id, " + ", ".join(f"{_PER_ENTRY[c]} AS {c}" for c in _MODEL_ORDER) + " FROM sums"
ADAGRAD_STEP_SQL = _STEP + "SELECT id, " + ", ".join(f"{_BATCH[c]} AS {c}" for c in _MODEL_ORDER) + " FROM sums"
UPDATED_VECTORS_SQL = _STEP + f"SELECT id, {_PER_ENTRY['w']} AS w, {_PER_ENTRY['wc']} AS wc FROM sums"
UPDATED_BIASES_SQL = _STEP + f"SELECT id, {_PER_ENTRY['b']} AS b, {_PER_ENTRY['bc']} AS bc FROM sums"
UPDATED_VECTOR_TOTALS_SQL = _STEP + f"SELECT id, {_PER_ENTRY['acc_w']} AS acc_w, {_PER_ENTRY['acc_wc']} AS acc_wc FROM sums"
UPDATED_BIAS_TOTALS_SQL = _STEP + f"SELECT id, {_PER_ENTRY['acc_b']} AS acc_b, {_PER_ENTRY['acc_bc']} AS acc_bc FROM sums"

RECORDS_TRAINING_SQL = with_(ENTRIES_CTE, f",\nm0 AS ({uniform_model_sql(VOCAB_IDS)})", training_ctes("entries"))
RECORDS_HISTORY_SQL = RECORDS_TRAINING_SQL + "SELECT iteration::INTEGER AS iteration, cost FROM history"
RECORDS_FINAL_MODEL_SQL = RECORDS_TRAINING_SQL + (
    "SELECT id, w, wc, b, bc, acc_w, acc_wc, acc_b, acc_bc FROM m3")
