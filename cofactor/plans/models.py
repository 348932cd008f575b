"""Jobs over model tables: starting models, saved snapshots, the current model,
its matrix views, neighbours and quality measures, and restartable training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.operators import diagnostics as G
from cofactor.operators import matrix as X
from cofactor.operators import model as Mo
from cofactor.operators import neighbors as N
from cofactor.operators import snapshots as S
from cofactor.operators.entries import sample_entries
from cofactor.plans.common import model_of, record_entries, vocab_size
from cofactor.plans.ingest import PARSED_LINES_CTE
from cofactor.plans.sql import (COMPLETE_MODELS_CTE, ENTRIES_CTE, MODEL_CTE, SCORED_CTE, SNAPSHOTS_CTE, VOCAB_IDS,
                                clean_model_select, dot_sql, finite4, normal_model_sql, normal_sql, resume_ctes,
                                training_ctes, uniform_model_sql, uniform_sql, weight_sql, with_)
from cofactor.plans.training import train
from cofactor.session import new_run_dir, write_table
from cofactor.sources import lines as L
from cofactor.sources import tables as T

def _ids(spark, tables_dir):
    n = vocab_size(spark, tables_dir)
    return Mo.id_range(spark, n), n


# Starting models.

def uniform_vectors(spark, tables_dir):
    """Seeded uniform word and context vectors for ids 1..V."""
    return Mo.init_uniform(_ids(spark, tables_dir)[0])


def normal_vectors(spark, tables_dir):
    """Seeded standard normal word and context vectors for ids 1..V."""
    return Mo.init_normal(_ids(spark, tables_dir)[0])


def zero_biases(spark, tables_dir):
    """Zero word and context biases for ids 1..V."""
    return Mo.init_biases(_ids(spark, tables_dir)[0])


def unit_accumulators(spark, tables_dir):
    """Squared-gradient totals of one for every parameter of ids 1..V."""
    return Mo.init_accumulators(_ids(spark, tables_dir)[0])


def starting_model(spark, tables_dir):
    """The complete starting model: uniform vectors, zero biases, unit totals."""
    return Mo.init_model(_ids(spark, tables_dir)[0])


# Saved snapshots.

def _snapshots(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.SNAPSHOTS)


def snapshot_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the row-by-row problems of the saved snapshots."""
    run = new_run_dir(spark, "snapshot-problems")
    n = vocab_size(spark, tables_dir)
    return write_table(S.validate_snapshots(spark, _snapshots(spark, tables_dir), n), os.path.join(run, "problems"))


def resumable_snapshots(spark, tables_dir):
    """Per run, the newest complete snapshot a stopped run can restart from."""
    n = vocab_size(spark, tables_dir)
    return S.latest_complete_snapshot(_snapshots(spark, tables_dir), n)


def chosen_model(spark, tables_dir):
    """M: the most trained complete snapshot, one clean row per id."""
    n = vocab_size(spark, tables_dir)
    return S.current_model(_snapshots(spark, tables_dir), n)


def _complete_models(spark, tables_dir):
    n = vocab_size(spark, tables_dir)
    snaps = _snapshots(spark, tables_dir)
    keys = S.complete_snapshots(snaps, n)
    return keys, S.snapshot_models(snaps, keys), n


def complete_snapshot_costs(spark, tables_dir):
    """Cost over all entries of every complete snapshot, with its latest ``saved_at``."""
    keys, models, n = _complete_models(spark, tables_dir)
    keys = keys.cache()
    n_snapshots = keys.count()
    costs = G.snapshot_costs(record_entries(spark, tables_dir, n), models, n * max(1, n_snapshots))
    return keys.join(costs, S.SNAPSHOT_KEY).select("run_id", "iteration", "saved_at", "cost")


def consecutive_snapshot_deltas(spark, tables_dir):
    """How far parameters moved between consecutive complete snapshots of each run."""
    _, models, _ = _complete_models(spark, tables_dir)
    return G.snapshot_deltas(models)


def snapshot_similarity(spark, tables_dir):
    """Spearman correlation with the human ratings for every complete snapshot."""
    _, models, _ = _complete_models(spark, tables_dir)
    pairs = G.rating_pairs(T.read_table(spark, tables_dir, T.JUDGEMENTS), T.read_table(spark, tables_dir, T.VOCAB))
    return G.similarity_eval(pairs, models)


# The current model M and its views.

def _model(spark, tables_dir):
    n = vocab_size(spark, tables_dir)
    return model_of(spark, tables_dir, n), n


def exported_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final vectors ``w + wc`` with their words; also written as a text folder."""
    run = new_run_dir(spark, "word-vectors")
    m, _ = _model(spark, tables_dir)
    out = write_table(G.export_word_vectors(m, T.read_table(spark, tables_dir, T.VOCAB)),
                      os.path.join(run, "vectors"))
    out.select("line").write.mode("overwrite").text(os.path.join(run, "vectors_text"))
    return out


def word_neighbors(spark, tables_dir):
    """The ten nearest words of every word by cosine of ``w + wc`` (exact)."""
    m, _ = _model(spark, tables_dir)
    return N.nearest_neighbors(spark, G.final_vectors(m))


def approx_word_neighbors(spark, tables_dir):
    """Ten near words of every word by cosine of ``w + wc`` (inverted-file search)."""
    m, _ = _model(spark, tables_dir)
    return N.approx_nearest_neighbors(spark, G.final_vectors(m))


def word_vector_cells(spark, tables_dir):
    """M's word vectors as one cell per element."""
    m, _ = _model(spark, tables_dir)
    return X.rows_to_cells(m.select("id", F.col("w").alias("vec")))


def word_context_product(spark, tables_dir):
    """``W · Wcᵀ`` over every ordered pair of ids of M."""
    m, _ = _model(spark, tables_dir)
    return X.matmul(spark, m.select("id", F.col("w").alias("vec")), m.select("id", F.col("wc").alias("vec")))


def word_bias_matrix(spark, tables_dir):
    """The word-bias vector repeated as every row of a square matrix."""
    m, _ = _model(spark, tables_dir)
    return X.broadcast_vector(spark, m.select("id", F.col("b").alias("value")))


def bias_elementwise(spark, tables_dir):
    """Word and context biases combined by id, as a product and as a sum."""
    m, _ = _model(spark, tables_dir)
    b = m.select("id", F.col("b").alias("value"))
    bc = m.select("id", F.col("bc").alias("value"))
    prod = X.vector_elementwise(b, bc, "product").withColumnRenamed("value", "prod")
    total = X.vector_elementwise(b, bc, "sum").withColumnRenamed("value", "total")
    return prod.join(total, "id")


def numbered_word_vectors(spark, tables_dir):
    """M's word vectors numbered consecutively from zero by id."""
    m, _ = _model(spark, tables_dir)
    return X.index_rows(spark, m.select("id", F.col("w").alias("vec"))).select("pos", "id", "vec")


def model_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the product and both bias matrices, which must be V by V.

    Writes the check table, and raises when any matrix has the wrong shape.
    """
    m, n = _model(spark, tables_dir)
    run = new_run_dir(spark, "shape-check")
    out = write_table(X.check_shape(m, n), os.path.join(run, "shapes"))
    bad = [r["name"] for r in out.where(~F.col("ok")).collect()]
    if bad:
        raise ValueError(f"matrices are not {n} by {n}: {', '.join(sorted(bad))}")
    return out


def all_pair_residuals(spark, tables_dir):
    """``(i, j, r, fr)`` for every ordered pair of ids of M; observed cells carry the log term."""
    m, n = _model(spark, tables_dir)
    return X.matrix_residuals(spark, m, record_entries(spark, tables_dir, n))


# Training from saved and fresh models.

def next_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One iteration from M: its cost, then the batch update saved as the next snapshot."""
    m, n = _model(spark, tables_dir)
    key = m.select("run_id", "iteration").first()
    if key is None:
        raise ValueError("no complete snapshot to continue from")
    run_id, iteration = int(key["run_id"]), int(key["iteration"])
    run = new_run_dir(spark, "train-iteration")
    entries = write_table(record_entries(spark, tables_dir, n), os.path.join(run, "entries"))
    result = train(entries, m, n, run, iterations=1, start_iteration=iteration, snapshot_run_id=run_id)
    return result.history.select(F.lit(run_id).cast("long").alias("run_id"), "iteration", "cost")


def resumed_runs(spark: SparkSession, tables_dir: str, total_iterations: int = 3) -> DataFrame:
    """Continue every stopped run from its latest complete snapshot to ``total_iterations``.

    Each run trains in its own folder, where every resumed iteration is saved as
    a complete snapshot (``snapshots/iteration=<k>``) and as a model to resume
    from; the source snapshots are only read.
    """
    n = vocab_size(spark, tables_dir)
    snaps = _snapshots(spark, tables_dir)
    latest = S.latest_complete_snapshot(snaps, n).where(F.col("iteration") < total_iterations)
    starts = [(int(r["run_id"]), int(r["iteration"])) for r in latest.collect()]
    job = new_run_dir(spark, "resume")
    if not starts:
        return spark.createDataFrame([], "run_id long, iteration int, cost double")
    entries = write_table(record_entries(spark, tables_dir, n), os.path.join(job, "entries"))
    histories = []
    for run_id, iteration in starts:
        key = spark.createDataFrame([(run_id, iteration)], "run_id long, iteration int")
        start = S.snapshot_models(snaps, key)
        run = os.path.join(job, f"run={run_id}")
        result = train(entries, start, n, run, iterations=total_iterations - iteration, start_iteration=iteration,
                       snapshot_run_id=run_id)
        histories.append(result.history.select(F.lit(run_id).cast("long").alias("run_id"), "iteration", "cost"))
    out = histories[0]
    for h in histories[1:]:
        out = out.unionByName(h)
    return out


def sampled_per_entry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three ``per_entry`` iterations on the 1% entry sample from the uniform start."""
    run = new_run_dir(spark, "loss-history")
    n = vocab_size(spark, tables_dir)
    entries = write_table(sample_entries(record_entries(spark, tables_dir, n), 0.01), os.path.join(run, "entries"))
    return train(entries, Mo.init_model(Mo.id_range(spark, n)), n, run, 3, rule="per_entry").history


TEXT_VOCAB_SIZE = 32000  # vocabulary size the text-shard job is configured for


def text_shard_history(spark: SparkSession, tables_dir: str, n_ids: int = TEXT_VOCAB_SIZE) -> DataFrame:
    """The whole text job: typed lines, validated entries, the 1% sample, a normal
    start and three batch iterations; quarantines, final model and history are written."""
    run = new_run_dir(spark, "train-text")
    lines = T.read_table(spark, tables_dir, T.LINES)
    L.quarantine_count_lines(lines).write.mode("overwrite").parquet(os.path.join(run, "malformed_lines"))
    records = write_table(L.read_count_lines(lines), os.path.join(run, "records"))
    L.line_entry_quarantine(records, n_ids).write.mode("overwrite").parquet(os.path.join(run, "invalid_entries"))
    entries = write_table(sample_entries(L.line_entries(records, n_ids), 0.01), os.path.join(run, "entries"))
    start = Mo.init_model(Mo.id_range(spark, n_ids), vectors="normal")
    result = train(entries, start, n_ids, run, 3, rule="batch")
    result.model.write.mode("overwrite").parquet(os.path.join(run, "final_model"))
    return result.history


# Reference SQL of the queries above.

_IDS = "SELECT range AS id FROM range(1, (SELECT n FROM vocab_size) + 1)"
_UNIFORM_W = "[" + ", ".join(uniform_sql("w", "id", str(k)) for k in range(4)) + "]"
_UNIFORM_WC = "[" + ", ".join(uniform_sql("wc", "id", str(k)) for k in range(4)) + "]"
UNIFORM_VECTORS_SQL = with_() + f"SELECT id, {_UNIFORM_W} AS w, {_UNIFORM_WC} AS wc FROM ({_IDS})"
NORMAL_VECTORS_SQL = with_() + (
    "SELECT id, [" + ", ".join(normal_sql("w1", "w2", "id", str(k)) for k in range(4)) + "] AS w, ["
    + ", ".join(normal_sql("wc1", "wc2", "id", str(k)) for k in range(4)) + f"] AS wc FROM ({_IDS})")
ZERO_BIASES_SQL = with_() + f"SELECT id, 0.0::DOUBLE AS b, 0.0::DOUBLE AS bc FROM ({_IDS})"
UNIT_ACCUMULATORS_SQL = with_() + (
    "SELECT id, [1.0, 1.0, 1.0, 1.0]::DOUBLE[] AS acc_w, [1.0, 1.0, 1.0, 1.0]::DOUBLE[] AS acc_wc, "
    f"1.0::DOUBLE AS acc_b, 1.0::DOUBLE AS acc_bc FROM ({_IDS})")
STARTING_MODEL_SQL = with_() + (
    f"SELECT id, {_UNIFORM_W} AS w, {_UNIFORM_WC} AS wc, 0.0::DOUBLE AS b, 0.0::DOUBLE AS bc, "
    "[1.0, 1.0, 1.0, 1.0]::DOUBLE[] AS acc_w, [1.0, 1.0, 1.0, 1.0]::DOUBLE[] AS acc_wc, "
    f"1.0::DOUBLE AS acc_b, 1.0::DOUBLE AS acc_bc FROM ({_IDS})")
LATEST_COMPLETE_SQL = with_(SNAPSHOTS_CTE) + "SELECT run_id, iteration, n_ids, saved_at FROM latest"
CURRENT_MODEL_SQL = with_(MODEL_CTE) + (
    "SELECT run_id, iteration, id, w, wc, b, bc, acc_w, acc_wc, acc_b, acc_bc FROM model")
WORD_CELLS_SQL = with_(MODEL_CTE) + (
    "SELECT id AS i, k - 1 AS j, w[k] AS value FROM model, range(1, 5) r(k)")
BIAS_ELEMENTWISE_SQL = with_(MODEL_CTE) + "SELECT id, b * bc AS prod, b + bc AS total FROM model"
NUMBERED_VECTORS_SQL = with_(MODEL_CTE) + "SELECT row_number() OVER (ORDER BY id) - 1 AS pos, id, w AS vec FROM model"
WORD_CONTEXT_PRODUCT_SQL = with_(MODEL_CTE) + (
    f"SELECT a.id AS i, b.id AS j, {dot_sql('a.w', 'b.wc')} AS value FROM model a, model b")
WORD_BIAS_MATRIX_SQL = with_(MODEL_CTE) + "SELECT a.id AS i, b.id AS j, b.b AS value FROM model a, model b"
SHAPE_CHECK_SQL = with_(MODEL_CTE) + """SELECT name, n AS n_rows, n AS n_cols, v AS expected, n = v AND n = v AS ok
FROM (SELECT count(DISTINCT id) AS n, (SELECT n FROM vocab_size) AS v FROM model),
     (VALUES ('product'), ('word_bias'), ('context_bias')) t(name)"""
ALL_PAIR_RESIDUALS_SQL = with_(ENTRIES_CTE, MODEL_CTE) + f"""SELECT a.id AS i, b.id AS j,
  CASE WHEN e.x IS NULL THEN {dot_sql('a.w', 'b.wc')} + a.b + b.bc
       ELSE {dot_sql('a.w', 'b.wc')} + a.b + b.bc - ln(e.x) END AS r,
  CASE WHEN e.x IS NULL THEN 0.0 ELSE {weight_sql('e.x')} * ({dot_sql('a.w', 'b.wc')} + a.b + b.bc - ln(e.x)) END AS fr
FROM model a CROSS JOIN model b LEFT JOIN entries e ON e.i = a.id AND e.j = b.id"""
SNAPSHOT_COSTS_SQL = with_(ENTRIES_CTE, COMPLETE_MODELS_CTE) + f"""SELECT c.run_id, c.iteration, c.saved_at,
  sum(0.5 * {weight_sql('e.x')} * ({dot_sql('mi.w', 'mj.wc')} + mi.b + mj.bc - ln(e.x))
      * ({dot_sql('mi.w', 'mj.wc')} + mi.b + mj.bc - ln(e.x))) AS cost
FROM complete c JOIN models mi USING (run_id, iteration)
JOIN entries e ON e.i = mi.id
JOIN models mj ON mj.run_id = c.run_id AND mj.iteration = c.iteration AND mj.id = e.j
GROUP BY c.run_id, c.iteration, c.saved_at"""
_DELTA = " + ".join([f"(cur.w[{k}] - prev.w[{k}]) ** 2" for k in range(1, 5)]
                    + [f"(cur.wc[{k}] - prev.wc[{k}]) ** 2" for k in range(1, 5)]
                    + ["(cur.b - prev.b) ** 2", "(cur.bc - prev.bc) ** 2"])
SNAPSHOT_DELTAS_SQL = with_(COMPLETE_MODELS_CTE) + f"""SELECT run_id, iteration, count(*) AS ids,
  avg(delta) AS mean_delta, max(delta) AS max_delta FROM (
  SELECT cur.run_id, cur.iteration, sqrt({_DELTA}) AS delta
  FROM models cur JOIN models prev ON prev.run_id = cur.run_id AND prev.iteration = cur.iteration - 1
   AND prev.id = cur.id) GROUP BY run_id, iteration"""
SAMPLED_HISTORY_SQL = with_(ENTRIES_CTE, f""",
sampled AS (SELECT * FROM entries WHERE {uniform_sql('sample', 'i', 'j')} < 0.01),
m0 AS ({uniform_model_sql(VOCAB_IDS)})""", training_ctes("sampled", 3, "per_entry")) + (
    "SELECT iteration::INTEGER AS iteration, cost FROM history")
NEXT_SNAPSHOT_SQL = with_(ENTRIES_CTE, MODEL_CTE, SCORED_CTE) + """SELECT
  (SELECT run_id FROM chosen) AS run_id, ((SELECT iteration FROM chosen) + 1)::INTEGER AS iteration,
  coalesce(sum(cost), 0.0) AS cost FROM terms"""
_TEXT_ENTRIES_CTE = f""",
text_entries AS (
  SELECT i, j, sum(x) AS x FROM good_lines
  WHERE i BETWEEN 1 AND {TEXT_VOCAB_SIZE} AND j BETWEEN 1 AND {TEXT_VOCAB_SIZE}
    AND x IS NOT NULL AND isfinite(x) AND x > 0 GROUP BY i, j),
sampled AS (SELECT * FROM text_entries WHERE {uniform_sql('sample', 'i', 'j')} < 0.01),
m0 AS ({normal_model_sql(f"SELECT range AS id FROM range(1, {TEXT_VOCAB_SIZE + 1})")})"""
TEXT_HISTORY_SQL = with_(PARSED_LINES_CTE, _TEXT_ENTRIES_CTE, training_ctes("sampled", 3, "batch")) + (
    "SELECT iteration::INTEGER AS iteration, cost FROM history")
_FINAL = "[" + ", ".join(f"{{m}}.w[{k}] + {{m}}.wc[{k}]" for k in range(1, 5)) + "]"
NEIGHBORS_SQL = with_(MODEL_CTE) + f""", v AS (
  SELECT id, {_FINAL.format(m='model')} AS v FROM model),
nz AS (SELECT id, v, sqrt({dot_sql('v', 'v')}) AS n FROM v WHERE sqrt({dot_sql('v', 'v')}) > 0),
ranked AS (
  SELECT a.id, b.id AS neighbor, {dot_sql('a.v', 'b.v')} / (a.n * b.n) AS cosine,
    row_number() OVER (PARTITION BY a.id ORDER BY {dot_sql('a.v', 'b.v')} / (a.n * b.n) DESC, b.id) AS rank
  FROM nz a JOIN nz b ON a.id <> b.id)
SELECT id, rank::INTEGER AS rank, neighbor, cosine FROM ranked WHERE rank <= 10"""
SIMILARITY_SQL = with_(COMPLETE_MODELS_CTE) + f""", forms AS (
  SELECT lower(nfc_normalize(trim(word))) AS form, min(id) AS id FROM vocab GROUP BY 1),
rated AS (
  SELECT least(fa.id, fb.id) AS a, greatest(fa.id, fb.id) AS b, avg(score) AS score
  FROM word_judgements r
  JOIN forms fa ON fa.form = lower(nfc_normalize(trim(r.word_a)))
  JOIN forms fb ON fb.form = lower(nfc_normalize(trim(r.word_b)))
  WHERE r.score IS NOT NULL GROUP BY 1, 2),
vecs AS (SELECT run_id, iteration, id, {_FINAL.format(m='models')} AS v FROM models),
scored AS (
  SELECT va.run_id, va.iteration, r.score,
    {dot_sql('va.v', 'vb.v')} / (sqrt({dot_sql('va.v', 'va.v')}) * sqrt({dot_sql('vb.v', 'vb.v')})) AS sim
  FROM rated r JOIN vecs va ON va.id = r.a
  JOIN vecs vb ON vb.id = r.b AND vb.run_id = va.run_id AND vb.iteration = va.iteration),
ranked AS (
  SELECT run_id, iteration,
    rank() OVER (PARTITION BY run_id, iteration ORDER BY score)
      + (count(*) OVER (PARTITION BY run_id, iteration, score) - 1) / 2.0 AS rs,
    rank() OVER (PARTITION BY run_id, iteration ORDER BY sim)
      + (count(*) OVER (PARTITION BY run_id, iteration, sim) - 1) / 2.0 AS rv
  FROM scored)
SELECT run_id, iteration, count(*) AS pairs, CASE WHEN count(*) >= 2 THEN corr(rs, rv) END AS spearman
FROM ranked GROUP BY run_id, iteration"""
_STATE_OK = (f"acc_w IS NOT NULL AND acc_wc IS NOT NULL AND acc_b IS NOT NULL AND acc_bc IS NOT NULL "
             f"AND {finite4('acc_w')} AND {finite4('acc_wc')} AND isfinite(acc_b) AND isfinite(acc_bc) "
             f"AND list_min(acc_w) >= 1 AND list_min(acc_wc) >= 1 AND acc_b >= 1 AND acc_bc >= 1")
SNAPSHOT_PROBLEMS_SQL = with_() + f""", ranked AS (
  SELECT *, struct_pack(w := w, wc := wc, b := b, bc := bc, acc_w := acc_w, acc_wc := acc_wc,
                        acc_b := acc_b, acc_bc := acc_bc) AS v,
    row_number() OVER (PARTITION BY run_id, iteration, id ORDER BY saved_at) AS rn
  FROM model_snapshots),
firsts AS (SELECT run_id, iteration, id, v AS first_v FROM ranked WHERE rn = 1),
problems AS (
  SELECT r.run_id, r.iteration, r.id, r.saved_at,
    CASE WHEN rn > 1 AND v IS NOT DISTINCT FROM first_v THEN 'duplicate'
         WHEN rn > 1 THEN 'conflict'
         WHEN r.id < 1 OR r.id > (SELECT n FROM vocab_size) THEN 'unknown_id'
         WHEN NOT ({finite4('w')} AND {finite4('wc')}) THEN 'bad_vector'
         WHEN NOT coalesce(isfinite(b) AND isfinite(bc), false) THEN 'bad_bias'
         WHEN acc_w IS NULL AND acc_wc IS NULL AND acc_b IS NULL AND acc_bc IS NULL THEN 'no_state'
         WHEN NOT coalesce({_STATE_OK}, false) THEN 'bad_state' END AS problem
  FROM ranked r JOIN firsts f USING (run_id, iteration, id)),
keys AS (SELECT DISTINCT run_id, iteration FROM model_snapshots),
missing AS (
  SELECT k.run_id, k.iteration, v.range AS id, NULL::TIMESTAMPTZ AS saved_at, 'missing' AS problem
  FROM keys k, range(1, (SELECT n FROM vocab_size) + 1) v
  WHERE NOT EXISTS (SELECT 1 FROM model_snapshots s
                    WHERE s.run_id = k.run_id AND s.iteration = k.iteration AND s.id = v.range))
SELECT * FROM problems WHERE problem IS NOT NULL UNION ALL SELECT * FROM missing"""
RESUMED_RUNS_SQL = with_(ENTRIES_CTE, SNAPSHOTS_CTE, f""",
starts AS (SELECT run_id, iteration AS start_it FROM latest WHERE iteration < 3),
start_rows AS ({clean_model_select("model_snapshots s JOIN latest USING (run_id, iteration)")}),
r0 AS (SELECT m.*, st.start_it FROM start_rows m JOIN starts st USING (run_id))""", resume_ctes("entries", 3)) + (
    "SELECT run_id, iteration::INTEGER AS iteration, cost FROM resumed")
