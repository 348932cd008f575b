"""Snapshots, matrix operators, neighbours and corpus counting on tables built here.

Words, documents and model values below are made up for the tests.
"""

import datetime as dt
import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from cofactor.operators import matrix as X
from cofactor.operators import neighbors as N
from cofactor.operators import snapshots as S
from cofactor.operators.model import id_range, init_model, init_normal, init_uniform

SNAP_SCHEMA = ("run_id long, iteration int, id long, w array<double>, wc array<double>, b double, bc double, "
               "acc_w array<double>, acc_wc array<double>, acc_b double, acc_bc double, saved_at timestamp")
T0 = dt.datetime(2026, 3, 9, 7, 0, 0)


def row(run, it, i, w=None, saved=0, state=True, b=0.0):
    w = w if w is not None else [0.1 * i, 0.2, 0.3, 0.4]
    acc = [1.0, 1.0, 1.0, 1.0] if state else None
    return (run, it, i, w, [0.5, 0.5, 0.5, 0.5], b, 0.0, acc, acc, 1.0 if state else None,
            1.0 if state else None, T0 + dt.timedelta(seconds=saved))


@pytest.fixture()
def snapshots(spark):
    rows = []
    # Run 1: iterations 1 and 2 complete (iteration 2 repeats a row on a retried write).
    for it in (1, 2):
        rows += [row(1, it, i, saved=it * 100 + i) for i in (1, 2, 3)]
    rows.append(row(1, 2, 3, saved=999))
    # Run 1, iteration 3: stopped while writing (id 3 missing).
    rows += [row(1, 3, i, saved=300 + i) for i in (1, 2)]
    # Run 2: iteration 1 complete with null state; iteration 2 has a short vector and a conflict.
    rows += [row(2, 1, i, state=False, saved=i) for i in (1, 2, 3)]
    rows += [row(2, 2, 1, w=[0.1, 0.2, 0.3]), row(2, 2, 2), row(2, 2, 2, b=5.0, saved=50), row(2, 2, 3),
             row(2, 2, 7)]
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def test_complete_snapshots(snapshots):
    got = {(r["run_id"], r["iteration"]) for r in S.complete_snapshots(snapshots, 3).collect()}
    assert got == {(1, 1), (1, 2), (2, 1)}
    latest = {r["run_id"]: (r["iteration"], r["n_ids"], r["saved_at"])
              for r in S.latest_complete_snapshot(snapshots, 3).collect()}
    assert latest == {1: (2, 3, T0 + dt.timedelta(seconds=999)), 2: (1, 3, T0 + dt.timedelta(seconds=3))}


def test_current_model_is_clean(snapshots):
    m = S.current_model(snapshots, 3).collect()
    assert sorted(r["id"] for r in m) == [1, 2, 3]
    assert {(r["run_id"], r["iteration"]) for r in m} == {(1, 2)}


def test_null_state_reads_as_ones(spark, snapshots):
    keys = spark.createDataFrame([(2, 1)], "run_id long, iteration int")
    m = S.snapshot_models(snapshots, keys).collect()
    assert all(r["acc_w"] == [1.0] * 4 and r["acc_bc"] == 1.0 for r in m) and len(m) == 3


def test_validation_problems(spark, snapshots):
    got = {(r["run_id"], r["iteration"], r["id"], r["problem"]) for r in
           S.validate_snapshots(spark, snapshots, 3).collect()}
    assert (1, 2, 3, "duplicate") in got
    assert (1, 3, 3, "missing") in got
    assert (2, 2, 1, "bad_vector") in got
    assert (2, 2, 2, "conflict") in got
    assert (2, 2, 7, "unknown_id") in got
    assert all(p == "no_state" for r, it, i, p in got if (r, it) == (2, 1))
    assert not [g for g in got if g[:2] == (1, 1)]


def test_initial_vectors(spark):
    ids = id_range(spark, 5)
    u = {r["id"]: r for r in init_uniform(ids).collect()}
    assert u[1]["w"][0] == 0.37800380925182253
    assert all(0 < v < 1 for r in u.values() for v in r["w"] + r["wc"])
    n = {r["id"]: r for r in init_normal(ids.repartition(3)).collect()}
    assert all(r["w"] != r["wc"] for r in n.values())
    assert n == {r["id"]: r for r in init_normal(ids).collect()}
    m = init_model(ids).collect()
    assert len(m) == 5 and all(r["acc_w"] == [1.0] * 4 and r["b"] == 0.0 for r in m)


def test_matrix_round_trips(spark):
    cells = spark.createDataFrame([(1, 1, 2.0), (1, 3, 1.0), (2, 1, 4.0), (3, 3, 0.5)], "i long, j long, value double")
    twice = X.transpose(X.transpose(cells))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, cells.collect()))
    rows = {r["id"]: r["vec"] for r in X.cells_to_rows(cells, 3, col_base=1).collect()}
    assert rows == {1: [2.0, 0.0, 1.0], 2: [4.0, 0.0, 0.0], 3: [0.0, 0.0, 0.5]}
    back = X.rows_to_cells(spark.createDataFrame(list(rows.items()), "id long, vec array<double>"))
    nonzero = {(r["i"], r["j"] + 1, r["value"]) for r in back.collect() if r["value"] != 0}
    assert nonzero == {tuple(r) for r in cells.collect()}
    summed = {(r["i"], r["j"]): r["value"] for r in X.matrix_add(cells, X.transpose(cells)).collect()}
    assert summed[(1, 1)] == 4.0 and summed[(1, 2)] == 4.0 and summed[(2, 1)] == 4.0
    prod = {(r["i"], r["j"]): r["value"] for r in X.hadamard(cells, X.transpose(cells)).collect()}
    assert prod == {(1, 1): 4.0, (3, 3): 0.25}


def test_index_rows_is_consecutive_across_buckets(spark, tmp_dir):
    rows = spark.range(0, 5000, 7).select(F.col("id").alias("id"))
    out = X.index_rows(spark, rows, work_dir=tmp_dir, bucket_rows=100).collect()
    pos = sorted((r["id"], r["pos"]) for r in out)
    assert [p for _, p in pos] == list(range(len(pos)))


def test_gram_skips_invalid_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 4.0]), (2, None), (3, [1.0, None]), (4, [1.0, 1.0, 1.0])]
    emb = spark.createDataFrame(rows, "id long, embedding array<float>")
    got = {(r["i"], r["j"]): r["value"] for r in X.gram(spark, emb, vec="embedding").collect()}
    assert got == {(0, 0): 5.0, (0, 1): 11.0, (1, 0): 11.0, (1, 1): 25.0, (4, 4): 3.0}


def test_blocks_of_gram_grow_with_the_rows():
    # Each block is sent once for every other one: with blocks of 512 rows that would be 200 times.
    assert X.large_block_size(100_000, 64) == 6250
    assert X.large_block_size(10_000_000, 64) * 64 * 8 == X.BLOCK_BYTES
    assert X.large_block_size(2000, 64) == 512


def test_gram_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(X, "BLOCK_ROWS", 4)
    rng = np.random.default_rng(4)
    vecs = {3 * n: rng.normal(size=2 if n % 3 else 5) for n in range(11)} | {100: np.zeros(0), 101: np.zeros(0)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vecs.items()], "id long, vec array<double>")
    got = {(r["i"], r["j"]): r["value"] for r in X.gram(spark, rows).collect()}
    want = {(i, j): float(v @ w) for i, v in vecs.items() for j, w in vecs.items() if len(v) == len(w)}
    assert got == pytest.approx(want)
    assert X.gram(spark, rows.where("id < 0")).count() == 0


def test_matrix_residuals_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(X, "BLOCK_ROWS", 2)
    rng = np.random.default_rng(5)
    ids = [1, 2, 4, 7, 9]
    w, wc, b, bc = rng.normal(size=(5, 4)), rng.normal(size=(5, 4)), rng.normal(size=5), rng.normal(size=5)
    model = spark.createDataFrame([(i, w[k].tolist(), wc[k].tolist(), float(b[k]), float(bc[k])) for k, i in enumerate(ids)],
                                  "id long, w array<double>, wc array<double>, b double, bc double")
    counts = {(1, 2): 100.0, (9, 1): 6.25, (7, 7): 400.0}  # of weight 1, 0.125 and 1
    entries = spark.createDataFrame([(*k, x) for k, x in counts.items()], "i long, j long, x double")
    got = {(r["i"], r["j"]): (r["r"], r["fr"]) for r in X.matrix_residuals(spark, model, entries).collect()}
    weights = {(1, 2): 1.0, (9, 1): 0.125, (7, 7): 1.0}
    assert len(got) == 25
    for k, i in enumerate(ids):
        for m, j in enumerate(ids):
            r = float(w[k] @ wc[m] + b[k] + bc[m]) - np.log(counts.get((i, j), 1.0))
            assert got[(i, j)] == pytest.approx((r, weights.get((i, j), 0.0) * r))


def test_dense_rows_fill_every_gap(spark):
    cells = [(1, 0, 9.0), (1, 3, 3.0), (1, 4, None), (1, 6, 6.0), (2, 8, 1.0), (3, 1, 1.0), (3, 7, 7.0)]
    rows = X.cells_to_rows(spark.createDataFrame(cells, "i long, j long, value double"), 7, col_base=1).collect()
    assert {r["id"]: r["vec"] for r in rows} == {
        1: [0.0, 0.0, 3.0, 0.0, 0.0, 6.0, 0.0], 2: [0.0] * 7, 3: [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 7.0]}


def test_repeated_vector_and_wrong_shapes(spark):
    bias = spark.createDataFrame([(1, 0.5), (4, -2.0)], "id long, value double")
    assert {tuple(r) for r in X.broadcast_vector(spark, bias).collect()} == {(1, 1, 0.5), (1, 4, -2.0), (4, 1, 0.5), (4, 4, -2.0)}
    model = spark.createDataFrame([(1, [1.0], [1.0], 0.0, None), (2, [1.0], None, 0.0, 0.0)],
                                  "id long, w array<double>, wc array<double>, b double, bc double")
    shapes = {r["name"]: (r["n_rows"], r["n_cols"], r["ok"]) for r in X.check_shape(model, 2).collect()}
    assert shapes == {"product": (2, 1, False), "word_bias": (2, 2, True), "context_bias": (2, 1, False)}


def _brute_neighbors(vecs, k):
    ids = np.array(sorted(vecs))
    V = np.array([vecs[i] for i in ids])
    norms = np.linalg.norm(V, axis=1)
    keep = norms > 0
    ids, V = ids[keep], V[keep] / norms[keep, None]
    sims = V @ V.T
    out = {}
    for a in range(len(ids)):
        cand = [(-sims[a, b], ids[b]) for b in range(len(ids)) if b != a]
        out[ids[a]] = [int(i) for _, i in sorted(cand)[:k]]
    return out


def test_exact_neighbors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = {i: [float(v) for v in rng.normal(size=4)] for i in range(1, 301)}
    vecs[17] = [0.0, 0.0, 0.0, 0.0]
    vecs[18] = list(vecs[19])
    df = spark.createDataFrame(list(vecs.items()), "id long, v array<double>")
    got = N.nearest_neighbors(spark, df, k=10, block_size=64).collect()
    by_id = {}
    for r in sorted(got, key=lambda r: (r["id"], r["rank"])):
        by_id.setdefault(r["id"], []).append(r["neighbor"])
    assert by_id == _brute_neighbors(vecs, 10)


def test_approx_neighbors_recall(spark):
    rng = np.random.default_rng(5)
    vecs = {i: [float(v) for v in rng.normal(size=4)] for i in range(1, 2001)}
    df = spark.createDataFrame(list(vecs.items()), "id long, v array<double>")
    exact = _brute_neighbors(vecs, 10)
    got = N.approx_nearest_neighbors(spark, df, k=10).collect()
    pairs = {(r["id"], r["neighbor"]) for r in got}
    truth = {(a, b) for a, bs in exact.items() for b in bs}
    assert len(pairs & truth) / len(truth) >= 0.9
    assert {r["id"] for r in got} == set(exact)
    assert all(r["id"] != r["neighbor"] for r in got)
    for r in got[:50]:
        u, v = np.array(vecs[r["id"]]), np.array(vecs[r["neighbor"]])
        assert math.isclose(r["cosine"], float(u @ v / np.linalg.norm(u) / np.linalg.norm(v)), rel_tol=1e-9)


DOCS = [
    (1, "The cat sat on the mat. The cat ate; the dog sat."),
    (2, "Dog and cat and DOG and cat, the end the end"),
    (3, "Éclair éclair ÉCLAIR éclair éclair mat mat mat mat mat"),
    (4, "one"),
    (5, ""),
]
