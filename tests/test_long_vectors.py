"""Training with vectors of any length, held-out pairs and runs that stopped, against NumPy."""

import math
import os

import numpy as np
import pytest

from cofactor.operators import long_vectors, optimizer
from cofactor.operators.model import id_range, init_model

ROWS = [(1, 2, 3.0), (2, 1, 3.0), (1, 1, 150.0), (3, 1, 0.5), (2, 3, 12.0), (5, 2, 1.0)]


def by_hand(model, rows, iterations, held=()):
    """Models and mean costs of diagonal AdaGrad, entry by entry."""
    p = {r.id: {c: np.array(r[c], float) for c in ("w", "wc", "b", "bc", "acc_w", "acc_wc", "acc_b", "acc_bc")} for r in model.collect()}
    costs = []
    for k in range(iterations + 1):
        g = {i: {c: np.zeros_like(v[c]) for c in ("w", "wc", "b", "bc")} for i, v in p.items()}
        cost = [0.0, 0.0]
        for i, j, x in rows:
            r = p[i]["w"] @ p[j]["wc"] + p[i]["b"] + p[j]["bc"] - math.log(x)
            f = min(1.0, (x / 100) ** 0.75)
            cost[(i, j) in held] += 0.5 * f * r * r
            if (i, j) not in held:
                g[i]["w"] += f * r * p[j]["wc"]
                g[j]["wc"] += f * r * p[i]["w"]
                g[i]["b"] += f * r
                g[j]["bc"] += f * r
        costs.append(cost)
        if k < iterations:
            for i, v in p.items():
                for c in ("w", "wc", "b", "bc"):
                    v[f"acc_{c}"] = v[f"acc_{c}"] + g[i][c] ** 2
                    v[c] = v[c] - 0.05 * g[i][c] / np.sqrt(v[f"acc_{c}"])
    return p, costs


def test_whole_arrays_and_single_columns_agree(spark):
    entries = spark.createDataFrame(ROWS, "i long, j long, x double")
    model = init_model(id_range(spark, 5))
    whole = {r.id: r for r in long_vectors.long_step(entries, model, 5, 4, keep_cost=True).collect()}
    for r in optimizer.step(entries, model, 5, keep_cost=True).collect():
        for c in ("w", "wc", "b", "bc", "acc_w", "acc_wc", "acc_b", "acc_bc", "cost"):
            assert np.array(whole[r.id][c]) == pytest.approx(np.array(r[c]))


def test_packed_models_are_broadcast_where_their_rows_would_not_fit(spark, capsys):
    n = 1000
    settings = {"spark.cofactor.broadcastBytes": 48 * n, "spark.sql.autoBroadcastJoinThreshold": -1}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        cells = long_vectors.entry_cells(spark.createDataFrame(ROWS, "i long, j long, x double"), 2)
        long_vectors.gradient_sums(cells, init_model(id_range(spark, n)), n, 2, 4).explain()
    finally:
        for name in settings:
            spark.conf.unset(name)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_entries_reach_their_cells_in_few_rows(spark, monkeypatch):
    monkeypatch.setattr(long_vectors, "DEALT_ENTRIES", 50)
    entries = [(i, j, i / 7 + j, (i + j) % 5 == 0) for i in range(1, 30) for j in range(-3, 12)]
    cells = long_vectors.entry_cells(spark.createDataFrame(entries, "i long, j long, x double, held boolean").repartition(3), 3).collect()
    # Slices of a task's entries are merged: a cell is one row.
    assert len({(c["row"], c["column"]) for c in cells}) == len(cells) == 9
    got = []
    for c in cells:
        columns = [np.frombuffer(c[name], kind).tolist() for name, kind in (("i", "i8"), ("j", "i8"), ("x", "f8"), ("held", "?"))]
        rows = list(zip(*columns))
        assert rows == sorted(rows)
        got += rows
    assert sorted(got) == sorted(entries)


def test_millions_of_entries_need_few_blocks():
    # What a step shuffles is the model once for each block.
    assert long_vectors.block_count(64_000_000, 300_000, 4) <= 4
