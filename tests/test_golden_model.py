"""A four-word model with hand-checked values: forward pass, one step of each
rule, three-iteration histories and the matrix views.

The entries are asymmetric, include a diagonal pair and counts below 1, at 1,
at the cap and above it; id 4 has no entries.
"""

import os

import pytest
from pyspark.sql import functions as F

from compare import close
from cofactor.operators import matrix as X
from cofactor.operators import objective as O
from cofactor.operators import optimizer as P
from cofactor.operators.entries import symmetrize_pairs

MODEL = [
    (1, [0.1, 0.2], [0.2, 0.1], 0.1, 0.0),
    (2, [0.3, -0.1], [-0.3, 0.2], 0.0, 0.2),
    (3, [-0.2, 0.4], [0.4, 0.3], -0.1, 0.05),
    (4, [0.5, 0.5], [-0.1, 0.6], 0.0, 0.0),
]
ENTRIES = [(1, 2, 10.0), (1, 3, 100.0), (2, 1, 1.0), (2, 2, 0.5), (3, 2, 250.0)]
TOL = 1e-6


@pytest.fixture()
def model(spark):
    rows = [(i, w, wc, b, bc, [1.0, 1.0], [1.0, 1.0], 1.0, 1.0) for i, w, wc, b, bc in MODEL]
    return spark.createDataFrame(rows, "id long, w array<double>, wc array<double>, b double, bc double, "
                                       "acc_w array<double>, acc_wc array<double>, acc_b double, acc_bc double")


@pytest.fixture()
def entries(spark):
    return spark.createDataFrame(ENTRIES, "i long, j long, x double")


def by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_forward_pass(entries, model):
    rows = by_key(O.forward(entries, model, 4, d=2).collect(), "i", "j")
    expected = {
        (1, 2): (0.177828, 0.31, -1.992585, -0.354337, 0.353024),
        (1, 3): (1.0, 0.25, -4.355170, -4.355170, 9.483754),
        (2, 1): (0.031623, 0.05, 0.050000, 0.001581, 0.000040),
        (2, 2): (0.018803, 0.09, 0.783147, 0.014726, 0.005766),
        (3, 2): (1.0, 0.24, -5.281461, -5.281461, 13.946915),
    }
    assert set(rows) == set(expected)
    for k, (f, s, r, g, cost) in expected.items():
        got = rows[k]
        for a, b in ((got["f"], f), (got["s"], s), (got["r"], r), (got["g"], g), (got["cost"], cost)):
            assert abs(a - b) < TOL, (k, a, b)


PER_ENTRY = {
    1: ([0.181788, 0.268871], [0.199976, 0.100008], 0.335475, -0.000079, [1.007615, 1.004280], [1.0, 1.0], 1.047733, 1.0),
    2: ([0.300205, -0.100155], [-0.351264, 0.309246], -0.000815, 0.481054, [1.0, 1.0], [1.002793, 1.011170], 1.000001, 1.070049),
    3: ([-0.279222, 0.452815], [0.421776, 0.343552], 0.164073, 0.267759, [1.006276, 1.002789], [1.000474, 1.001897], 1.069735, 1.047419),
    4: ([0.5, 0.5], [-0.1, 0.6], 0.0, 0.0, [1.0, 1.0], [1.0, 1.0], 1.0, 1.0),
}
BATCH = {
    1: ([0.142660, 0.240461], [0.199976, 0.100008], 0.148910, -0.000079, [3.675733, 2.897282], [1.0, 1.0], 23.179461, 1.000002),
    2: ([0.300205, -0.100155], [-0.335794, 0.245464], -0.000815, 0.249227, [1.000017, 1.000010], [2.051191, 5.773895], 1.000266, 32.596458),
    3: ([-0.242283, 0.436310], [0.419965, 0.332840], -0.050873, 0.098732, [3.510445, 2.115753], [1.189675, 1.758700], 28.893829, 19.967507),
    4: ([0.5, 0.5], [-0.1, 0.6], 0.0, 0.0, [1.0, 1.0], [1.0, 1.0], 1.0, 1.0),
}
COLS = ["w", "wc", "b", "bc", "acc_w", "acc_wc", "acc_b", "acc_bc"]


@pytest.mark.parametrize("rule,expected", [("per_entry", PER_ENTRY), ("batch", BATCH)])
def test_one_step(entries, model, rule, expected):
    rows = by_key(P.step(entries, model, 4, rule=rule, d=2).collect(), "id")
    assert sorted(k[0] for k in rows) == [1, 2, 3, 4]
    for i, values in expected.items():
        for c, v in zip(COLS, values):
            assert close(rows[(i,)][c], v, rel=0, abs_=TOL), (rule, i, c, rows[(i,)][c], v)


def test_word_context_product(spark, model):
    w = model.select("id", F.col("w").alias("vec"))
    wc = model.select("id", F.col("wc").alias("vec"))
    rows = by_key(X.matmul(spark, w, wc, d=2).collect(), "i", "j")
    expected = [[0.04, 0.01, 0.10, 0.11], [0.05, -0.11, 0.09, -0.09], [0.00, 0.14, 0.04, 0.26],
                [0.15, -0.05, 0.35, 0.25]]
    assert len(rows) == 16
    for i in range(4):
        for j in range(4):
            assert abs(rows[(i + 1, j + 1)]["value"] - expected[i][j]) < 1e-12


def test_mirrored_pairs_keep_duplicates(entries):
    rows = [tuple(r) for r in symmetrize_pairs(entries).collect()]
    assert len(rows) == 10
    for pair in [(1, 2), (2, 1), (2, 2)]:
        assert rows.count(pair) == 2


def test_vector_elementwise_pairs_by_id(spark):
    a = spark.createDataFrame([(2, 2.0), (1, 1.0)], "id long, value double")
    b = spark.createDataFrame([(1, 3.0), (2, 4.0)], "id long, value double")
    prod = dict(X.vector_elementwise(a, b, "product").collect())
    total = dict(X.vector_elementwise(a, b, "sum").collect())
    assert prod == {1: 3.0, 2: 8.0} and total == {1: 4.0, 2: 6.0}


def test_gradient_matches_finite_differences(spark, entries, model):
    """The summed gradient of each parameter equals the central difference of the cost."""
    sums = by_key(P.gradient_sums(O.forward(entries, model, 4, d=2), d=2).collect(), "id")
    base = {r["id"]: r for r in model.collect()}
    eps = 1e-6

    def cost_with(i, col, k, delta):
        rows = []
        for r in base.values():
            w, wc, b, bc = list(r["w"]), list(r["wc"]), r["b"], r["bc"]
            if r["id"] == i:
                if col == "w":
                    w[k] += delta
                elif col == "wc":
                    wc[k] += delta
                elif col == "b":
                    b += delta
                else:
                    bc += delta
            rows.append((r["id"], w, wc, b, bc, [1.0, 1.0], [1.0, 1.0], 1.0, 1.0))
        m = spark.createDataFrame(rows, model.schema)
        return O.total_cost(entries, m, 4, d=2).first()["cost"]

    checks = [(1, "w", 0, "gw0"), (1, "w", 1, "gw1"), (2, "wc", 0, "gwc0"), (3, "b", 0, "gb"), (2, "bc", 0, "gbc")]
    for i, col, k, name in checks:
        numeric = (cost_with(i, col, k, eps) - cost_with(i, col, k, -eps)) / (2 * eps)
        assert abs(numeric - sums[(i,)][name]) < 1e-5, (i, col, k, numeric, sums[(i,)][name])
