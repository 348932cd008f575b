"""Daily retraining, unsound snapshots, similarity of odd models and document vectors, against values worked out here."""

import datetime as dt

import pytest
from pyspark.sql import Row

from cofactor.operators import diagnostics, snapshots
from cofactor.operators.model import id_range, init_model

DAY = dt.datetime(2026, 3, 2, 9)


class Saved:
    """A model that was worked out by hand, to start from."""

    def __init__(self, parameters):
        self.rows = [Row(id=i, **values) for i, values in parameters.items()]

    def collect(self):
        return self.rows


def snapshot_row(run, totals, acc_b=1.0, acc_bc=1.0, w=(1.0, 0.0, 0.0, 0.0), i=1):
    return run, 1, i, list(w), [0.0] * 4, 0.0, 0.0, totals, totals, acc_b, acc_bc, DAY


SCHEMA = ("run_id long, iteration int, id long, w array<double>, wc array<double>, b double, bc double, acc_w array<double>, "
          "acc_wc array<double>, acc_b double, acc_bc double, saved_at timestamp")


def test_snapshots_with_unsound_totals_are_not_complete(spark):
    nan = float("nan")
    rows = [snapshot_row(1, [1.0] * 4), snapshot_row(2, [1.0] * 4, acc_b=nan), snapshot_row(3, [1.0] * 4, acc_bc=-3.0),
            snapshot_row(4, [1.0, 1.0, 1.0, 0.25]), snapshot_row(5, None, None, None), snapshot_row(6, [1.0] * 4, acc_b=None), snapshot_row(7, [1.0] * 3)]
    complete = snapshots.complete_snapshots(spark.createDataFrame(rows, SCHEMA), 1)
    assert sorted(r.run_id for r in complete.collect()) == [1, 5]


def test_repeated_rows_are_compared_without_passing_vectors_between_tasks(spark):
    ones, tiny = [1.0] * 4, 1.0 + 2 ** -52
    rows = [snapshot_row(1, ones), snapshot_row(1, ones), snapshot_row(2, ones), snapshot_row(2, ones, w=(tiny, 0.0, 0.0, 0.0)),
            snapshot_row(3, ones), snapshot_row(3, None, None, None), snapshot_row(4, ones), snapshot_row(4, ones, w=(1.0, -0.0, 0.0, 0.0)),
            snapshot_row(5, ones, w=(1.0, 0.0, 2.0, 0.0)), snapshot_row(5, ones, w=(1.0, 2.0, 0.0, 0.0))]
    versions = snapshots.id_versions(spark.createDataFrame(rows, SCHEMA))
    assert {r.run_id: r.ok for r in versions.collect()} == {1: True, 2: False, 3: False, 4: True, 5: False}
    assert "SortAggregate" not in versions._jdf.queryExecution().executedPlan().toString()


def test_similarity_of_snapshots_without_pairs_or_with_zero_vectors(spark):
    vectors = {1: (1.0, 0.0, 0.0, 0.0), 2: (1.0, 1.0, 0.0, 0.0), 3: (0.0, 1.0, 0.0, 0.0), 4: (0.0,) * 4}
    models = spark.createDataFrame([snapshot_row(1, None, w=w, i=i) for i, w in vectors.items()], SCHEMA)
    score = lambda pairs: tuple(diagnostics.similarity_eval(spark.createDataFrame(pairs, "a long, b long, score double"), models).first())
    assert score([]) == (1, 1, 0, None)
    assert score([(1, 2, 5.0)]) == (1, 1, 1, None)
    assert score([(1, 2, 5.0), (1, 3, 1.0), (1, 4, 9.0)]) == (1, 1, 2, pytest.approx(1.0))
