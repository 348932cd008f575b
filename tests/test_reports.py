"""Queries without reference SQL: checked against brute force, exact round trips
or their stated bounds. Words and vectors below are made up for the tests."""

import math
import os
import unicodedata

import numpy as np
import pytest

from cofactor.operators import diagnostics as G
from cofactor.operators.entries import sample_entries
from cofactor.operators.model import id_range, init_model
from cofactor.plans import models
from cofactor.sources import records as R
from cofactor.sources import tables as T


def test_vocab_collisions(spark):
    composed = "caf" + unicodedata.normalize("NFC", "é")
    decomposed = "caf" + unicodedata.normalize("NFD", "é")
    vocab = spark.createDataFrame(
        [(1, "tines", 9), (2, "Tines", 8), (3, composed, 7), (4, decomposed, 6), (5, " tines ", 5), (6, "other", 4)],
        "id long, word string, freq long")
    got = {r["form"]: (r["n"], r["ids"], r["words"]) for r in G.vocab_collisions(vocab).collect()}
    assert got == {"tines": (3, [1, 2, 5], ["tines", "Tines", " tines "]),
                   composed: (2, [3, 4], [composed, decomposed])}


def test_exported_lines_read_back_exactly(spark, data_root):
    out = models.exported_vectors(spark, f"{data_root}/sf0.001").collect()
    assert out
    for r in out[:200]:
        parts = r["line"].split(" ")
        assert " ".join(parts[:-4]) == r["word"]
        assert [float(p) for p in parts[-4:]] == list(r["vec"])


def test_resumed_runs_continue_each_run(spark, data_root):
    got = models.resumed_runs(spark, f"{data_root}/sf0.01").collect()
    snaps = T.read_table(spark, f"{data_root}/sf0.01", T.SNAPSHOTS)
    latest = {r["run_id"]: r["iteration"] for r in models.resumable_snapshots(spark, f"{data_root}/sf0.01").collect()}
    expected = {(run, it) for run, last in latest.items() for it in range(last + 1, 4)}
    assert {(r["run_id"], r["iteration"]) for r in got} == expected
    assert all(math.isfinite(r["cost"]) and r["cost"] > 0 for r in got)
    runs = os.path.join(spark.conf.get("spark.checkpoint.dir"), "runs")
    newest = max((os.path.join(runs, d) for d in os.listdir(runs) if d.startswith("resume-")), key=os.path.getmtime)
    saved = spark.read.parquet(os.path.join(newest, "run=*", "snapshots"))
    assert {(r["run_id"], r["iteration"]) for r in saved.select("run_id", "iteration").distinct().collect()} >= expected
    assert snaps.count() == T.read_table(spark, f"{data_root}/sf0.01", T.SNAPSHOTS).count()


def test_count_quantiles_within_rank_bound(spark):
    rng = np.random.default_rng(11)
    xs = [float(v) for v in rng.lognormal(0, 2, size=50000)]
    entries = spark.createDataFrame([(k, k, x) for k, x in enumerate(xs)], "i long, j long, x double")
    got = {r["p"]: r["value"] for r in G.count_quantiles(entries).collect()}
    s = sorted(xs)
    n = len(s)
    for p, v in got.items():
        lo = s[max(0, math.ceil((p - 0.001) * n) - 1)]
        hi = s[min(n - 1, math.ceil((p + 0.001) * n) - 1)]
        assert lo <= v <= hi
    assert [got[p] for p in sorted(got)] == sorted(got.values())


def test_sample_grows_with_fraction(spark, data_root):
    recs = T.read_table(spark, f"{data_root}/sf0.001", T.RECORDS)
    entries = R.to_entries(recs, 300)
    small = {(r["i"], r["j"]) for r in sample_entries(entries, 0.01).collect()}
    large = {(r["i"], r["j"]) for r in sample_entries(entries.repartition(5), 0.05).collect()}
    assert small and small <= large


def test_entry_plan_pushes_filters_and_prunes(spark, data_root):
    recs = T.read_table(spark, f"{data_root}/sf0.001", T.RECORDS)
    plan = R.to_entries(recs, 300)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(x), GreaterThan(x,0.0)" in plan
    scored = G.weight_cap_share(R.to_entries(recs, 300))
    assert "ReadSchema: struct<shard:string,rec:bigint,i:bigint,j:bigint,x:double>" in \
        scored._jdf.queryExecution().executedPlan().toString()
    shards = recs.select("shard").distinct()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<shard:string>" in shards
