"""Streaming jobs across several micro-batches and a restart, and the shape of
the training plan. Shard names and counts are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import assert_same_rows
from cofactor.operators.model import id_range, init_model
from cofactor.operators.optimizer import step
from cofactor.sources import lines as L
from cofactor.sources import records as R
from cofactor.streaming import lines as SL
from cofactor.streaming import records as SR


def write_parts(spark, rows, schema, folder, n_parts):
    """Write ``rows`` as ``n_parts`` separate Parquet files, one per micro-batch."""
    os.makedirs(folder, exist_ok=True)
    for k in range(n_parts):
        spark.createDataFrame(rows[k::n_parts], schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{k}"))
    return [os.path.join(folder, f"part{k}") for k in range(n_parts)]


def stage(paths, target):
    """Move finished part folders' files into the streamed folder, one group at a time."""
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(target, f"{os.path.basename(p)}-{name}"))


def test_streamed_entries_survive_restart(spark, tmp_dir):
    rows = [(f"s{k % 5}.bin", k, 1 + k % 3, 1 + (k * 7) % 4, float(k % 4)) for k in range(200)]
    rows += [("bad.bin", 0, None, 1, 1.0), ("bad.bin", 1, 1, 2, float("nan"))]
    recs = spark.createDataFrame(rows, SR.RECORD_SCHEMA)
    # Every record also arrives a second time, in another part.
    parts = write_parts(spark, rows + rows[::-1], SR.RECORD_SCHEMA, os.path.join(tmp_dir, "parts"), 4)
    source, state = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state")
    stage(parts[:2], source)
    SR.run_entries_stream(spark, source, state, 4, max_files_per_trigger=1)
    stage(parts[2:], source)
    got = SR.run_entries_stream(spark, source, state, 4, max_files_per_trigger=1)
    expected = {(r["i"], r["j"]): r["x"] for r in R.to_entries(recs, 4).collect()}
    assert {(r["i"], r["j"]): r["x"] for r in got.collect()} == expected
    bad = spark.read.parquet(os.path.join(state, "quarantine")).collect()
    assert sorted((r["shard"], r["rec"], r["reason"]) for r in bad) == [("bad.bin", 0, "null_id"),
                                                                         ("bad.bin", 1, "bad_count")]


def test_counted_records_are_kept_as_ranges():
    ranges = SR.with_numbers(np.zeros((0, 2), np.int64), np.array([4, 0, 1, 2, 9]))
    assert ranges.tolist() == [[0, 2], [4, 4], [9, 9]]
    assert SR.with_numbers(ranges, np.array([3, 8])).tolist() == [[0, 4], [8, 9]]


def test_streamed_lines_once_each(spark, tmp_dir):
    texts = ["1 2 0.5", "2 3 1e1", "x y z", "", "4 5 NaN", "1\t2\t3"]
    rows = [(f"t{k % 3}.txt", k, texts[k % len(texts)]) for k in range(60)]
    lines = spark.createDataFrame(rows, SL.LINE_SCHEMA)
    parts = write_parts(spark, rows + rows[::-1], SL.LINE_SCHEMA, os.path.join(tmp_dir, "parts"), 3)
    source, state = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state")
    stage(parts[:1], source)
    SL.run_lines_stream(spark, source, state, max_files_per_trigger=1)
    stage(parts[1:], source)
    got = SL.run_lines_stream(spark, source, state, max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in L.read_count_lines(lines).collect()])
    bad = spark.read.parquet(os.path.join(state, "quarantine")).select("shard", "line_no").collect()
    assert len(bad) == len({(s, n) for s, n, t in rows if t in ("x y z", "1\t2\t3")})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_step_plan(spark):
    entries = spark.createDataFrame([(1, 2, 3.0), (2, 1, 1.0)], "i long, j long, x double")
    plan = _plan(step(entries, init_model(id_range(spark, 3)), 3, keep_cost=True))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_hot_pair_is_combined_before_its_shuffle(spark):
    """A third of all records on one pair: the sum runs map-side first, and the
    de-duplication shuffle is keyed by record, not by pair."""
    from cofactor.sources.records import to_entries

    n = 30000
    recs = spark.range(n).select(
        F.concat(F.lit("s"), (F.col("id") % 50).cast("string"), F.lit(".bin")).alias("shard"),
        F.col("id").alias("rec"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 1).cast("long").alias("i"),
        F.when(F.col("id") % 3 == 0, F.lit(2)).otherwise(F.col("id") % 89 + 1).cast("long").alias("j"),
        F.lit(0.5).alias("x"))
    entries = to_entries(recs.unionByName(recs), 100)
    plan = _plan(entries)
    assert "partial_sum" in plan
    assert "hashpartitioning(shard" in plan
    hot = entries.where((F.col("i") == 1) & (F.col("j") == 2)).first()["x"]
    assert hot == 0.5 * (n // 3 + sum(1 for k in range(n) if k % 3 and k % 97 + 1 == 1 and k % 89 + 1 == 2))
    assert abs(entries.agg(F.sum("x")).first()[0] - 0.5 * n) < 1e-6
