"""Streaming ingestion of binary shard records into the entries table.

Two queries read the same record stream:

- **entries**: valid records with a positive count, each ``(shard, rec)`` once.
  Streaming state remembers which record numbers of a shard were counted, as ranges,
  so copies arriving in different micro-batches, or after a restart, add nothing, and
  the state is small however many records there are. Each micro-batch's new counts are
  summed per ``(i, j)`` and written to ``added/epoch=<batch id>``, overwriting that epoch if it is
  replayed, so the sink is idempotent. The entries table is the sum of every pair
  over all epochs (:func:`read_streamed_entries`).
- **quarantine**: invalid records, once per ``(shard, rec)``, appended to a
  Parquet file sink, which is exactly-once by its own log.

Progress and state live under the checkpoint folder, so a stopped job resumes
where it stopped.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cofactor.plans.common import vocab_size
from cofactor.session import new_run_dir, path_exists
from cofactor.sources import tables as T
from cofactor.sources.records import record_problem

# Functions of this module run in Python workers; they travel by value, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = "shard string, rec long, i long, j long, x double"
PART_RECORDS = 1 << 20  # record numbers of a shard that are remembered together
NO_NUMBER = -(1 << 63)  # stands for a missing record number


def record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def with_numbers(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``ranges``, rows of first and last number, with more ``numbers``; ascending and as few as possible."""
    every = np.concatenate([ranges, np.column_stack([numbers, numbers])])
    every = every[np.argsort(every[:, 0])]
    starts = np.flatnonzero(np.append(True, every[1:, 0] != every[:-1, 1] + 1))
    return np.column_stack([every[starts, 0], every[np.append(starts[1:], len(every)) - 1, 1]])


def _uncounted(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The records of a shard that were not counted before."""
    counted = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for records in batches:
        records = records.drop_duplicates("rec")
        numbers = records["rec"].to_numpy(np.int64)
        at = np.searchsorted(counted[:, 0], numbers, side="right")
        new = (at == 0) | (numbers > np.append(NO_NUMBER, counted[:, 1])[at])
        if new.any():
            counted = with_numbers(counted, numbers[new])
            yield records.loc[new, ["i", "j", "x"]]
    state.update((counted.tobytes(),))


def start_entries_stream(spark: SparkSession, source: str, state_dir: str, n_ids: int,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start both queries; returns them. ``available_now`` processes what is there and stops."""
    stream = record_stream(spark, source, max_files_per_trigger)
    problem = record_problem(n_ids)
    valid = stream.where(problem.isNull() & (F.col("x") > 0)).select(
        "shard", F.floor(F.col("rec") / PART_RECORDS).alias("part"), F.coalesce("rec", F.lit(NO_NUMBER)).alias("rec"), "i", "j", "x")
    new = valid.groupBy("shard", "part").applyInPandasWithState(
        _uncounted, "i long, j long, x double", "counted binary", "append", GroupStateTimeout.NoTimeout)
    added = os.path.join(state_dir, "added")

    def write_added(batch: DataFrame, epoch: int) -> None:
        batch.groupBy("i", "j").agg(F.sum("x").alias("x")).write.mode("overwrite").parquet(os.path.join(added, f"epoch={epoch}"))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w

    q1 = trig(new.writeStream.outputMode("append").foreachBatch(write_added)
              .option("checkpointLocation", os.path.join(state_dir, "_checkpoints", "entries"))).start()
    bad = (stream.withColumn("reason", problem).where(F.col("reason").isNotNull())
           .dropDuplicates(["shard", "rec"]))
    q2 = trig(bad.writeStream.outputMode("append").format("parquet")
              .option("path", os.path.join(state_dir, "quarantine"))
              .option("checkpointLocation", os.path.join(state_dir, "_checkpoints", "quarantine"))).start()
    return [q1, q2]


def read_streamed_entries(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current entries table: every pair's counts of all epochs."""
    added = os.path.join(state_dir, "added")
    if not path_exists(spark, added):
        return spark.createDataFrame([], "i long, j long, x double")
    return spark.read.parquet(added).groupBy("i", "j").agg(F.sum("x").alias("x"))


def run_entries_stream(spark: SparkSession, source: str, state_dir: str, n_ids: int,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available at ``source``, stop, and return the entries table."""
    for q in start_entries_stream(spark, source, state_dir, n_ids, max_files_per_trigger):
        q.awaitTermination()
    return read_streamed_entries(spark, state_dir)


def streamed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the binary records of ``tables_dir`` into a fresh entries table."""
    state = new_run_dir(spark, "stream-entries")
    n = vocab_size(spark, tables_dir)
    return run_entries_stream(spark, T.stream_source_path(tables_dir, T.RECORDS, spark), state, n)
