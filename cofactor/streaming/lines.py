"""Streaming ingestion of text shard lines into a typed records table.

One query: non-empty lines are de-duplicated on ``(shard, line_no)`` by
streaming state, then each micro-batch is split into well-formed records and
malformed lines. Both halves are written under ``epoch=<batch id>`` folders,
overwriting a replayed epoch, so every line lands exactly once in one of the
two tables, across micro-batches and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.session import new_run_dir, path_exists
from cofactor.sources import tables as T
from cofactor.sources.lines import malformed_reason, parse_line

LINE_SCHEMA = "shard string, line_no long, line string"


def start_lines_stream(spark: SparkSession, source: str, state_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = (reader.parquet(source).where(F.col("line") != "")
             .dropDuplicates(["shard", "line_no"]))
    records_dir = os.path.join(state_dir, "records")
    quarantine_dir = os.path.join(state_dir, "quarantine")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        parsed = batch.select("shard", "line_no", "line", parse_line("line").alias("p")).cache()
        parsed.where(F.col("p").isNotNull()).select("shard", "line_no", "p.i", "p.j", "p.x").write.mode(
            "overwrite").parquet(os.path.join(records_dir, f"epoch={epoch}"))
        parsed.where(F.col("p").isNull()).select("shard", "line_no", "line",
                                                 malformed_reason("line").alias("reason")).write.mode(
            "overwrite").parquet(os.path.join(quarantine_dir, f"epoch={epoch}"))
        parsed.unpersist()

    w = lines.writeStream.outputMode("append").foreachBatch(write_batch).option(
        "checkpointLocation", os.path.join(state_dir, "_checkpoints", "lines"))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_streamed_records(spark: SparkSession, state_dir: str) -> DataFrame:
    path = os.path.join(state_dir, "records")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "shard string, line_no long, i long, j long, x double")
    return spark.read.parquet(path).select("shard", "line_no", "i", "j", "x")


def run_lines_stream(spark: SparkSession, source: str, state_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    start_lines_stream(spark, source, state_dir, max_files_per_trigger).awaitTermination()
    return read_streamed_records(spark, state_dir)


def streamed_line_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = new_run_dir(spark, "stream-lines")
    return run_lines_stream(spark, T.stream_source_path(tables_dir, T.LINES, spark), state)
