"""Inputs shared by the jobs of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofactor.operators.snapshots import current_model
from cofactor.sources import tables as T
from cofactor.sources.records import to_entries


def vocab_size(spark: SparkSession, tables_dir: str) -> int:
    """V, the number of vocabulary rows of the data folder."""
    return T.vocab_size(T.read_table(spark, tables_dir, T.VOCAB))


def record_entries(spark: SparkSession, tables_dir: str, n_ids: int) -> DataFrame:
    """Entries of the binary shard records, validated against ids 1..n_ids."""
    return to_entries(T.read_table(spark, tables_dir, T.RECORDS), n_ids)


def model_of(spark: SparkSession, tables_dir: str, n_ids: int) -> DataFrame:
    """The current model M of the saved snapshots."""
    return current_model(T.read_table(spark, tables_dir, T.SNAPSHOTS), n_ids)
