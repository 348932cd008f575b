"""Access to the tables of one data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Readers here only name columns; Catalyst
prunes the rest and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cofactor.session import is_dir

RECORDS = "cooc_records"
LINES = "cooc_lines"
SHARD_LOG = "shard_log"
VOCAB = "vocab"
SNAPSHOTS = "model_snapshots"
JUDGEMENTS = "word_judgements"
DOCUMENTS = "documents"
LINEITEM = "lineitem"
EMBEDDINGS = "embeddings"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source_path(tables_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """A path that the streaming file source accepts for a table.

    The file source lists a folder. A table stored as one file is addressed by a
    glob that matches only that file.
    """
    path = table_path(tables_dir, name)
    folder = is_dir(spark, path) if spark is not None else os.path.isdir(path)
    if folder:
        return path
    return path[:-len(".parquet")] + "[.]parquet"


def vocab_size(vocab: DataFrame) -> int:
    """V, the number of vocabulary rows; word ids run from 1 to V."""
    return vocab.count()
