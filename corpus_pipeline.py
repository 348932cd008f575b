"""Prepare documents for training: filter, de-duplicate, redact and pack them.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written as
Parquet and read again as the next stage's documents, so a lost executor or a
stopped run costs one stage at most. All stages but the last return the columns of
``documents``; the last says where each piece of a document lies in which sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.llm import lines, near, packing, secrets, toxicity
from cofactor.session import new_run_dir, write_table
from cofactor.sources.tables import DOCUMENTS, read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where a stage has changed it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    everything = read_table(spark, tables_dir, DOCUMENTS)
    model = toxicity.train(everything, toxicity.training_labels(spark, tables_dir))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that a document with a smaller id has too; copies of which nothing is left go. The first and last
    lines of private keys stay: by them the keys are found and redacted."""
    return _measured(lines.without_repeated_lines(docs, spared=f"{secrets.KEY_BEGIN}|{secrets.KEY_END}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with each secret replaced by its kind."""
    return _measured(secrets.redact(docs, os.path.join(new_run_dir(spark, "secret-ledger"), "findings")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, from the ``documents`` table."""
    work = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, DOCUMENTS)
    for n, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), os.path.join(work, f"stage={n}"))
    return docs
