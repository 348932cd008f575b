"""Bounded random samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``(text, label)`` of at most ``per_label`` documents for each label.

    ``labels`` holds ``(doc_id, label)``; rows without either are left out. The documents
    with the smallest hash of their id are taken, so the sample depends neither on order
    nor on partitioning. Ids are ranked before any text is read.
    """
    rank = Window.partitionBy("label").orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id")
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).dropDuplicates(["doc_id"]).withColumn(
        "rank", F.row_number().over(rank)).where(F.col("rank") <= per_label).select(F.col("doc_id").alias("id"), "label")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "label")
