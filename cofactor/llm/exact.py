"""Exact de-duplication with frequent texts removed before the shuffle.

Two texts are equal when they are identical after deleting every character of
``[\\x20\\x09-\\x0D]``. Of equal texts the row with the most code points in the
original text stays; ties go to the smallest ``doc_id``.

A text copied millions of times would send all its rows to one task. So a
Misra-Gries summary per partition, merged into one of at most ``counters``
digests, first names every digest that can hold more than one in ``counters`` of
all rows. Their exact counts are then taken with a map-side aggregate, and the
winners found, at most ``counters`` small rows, are broadcast: those groups are
settled without a shuffle. The remaining digests, each below that share, are
grouped by an ordinary shuffle of narrow rows.

Defined cases: a null text counts as empty; all texts without other characters
are equal. Rows that repeat a ``doc_id`` count as rows of their own in
``group_size`` and are kept or dropped together. A null ``doc_id`` loses every tie;
a group with no other id has a null ``keep_id`` and keeps its rows.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cofactor.session import new_run_dir, write_table
from cofactor.sources.tables import DOCUMENTS, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANKS = r"[\x20\x09-\x0D]+"
COUNTERS = 1000


def text_digests(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, n_chars, digest)``: the length of each original text and the SHA-256
    of the text without blanks."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.col(doc_id).alias("doc_id"), F.char_length(whole).alias("n_chars"),
                            F.unhex(F.sha2(F.regexp_replace(whole, BLANKS, "").cast("binary"), 256)).alias("digest"))


def _summaries(counters: int):
    """Misra-Gries over the batches of one partition: at most ``counters`` keys remain."""
    def run(batches):
        held = pd.Series(dtype="int64")
        for pdf in batches:
            held = held.add(pdf["digest"].value_counts(), fill_value=0)
            if len(held) > counters:
                held = held - held.nlargest(counters + 1).iloc[-1]
                held = held[held > 0]
        yield pd.DataFrame({"digest": held.index.to_numpy(object), "n": held.to_numpy("int64")})
    return run


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them every one with more than one in
    ``counters + 1`` of all rows. Merging keeps the guarantee: the summaries are added
    and the next largest sum is taken from all."""
    merged = digests.select("digest").mapInPandas(_summaries(counters), "digest binary, n long").groupBy(
        "digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters + 1)
    ranked = merged.agg(F.collect_list("n").alias("ns"), F.collect_list("digest").alias("all"))
    floor = F.when(F.size("ns") > counters, F.array_min("ns")).otherwise(0)
    return ranked.select(F.explode(F.arrays_zip("ns", "all")).alias("e"), floor.alias("floor")).where(
        F.col("e.ns") > F.col("floor")).select(F.col("e.all").alias("digest"))


def exact_groups(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 counters: int = COUNTERS, work_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``."""
    spark = documents.sparkSession
    work = work_dir or new_run_dir(spark, "exact-copies")
    digests = write_table(text_digests(documents, text, doc_id), os.path.join(work, "digests"))
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("neg")))
    size = F.count(F.lit(1))

    candidates = frequent_digests(digests, counters)
    winners = write_table(
        digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(
            best.alias("best"), size.alias("group_size")), os.path.join(work, "frequent"))
    settled = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti").withColumns(
        {"best": best.over(same), "group_size": size.over(same)})
    keep_id = -F.col("best.neg")
    return settled.unionByName(rest).select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which equal document stays and how many there are."""
    groups = exact_groups(read_table(spark, tables_dir, DOCUMENTS))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS h
  FROM documents),
g AS (
  SELECT h, count(*) AS group_size, arg_min(doc_id, (-n, doc_id)) AS keep_id FROM d GROUP BY h)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, h AS text_sha256 FROM d JOIN g USING (h)
"""
