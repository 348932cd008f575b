"""Incremental maintenance of the entries table as shard deliveries land.

State lives in one folder as numbered versions. Version ``n`` holds the
complete entries table after its merges and the ledger of every shard merged so
far; it counts only once its ``_COMMITTED`` marker exists, which is written
last. A restart reads the newest committed version and carries on, so a crash
in the middle of a merge neither loses nor double-counts a delivery.

A merge takes the next group of deliveries in ``written_at`` order, drops the
shards already in the ledger (an anti join), sums their valid records per
``(i, j)`` and adds them to the previous table (a union and a sum). Without a
table format that supports ``MERGE`` in place, each version is rewritten whole,
so deliveries are merged in groups (by default one counting day each) to
amortise that rewrite.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.session import list_names, path_exists, write_table
from cofactor.sources.records import RECORD_COLUMNS, quarantine_records, to_entries

MARKER = "_COMMITTED"


def _version_dir(state_dir: str, n: int) -> str:
    return os.path.join(state_dir, f"v={n:08d}")


def committed_version(spark: SparkSession, state_dir: str) -> int:
    """The newest committed version, 0 when there is none."""
    best = 0
    for name in list_names(spark, state_dir):
        if name.startswith("v=") and path_exists(spark, os.path.join(state_dir, name, MARKER)):
            best = max(best, int(name[2:]))
    return best


def _mark(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def read_state(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame | None, DataFrame | None]:
    """The newest committed version, with its entries table and shard ledger."""
    n = committed_version(spark, state_dir)
    if n == 0:
        return 0, None, None
    v = _version_dir(state_dir, n)
    return n, spark.read.parquet(os.path.join(v, "entries")), spark.read.parquet(os.path.join(v, "shards"))


def merge_deliveries(spark: SparkSession, state_dir: str, deliveries: DataFrame, records: DataFrame,
                     n_ids: int) -> int:
    """Merge the shards named in ``deliveries`` (log rows) into the table; returns
    the committed version after the merge. Shards already merged are skipped,
    and a merge with nothing new commits no new version."""
    n, entries, ledger = read_state(spark, state_dir)
    shards = deliveries.select("shard").distinct()
    if ledger is not None:
        shards = shards.join(ledger, "shard", "left_anti")
    new_shards = write_table(shards, os.path.join(_version_dir(state_dir, n + 1), "new_shards"))
    n_new = new_shards.count()
    if n_new == 0:
        # Nothing new to merge: the committed version stays current.
        return n
    # The shard list is broadcast only while it is provably small.
    recs = records.join(F.broadcast(new_shards) if n_new < 1_000_000 else new_shards, "shard", "left_semi")
    # Written, so that all records are searched for those of the new shards only once.
    recs = write_table(recs.select(*RECORD_COLUMNS), os.path.join(_version_dir(state_dir, n + 1), "new_records"))
    quarantine_records(recs, n_ids).write.mode("overwrite").parquet(
        os.path.join(_version_dir(state_dir, n + 1), "quarantine"))
    delta = to_entries(recs, n_ids)
    merged = delta if entries is None else entries.unionByName(delta).groupBy("i", "j").agg(F.sum("x").alias("x"))
    v = _version_dir(state_dir, n + 1)
    merged.write.mode("overwrite").parquet(os.path.join(v, "entries"))
    all_shards = new_shards if ledger is None else ledger.unionByName(new_shards)
    all_shards.write.mode("overwrite").parquet(os.path.join(v, "shards"))
    _mark(spark, os.path.join(v, MARKER))
    return n + 1


def upsert_log(spark: SparkSession, state_dir: str, log: DataFrame, records: DataFrame, n_ids: int,
               group_hours: int = 24) -> DataFrame:
    """Merge every ``bin`` delivery of ``log`` in ``written_at`` order, in groups
    of ``group_hours`` of landing time, and return the final entries table.

    Groups already covered by a committed version are found through the ledger,
    so calling this again after a stop resumes where it left off.
    """
    bins = log.where(F.col("fmt") == "bin").select("shard", "written_at")
    slot = F.floor(F.unix_seconds("written_at") / F.lit(group_hours * 3600)).alias("slot")
    slots = [r["slot"] for r in bins.select(slot).distinct().orderBy("slot").collect()]
    for s in slots:
        merge_deliveries(spark, state_dir, bins.where(slot == F.lit(s)), records, n_ids)
    _, entries, _ = read_state(spark, state_dir)
    if entries is None:
        return records.sparkSession.createDataFrame([], "i long, j long, x double")
    return entries
