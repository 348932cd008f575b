"""Session-level helpers: where jobs write their tables, and when to broadcast.

Jobs cut their lineage by writing tables into a shared folder. That folder is the
one the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting gets a fresh temporary folder of its own; on a cluster a missing
setting is an error, because a machine-local folder would not survive the loss of
an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Sides up to this many bytes are broadcast to every task; larger sides are
# shuffled. Spark's own automatic threshold is 10 MB; model tables are compact,
# so a somewhat larger bound is still cheap to ship.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh folder under the system temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster needs a shared folder for checkpoints"
            )
        # The setting itself is fixed once a session runs; the context keeps the folder.
        path = tempfile.mkdtemp(prefix="cofactor-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_table(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> DataFrame:
    """Write ``df`` as Parquet, with Spark's ``options`` for it, and return a DataFrame that reads it back.

    Reading the written table back cuts the lineage: later stages start from
    stable files instead of recomputing the plan.
    """
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


PART_ROWS = 1 << 19  # de-duplicated in one task, on average


def dealt_rows(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, into more partitions the more rows there are, so that a task can hold all its keys.
    ``table`` is what they were chosen from: written tables count their rows without reading them."""
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-table.count() // PART_ROWS))
    return rows.repartition(parts, *keys)


BROADCAST_CONF = "spark.cofactor.broadcastBytes"


def broadcast_limit(spark: SparkSession) -> int:
    """The largest side, in bytes, that jobs broadcast (``spark.cofactor.broadcastBytes``)."""
    value = spark.conf.get(BROADCAST_CONF, None)
    return int(value) if value is not None else DEFAULT_BROADCAST_BYTES


def sized_broadcast(df: DataFrame, n_rows: int, bytes_per_row: int, limit: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its known size fits ``limit``.

    ``n_rows`` must be an upper bound that the caller knows, such as the
    vocabulary size; the estimate is ``n_rows * bytes_per_row``. Larger sides
    stay as they are and Spark shuffles them (with adaptive skew handling).
    """
    if limit is None:
        limit = broadcast_limit(df.sparkSession)
    if n_rows * bytes_per_row <= limit:
        return F.broadcast(df)
    return df


def model_row_bytes(d: int) -> int:
    """Rough in-memory size of one model row with vectors of ``d`` doubles."""
    return 64 + 4 * (16 + 8 * d) + 4 * 8


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of executor memory.

    The de-duplication state of record streams grows with the number of
    distinct records; for large streams set this before the first start of a
    query (the choice is then fixed in its checkpoint).
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
