"""Nearest neighbours of word vectors by cosine similarity.

Exact search compares every vector with every other, but never as rows: ids
are hashed into blocks of about ``block_size``; Spark generates every pair of
blocks (``spark.range``, no cartesian product), joins each pair with its two
blocks, and a vectorised task multiplies the two blocks as matrices and keeps
the ``k`` best candidates per query. A final window per id merges the
``k`` candidates of each block pair. Every task does ``block_size**2 * d``
work whatever the data, and no group grows with the vocabulary except the
``k * n_blocks`` candidates per id.

Approximate search (inverted file) assigns every vector to its nearest of
about ``n / cluster_size`` centroids and compares a query only with the members
of its ``probes`` nearest clusters. Large clusters are cut into chunks of at
most ``block_size``, so a cluster holding a third of all vectors is spread over
many tasks.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cofactor.functions.vectors import D, norm, scale

# Functions of this module run in Python workers; they travel by value, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_SCHEMA = "id long, neighbor long, cosine double"


def unit_vectors(vectors: DataFrame, vec: str = "v", d: int = D) -> DataFrame:
    """``(id, u)`` with ``u = v / |v|``; zero (and non-finite) vectors are dropped."""
    n = norm(vec, d)
    return vectors.select("id", F.col(vec).alias("_v"), n.alias("_n")).where(
        (F.col("_n") > 0) & ~F.isnan("_n") & (F.col("_n") < F.lit(float("inf")))).select(
        "id", scale(F.lit(1.0) / F.col("_n"), "_v", d).alias("u"))


def _top_k_block(k: int, exclude_self: bool):
    def run(batches):
        for pdf in batches:
            out = []
            for q_ids, q_vecs, c_ids, c_vecs in zip(pdf["q_ids"], pdf["q_vecs"], pdf["c_ids"], pdf["c_vecs"]):
                q_ids = np.asarray(q_ids, dtype=np.int64)
                c_ids = np.asarray(c_ids, dtype=np.int64)
                Q = np.stack(q_vecs).astype(np.float64)
                C = np.stack(c_vecs).astype(np.float64)
                sims = Q @ C.T
                if exclude_self:
                    sims[q_ids[:, None] == c_ids[None, :]] = -np.inf
                take = min(k, len(c_ids))
                # Order by cosine descending, then by smaller neighbour id.
                order = np.lexsort((np.broadcast_to(c_ids, sims.shape), -sims), axis=1)[:, :take]
                best = np.take_along_axis(sims, order, axis=1)
                keep = np.isfinite(best)
                rows = np.repeat(q_ids, take).reshape(len(q_ids), take)
                out.append(pd.DataFrame({"id": rows[keep], "neighbor": c_ids[order][keep],
                                         "cosine": best[keep]}))
            if out:
                yield pd.concat(out, ignore_index=True)
            else:
                yield pd.DataFrame({"id": pd.Series([], dtype="int64"), "neighbor": pd.Series([], dtype="int64"),
                                    "cosine": pd.Series([], dtype="float64")})
    return run


def _blocks(units: DataFrame, key) -> DataFrame:
    return units.groupBy(key.alias("blk")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("u").alias("vecs"))


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("id").orderBy(F.col("cosine").desc(), F.col("neighbor").asc())
    ranked = candidates.dropDuplicates(["id", "neighbor"]).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("id", F.col("rank").cast("int").alias("rank"), "neighbor",
                                                   "cosine")


def nearest_neighbors(spark: SparkSession, vectors: DataFrame, k: int = 10, vec: str = "v", d: int = D,
                      block_size: int = 1024) -> DataFrame:
    """Exact top-``k`` neighbours ``(id, rank, neighbor, cosine)`` of every non-zero vector.

    Ranks follow cosine descending, ties by smaller neighbour id. A zero vector
    has no neighbours and is no one's neighbour.
    """
    units = unit_vectors(vectors, vec, d)
    n = units.count()
    if n == 0:
        return spark.createDataFrame([], "id long, rank int, neighbor long, cosine double")
    nb = max(1, math.ceil(n / block_size))
    blocks = _blocks(units, F.pmod(F.xxhash64("id"), F.lit(nb)))
    pairs = spark.range(nb * nb).select((F.col("id") / F.lit(nb)).cast("long").alias("qb"),
                                        F.pmod(F.col("id"), F.lit(nb)).alias("cb"))
    q = blocks.select(F.col("blk").alias("qb"), F.col("ids").alias("q_ids"), F.col("vecs").alias("q_vecs"))
    c = blocks.select(F.col("blk").alias("cb"), F.col("ids").alias("c_ids"), F.col("vecs").alias("c_vecs"))
    work = pairs.join(q, "qb").join(c, "cb").repartition(max(1, min(nb * nb, 4 * nb)))
    cands = work.mapInPandas(_top_k_block(k, exclude_self=True), CANDIDATE_SCHEMA)
    return _merge_top_k(cands, k)


def approx_nearest_neighbors(spark: SparkSession, vectors: DataFrame, k: int = 10, vec: str = "v",
                             d: int = D, cluster_size: int = 64, probes: int = 8, block_size: int = 1024,
                             seed: int = 8, max_centroids: int = 4096) -> DataFrame:
    """Approximate top-``k`` neighbours by an inverted-file search.

    Centroids are a seeded hash sample of about ``n / cluster_size`` unit
    vectors, at most ``max_centroids`` of them, so the table collected once and
    broadcast has a fixed bound. Each vector belongs to its nearest centroid;
    each query searches its ``probes`` nearest clusters, whose members are cut
    into chunks of at most ``block_size``. The reported cosine of every returned
    pair is exact; only some true neighbours may be missed.
    """
    units = unit_vectors(vectors, vec, d)
    n = units.count()
    if n == 0:
        return spark.createDataFrame([], "id long, rank int, neighbor long, cosine double")
    n_clusters = max(1, min(max_centroids, math.ceil(n / cluster_size)))
    cents = units.orderBy(F.xxhash64(F.lit(seed), "id")).limit(n_clusters).collect()
    C = np.array([list(r["u"]) for r in cents], dtype=np.float64)
    p = min(probes, len(C))
    cent_b = spark.sparkContext.broadcast(C)

    def assign(batches):
        cm = cent_b.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            U = np.stack(pdf["u"].to_numpy()).astype(np.float64)
            sims = U @ cm.T
            home = np.argmax(sims, axis=1)
            near = np.argsort(-sims, axis=1)[:, :p]
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "u": list(U), "home": home.astype(np.int64),
                                "probe": list(near.astype(np.int64))})

    placed = units.mapInPandas(assign, "id long, u array<double>, home long, probe array<long>")
    # Members are cut into chunks of at most block_size per cluster.
    chunk = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    members = placed.select("id", "u", F.col("home").alias("cl"), chunk.alias("_h"))
    sizes = members.groupBy("cl").agg(F.count(F.lit(1)).alias("m"))
    members = members.join(F.broadcast(sizes), "cl").withColumn(
        "part", F.pmod(F.col("_h"), F.ceil(F.col("m") / F.lit(block_size))))
    member_blocks = members.groupBy("cl", "part").agg(
        F.collect_list("id").alias("c_ids"), F.collect_list("u").alias("c_vecs"))
    queries = placed.select("id", "u", F.explode("probe").alias("cl"), chunk.alias("_h"))
    qsizes = queries.groupBy("cl").agg(F.count(F.lit(1)).alias("qm"))
    queries = queries.join(F.broadcast(qsizes), "cl").withColumn(
        "qpart", F.pmod(F.col("_h"), F.ceil(F.col("qm") / F.lit(block_size))))
    query_blocks = queries.groupBy("cl", "qpart").agg(
        F.collect_list("id").alias("q_ids"), F.collect_list("u").alias("q_vecs"))
    work = query_blocks.join(member_blocks, "cl").select("q_ids", "q_vecs", "c_ids", "c_vecs")
    cands = work.mapInPandas(_top_k_block(k, exclude_self=True), CANDIDATE_SCHEMA)
    return _merge_top_k(cands, k)
