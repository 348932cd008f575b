"""Near-duplicate documents: MinHash candidates, exact links, connected components.

A document is the set of its word shingles. Two documents are linked when the Jaccard
similarity of their sets is at least ``percent`` in a hundred.

1. Documents with equal sets are one class.
2. Each class gets ``HASHES`` universal hash minima. Every ``ROWS`` of them form a band, and
   classes that agree on a band share a bucket. With 32 bands of 4, a pair at a similarity
   of 0.8 meets in at least one bucket but for 5 cases in a hundred million.
3. In each bucket, signatures are compared. Those that do not differ too much for a link join their classes to families.
4. In each family, the full sets are compared, and the links give the components, by alternating large-star and small-star
   steps.

Both comparisons write only links that join what others have not joined yet, and their work grows with the size of a
group, not with its square, where most members are alike; see ``groups``.

A link at a similarity of exactly 0.8 is missed in about 8 cases in a hundred million: 5 for want of a shared
bucket and 3 because the signatures differ too much. More similar ones are missed less often.

Defined cases: a text without words, or null, has an empty set and is linked with nothing,
not even with another one. A text with fewer words than a shingle is one shingle. Rows that
repeat a ``doc_id`` are each placed by their own text. Rows without a ``doc_id`` do not name
a component, but are counted to that of an equal set.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.llm.groups import group_links
from cofactor.llm.shingles import MinHasher, ShingleHasher, set_key
from cofactor.session import new_run_dir, write_table
from cofactor.sources.tables import DOCUMENTS, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
# Signatures estimate a similarity of 0.8 with a standard error of 0.035; this many errors below
# the threshold, a pair is given up. One byte per minimum is compared.
ERRORS = 6.0


def shingle_sets(documents: DataFrame, words: int, text: str, doc_id: str) -> DataFrame:
    """``(doc_id, version, n_shingles, set1, set2, bands, signature)`` per row. ``set1`` and ``set2`` are hashes
    of the whole set, ``version`` one of the text."""
    def run(batches):
        shingles, minima = ShingleHasher(words), MinHasher(HASHES)
        mixer = np.random.default_rng(5).integers(1, 1 << 63, (2, ROWS), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            sizes, one, two, bands, signatures = [], [], [], [], []
            for found in shingles.sets(batch[2]):
                key = set_key(found)
                sizes.append(len(found)), one.append(key[0]), two.append(key[1])
                if not len(found):
                    bands.append(None), signatures.append(None)
                    continue
                low = minima.signature(found)
                signatures.append(low.astype(np.uint8).tobytes())
                rows = low.reshape(BANDS, ROWS).astype(np.uint64)
                keys = ((rows + np.uint64(1)) * mixer[1]).sum(1, dtype=np.uint64)
                bands.append(((keys ^ (keys >> np.uint64(31))) * mixer[0, 1]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())], names=names)

    schema = "doc_id long, version long, n_shingles long, set1 long, set2 long, bands array<long>, signature binary"
    names = [c.split()[0] for c in schema.split(", ")]
    return documents.select(F.col(doc_id).cast("long"), F.xxhash64(text), text).mapInArrow(run, schema)


def set_classes(sets: DataFrame, *data: str) -> DataFrame:
    """One row for each distinct set that is not empty, named ``node`` after the version of one of its texts, with the smallest
    ``doc_id`` that has it and with ``data``."""
    return sets.where("n_shingles > 0").groupBy("set1", "set2", "n_shingles").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct(F.col("version").alias("node"), *data)).alias("c")).select(
            "set1", "set2", "n_shingles", "least_id", "c.*")


def buckets(classes: DataFrame, work: str) -> DataFrame:
    """``(band, key, node)`` for every bucket of two or more classes."""
    placed = classes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = placed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # Written out, so both sides of the join are shuffled for it and a large bucket can be split.
    return placed.join(write_table(shared.select("band", "key"), os.path.join(work, "shared")), ["band", "key"])


def least_share(percent: int) -> float:
    """The share of equal minima below which no link is expected."""
    p = percent / 100
    return p - ERRORS * (p * (1 - p) / HASHES) ** 0.5


class SignatureIndex:
    """Searches members for signatures that are similar enough, the most similar first."""

    def __init__(self, data: list[bytes], places: np.ndarray, percent: int):
        self.signatures = np.frombuffer(b"".join(d[:HASHES] for d in data), np.uint8).reshape(-1, HASHES)
        self.places, self.searched = places, self.signatures[places]
        self.floor = least_share(percent) * HASHES

    def __call__(self, x: int, joined: Callable[[int], bool]) -> Iterator[int]:
        same = np.count_nonzero(self.searched == self.signatures[x], axis=1)
        good = np.flatnonzero(same >= self.floor)
        return (y for y in self.places[good[np.argsort(-same[good], kind="stable")]].tolist() if y != x and not joined(y))


class SetIndex(SignatureIndex):
    """Confirms what the signatures find on the full sets, which follow them in the data."""

    def __init__(self, data: list[bytes], places: np.ndarray, percent: int):
        super().__init__(data, places, percent)
        self.sets = [np.frombuffer(d, np.uint64, offset=HASHES) for d in data]
        self.percent = percent

    def __call__(self, x: int, joined: Callable[[int], bool]) -> Iterator[int]:
        return (y for y in super().__call__(x, joined) if is_link(self.sets[x], self.sets[y], self.percent))


def is_link(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def signed_sets(texts: DataFrame, words: int) -> DataFrame:
    """``(node, data)``: the signature and the hashes of each text's whole set."""
    def run(batches):
        shingles, minima = ShingleHasher(words), MinHasher(HASHES)
        for batch in batches:
            data = [minima.signature(s).astype(np.uint8).tobytes() + s.tobytes() for s in shingles.sets(batch[1])]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(data, pa.binary())], names=["node", "data"])
    return texts.mapInArrow(run, "node long, data binary")


def texts_of(documents: DataFrame, nodes: DataFrame, text: str) -> DataFrame:
    """``(node, text)``: one row for each of ``nodes``."""
    # The nodes are the narrow side, so texts are hashed to them, not sorted. Rows of equal texts leave one.
    versions = documents.select(F.xxhash64(text).alias("node"), F.col(text).alias("text"))
    return versions.join(nodes.hint("shuffle_hash"), "node", "left_semi")


def components(links: DataFrame, work: str) -> DataFrame:
    """``(node, component)`` for every linked id; ``component`` is the smallest id it is linked to, over any
    number of links. Each step is written out, so a lost executor costs one step at most."""
    pairs = write_table(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where(
        "u < v").distinct(), os.path.join(work, "step=0"))
    step, before = 0, None
    while True:
        # Large star: link every larger neighbour to the smallest neighbour, oneself included.
        both = pairs.unionByName(pairs.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        # Small star: link every smaller neighbour, and oneself, to the smallest one.
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lowest, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("u < v").unionByName(
            lowest.select("v", F.col("m").alias("u")))
        step += 1
        pairs = write_table(small.distinct(), os.path.join(work, f"step={step}"))
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        pairs.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())


def placed_rows(sets: DataFrame, classes: DataFrame, links: DataFrame, work: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``sets``; classes are joined by ``links``."""
    every = classes.select("set1", "set2", "n_shingles", "node", "least_id").join(
        components(links, os.path.join(work, "components")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Copies never enter the component steps: each row finds its class by its set, and that its component.
    names = every.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = write_table(every.join(names, "component").select("set1", "set2", "n_shingles", "component_id"), os.path.join(work, "named"))
    return sets.join(named, ["set1", "set2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id",
                    work_dir: str | None = None) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row: the size of its set, the smallest id that it is
    linked to, itself included, and whether that is its own."""
    work = work_dir or new_run_dir(documents.sparkSession, "near-copies")
    sets = write_table(shingle_sets(documents, words, text, doc_id), os.path.join(work, "sets"))
    classes = write_table(set_classes(sets, "bands", "signature"), os.path.join(work, "classes"))
    members = buckets(classes, work).join(classes.select("node", F.col("signature").alias("data")), "node")
    similar = group_links(members, ["band", "key"], lambda data, places: SignatureIndex(data, places, percent), components,
                          os.path.join(work, "similar"))
    families = write_table(components(similar, os.path.join(work, "families")).withColumnRenamed("component", "family"),
                           os.path.join(work, "grouped"))
    data = write_table(signed_sets(texts_of(documents, families, text), words).dropDuplicates(["node"]), os.path.join(work, "whole-sets"))
    links = group_links(families.join(data, "node"), ["family"], lambda data, places: SetIndex(data, places, percent), components,
                        os.path.join(work, "links"))
    return placed_rows(sets, classes, links, work).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                doc_id: str = "doc_id") -> DataFrame:
    """The same rows and columns without the near copies of a document with a smaller id."""
    marked = near_duplicates(documents, words, percent, text, doc_id)
    dropped = marked.where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped.hint("shuffle_hash"), F.col(doc_id) == F.col("_dropped"), "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, DOCUMENTS), words=4)
