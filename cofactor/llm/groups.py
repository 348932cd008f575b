"""Links inside groups of any size, found without comparing all pairs of a group.

A group holds documents that may be linked; wanted are not all links but enough to join whatever the links
connect. So nothing is written for pairs that other links join already:

1. Groups are cut into blocks of bounded size. A few pivots of a group go to all its blocks. In each block everything is
   compared with the pivots, then what is not joined to the largest part with the whole block.
2. Only if a group has several blocks and still falls into parts, the members outside its largest part are compared with
   every block. Links between any two parts have an end there, so none is missed.

Among near copies nearly all members join in the first step, and the work grows with the size of the group.
"""

from __future__ import annotations

import os
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofactor.session import write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIVOTS = 32
BLOCK_BYTES = 8 << 20
BLOCK_MEMBERS = 4096

# An index takes the data of all members of a block and the places to be searched. A search takes the place of one member and a
# test for those it is joined with already; it gives the places of others that it is linked with.
Search = Callable[[int, Callable[[int], bool]], Iterator[int]]
Index = Callable[[list[bytes], np.ndarray], Search]


class Forest:
    """Joins parts, and tells whether two are joined already."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = x = self.parent.get(up, up)
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.parent[x] = y
        return x != y


def joining_links(parts: list[int], asks: list[bool], data: list[bytes], index: Index) -> Iterator[tuple[int, int]]:
    """Places of linked members that join two ``parts``. Members that do not ask are all in one part."""
    forest, everyone = Forest(), np.arange(len(parts))

    def joined(places, search: Search) -> Iterator[tuple[int, int]]:
        for x in places:
            for y in search(x, lambda y: forest.root(parts[x]) == forest.root(parts[y])):
                if forest.join(parts[x], parts[y]):
                    yield x, y

    if all(asks) and len(parts) > PIVOTS:
        yield from joined(everyone.tolist(), index(data, everyone[:PIVOTS]))
    main = next((forest.root(p) for p, asked in zip(parts, asks) if not asked), None)
    if main is None:
        main = Counter(map(forest.root, parts)).most_common(1)[0][0]
    rest = [x for x in everyone.tolist() if asks[x] and forest.root(parts[x]) != main]
    if rest:
        yield from joined(rest, index(data, everyone))


def _blocks(members: DataFrame, key: list[str], index: Index) -> DataFrame:
    """Distinct links ``(a, b)`` from ``members`` ``(key, block, node, part, asks, data)``, pivots first."""
    def run(batches):
        for batch in batches:
            a, b = [], []
            for block in batch[0]:
                _, ids, parts, asks, data = (c.to_pylist() for c in block.values.flatten())
                for x, y in joining_links(parts, asks, data, index):
                    a.append(min(ids[x], ids[y]))
                    b.append(max(ids[x], ids[y]))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    gathered = members.groupBy(*key, "block").agg(
        F.sort_array(F.collect_list(F.struct("later", "node", "part", "asks", "data"))).alias("members"),
        F.min("part").alias("first"), F.max("part").alias("last")).where("first < last").select("members")
    return gathered.mapInArrow(run, "a long, b long").distinct()


def group_links(members: DataFrame, key: list[str], index: Index, components: Callable[[DataFrame, str], DataFrame], work: str,
                block: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that join all members ``(key, node, data)`` of a group that any links connect. ``block`` is the number of
    members in a block."""
    sizes = members.groupBy(*key).agg(F.count(F.lit(1)).alias("size"), F.sum(F.octet_length("data")).alias("bytes")).where("size > 1")
    sized = write_table(sizes.select(*key, "size", F.greatest(F.ceil(F.col("size") / (block or BLOCK_MEMBERS)), F.ceil(
        F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")), os.path.join(work, "sizes"))
    placed = members.join(sized, key).withColumn("own", F.pmod(F.hash("node"), F.col("blocks")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # Of the hashes below the group's size, those of the pivots; a group of one block needs none of its own.
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node"), F.col("size")) < PIVOTS)
    first = placed.select(*key, F.explode(F.when(pivot, every).otherwise(F.array("own"))).alias("block"), "node",
                          F.col("node").alias("part"), F.lit(True).alias("asks"), "data", (~pivot).alias("later"))
    links = write_table(_blocks(first, key, index), os.path.join(work, "links"))
    if sized.where("blocks > 1").isEmpty():
        return links
    parts = components(links, os.path.join(work, "parts")).withColumnRenamed("component", "part")
    split = placed.where("blocks > 1").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    largest = split.groupBy(*key, "part").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    open_groups = write_table(largest.select(*key, "main"), os.path.join(work, "open"))
    asks = F.col("part") != F.col("main")
    second = split.join(open_groups, key).select(*key, F.explode(F.when(asks, every).otherwise(F.array("own"))).alias("block"),
                                                 "node", "part", asks.alias("asks"), "data", F.lit(True).alias("later"))
    more = write_table(_blocks(second, key, index), os.path.join(work, "more-links"))
    return links.unionByName(more)
