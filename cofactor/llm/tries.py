"""The prefix trie of conversations: which openings they share, and how many tokens sharing saves.

A node is a distinct sequence of first turns ``(role, text)``; its members are the conversations that start with
it. The root is the empty sequence, with all conversations as members.

1. Conversations are sorted by id and dealt into shards of neighbouring ids. A shard indexes every ``(position, turn)``
   as a bitmap of the conversations that have that turn there.
2. A depth-first walk intersects a node's bitmap with those of its members' next turns. Each intersection is a child; its
   set bits are the members, and those without a next turn end there.
3. Shards hold parts of the same nodes, so members and ends are added up by node. Each node then counts in the one shard that
   holds its smallest member, where its subtree is a stretch of the walk: sums over subtrees are differences of
   running totals, whatever the depth.

Turns travel as 128-bit hashes and word counts, texts do not. A shard is bounded by conversations and by turns; only a single
conversation can be longer. The digest of the ids that end in a node has to read them in order, so one task
reads them as a stream of pieces, one or more for each shard.

Defined cases: turns are ordered by ``turn``, null first, and equal numbers by role and hash. A null role or text is empty. Repeated
rows are turns of their own. Rows without ``conv_id`` belong to no conversation. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofactor.session import new_run_dir, write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 1 << 16
PIECE_IDS = 512
NODE = ["depth", "k1", "k2"]
LOCAL = "shard long, place long, last long, parent long, depth long, k1 long, k2 long, first long, members long, ending long, words long, ends array<string>"


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, turns)``: the hashes and word counts of each conversation's turns, in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("t.h1").alias("h1"), F.col("t.h2").alias("h2"), F.col("t.words").alias("words"))


class Shard:
    """Some conversations in ascending order of their ids, and their vertical bitmaps."""

    def __init__(self):
        self.ids: list[int] = []
        self.turns: list[list[tuple[int, int]]] = []
        self.words: list[list[int]] = []
        self.size = 0

    def add(self, conv_id: int, turns: list[tuple[int, int]], words: list[int]) -> None:
        self.ids.append(conv_id)
        self.turns.append(turns)
        self.words.append(words)
        self.size += len(turns)

    def nodes(self):
        """Rows of ``LOCAL``, in the order of the walk."""
        having: dict[tuple[int, tuple[int, int]], int] = defaultdict(int)
        ending: dict[int, int] = defaultdict(int)
        for c, turns in enumerate(self.turns):
            for place, turn in enumerate(turns):
                having[place, turn] |= 1 << c
            ending[len(turns)] |= 1 << c
        rows = []
        walk = [((1 << len(self.ids)) - 1, 0, -1, 0, 0)]
        while walk:
            members, depth, parent, k1, k2 = walk.pop()
            place, first = len(rows), (members & -members).bit_length() - 1
            ends = members & ending[depth]
            rest, children = members ^ ends, []
            while rest:
                one = (rest & -rest).bit_length() - 1
                turn = self.turns[one][depth]
                child = members & having[depth, turn]
                rest &= ~child
                children.append((child, depth + 1, place, _chained(k1, turn[0]), _chained(k2, turn[1])))
            walk.extend(reversed(children))
            rows.append([self.ids[0], place, place, parent, depth, _signed(k1), _signed(k2), self.ids[first], members.bit_count(),
                         ends.bit_count(), self.words[first][depth - 1] if depth else 0, self._pieces(ends)])
        for row in reversed(rows[1:]):
            up = rows[row[3]]
            up[2] = max(up[2], row[2])
        return rows

    def _pieces(self, ends: int) -> list[str]:
        ids = []
        while ends:
            ids.append(str(self.ids[(ends & -ends).bit_length() - 1]))
            ends &= ends - 1
        return [",".join(ids[i:i + PIECE_IDS]) for i in range(0, len(ids), PIECE_IDS)]


def _chained(key: int, turn: int) -> int:
    key = (key + turn) * 0x9E3779B97F4A7C15 + 1 & 0xFFFFFFFFFFFFFFFF
    return key ^ key >> 29


def _signed(key: int) -> int:
    return key - (1 << 64) if key >> 63 else key


def local_nodes(sequences: DataFrame) -> DataFrame:
    """The nodes of each shard, as rows of ``LOCAL``."""
    names = [c.split()[0] for c in LOCAL.split(", ")]
    kinds = [pa.int64()] * (len(names) - 1) + [pa.list_(pa.string())]

    def table(shard: Shard) -> pa.RecordBatch:
        columns = zip(*shard.nodes())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def run(batches):
        shard = Shard()
        for batch in batches:
            for conv_id, h1, h2, words in zip(*(c.to_pylist() for c in batch.columns)):
                if shard.ids and (len(shard.ids) == SHARD_CONVERSATIONS or shard.size + len(h1) > SHARD_TURNS):
                    yield table(shard)
                    shard = Shard()
                shard.add(conv_id, list(zip(h1, h2)), words)
        if shard.ids:
            yield table(shard)

    return sequences.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(run, LOCAL)


def subtree_sums(batch: pa.Table) -> pa.Table:
    """One shard's part in the figures of each of its nodes."""
    batch = batch.sort_by("place")
    column = {name: batch[name].to_numpy() for name in batch.column_names}
    own = column["first"] == column["conv_id"]

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[column["last"] + 1] - total[column["place"]]

    parent = column["parent"]
    inner = own & (parent >= 0)
    saved = below(np.where(own, (column["n_convs"] - 1) * column["words"], 0))
    leaves = below((own & (column["n_convs"] == column["n_ends"])).astype(np.int64))
    children = np.bincount(parent[inner], minlength=len(own)).astype(np.int64)
    above = pa.array(column["conv_id"][np.maximum(parent, 0)], mask=~inner)
    return pa.table([*(batch[c] for c in [*NODE, "conv_id", "n_convs"]), above, pa.array(children), pa.array(leaves), pa.array(saved)],
                    names=[*NODE, "conv_id", "n_convs", "parent_conv_id", "n_children", "n_leaves", "saved_tokens"])


def end_digests(local: DataFrame) -> DataFrame:
    """``(depth, k1, k2, ends_sha256)`` of the nodes where conversations end."""
    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append([*node, digest.hexdigest()])
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([[*node, digest.hexdigest()]])

    pieces = local.where("ending > 0").select(*NODE, "shard", F.posexplode("ends").alias("piece", "ids"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "shard", "piece").mapInArrow(
        run, "depth long, k1 long, k2 long, ends_sha256 string")


def _digests(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.string()])],
                                      names=[*NODE, "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, work_dir: str | None = None) -> DataFrame:
    """One row for each node of the trie over ``turns`` ``(conv_id, turn, role, text)``: its smallest member ``conv_id``, its
    ``depth``, its parent's smallest member, its members, children and leaves, the tokens that sharing saves in its subtree, and
    the digest of the ids that end there. ``conversations`` ``(conv_id)`` can name some that have no turns."""
    work = work_dir or new_run_dir(turns.sparkSession, "conversation-trie")
    sequences = write_table(turn_sequences(turns, conversations), f"{work}/sequences")
    local = write_table(local_nodes(sequences), f"{work}/shards")
    nodes = write_table(local.groupBy(*NODE).agg(F.min("first").alias("conv_id"), F.sum("members").alias("n_convs"), F.sum("ending").alias("n_ends")),
                        f"{work}/nodes")
    placed = local.drop("members", "ending", "ends").join(nodes, NODE)
    parts = placed.groupBy("shard").applyInArrow(
        subtree_sums, "depth long, k1 long, k2 long, conv_id long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long")
    figures = parts.groupBy(*NODE).agg(*(F.max(c).alias(c) for c in ("conv_id", "n_convs", "parent_conv_id")),
                                       *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return figures.join(end_digests(local), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
