"""Packing tokenized documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. All pieces are dealt at random to
groups of about ``GROUP_PIECES``, and each group is packed by best-fit decreasing in
one task. Dual-feasible functions of the piece lengths give a lower bound on the
sequences any packing of the group needs. A group that meets its bound is certified:
its sequences are final, but for the emptiest one. A group above its bound gives up
every sequence that has room left. What the groups give up is dealt anew and packed
again, until it fits one group or ``rounds`` are over. No group grows with the data.

Defined cases: a null text counts as empty; every document ends with the end token,
so an empty one has length 1. Repeated rows are packed as separate documents.
"""

from __future__ import annotations

import bisect
import os
import sys
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.llm.words import WordHasher, pieces, spread
from cofactor.session import new_run_dir, write_table
from cofactor.sources.tables import DOCUMENTS, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 10_000
ROUNDS = 4
CACHED_WORDS = 500_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Encodes texts with a word-level BPE tokenizer, each distinct word once.

    No token of this tokenizer spans white space, or the place between an ASCII letter
    or digit and a sign other than the apostrophe, so the ids of a text are those of
    its words in a row. The cache starts anew beyond ``CACHED_WORDS``.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.hasher = WordHasher(cut_punctuation=True)
        self.clear()

    def clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.begin = self.count = np.zeros(0, np.int64)

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        begin = len(self.ids) + np.cumsum(counts) - counts
        self.slots.update(zip(hashes, range(len(self.begin), len(self.begin) + len(hashes))))
        self.ids = np.concatenate([self.ids, *map(np.int32, coded)])
        self.begin, self.count = np.concatenate([self.begin, begin]), np.concatenate([self.count, counts])

    def encode(self, column: pa.Array):
        """The ids of each text."""
        for _, _, raw, offsets in pieces(column):
            words = self.hasher.find(raw, offsets)
            unique, at, where = np.unique(self.hasher.hashes(words, words.starts, words.ends),
                                          return_index=True, return_inverse=True)
            if len(self.slots) > CACHED_WORDS:
                self.clear()
            keys = unique.tolist()
            new = [n for n, key in enumerate(keys) if key not in self.slots]
            if new:
                data, at = raw.tobytes(), at[new]
                self._learn([keys[n] for n in new], [
                    data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
            slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[where]
            counts = self.count[slots]
            ids = self.ids[spread(self.begin[slots], counts)]
            cuts = np.concatenate([[0], np.cumsum(counts)])[words.first].tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield ids[a:b]


def tokenized_pieces(documents: DataFrame, definition: str, text: str = "text", doc_id: str = "doc_id",
                     size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``, and the ``ids`` themselves if asked for."""
    sent = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        tokenizer = WordTokenizer(sent.value)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch[0].to_pylist(), tokenizer.encode(batch[1])):
                ids = np.append(ids, END_TOKEN).astype("<u4")
                for n, start in enumerate(range(0, len(ids), size)):
                    part = ids[start:start + size]
                    rows.append((doc, n, start, len(part), zlib.crc32(part.tobytes())) + (part.tolist(),) * with_ids)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = PIECES + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    return documents.select(doc_id, text).mapInArrow(run, schema)


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """The largest bound that two families of dual-feasible functions give for the number of
    sequences: lengths rounded at a threshold from both ends, and lengths rounded down to multiples of ``1 / k``."""
    counts = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    sums = np.concatenate([[0], np.cumsum(counts * np.arange(size + 1))])
    above = np.concatenate([np.cumsum(counts[::-1])[::-1], [0]])
    t = np.arange(size // 2 + 1)
    best = -(-int((above[size - t + 1] * size + sums[size - t + 1] - sums[t]).max()) // size)
    x = np.arange(size + 1)
    for k in range(1, 20):
        whole = (k + 1) * x % size == 0
        scaled = np.where(whole, x * k, (k + 1) * x // size * size)  # in units of 1 / (k * size)
        best = max(best, -(-int((counts * scaled).sum()) // (k * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per item its sequence and offset, and per sequence the room left."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    free: dict[int, list[int]] = {}  # sequences by the room they have left
    sizes: list[int] = []  # the keys of free, ascending
    for n in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[n])
        at = bisect.bisect_left(sizes, length)
        if at == len(sizes):
            b, left = len(room), size
            room.append(size)
        else:
            left = sizes[at]
            b = free[left].pop()
            if not free[left]:
                del free[left], sizes[at]
        bins[n], offsets[n] = b, size - left
        room[b] = left = left - length
        if left:
            if left not in free:
                free[left] = []
                bisect.insort(sizes, left)
            free[left].append(b)
    return bins, offsets, np.array(room, np.int64)


def _pack_group(size: int, turn: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lengths = pdf["length"].to_numpy()
        bins, offsets, room = best_fit_decreasing(lengths, size)
        certified = len(room) == lower_bound(lengths, size)
        reopened = room > 0
        if certified:
            reopened &= np.arange(len(room)) == room.argmax()
        group = (turn << 28) + int(pdf["part"].iloc[0])
        return pdf[["doc_id", "piece", "start", "length", "ids_crc32"]].assign(
            sequence_id=(group << 32) + bins, offset=offsets, final=~reopened[bins])
    return run


def pack(pieces_table: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
         rounds: int = ROUNDS, work_dir: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces that is stored, not computed again."""
    spark = pieces_table.sparkSession
    work = work_dir or new_run_dir(spark, "packing")
    done, rest = [], pieces_table
    for turn in range(rounds):
        groups = max(1, -(-rest.count() // group_pieces))
        dealt = rest.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece"), F.lit(groups)))
        packed = write_table(dealt.groupBy("part").applyInPandas(
            _pack_group(size, turn), PIECES + ", sequence_id long, offset long, final boolean"), os.path.join(work, f"round={turn}"))
        last = groups == 1 or turn == rounds - 1
        done.append((packed if last else packed.where("final")).drop("final"))
        if last:
            break
        rest = packed.where("NOT final").drop("sequence_id", "offset", "final")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Tokenize and pack whole documents: where each piece lies in which sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    spark = documents.sparkSession
    work = new_run_dir(spark, "packing")
    stored = write_table(tokenized_pieces(documents, definition, text, doc_id), os.path.join(work, "pieces"))
    return pack(stored, work_dir=work)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, DOCUMENTS))
