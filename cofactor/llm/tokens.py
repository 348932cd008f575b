"""Byte-level BPE encoding and decoding of whole texts.

The rank file is read once, where the job is planned, and travels with the task, so
executors need no copy of it. Each Python worker builds one encoder and keeps it.

A very long text is encoded in stretches. No match of the split pattern has white
space after another character, so a cut between the two changes no token;
stretches are cut at the first such place after ``STRETCH`` characters. The pattern
recurses over white space, so a run of ``RUN`` such characters or more is taken out before: all of it is one match,
but for the last character if other text follows. Tokens are
decoded to raw bytes, since one token may hold only part of a character.

Defined cases: a null text counts as empty and has no tokens. Strings of special
tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cofactor.sources.tables import DOCUMENTS, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 100_000
CUT = re.compile(r"(?<=[^\s])(?=[ \n])")
RUN = 10_000
# Unicode's white space, which the split pattern's \s stands for.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Parts of ``text`` that can be encoded one by one."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def load_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class ByteCodec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        start, text = 0, text or ""
        for run in re.finditer(f"{WHITE_SPACE}{{{RUN},}}", text):
            ids += self._split(text[start:run.start()])
            start = run.end() - (run.end() < len(text))
            ids += self.encoding._encode_single_piece(text[run.start():start])
        return ids + self._split(text[start:])

    def _split(self, text: str) -> list[int]:
        return [i for part in stretches(text) for i in self.encoding.encode_ordinary(part)]

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


_codecs: dict[bytes, ByteCodec] = {}


def codec(ranks: bytes) -> ByteCodec:
    """The worker's encoder for these ranks."""
    name = hashlib.sha256(ranks).digest()
    if name not in _codecs:
        _codecs[name] = ByteCodec(ranks)
    return _codecs[name]


def map_tokens(documents: DataFrame, ranks: bytes, row: Callable, schema: str, text: str = "text",
               doc_id: str = "doc_id") -> DataFrame:
    """``row(codec, doc_id, text)`` for every document, as a table of ``schema``."""
    sent = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        coder = codec(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 256):  # a few texts at a time, whatever the batch holds
                part = batch.slice(at, 256)
                rows = [row(coder, i, t) for i, t in zip(part[0].to_pylist(), part[1].to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    names = [c.split()[0] for c in schema.split(",")]
    return documents.select(doc_id, text).mapInArrow(run, schema)


def encode_documents(documents: DataFrame, ranks: bytes, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, ids)``."""
    row = lambda coder, i, t: (i, pa.scalar(coder.encode(t), pa.list_(pa.int32())))
    return map_tokens(documents, ranks, row, "doc_id long, ids array<int>", text, doc_id)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document, its number of tokens, a digest of its ids, and one of the bytes decoded from them."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))

    def row(coder, doc_id, text):
        ids = coder.encode(text)
        return (doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(coder.decode(ids)).hexdigest())

    return map_tokens(read_table(spark, tables_dir, DOCUMENTS), ranks, row,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
