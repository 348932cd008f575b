"""Collocations: phrases of two or three words that occur together more often than apart.

``f`` is the number of times a phrase occurs in its language. Texts are split into pieces at
``[.,;:!?\\x0A-\\x0D]`` and pieces into words at blanks and tabs; A-Z count as a-z, and no phrase crosses a piece.
A phrase of ``a = f(phrase) >= min_count`` is a candidate. Cut in two parts with ``l`` and ``r`` occurrences, it
scores ``floor(1000000 * a * a / (l * r))``; the cut with the lowest score counts, the first of equal ones. A
candidate inside a longer one that occurs at least half as often is dropped. The best ``limit`` of each language stay.

The search grows phrases word by word, best first:

1. Words are counted, then the pairs that start with a frequent word.
2. A longer phrase occurs at most as often as its first two words, ``b`` times. With the first word's count
   ``l`` it scores at most ``1000000 * b / l``. The pairs whose bound reaches a language's current
   floor are grown by one word, as are those that decide whether a pair above the floor is dropped.
3. When at least ``limit`` phrases survive above the floor, nothing below can enter: the language is settled. Otherwise its floor
   is lowered, down to no floor at all.

What tasks need to know of the frontier is a bitmap of fixed size. Two phrases on one bit only cause
further phrases to be counted, so the result does not depend on it.

Defined cases: a null text is empty, a null language is ``und``. Repeated rows count each time. A table without
candidates gives no rows. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cofactor.llm.words import SEED, WordHasher, mix, pieces, spread
from cofactor.session import new_run_dir, write_table
from cofactor.sources.tables import DOCUMENTS, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT = 2000
MIN_COUNT = 10
CUTS = b".,;:!?\n\x0b\x0c\r"
# The frontier's bitmap: 2 ** 26 bits are 8 MB, whatever the corpus.
BITS = 1 << 26
MAP_BITS = 8 * 4096  # of one row of bitmap_construct_agg
# The first floor is the score of a language's pair number 2 * limit; each next one lies 8 times as deep.
FIRST_SHARE, DEEPER = 2, 8
BUCKETS = 64


def frontier_bits(prefixes: DataFrame, *words: str) -> np.ndarray:
    """A bitmap with one bit set for each prefix, to be looked up by ``_grows``."""
    place = F.col(words[0])
    for w in words[1:]:
        place = place.bitwiseXOR(F.shiftleft(w, 1))
    place = place.bitwiseAND(F.lit(BITS - 1)) + 1
    rows = prefixes.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(BITS // 8, np.uint8).reshape(-1, MAP_BITS // 8)
    for row in rows:
        bits[row.n - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _grows(bits: np.ndarray, prefix: list[np.ndarray]) -> np.ndarray:
    place = prefix[0]
    for words in prefix[1:]:
        place = place ^ (words << np.uint64(1))
    place = place & np.uint64(BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _lowered(raw: np.ndarray) -> np.ndarray:
    return np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)


def count_phrases(texts: DataFrame, size: int, frontier: Broadcast | None = None) -> DataFrame:
    """``(lang, w1, ..., a)``: how often each phrase of ``size`` words occurs. With ``frontier``, only of phrases
    whose first ``size - 1`` words are in it. Single words also have ``word``, their text."""
    names = [f"w{j + 1}" for j in range(size)]

    def run(batches):
        hasher = WordHasher(separators=b"\t " + CUTS)
        cuts = np.zeros(256, bool)
        cuts[list(CUTS)] = True
        factors = np.random.default_rng(SEED + 3).integers(1, 1 << 63, size + 1, dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            langs = batch[0].dictionary_encode()
            codes = langs.indices.to_numpy()
            for start, stop, raw, offsets in pieces(batch[1]):
                words = hasher.find(raw, offsets)
                hashes = hasher.hashes(words, words.starts, words.ends)
                text = np.repeat(np.arange(stop - start), np.diff(words.first))
                piece = np.cumsum(cuts[raw])[words.starts] + text * (len(raw) + 1)
                whole = max(0, len(hashes) - size + 1)
                good = piece[:whole] == piece[size - 1:]
                if frontier is not None:
                    good &= _grows(frontier.value, [hashes[j:j + whole] for j in range(size - 1)])
                at = np.flatnonzero(good)
                code = codes[start:stop][text[at]]
                key = (code.astype(np.uint64) + np.uint64(1)) * factors[-1]
                for j in range(size):
                    key += hashes[at + j] * factors[j]
                _, first, n = np.unique(mix(key), return_index=True, return_counts=True)
                at = at[first]
                columns = [langs.dictionary.take(pa.array(code[first])),
                           *(pa.array(hashes[at + j].view(np.int64)) for j in range(size)), pa.array(n, pa.int64())]
                if size == 1:
                    lengths = words.ends[at] - words.starts[at]
                    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
                    data = _lowered(raw[spread(words.starts[at], lengths)])
                    columns.append(pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["lang", *names, "a", *["word"] * (size == 1)])

    schema = ", ".join(["lang string", *(f"{w} long" for w in names), "a long", *["word string"] * (size == 1)])
    counted = texts.mapInArrow(run, schema).groupBy("lang", *names)
    return counted.agg(F.sum("a").alias("a"), *[F.min("word").alias("word")] * (size == 1))


def score(a: str, l: str, r: str) -> Column:
    """``floor(1000000 * a * a / (l * r))`` in exact decimals."""
    a, l, r = (F.col(c).cast("decimal(38,0)") for c in (a, l, r))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * a * a, l * r)


def best(rows: DataFrame, order: list[Column], spread_by: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each language in ``order``, with their ``rank``. Each language is ranked in buckets first, so no
    task ranks more than ``n`` rows of every bucket."""
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(BUCKETS))
    some = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order))).where(F.col("rank") <= n)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= n)


def floors(phrases: DataFrame, langs: DataFrame, n: int) -> DataFrame:
    """``(lang, floor)``: the score and count of each language's phrase number ``n``, or below every phrase if it has fewer."""
    order = [F.desc("score"), F.desc("a")]
    at = best(phrases.select("lang", "score", "a", "w1", "w2"), order, ["w1", "w2"], n).where(F.col("rank") == n)
    lowest = F.struct(F.lit(-1).cast("long").alias("score"), F.lit(-1).cast("long").alias("a"))
    return langs.join(at.select("lang", F.struct("score", "a").alias("floor")), "lang", "left").withColumn("floor", F.coalesce("floor", lowest))


def _counts(table: DataFrame, count: str, **keys: str) -> DataFrame:
    return table.select("lang", *(F.col(old).alias(new) for new, old in keys.items()), F.col("a").alias(count))


def scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with ``l``, ``r``, ``score`` and ``bound``, which no longer phrase that starts with the pair exceeds."""
    known = pairs.join(_counts(words, "l", w1="w1"), ["lang", "w1"]).join(_counts(words, "r", w2="w1"), ["lang", "w2"])
    return known.select("lang", "w1", "w2", "a", "l", "r", score("a", "l", "r").alias("score"), score("a", "a", "l").alias("bound"))


def scored_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases of three words with ``l``, ``r`` and ``score`` of the cut that counts."""
    known = triples.join(_counts(pairs, "l2", w1="w1", w2="w2"), ["lang", "w1", "w2"]).join(
        _counts(pairs, "r1", w2="w1", w3="w2"), ["lang", "w2", "w3"]).join(
            _counts(words, "l1", w1="w1"), ["lang", "w1"]).join(_counts(words, "r2", w3="w1"), ["lang", "w3"])
    cuts = [F.struct(score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
            for k in (1, 2)]
    return known.select("lang", "w1", "w2", "w3", "a", F.least(*cuts).alias("cut")).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")


def frontier(pairs: DataFrame, top: DataFrame) -> DataFrame:
    """The pairs to be grown: those whose bound reaches the floor, and those that precede the second word of ``top`` pairs
    often enough to make one of them part of a longer candidate."""
    reach = top.groupBy("lang", F.col("w1").alias("w2")).agg(F.min("a").alias("least"))
    before = pairs.join(reach, ["lang", "w2"]).where(2 * F.col("a") >= F.col("least"))
    return pairs.where(F.struct("bound", "a") >= F.col("floor")).select("w1", "w2").unionByName(before.select("w1", "w2"))


def mine_phrases(documents: DataFrame, limit: int = LIMIT, min_count: int = MIN_COUNT, text: str = "text", lang: str = "lang",
                 work_dir: str | None = None) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the best phrases of each language, by descending score and count, then by
    phrase. ``n`` is the number of words in the language."""
    spark = documents.sparkSession
    work = work_dir or new_run_dir(spark, "phrases")
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    every = write_table(count_phrases(texts, 1), os.path.join(work, "words"))
    words = every.where(F.col("a") >= min_count)
    common = spark.sparkContext.broadcast(frontier_bits(words, "w1"))
    counted = write_table(count_phrases(texts, 2, common).where(F.col("a") >= min_count), os.path.join(work, "counted-pairs"))
    pairs = write_table(scored_pairs(counted, words), os.path.join(work, "pairs"))
    langs = write_table(pairs.select("lang").distinct(), os.path.join(work, "round=0", "open"))
    found, share, step = [], FIRST_SHARE * limit, 0
    while not langs.isEmpty():
        step += 1
        path = os.path.join(work, f"round={step}")
        low = write_table(floors(pairs, langs, share), os.path.join(path, "floors"))
        marked = pairs.join(low, "lang")
        top = marked.where(F.struct("score", "a") >= F.col("floor"))
        grown = spark.sparkContext.broadcast(frontier_bits(frontier(marked, top), "w1", "w2"))
        longer = write_table(count_phrases(texts.join(langs, "lang", "left_semi"), 3, grown).where(
            F.col("a") >= min_count), os.path.join(path, "triples"))
        inside = longer.select("lang", "a", F.explode(F.array(F.struct("w1", "w2"), F.struct(
            F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p")).groupBy("lang", "p.w1", "p.w2").agg(F.max("a").alias("longer"))
        kept = top.join(inside, ["lang", "w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < 50 * F.col("a"), F.lit(True)))
        triples = scored_triples(longer, pairs, words).join(low, "lang").where(F.struct("score", "a") >= F.col("floor"))
        columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
        survivors = write_table(kept.withColumn("w3", F.lit(None).cast("long")).select(columns).unionByName(triples.select(columns)),
                                os.path.join(path, "survivors"))
        number = survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        settled = write_table(low.join(number, "lang", "left").select("lang", (
            (F.col("floor.a") < 0) | (F.coalesce("found", F.lit(0)) >= limit)).alias("settled")), os.path.join(path, "settled"))
        found.append(survivors.join(settled.where("settled"), "lang", "left_semi"))
        langs = write_table(settled.where("NOT settled").select("lang"), os.path.join(path, "open"))
        share *= DEEPER
    if not found:
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    # Only phrases that can be among the first, ties included, get their text.
    last = floors(phrases, phrases.select("lang").distinct(), limit)
    first = phrases.join(last, "lang").where(F.struct("score", "a") >= F.col("floor"))
    for k in (1, 2, 3):
        first = first.join(words.select("lang", F.col("w1").alias(f"w{k}"), F.col("word").alias(f"word{k}")), ["lang", f"w{k}"],
                           "left" if k == 3 else "inner")
    named = first.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    ranked = best(named, [F.desc("score"), F.desc("a"), F.asc("phrase")], ["w1", "w2", "w3"], limit)
    totals = every.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return mine_phrases(read_table(spark, tables_dir, DOCUMENTS))
