"""Compact fingerprints of whole texts by one-permutation MinHash.

Each shingle of five words is hashed once. The top bits of the hash name one of
``BINS`` bins, and each bin keeps its smallest hash. A bin that no shingle reached
borrows from a filled one, chosen by a universal hash of (bin, attempt) that is the same
for every text, so equal bins stay as likely as the texts are alike (optimal
densification). Four low-order bits of each bin's hash are stored, as one hexadecimal digit;
agreement by chance, one in sixteen, is taken out of the estimate.

All of it is array functions over one row: no shingle is exploded or shuffled.

Defined cases: a null text counts as empty. Texts without words share one fingerprint;
texts of fewer than five words are one shingle. Repeated rows have equal fingerprints.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cofactor.session import new_run_dir, write_table
from cofactor.sources.tables import DOCUMENTS, read_table

SHINGLE_WORDS = 5
BINS = 256
BIN_SHIFT = 55  # hashes have 63 bits, of which the top 8 name the bin
EMPTY = (1 << BIN_SHIFT) - 1  # the largest value within a bin marks it as not reached
PROBES = 6
HEX = "0123456789abcdef"
BLANKS = r"[\x20\x09-\x0D]+"


def _shingle_hashes(words: Column) -> Column:
    """Hashes of neighbouring words; fewer words are one shingle."""
    near = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])
    count = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.transform(F.sequence(F.lit(0), count), lambda i: F.shiftrightunsigned(near(i), 1))


def fingerprints(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replace the column ``text`` by its fingerprint, a string of ``BINS`` hexadecimal digits."""
    others = [F.col(f"`{c}`") for c in texts.columns if c != text]
    marks = F.array(*[F.lit((b << BIN_SHIFT) | EMPTY) for b in range(BINS)])
    bin_of = lambda h: F.shiftright(h, BIN_SHIFT)
    clean = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), BLANKS), lambda w: w != "")
    words = texts.select(*others, clean.alias("_words"))
    # A mark in every bin, then the first hash of each bin in sorted order: always BINS values.
    hashed = words.select(*others, F.array_sort(F.concat(marks, F.when(
        F.size("_words") > 0, _shingle_hashes(F.col("_words"))).otherwise(F.array().cast("array<bigint>")))).alias("_all"))
    lowest = hashed.select(*others, F.filter("_all", lambda h, i: (i == 0) | (
        bin_of(h) != bin_of(F.get("_all", i - 1)))).alias("_bins"))
    is_empty = lambda h: h.bitwiseAND(F.lit(EMPTY)) == EMPTY
    filled = lowest.withColumn("_filled", F.when(F.exists("_bins", is_empty), F.filter("_bins", lambda h: ~is_empty(h))))

    def borrowed(b: Column) -> Column:
        # A few probes nearly always meet a filled bin. If not, the filled bin with the smallest
        # hash of (bin, filled bin) is what endless probing would give: a random one, alike for all texts.
        tries = [F.get("_bins", F.pmod(F.hash(b, F.lit(t)), F.lit(BINS))) for t in range(PROBES)]
        rest = F.array_min(F.transform("_filled", lambda h: F.struct(F.xxhash64(b, bin_of(h)).alias("rank"), h.alias("h"))))["h"]
        return F.coalesce(*[F.when(~is_empty(h), h) for h in tries], rest, F.lit(0))

    full = F.when(F.col("_filled").isNull(), F.col("_bins")).otherwise(
        F.transform("_bins", lambda h, i: F.when(is_empty(h), borrowed(i)).otherwise(h)))
    # The bin is hashed in, or one hash in many bins would agree by chance in all of them at once.
    digit = lambda h, i: F.substring(F.lit(HEX), (F.xxhash64(h, i).bitwiseAND(F.lit(15)) + 1).cast("int"), F.lit(1))
    return filled.select(*others, F.array_join(F.transform(full, digit), "").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the two shingle sets, from 0 to 1."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda same: same))
    return F.greatest(F.lit(0.0), (same / BINS - 1 / 16) / (1 - 1 / 16))


def next_ids(ids: DataFrame, work: str) -> DataFrame:
    """``(doc_id, next_id, n_chars)`` in descending order of ``doc_id``; the last is followed by the first.

    Ids are cut into ranges, one per task, and each range is ordered by itself. What
    follows a range is the first id of the next one: one row per range."""
    spark = ids.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = write_table(ids.repartitionByRange(parts, F.desc("doc_id")).withColumn("part", F.spark_partition_id()),
                         os.path.join(work, "ids"))
    firsts = ranged.groupBy("part").agg(F.max("doc_id").alias("first"))
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("first").over(order), F.first("first").over(whole)).alias("after"))
    down = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return ranged.withColumn("within", F.lead("doc_id").over(down)).join(F.broadcast(after), "part").select(
        "doc_id", F.coalesce("within", "after").alias("next_id"), "n_chars")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy, whose last third comes from the next document; estimate how
    like the document is to its copy and to the next document."""
    work = new_run_dir(spark, "fingerprints")
    documents = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = write_table(next_ids(documents.select("doc_id", F.char_length("text").alias("n_chars")), work),
                        os.path.join(work, "links"))
    # Only the part that is copied travels to the document before.
    taken = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), F.floor(F.col("n_chars") / 3).alias("third"))
    heads = documents.join(taken.hint("shuffle_hash"), "doc_id").select(
        F.col("to").alias("doc_id"), "third", F.expr("substring(text, 1, CAST(third AS INT))").alias("head"))
    both = documents.join(heads.hint("shuffle_hash"), "doc_id")
    edited = F.concat(F.expr("substring(text, 1, CAST(char_length(text) - third AS INT))"), F.col("head"))
    marked = fingerprints(both.select("doc_id", "text", edited.alias("edited")))
    marked = fingerprints(marked.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)), "edited", "edited_fingerprint")
    stored = write_table(marked, os.path.join(work, "fingerprints"))
    following = stored.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return stored.join(links, "doc_id").join(following, "next_id").select(
        "doc_id", F.col("n_chars").cast("long"), "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
