"""Removal of lines that repeat across documents.

Texts are split at ``\\n``. A line's key is the line without ``[\\x20\\x09-\\x0D]`` at
both ends and with A-Z lower-cased. Keys of at least ``min_chars`` code points that
at least ``min_documents`` documents hold lose all their lines, except those in
the document with the smallest id that holds the key.

One pass explodes the lines and writes 128-bit key hashes with their positions;
no later step moves a line's text. Counting the documents of a hash is a partial
and final aggregate, so a line that a third of all documents share is one row per
task when it is shuffled; the join that marks its copies can be split by adaptive
execution. Each text is then put together again from the stretches between its
dropped positions.

Defined cases: a null or empty text is one empty line, and an emptied text is the
empty string. Rows that repeat a ``doc_id`` count as one document. Lines of a row
without ``doc_id`` are not counted and stay.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.session import new_run_dir, write_table
from cofactor.sources.tables import DOCUMENTS, read_table

MIN_CHARS = 10
MIN_DOCUMENTS = 2
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z lower-cased. ``lower`` is the quick way
    for pure ASCII lines; in others it would change further letters."""
    bare = F.trim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, LOWER))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_hashes(documents: DataFrame, text: str, doc_id: str, min_chars: int, spared: str | None = None) -> DataFrame:
    """``(id, version, pos, h1, h2)`` for every line that is long enough and does not match ``spared``. ``version``, a
    hash of the text, tells rows apart that repeat a ``doc_id``."""
    exploded = documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.posexplode(_lines(text)).alias("pos", "line"))
    if spared is not None:
        exploded = exploded.where(~F.col("line").rlike(spared))
    keyed = exploded.where(F.char_length("line") >= min_chars).select(
        "id", "version", "pos", line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select(
        "id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def repeated_positions(hashes: DataFrame, work: str, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(id, version, dropped)``: the ascending positions of the lines each text loses."""
    if min_documents == 2:  # two different ids: no need to count them
        counted = hashes.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
            F.col("first") < F.col("last"))
    else:
        counted = hashes.select("h1", "h2", "id").distinct().groupBy("h1", "h2").agg(
            F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
    # Written out, so both sides of the join are shuffled for it and a very frequent line can be split.
    repeated = write_table(counted.select("h1", "h2", "first"), os.path.join(work, "repeated"))
    marked = hashes.join(repeated, ["h1", "h2"]).where(F.col("id") != F.col("first"))
    return marked.groupBy("id", "version").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))


def dedup_lines(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = MIN_CHARS,
                min_documents: int = MIN_DOCUMENTS, work_dir: str | None = None, spared: str | None = None) -> DataFrame:
    """``(row, n_lines, n_dropped, kept)``: every input row as the struct ``row``, and the text that is left. Lines that
    match the pattern ``spared`` always stay."""
    spark = documents.sparkSession
    work = work_dir or new_run_dir(spark, "line-copies")
    hashes = write_table(line_hashes(documents, text, doc_id, min_chars, spared), os.path.join(work, "lines"))
    dropped = repeated_positions(hashes, work, min_documents)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"))
    # The narrow side is hashed, so the texts are shuffled but never sorted.
    joined = rows.join(dropped.hint("shuffle_hash"), ["id", "version"], "left")
    split = joined.select("row", "dropped", _lines(f"row.`{text}`").alias("lines")).withColumn(
        "ends", F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines"))))
    between = F.transform(F.sequence(F.lit(1), F.size("ends") - 1), lambda k: F.slice(
        F.col("lines"), F.element_at("ends", k) + 2, F.element_at("ends", k + 1) - F.element_at("ends", k) - 1))
    kept = F.when(F.col("dropped").isNull(), F.coalesce(F.col(f"row.`{text}`"), F.lit(""))).otherwise(
        F.array_join(F.flatten(between), "\n"))
    return split.select("row", F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"))


def without_repeated_lines(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                           spared: str | None = None) -> DataFrame:
    """The same rows and columns, each text without the lines it loses; none of them match ``spared``. Documents of which only
    blanks are left were copies, and go."""
    done = dedup_lines(documents, text, doc_id, spared=spared).where(
        (F.col("n_dropped") == 0) | (F.trim("kept", F.lit(BLANKS)) != ""))
    left = F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col(f"row.`{text}`"))
    return done.select(F.col("row").withField(f"`{text}`", left).alias("row")).select("row.*")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its lines, the lines it loses and a digest of the text that is left."""
    done = dedup_lines(read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text"))
    return done.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos,
         unnest(string_split(coalesce(text, ''), chr(10))) AS line
  FROM documents),
k AS (
  SELECT *, translate(regexp_replace(regexp_replace(line, '^[\x20\x09-\x0D]+', ''), '[\x20\x09-\x0D]+$', ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM l),
c AS (
  SELECT key, min(doc_id) AS first FROM k WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE doc_id <> first) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE first IS NULL OR doc_id = first), '')) AS kept_sha256
FROM k LEFT JOIN c USING (key) GROUP BY doc_id
"""
