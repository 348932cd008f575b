"""Secret scans over an incremental ledger of text versions.

Every version of a document is addressed by the SHA-256 of its text, so equal texts
are one blob whatever their ids. The ledger holds what each version of each rule
found in each blob. A scan compares the blobs of its input with the ledger, reads
only texts with a missing (blob, rule version) pair, appends the findings and joins
them back to all rows. Scanning again after new documents arrive, or after one rule
changes, costs only what is new.

A rule is a pattern of two groups, a prefix and a value; matches are leftmost and do
not overlap, and a match counts if its value has at least ``min_chars`` characters.
Matched parts are set off with a private-use character (the texts' own ones are
replaced by another first, which moves no position), and running sums of the
part lengths give the positions, in code points with an exclusive end.

Defined cases: a null text is scanned as an empty one; repeated rows each get the
findings of their text; a row without matches has empty spans.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cofactor.session import new_run_dir, path_exists, write_table
from cofactor.sources.tables import DOCUMENTS, read_table

MARK, OTHER = chr(0xE000), chr(0xE001)
PARTS = 3  # a match splits a text into what precedes it, its prefix and its value
FOUND = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """``version`` changes whenever the pattern or ``min_chars`` does."""

    kind: str
    version: int
    pattern: str
    min_chars: int


# A private key reaches from its first line to its last, whatever stands between them except other such
# lines. Without a last line it reaches as far as its headers and base64 lines do; these may be quoted, indented or
# joined by a written-out ``\n``. All repetitions are possessive: they neither go back nor recurse.
KEY_BEGIN, KEY_END = (f"-----{edge} [A-Z ]{{0,40}}PRIVATE KEY-----" for edge in ("BEGIN", "END"))
UP_TO_END = f"[^-]*+(?:-(?!----)[^-]*+)*+{KEY_END}"
GAP = r"""(?:\\[nrt]|[\s"'>,#*])"""
KEY_LINES = (rf"(?:{GAP}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{GAP}*+[A-Za-z0-9+/]{{16,}}+={{0,2}})++"
             rf"""(?:{GAP}++[A-Za-z0-9+/]{{1,15}}+={{0,2}}(?=[\x20\t]*+(?:[\r\n"'\\]|$)))?""")

RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", 1, r"()(AKIA[A-Z0-9]{12,})", 16),
    Rule("hex", 1, r"()([0-9a-f]{32,})", 32),
    Rule("private_key", 2, f"()({KEY_BEGIN}(?:{UP_TO_END}|{KEY_LINES})?)", 1),
)
BASE_KINDS = ("assign", "access", "hex")


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, kind, version, spans)`` for each blob and each rule named in ``missing``, an
    array of kinds; ``spans`` is empty where the rule finds nothing."""
    clean = F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit(MARK), F.lit(OTHER))
    scans = F.array(*[
        F.when(F.array_contains("missing", r.kind), F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(r.min_chars).alias("min_chars"),
            F.transform(F.split(F.regexp_replace("clean", r.pattern, f"{MARK}$1{MARK}$2{MARK}"), MARK),
                        F.char_length).alias("sizes")))
        for r in rules])
    scanned = texts.select("blob", "missing", clean.alias("clean")).select("blob", F.explode(scans).alias("s")).where(
        F.col("s").isNotNull()).select("blob", "s.*")
    order = Window.partitionBy("blob", "kind").orderBy("n")
    parts = scanned.where(F.size("sizes") > 1).select(
        "blob", "kind", "version", "min_chars", F.posexplode("sizes").alias("n", "size")).dropDuplicates(
        ["blob", "kind", "n"]).withColumns(
        {"end": F.sum("size").over(order).cast("int"), "start": (F.sum("size").over(order) - F.col("size") - F.lag("size").over(
            order)).cast("int")})
    counts = (F.col("n") % PARTS == PARTS - 1) & (F.col("size") >= F.col("min_chars"))
    spans = parts.groupBy("blob", "kind", "version").agg(F.sort_array(F.collect_list(F.when(
        counts, F.struct("start", "end")))).alias("spans"))
    # What a rule has read but not matched is on record too, or it would be read again.
    clear = scanned.where(F.size("sizes") == 1).select("blob", "kind", "version", F.array().cast(FOUND).alias("spans"))
    return spans.select("blob", "kind", "version", F.col("spans").cast(FOUND)).unionByName(clear)


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(f"blob binary, kind string, version int, spans {FOUND}").parquet(path)
    return spark.createDataFrame([], f"blob binary, kind string, version int, spans {FOUND}")


def scan_versions(documents: DataFrame, ledger: str, text: str = "text", key: str = "doc_id",
                  rules: tuple[Rule, ...] = RULES, work_dir: str | None = None) -> DataFrame:
    """``(key, blob, found)`` for every row with findings; ``found`` holds ``(start, kind, end)`` in the
    order of start, then rule. ``ledger`` is the folder that keeps the findings."""
    spark = documents.sparkSession
    work = work_dir or new_run_dir(spark, "secret-scan")
    versions = write_table(documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"), blob_of(
        F.col(text)).alias("blob")), os.path.join(work, "versions"))
    wanted = F.broadcast(spark.createDataFrame([(r.kind, r.version) for r in rules], "kind string, version int"))
    known = _ledger(spark, ledger).join(wanted, ["kind", "version"]).groupBy("blob").agg(
        F.collect_set("kind").alias("known"))
    first = versions.groupBy("blob").agg(F.min(F.struct(F.col("key").isNull(), "key", "hash")).alias("at"))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    unseen = first.join(known, "blob", "left").select("blob", "at.key", "at.hash", F.array_except(
        kinds, F.coalesce("known", F.array().cast("array<string>"))).alias("missing")).where(F.size("missing") > 0)
    # One row stands for each unseen blob. The narrow side is hashed: texts are never sorted.
    rows = documents.select(F.col(key).alias("row_key"), F.xxhash64(text).alias("row_hash"), F.col(text).alias("text"))
    texts = rows.join(unseen.hint("shuffle_hash"), F.col("row_key").eqNullSafe(F.col("key")) & (
        F.col("row_hash") == F.col("hash")))
    scan_texts(texts, rules).dropDuplicates(["blob", "kind"]).write.mode("append").parquet(ledger)
    order = F.create_map(*[x for n, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(n))])
    found = _ledger(spark, ledger).join(wanted, ["kind", "version"]).where(F.size("spans") > 0).select(
        "blob", "kind", F.explode("spans").alias("s")).groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
            F.col("s.start").alias("start"), F.element_at(order, F.col("kind")).alias("rule"),
            F.col("kind").alias("kind"), F.col("s.end").alias("end")))).alias("found"))
    return versions.join(found, "blob", "left").select(
        "key", "hash", "blob", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))


def redact(documents: DataFrame, ledger: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The same rows and columns with each secret replaced by ``[kind]``; texts without secrets stay
    as they are."""
    found = scan_versions(documents, ledger, text, key).where(F.size("found") > 0).select(
        F.col("key").alias("_key"), F.col("hash").alias("_hash"), "found").dropDuplicates(["_key", "_hash"])
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    hit = rows.join(found.hint("shuffle_hash"), F.col(f"row.`{key}`").eqNullSafe(F.col("_key")) & (
        F.xxhash64(f"row.`{text}`") == F.col("_hash")), "left")
    # From left to right: the text since the last secret, then the label of the next one. A
    # span that begins inside an earlier one adds only what it covers beyond it.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.col(f"row.`{text}`")
    cut = F.aggregate("found", start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], F.array(
            F.substring(whole, a["at"] + 1, s["start"] - a["at"]), F.concat(F.lit("["), s["kind"], F.lit("]"))))).alias("out")),
        lambda a: F.concat(F.array_join(a["out"], ""), F.substring(whole, a["at"] + 1, F.char_length(whole))))
    new_text = F.when(F.col("found").isNull(), whole).otherwise(cut)
    return hit.withColumn("row", F.col("row").withField(f"`{text}`", new_text)).select("row.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many secrets of each kind it holds and where they are."""
    ledger = os.path.join(new_run_dir(spark, "secret-ledger"), "findings")
    scanned = scan_versions(read_table(spark, tables_dir, DOCUMENTS), ledger)
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return scanned.select(F.col("key").alias("doc_id"), *[of(k).alias(f"n_{k}") for k in BASE_KINDS],
                          F.sha2(told(base).cast("binary"), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))
