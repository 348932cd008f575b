"""Text count shards: lines meant to read ``i j x``.

A line is well formed iff it is exactly three fields separated by single ASCII
spaces with nothing before or after: two ASCII decimal integers (optional
leading ``-``, within signed 64 bits) and an ASCII decimal number (optional
sign, fraction and exponent) or exactly ``NaN``, ``Inf`` or ``-Inf``. Anything
else is malformed and goes to a quarantine with a short reason. Empty lines
are skipped. Values are not judged here: NaN, infinite, zero or negative counts
and unknown ids pass through to the entry validation.

Parsing is one regular expression and casts, all JVM-side; malformed lines are
split off in the same scan. Copies of a repeated delivery are identical, so
lines are filtered before de-duplication on ``(shard, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.functions.vectors import is_finite

NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
LINE_PATTERN = rf"^(-?[0-9]+) (-?[0-9]+) ({NUMBER}|NaN|Inf|-Inf)\z"
ENTRY_TEXT_SCHEMA = "i long, j long, x double"


def _part(line: Column, k: int) -> Column:
    return F.regexp_extract(line, LINE_PATTERN, k)


def parse_line(line="line") -> Column:
    """A struct ``(i, j, x)`` for a well-formed line, else null."""
    line = F.col(line) if isinstance(line, str) else line
    i_txt, j_txt, x_txt = _part(line, 1), _part(line, 2), _part(line, 3)
    x = (
        F.when(x_txt == "NaN", F.lit(float("nan")))
        .when(x_txt == "Inf", F.lit(float("inf")))
        .when(x_txt == "-Inf", F.lit(float("-inf")))
        .otherwise(x_txt.try_cast("double"))
    )
    i, j = i_txt.try_cast("long"), j_txt.try_cast("long")
    ok = line.rlike(LINE_PATTERN) & i.isNotNull() & j.isNotNull()
    return F.when(ok, F.struct(i.alias("i"), j.alias("j"), x.alias("x")))


def malformed_reason(line="line") -> Column:
    """A short label for why a non-empty line is malformed, or null if it is well formed."""
    line = F.col(line) if isinstance(line, str) else line
    return (
        F.when(parse_line(line).isNotNull(), F.lit(None).cast("string"))
        .when(line.startswith("\ufeff"), F.lit("byte_order_mark"))
        .when(F.lower(F.trim(line)).rlike(r"^i\s+j\s+x$"), F.lit("header"))
        .when(line.contains("\t"), F.lit("tab"))
        .when(line.rlike(r"[^\x00-\x7F]"), F.lit("non_ascii"))
        .when(line.startswith(" ") | line.endswith(" ") | line.contains("  "), F.lit("spacing"))
        .when(F.size(F.split(line, " ")) != 3, F.lit("field_count"))
        .when(line.rlike(LINE_PATTERN), F.lit("id_overflow"))
        .when(line.rlike(r"^-?[0-9]+ -?[0-9]+ "), F.lit("bad_count"))
        .otherwise(F.lit("bad_field"))
    )


def read_count_lines(lines: DataFrame) -> DataFrame:
    """Typed records ``(shard, line_no, i, j, x)``, one per distinct well-formed line."""
    parsed = lines.select("shard", "line_no", parse_line("line").alias("p")).where(F.col("p").isNotNull())
    return parsed.select("shard", "line_no", "p.i", "p.j", "p.x").dropDuplicates(["shard", "line_no"])


def quarantine_count_lines(lines: DataFrame) -> DataFrame:
    """Malformed non-empty lines ``(shard, line_no, line, reason)``, once per line."""
    flagged = lines.select("shard", "line_no", "line").where(F.col("line") != "").withColumn(
        "reason", malformed_reason("line"))
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["shard", "line_no"])


def line_entry_problem(n_ids: int, id_base: int = 1) -> Column:
    """Why a typed line cannot count toward an entry, or null."""
    i, j, x = F.col("i"), F.col("j"), F.col("x")
    lo, hi = id_base, id_base + n_ids - 1
    return (
        F.when(i.isNull() | j.isNull(), F.lit("null_id"))
        .when((i < lo) | (i > hi) | (j < lo) | (j > hi), F.lit("id_out_of_range"))
        .when(x.isNull(), F.lit("null_count"))
        .when(~is_finite(x) | (x < 0), F.lit("bad_count"))
    )


def line_entries(records: DataFrame, n_ids: int, id_base: int = 1) -> DataFrame:
    """Entries ``(i, j, x)`` from typed lines: valid lines summed per pair, zeros dropped."""
    ok = records.where(line_entry_problem(n_ids, id_base).isNull() & (F.col("x") > 0))
    return ok.groupBy("i", "j").agg(F.sum("x").alias("x"))


def line_entry_quarantine(records: DataFrame, n_ids: int, id_base: int = 1) -> DataFrame:
    """Typed lines whose values are unusable, with the reason."""
    return records.withColumn("reason", line_entry_problem(n_ids, id_base)).where(F.col("reason").isNotNull())


def read_cooccurrence(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless, single-space-delimited ``i j x`` text files with a fixed schema.

    Fails on any line that does not have exactly three fields of the right types
    (for example ``x 1 2.0``, ``4 4``, ``1 2 3.0 9`` or two spaces in a row).
    """
    return spark.read.csv(path, sep=" ", schema=ENTRY_TEXT_SCHEMA, header=False, mode="FAILFAST",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def strict_entries(raw: DataFrame) -> DataFrame:
    """Entries from a raw ``(i, j, x)`` table that must be clean.

    Raises on a null id and on a null, negative or non-finite count; drops zero
    counts, whose weight is 0; sums duplicate pairs. The checks are column
    expressions, so they cost no extra pass.
    """
    i, j, x = F.col("i"), F.col("j"), F.col("x").cast("double")
    checked = F.when(i.isNull() | j.isNull(), F.raise_error(F.lit("entry with a null id"))).when(
        ~is_finite(x) | (x < 0), F.raise_error(F.concat(F.lit("entry with an unusable count: "), x.cast("string")))
    ).otherwise(x)
    typed = raw.select(i.cast("long").alias("i"), j.cast("long").alias("j"), checked.cast("double").alias("x"))
    return typed.where(F.col("x") > 0).groupBy("i", "j").agg(F.sum("x").alias("x"))
