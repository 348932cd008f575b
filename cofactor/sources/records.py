"""Binary shard records: de-duplication, validation, quarantine and entries.

A record ``(shard, rec, i, j, x)`` is one partial count. A shard that was
delivered twice appears twice, row for row, so ``(shard, rec)`` identifies a
record. Counts of the same ``(i, j)`` are spread over many records and have to
be summed.

Plan shape. Validation is a pure function of the row and copies are identical,
so invalid and zero records are filtered *before* de-duplication: the first
shuffle (on ``shard, rec``, which spreads evenly) carries only useful rows.
Copies of a record come from different deliveries, hence different files and
input splits, so a map-side de-duplication would find nothing to remove; the
rows are shuffled on ``(shard, rec)`` first and de-duplicated after the
exchange. The number of tasks grows with the records, so that the tables of keys
that a task holds stay small.
The sum by ``(i, j)`` then runs as a partial and a final hash aggregate, so a
hot pair (or the hot row word 1) is combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofactor.functions.random import SEED, fast_uniform
from cofactor.functions.vectors import is_finite
from cofactor.session import dealt_rows

RECORD_COLUMNS = ["shard", "rec", "i", "j", "x"]

# Quarantine reasons, in the order they are tested.
NULL_ID = "null_id"
ID_OUT_OF_RANGE = "id_out_of_range"
NULL_COUNT = "null_count"
BAD_COUNT = "bad_count"


def record_problem(n_ids: int, id_base: int = 1, i="i", j="j", x="x") -> Column:
    """The first reason a record cannot become an entry, or null when it can.

    Ids must lie in ``id_base .. id_base + n_ids - 1``; the count must be finite
    and not negative.
    """
    i, j, x = F.col(i), F.col(j), F.col(x)
    lo, hi = id_base, id_base + n_ids - 1
    return (
        F.when(i.isNull() | j.isNull(), F.lit(NULL_ID))
        .when((i < lo) | (i > hi) | (j < lo) | (j > hi), F.lit(ID_OUT_OF_RANGE))
        .when(x.isNull(), F.lit(NULL_COUNT))
        .when(~is_finite(x) | (x < 0), F.lit(BAD_COUNT))
    )


def dedupe_records(kept: DataFrame, records: DataFrame) -> DataFrame:
    """One row per ``(shard, rec)`` of ``kept``, chosen from ``records``, de-duplicated after a shuffle on that key."""
    return dealt_rows(kept, records, "shard", "rec").dropDuplicates(["shard", "rec"])


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(shard, rec)``; values are kept as stored."""
    return dedupe_records(records.select(*RECORD_COLUMNS), records)


def valid_records(records: DataFrame, n_ids: int, id_base: int = 1) -> DataFrame:
    """Distinct records that count: valid and with a positive count."""
    kept = records.select(*RECORD_COLUMNS).where(
        record_problem(n_ids, id_base).isNull() & (F.col("x") > 0)
    )
    return dedupe_records(kept, records)


def to_entries(records: DataFrame, n_ids: int, id_base: int = 1) -> DataFrame:
    """Validated entries ``(i, j, x)``: one row per directed pair, counts summed."""
    return (
        valid_records(records, n_ids, id_base)
        .groupBy("i", "j")
        .agg(F.sum("x").alias("x"))
    )


def quarantine_records(records: DataFrame, n_ids: int, id_base: int = 1) -> DataFrame:
    """Distinct records that cannot become entries, with the first reason."""
    problems = records.select(*RECORD_COLUMNS).withColumn("reason", record_problem(n_ids, id_base))
    return dedupe_records(problems.where(F.col("reason").isNotNull()), records)


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """A seeded Bernoulli sample of distinct records, without replacement.

    Each record is kept with probability ``fraction`` by a hash of its
    ``(shard, rec)`` key. Copies of a record share the key, so the sample is
    taken before de-duplication and only the kept records are shuffled.
    """
    kept = records.select(*RECORD_COLUMNS).where(
        fast_uniform(seed, F.col("shard"), F.col("rec")) < F.lit(float(fraction))
    )
    return dedupe_records(kept, records)
