"""Saved models: validation, completeness, and the model to resume from.

A snapshot is the set of rows of one ``(run_id, iteration)``. A run can stop
while writing, retried writes repeat rows, and older writers left the optimizer
state null. Checks run in two aggregation levels: per ``(run, iteration, id)``
(groups of one to a few rows, spread evenly) and then per snapshot, where only
counts and flags are combined, as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cofactor.functions.vectors import D, all_at_least, all_finite, is_finite, ones
from cofactor.session import dealt_rows

SNAPSHOT_KEY = ["run_id", "iteration"]
VALUE_COLUMNS = ["w", "wc", "b", "bc", "acc_w", "acc_wc", "acc_b", "acc_bc"]
STATE_COLUMNS = ["acc_w", "acc_wc", "acc_b", "acc_bc"]


def _state_all_null():
    return F.col("acc_w").isNull() & F.col("acc_wc").isNull() & F.col("acc_b").isNull() & F.col("acc_bc").isNull()


def _state_all_present():
    return F.col("acc_w").isNotNull() & F.col("acc_wc").isNotNull() & F.col("acc_b").isNotNull() & F.col("acc_bc").isNotNull()


def row_is_sound(d: int = D):
    """A row a model can be built from: finite vectors of length ``d``, finite
    biases, and optimizer state either all null or all present and sound."""
    vectors = all_finite("w", d) & all_finite("wc", d)
    biases = is_finite("b") & is_finite("bc")
    return vectors & biases & (_state_all_null() | state_is_sound(d))


def state_is_sound(d: int = D):
    """Totals that are all present, finite and at least 1, where they start; they never shrink."""
    arrays = all_finite("acc_w", d) & all_finite("acc_wc", d)
    return _state_all_present() & arrays & is_finite("acc_b") & is_finite("acc_bc") & F.when(
        arrays, all_at_least("acc_w", 1.0, d) & all_at_least("acc_wc", 1.0, d)).otherwise(False) & (
            F.col("acc_b") >= 1.0) & (F.col("acc_bc") >= 1.0)


def _values():
    return F.struct(*[F.col(c) for c in VALUE_COLUMNS])


def id_versions(snapshots: DataFrame, d: int = D) -> DataFrame:
    """One row per ``(run_id, iteration, id)``: whether all its rows agree, are sound,
    and the latest ``saved_at``.

    Rows agree iff the smallest and the largest of their 128-bit hashes are equal. Only hashes
    leave the scan, never vectors. Nulls have no hash of their own, but rows that
    they could make look alike are not sound.
    """
    rows = snapshots.select(*SNAPSHOT_KEY, "id", F.xxhash64(*VALUE_COLUMNS).alias("h1"), F.xxhash64(F.lit(1), *VALUE_COLUMNS).alias("h2"),
                            "saved_at", row_is_sound(d).cast("int").alias("sound"))
    same = (F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2")) & (F.min("sound") == 1)
    return dealt_rows(rows, snapshots, *SNAPSHOT_KEY, "id").groupBy(*SNAPSHOT_KEY, "id").agg(
        F.max("saved_at").alias("saved_at"), same.alias("ok"))


def complete_snapshots(snapshots: DataFrame, n_ids: int, d: int = D, id_base: int = 1) -> DataFrame:
    """``(run_id, iteration, n_ids, saved_at)`` for every complete snapshot.

    Complete: every id ``id_base .. id_base + n_ids - 1`` has a row, no other id
    does, and every id's rows agree and are sound.
    """
    lo, hi = id_base, id_base + n_ids - 1
    per_id = id_versions(snapshots, d)
    in_range = (F.col("id") >= lo) & (F.col("id") <= hi)
    return (
        per_id.groupBy(*SNAPSHOT_KEY)
        .agg(F.count(F.lit(1)).alias("n_ids"),
             F.sum(in_range.cast("long")).alias("n_in_range"),
             F.min(F.col("ok").cast("int")).alias("all_ok"),
             F.max("saved_at").alias("saved_at"))
        .where((F.col("n_in_range") == n_ids) & (F.col("n_ids") == n_ids) & (F.col("all_ok") == 1))
        .select(*SNAPSHOT_KEY, "n_ids", "saved_at")
    )


def latest_complete_snapshot(snapshots: DataFrame, n_ids: int, d: int = D) -> DataFrame:
    """Per run, its highest complete iteration: ``(run_id, iteration, n_ids, saved_at)``."""
    best = F.max(F.struct("iteration", "n_ids", "saved_at")).alias("best")
    return (
        complete_snapshots(snapshots, n_ids, d)
        .groupBy("run_id").agg(best)
        .select("run_id", "best.iteration", "best.n_ids", "best.saved_at")
    )


def fill_state(model: DataFrame, d: int = D) -> DataFrame:
    """Read null optimizer state as totals of one."""
    return (
        model.withColumn("acc_w", F.coalesce(F.col("acc_w"), ones(d)))
        .withColumn("acc_wc", F.coalesce(F.col("acc_wc"), ones(d)))
        .withColumn("acc_b", F.coalesce(F.col("acc_b"), F.lit(1.0)))
        .withColumn("acc_bc", F.coalesce(F.col("acc_bc"), F.lit(1.0)))
    )


def snapshot_models(snapshots: DataFrame, keys: DataFrame, d: int = D) -> DataFrame:
    """Clean model rows of the snapshots named in ``keys`` (``run_id, iteration``):
    repeated rows once, null state read as ones.

    ``keys`` lists complete snapshots, a handful of rows, so it is broadcast.
    """
    rows = snapshots.join(F.broadcast(keys.select(*SNAPSHOT_KEY)), SNAPSHOT_KEY, "inner")
    rows = rows.dropDuplicates([*SNAPSHOT_KEY, "id"])
    return fill_state(rows.select(*SNAPSHOT_KEY, "id", *VALUE_COLUMNS, "saved_at"), d)


def choose_current(latest: DataFrame) -> tuple[int, int] | None:
    """The most trained snapshot among the runs' latest complete ones; ties go to
    the higher run id. Returns ``(run_id, iteration)``, or None when there is none.

    ``latest`` has one row per run, so only that one small row reaches the driver.
    """
    row = latest.orderBy(F.col("iteration").desc(), F.col("run_id").desc()).select(*SNAPSHOT_KEY).first()
    if row is None:
        return None
    return int(row["run_id"]), int(row["iteration"])


def current_model(snapshots: DataFrame, n_ids: int, d: int = D) -> DataFrame:
    """The model ``M``: the chosen snapshot, one clean row per id.

    Columns ``run_id, iteration, id, w, wc, b, bc, acc_w, acc_wc, acc_b, acc_bc``.
    The choice is made first, then the snapshot is read with literal filters that
    reach the Parquet scan. With no complete snapshot the result is empty.
    """
    choice = choose_current(latest_complete_snapshot(snapshots, n_ids, d))
    if choice is None:
        run_id, iteration = -1, -1
        rows = snapshots.where(F.lit(False))
    else:
        run_id, iteration = choice
        rows = snapshots.where((F.col("run_id") == F.lit(run_id)) & (F.col("iteration") == F.lit(iteration)))
    rows = rows.dropDuplicates(["id"])
    return fill_state(rows.select(*SNAPSHOT_KEY, "id", *VALUE_COLUMNS), d)


def validate_snapshots(spark: SparkSession, snapshots: DataFrame, n_ids: int, d: int = D,
                       id_base: int = 1) -> DataFrame:
    """Problems row by row: ``(run_id, iteration, id, saved_at, problem)``.

    Within one ``(run_id, iteration, id)``, rows are ordered by ``saved_at``; a
    later row is a ``duplicate`` of the first when all values agree, else a
    ``conflict``. A first row gets the first of ``unknown_id``, ``bad_vector``,
    ``bad_bias``, ``no_state`` and ``bad_state`` that applies. Every snapshot
    also gets a ``missing`` row, with null ``saved_at``, per absent id.
    """
    lo, hi = id_base, id_base + n_ids - 1
    order = Window.partitionBy(*SNAPSHOT_KEY, "id").orderBy("saved_at", F.hash(_values()))
    ranked = snapshots.select(*SNAPSHOT_KEY, "id", "saved_at", *VALUE_COLUMNS,
                              _values().alias("v")).withColumns({
        "rn": F.row_number().over(order),
        "first_v": F.first("v").over(order),
    })
    problem = (
        F.when((F.col("rn") > 1) & F.col("v").eqNullSafe(F.col("first_v")), F.lit("duplicate"))
        .when(F.col("rn") > 1, F.lit("conflict"))
        .when((F.col("id") < lo) | (F.col("id") > hi), F.lit("unknown_id"))
        .when(~(all_finite("w", d) & all_finite("wc", d)), F.lit("bad_vector"))
        .when(~(is_finite("b") & is_finite("bc")), F.lit("bad_bias"))
        .when(_state_all_null(), F.lit("no_state"))
        .when(~state_is_sound(d), F.lit("bad_state"))
    )
    rows = ranked.select(*SNAPSHOT_KEY, "id", "saved_at", problem.alias("problem")).where(
        F.col("problem").isNotNull())

    keys = snapshots.select(*SNAPSHOT_KEY).distinct()
    expected = keys.select(*SNAPSHOT_KEY, F.explode(F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long"))).alias("id"))
    present = snapshots.select(*SNAPSHOT_KEY, "id")
    missing = expected.join(present, [*SNAPSHOT_KEY, "id"], "left_anti").select(
        *SNAPSHOT_KEY, "id", F.lit(None).cast("timestamp").alias("saved_at"), F.lit("missing").alias("problem"))
    return rows.unionByName(missing)
