"""Views that help judge the data and the models.

All are aggregates or joins over entries, vocabularies and snapshots; the only
window groups are per row word (bounded by the vocabulary) or per snapshot
(bounded by the ratings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cofactor.functions.text import lookup_form
from cofactor.functions.vectors import D, add, dot, norm
from cofactor.functions.weights import ALPHA, X_MAX, count_weight
from cofactor.session import model_row_bytes, sized_broadcast


def word_marginals(entries: DataFrame) -> DataFrame:
    """Per id seen as ``i`` or ``j``: totals and entry counts on each side.

    One scan emits each entry once per side, and one aggregate by id sums both
    sides; a diagonal entry counts on both.
    """
    zero = F.lit(0.0)
    both = F.array(
        F.struct(F.col("i").alias("id"), F.col("x").alias("rt"), zero.alias("ct"),
                 F.lit(1).alias("re"), F.lit(0).alias("ce")),
        F.struct(F.col("j").alias("id"), zero.alias("rt"), F.col("x").alias("ct"),
                 F.lit(0).alias("re"), F.lit(1).alias("ce")),
    )
    return entries.select(F.inline(both)).groupBy("id").agg(
        F.sum("rt").alias("row_total"), F.sum("ct").alias("col_total"),
        F.sum("re").cast("long").alias("row_entries"), F.sum("ce").cast("long").alias("col_entries"))


def top_contexts(entries: DataFrame, vocab: DataFrame, n_vocab: int, k: int = 10, salts: int = 16) -> DataFrame:
    """Per row id, its ``k`` strongest contexts by ``x`` (ties by smaller ``j``), spelled out.

    A frequent row word can hold a large share of all entries, so each row is
    first cut into ``salts`` groups by a hash of ``j``; each group keeps its own
    top ``k``, and a second window ranks the at most ``salts * k`` survivors.
    """
    order = [F.col("x").desc(), F.col("j").asc()]
    salted = Window.partitionBy("i", "_salt").orderBy(*order)
    survivors = entries.select("i", "j", "x").withColumn("_salt", F.pmod(F.xxhash64("j"), F.lit(salts))).withColumn(
        "_r", F.row_number().over(salted)).where(F.col("_r") <= k)
    w = Window.partitionBy("i").orderBy(*order)
    top = survivors.select("i", "j", "x").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    words = sized_broadcast(vocab.select(F.col("id").alias("j"), "word"), n_vocab, 96)
    return top.join(words, "j", "left").select("i", F.col("rank").cast("int").alias("rank"), "j", "word", "x")


def count_quantiles(entries: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999),
                    accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles of ``x``: ``(p, value)``, one row per probability.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them;
    its rank error is at most ``1 / accuracy`` of the entry count.
    """
    ps = [float(p) for p in probabilities]
    q = entries.agg(F.percentile_approx("x", ps, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"),
                                          F.col("q").alias("value"))))


def weight_cap_share(entries: DataFrame, x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """One row: ``entries``, ``capped`` (``x > x_max``), ``share`` and ``weight_sum``."""
    agg = entries.agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum((F.col("x") > F.lit(x_max)).cast("long")).alias("capped"),
        F.sum(count_weight("x", x_max, alpha)).alias("weight_sum"))
    return agg.select(
        "entries", F.coalesce("capped", F.lit(0).cast("long")).alias("capped"),
        F.when(F.col("entries") > 0, F.col("capped") / F.col("entries")).alias("share"),
        F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum"))


def vocab_collisions(vocab: DataFrame) -> DataFrame:
    """Normal forms (NFC, lower-cased, trimmed) shared by two or more vocabulary ids,
    with the ids ascending and their stored words in the same order."""
    forms = vocab.select("id", "word", lookup_form("word", "nfc_lower_trim").alias("form"))
    grouped = forms.groupBy("form").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(F.struct("id", "word"))).alias("members"))
    return grouped.where(F.col("n") >= 2).select(
        "form", "n", F.col("members.id").alias("ids"), F.col("members.word").alias("words"))


def final_vectors(model: DataFrame, d: int = D) -> DataFrame:
    """``(id, v = w + wc)``, the vectors a trained model is used with."""
    return model.select("id", add("w", "wc", d).alias("v"))


def export_word_vectors(model: DataFrame, vocab: DataFrame, d: int = D) -> DataFrame:
    """``(id, word, vec, line)``; ``line`` is the word then the ``d`` numbers,
    space separated, each printed so that it reads back as exactly the same double."""
    vec = final_vectors(model, d).withColumnRenamed("v", "vec")
    joined = vocab.select("id", "word").join(vec, "id")
    line = F.concat_ws(" ", F.col("word"), *[F.col("vec").getItem(k).cast("string") for k in range(d)])
    return joined.select("id", "word", "vec", line.alias("line"))


def snapshot_costs(entries: DataFrame, models: DataFrame, n_rows: int, d: int = D,
                   x_max: float = X_MAX, alpha: float = ALPHA) -> DataFrame:
    """Cost of each snapshot in ``models`` (rows keyed ``run_id, iteration, id``)
    over all entries: ``(run_id, iteration, cost)``.

    Entries are scored against every snapshot in one job: the join on ``i``
    matches one model row per snapshot, and the context side joins on
    ``(run_id, iteration, j)``. ``n_rows`` bounds the model rows for the broadcast.
    """
    row = model_row_bytes(d) // 2
    ws = models.select("run_id", "iteration", F.col("id").alias("i"), F.col("w").alias("w_i"),
                       F.col("b").alias("b_i"))
    cs = models.select("run_id", "iteration", F.col("id").alias("j"), F.col("wc").alias("wc_j"),
                       F.col("bc").alias("bc_j"))
    scored = entries.select("i", "j", "x").join(sized_broadcast(ws, n_rows, row), "i").join(
        sized_broadcast(cs, n_rows, row), ["run_id", "iteration", "j"])
    r = dot("w_i", "wc_j", d) + F.col("b_i") + F.col("bc_j") - F.log("x")
    cost = F.lit(0.5) * count_weight("x", x_max, alpha) * r * r
    return scored.groupBy("run_id", "iteration").agg(F.sum(cost).alias("cost"))


def snapshot_deltas(models: DataFrame, d: int = D) -> DataFrame:
    """Per run and iteration ``k`` whose snapshot ``k - 1`` is also present: the
    Euclidean norm of each id's change of all parameters, its mean and maximum."""
    prev = models.select("run_id", (F.col("iteration") + 1).alias("iteration"), "id",
                         *[F.col(c).alias(f"p_{c}") for c in ("w", "wc", "b", "bc")])
    cur = models.select("run_id", "iteration", "id", "w", "wc", "b", "bc")
    j = cur.join(prev, ["run_id", "iteration", "id"])
    sq = (F.col("b") - F.col("p_b")) ** 2 + (F.col("bc") - F.col("p_bc")) ** 2
    for v in ("w", "wc"):
        for k in range(d):
            sq = sq + (F.col(v).getItem(k) - F.col(f"p_{v}").getItem(k)) ** 2
    return j.select("run_id", "iteration", F.sqrt(sq).alias("delta")).groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("ids"), F.avg("delta").alias("mean_delta"), F.max("delta").alias("max_delta"))


def rating_pairs(judgements: DataFrame, vocab: DataFrame) -> DataFrame:
    """Ratings matched to vocabulary ids and averaged per unordered id pair: ``(a, b, score)``.

    A rated word matches the smallest id whose normalised word (trimmed, NFC,
    lower-cased) equals its normalised form; unmatched words and null scores drop.
    """
    forms = vocab.select("id", lookup_form("word", "trim_nfc_lower").alias("form")).groupBy("form").agg(
        F.min("id").alias("id"))
    rated = judgements.where(F.col("score").isNotNull()).select(
        lookup_form("word_a", "trim_nfc_lower").alias("fa"), lookup_form("word_b", "trim_nfc_lower").alias("fb"),
        "score")
    fa = forms.select(F.col("form").alias("fa"), F.col("id").alias("ia"))
    fb = forms.select(F.col("form").alias("fb"), F.col("id").alias("ib"))
    m = rated.join(fa, "fa").join(fb, "fb")
    return m.select(F.least("ia", "ib").alias("a"), F.greatest("ia", "ib").alias("b"), "score").groupBy(
        "a", "b").agg(F.avg("score").alias("score"))


def similarity_eval(pairs: DataFrame, models: DataFrame, d: int = D) -> DataFrame:
    """Spearman rank correlation between averaged ratings and the cosine of
    ``w + wc`` of each pair, per snapshot: ``(run_id, iteration, pairs, spearman)``.

    Every snapshot has a row. A zero vector has no cosine, so its pairs do not count. Ranks are average ranks for ties. The window groups are one snapshot's
    rated pairs, which the ratings bound.
    """
    v = models.select("run_id", "iteration", "id", add("w", "wc", d).alias("v"))
    va = v.select("run_id", "iteration", F.col("id").alias("a"), F.col("v").alias("va"))
    vb = v.select("run_id", "iteration", F.col("id").alias("b"), F.col("v").alias("vb"))
    scored = pairs.join(va, "a").join(vb, ["run_id", "iteration", "b"])
    size = norm("va", d) * norm("vb", d)
    scored = scored.select("run_id", "iteration", "score", F.when(size > 0, dot("va", "vb", d) / size).alias("sim")).where("sim IS NOT NULL")
    key = ["run_id", "iteration"]

    def avg_rank(c):
        w = Window.partitionBy(*key).orderBy(c)
        ties = Window.partitionBy(*key, c)
        return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / F.lit(2.0)

    ranked = scored.select(*key, avg_rank("score").alias("rs"), avg_rank("sim").alias("rv"))
    agg = ranked.groupBy(*key).agg(F.count(F.lit(1)).alias("pairs"), F.corr("rs", "rv").alias("rho"))
    return models.select(*key).distinct().join(agg, key, "left").select(
        *key, F.coalesce("pairs", F.lit(0)).alias("pairs"), F.when(F.col("pairs") >= 2, F.col("rho")).alias("spearman"))

