"""Reference SQL (DuckDB dialect) that states what the jobs compute.

Each job module keeps the SQL of its queries as top-level constants built from
the common parts here; tests run them in DuckDB over the same tables,
registered as views under their table names, and compare. Arithmetic is
written out in the same order as the Spark expressions, so results agree to
the last bit wherever summation order does not enter.
"""

from __future__ import annotations

D = 4


def dot_sql(a: str, b: str, d: int = D) -> str:
    """``a · b`` for 1-based DuckDB lists, summed left to right."""
    return "(" + " + ".join(f"{a}[{k + 1}] * {b}[{k + 1}]" for k in range(d)) + ")"


def uniform_sql(tag: str, a: str, b: str, seed: int = 8) -> str:
    """The seeded hash uniform ``u(tag, a, b)``."""
    return (f"((('0x' || substr(md5(concat_ws(':', {seed}, '{tag}', {a}, {b})), 1, 8))::BIGINT "
            f"+ 0.5::DOUBLE) / 4294967296.0)")


def normal_sql(tag1: str, tag2: str, a: str, b: str) -> str:
    """A seeded standard normal draw from two hash uniforms."""
    return f"(sqrt(-2.0 * ln({uniform_sql(tag1, a, b)})) * cos(2.0 * pi() * {uniform_sql(tag2, a, b)}))"


def weight_sql(x: str = "x") -> str:
    """The capped power weight of a count."""
    return f"(CASE WHEN {x} > 100.0 THEN 1.0 ELSE pow({x} / 100.0, 0.75) END)"


def finite4(v: str) -> str:
    """True when a list holds exactly four finite, non-null values."""
    return f"({v} IS NOT NULL AND len({v}) = 4 AND len(list_filter({v}, lambda e: e IS NOT NULL AND isfinite(e))) = 4)"


VOCAB_SIZE_CTE = "vocab_size AS (SELECT count(*) AS n FROM vocab)"

ENTRIES_CTE = """,
distinct_recs AS (SELECT DISTINCT ON (shard, rec) shard, rec, i, j, x FROM cooc_records),
entries AS (
  SELECT i, j, sum(x) AS x FROM distinct_recs, vocab_size
  WHERE i IS NOT NULL AND j IS NOT NULL AND i BETWEEN 1 AND vocab_size.n AND j BETWEEN 1 AND vocab_size.n
    AND x IS NOT NULL AND isfinite(x) AND x > 0
  GROUP BY i, j)"""

SNAPSHOTS_CTE = f""",
snap_rows AS (
  SELECT run_id, iteration, id, saved_at,
    struct_pack(w := w, wc := wc, b := b, bc := bc, acc_w := acc_w, acc_wc := acc_wc,
                acc_b := acc_b, acc_bc := acc_bc) AS v,
    coalesce({finite4('w')} AND {finite4('wc')} AND isfinite(b) AND isfinite(bc)
      AND ((acc_w IS NULL AND acc_wc IS NULL AND acc_b IS NULL AND acc_bc IS NULL)
        OR (isfinite(acc_b) AND isfinite(acc_bc) AND acc_b >= 1 AND acc_bc >= 1 AND {finite4('acc_w')} AND {finite4('acc_wc')}
          AND list_min(acc_w) >= 1 AND list_min(acc_wc) >= 1)), false) AS ok
  FROM model_snapshots),
snap_ids AS (
  SELECT run_id, iteration, id, count(DISTINCT v) AS versions, bool_and(ok) AS ok, max(saved_at) AS saved_at
  FROM snap_rows GROUP BY run_id, iteration, id),
complete AS (
  SELECT run_id, iteration, count(*) AS n_ids, max(saved_at) AS saved_at
  FROM snap_ids, vocab_size
  GROUP BY run_id, iteration, vocab_size.n
  HAVING count(*) = vocab_size.n
     AND sum(CASE WHEN id BETWEEN 1 AND vocab_size.n THEN 1 ELSE 0 END) = vocab_size.n
     AND bool_and(ok AND versions = 1)),
latest AS (
  SELECT c.* FROM complete c
  JOIN (SELECT run_id, max(iteration) AS iteration FROM complete GROUP BY run_id) USING (run_id, iteration)),
chosen AS (SELECT run_id, iteration FROM latest ORDER BY iteration DESC, run_id DESC LIMIT 1)"""


def clean_model_select(source: str) -> str:
    """Rows of ``source`` (snapshot rows joined to their keys), one per snapshot and id,
    with null optimizer state read as ones."""
    return f"""SELECT DISTINCT ON (s.run_id, s.iteration, s.id) s.run_id, s.iteration, s.id, s.w, s.wc, s.b, s.bc,
    coalesce(s.acc_w, [1.0, 1.0, 1.0, 1.0]::DOUBLE[]) AS acc_w,
    coalesce(s.acc_wc, [1.0, 1.0, 1.0, 1.0]::DOUBLE[]) AS acc_wc,
    coalesce(s.acc_b, 1.0::DOUBLE) AS acc_b, coalesce(s.acc_bc, 1.0::DOUBLE) AS acc_bc, s.saved_at
  FROM {source}"""


MODEL_CTE = SNAPSHOTS_CTE + f""",
model AS ({clean_model_select("model_snapshots s JOIN chosen USING (run_id, iteration)")})"""

COMPLETE_MODELS_CTE = SNAPSHOTS_CTE + f""",
models AS ({clean_model_select("model_snapshots s JOIN complete USING (run_id, iteration)")})"""

# Entries scored against the current model: s, r, f, g and the cost term.
SCORED_CTE = f""",
scored AS (
  SELECT e.i, e.j, e.x, mi.w AS w_i, mj.wc AS wc_j,
    {dot_sql('mi.w', 'mj.wc')} + mi.b + mj.bc AS s,
    {dot_sql('mi.w', 'mj.wc')} + mi.b + mj.bc - ln(e.x) AS r,
    {weight_sql('e.x')} AS f
  FROM entries e JOIN model mi ON mi.id = e.i JOIN model mj ON mj.id = e.j),
terms AS (SELECT *, f * r AS g, 0.5 * (f * r) * r AS cost FROM scored)"""


def with_(*ctes: str) -> str:
    """``WITH vocab_size AS (...)`` followed by the given parts, each starting with a comma."""
    return "WITH " + VOCAB_SIZE_CTE + "".join(ctes) + "\n"


def _step_ctes(k: int, rule: str, entries: str) -> str:
    """CTEs ``t{k}`` (terms from model ``m{k-1}``), ``c{k}`` (its cost) and ``m{k}``
    (the model after step ``k``) over the entries relation ``entries``."""
    prev = f"m{k - 1}"
    s = f"{dot_sql('mi.w', 'mj.wc')} + mi.b + mj.bc"
    wsum = ", ".join(f"sum(g * wc_j[{q + 1}]) AS gw{q}, sum((g * wc_j[{q + 1}]) * (g * wc_j[{q + 1}])) AS sgw{q}"
                     for q in range(D))
    csum = ", ".join(f"sum(g * w_i[{q + 1}]) AS gwc{q}, sum((g * w_i[{q + 1}]) * (g * w_i[{q + 1}])) AS sgwc{q}"
                     for q in range(D))
    e2 = "(0.05::DOUBLE * 0.05::DOUBLE)"

    def vec(fmt):
        return "[" + ", ".join(fmt.format(q=q, q1=q + 1) for q in range(D)) + "]"

    def G(name):
        return f"coalesce({name}, 0.0)"

    if rule == "batch":
        acc_w = vec("m.acc_w[{q1}] + " + G("ws.gw{q}") + " * " + G("ws.gw{q}"))
        acc_wc = vec("m.acc_wc[{q1}] + " + G("cs.gwc{q}") + " * " + G("cs.gwc{q}"))
        w = vec("m.w[{q1}] - 0.05 * " + G("ws.gw{q}") + " / sqrt(m.acc_w[{q1}] + " + G("ws.gw{q}") + " * "
                + G("ws.gw{q}") + ")")
        wc = vec("m.wc[{q1}] - 0.05 * " + G("cs.gwc{q}") + " / sqrt(m.acc_wc[{q1}] + " + G("cs.gwc{q}") + " * "
                 + G("cs.gwc{q}") + ")")
        acc_b = f"m.acc_b + {G('ws.gb')} * {G('ws.gb')}"
        acc_bc = f"m.acc_bc + {G('cs.gbc')} * {G('cs.gbc')}"
        b = f"m.b - 0.05 * {G('ws.gb')} / sqrt({acc_b})"
        bc = f"m.bc - 0.05 * {G('cs.gbc')} / sqrt({acc_bc})"
    else:
        w = vec("m.w[{q1}] - 0.05 * " + G("ws.gw{q}") + " / sqrt(m.acc_w[{q1}])")
        wc = vec("m.wc[{q1}] - 0.05 * " + G("cs.gwc{q}") + " / sqrt(m.acc_wc[{q1}])")
        acc_w = vec("m.acc_w[{q1}] + " + e2 + " * " + G("ws.sgw{q}"))
        acc_wc = vec("m.acc_wc[{q1}] + " + e2 + " * " + G("cs.sgwc{q}"))
        b = f"m.b - 0.05 * {G('ws.gb')} / sqrt(m.acc_b)"
        bc = f"m.bc - 0.05 * {G('cs.gbc')} / sqrt(m.acc_bc)"
        acc_b = f"m.acc_b + {e2} * {G('ws.sgb')}"
        acc_bc = f"m.acc_bc + {e2} * {G('cs.sgbc')}"
    return f""",
t{k} AS (
  SELECT e.i, e.j, mi.w AS w_i, mj.wc AS wc_j,
    {weight_sql('e.x')} * ({s} - ln(e.x)) AS g,
    0.5 * ({weight_sql('e.x')} * ({s} - ln(e.x))) * ({s} - ln(e.x)) AS cost
  FROM {entries} e JOIN {prev} mi ON mi.id = e.i JOIN {prev} mj ON mj.id = e.j),
c{k} AS (SELECT {k} AS iteration, coalesce(sum(cost), 0.0) AS cost FROM t{k}),
ws{k} AS (SELECT i AS id, {wsum}, sum(g) AS gb, sum(g * g) AS sgb FROM t{k} GROUP BY i),
cs{k} AS (SELECT j AS id, {csum}, sum(g) AS gbc, sum(g * g) AS sgbc FROM t{k} GROUP BY j),
m{k} AS (
  SELECT m.id, {w} AS w, {wc} AS wc, {b} AS b, {bc} AS bc,
    {acc_w} AS acc_w, {acc_wc} AS acc_wc, {acc_b} AS acc_b, {acc_bc} AS acc_bc
  FROM {prev} m LEFT JOIN ws{k} ws ON ws.id = m.id LEFT JOIN cs{k} cs ON cs.id = m.id)"""


def training_ctes(entries: str, iterations: int = 3, rule: str = "batch") -> str:
    """Unrolled training from a model relation ``m0`` over ``entries``; defines
    ``t1.., c1.., m1..`` and ``history`` (the union of the per-iteration costs)."""
    body = "".join(_step_ctes(k, rule, entries) for k in range(1, iterations + 1))
    history = " UNION ALL ".join(f"SELECT * FROM c{k}" for k in range(1, iterations + 1))
    return body + f""",
history AS ({history})"""


UNIFORM_MODEL_TEMPLATE = """SELECT id,
    [{w}] AS w, [{wc}] AS wc, 0.0::DOUBLE AS b, 0.0::DOUBLE AS bc,
    [1.0, 1.0, 1.0, 1.0]::DOUBLE[] AS acc_w, [1.0, 1.0, 1.0, 1.0]::DOUBLE[] AS acc_wc,
    1.0::DOUBLE AS acc_b, 1.0::DOUBLE AS acc_bc
  FROM ({ids})"""


def uniform_model_sql(ids: str) -> str:
    """The seeded uniform starting model over the ids selected by ``ids`` (a column ``id``)."""
    return UNIFORM_MODEL_TEMPLATE.format(
        w=", ".join(uniform_sql("w", "id", str(k)) for k in range(D)),
        wc=", ".join(uniform_sql("wc", "id", str(k)) for k in range(D)), ids=ids)


def normal_model_sql(ids: str) -> str:
    """The seeded normal starting model over the ids selected by ``ids``."""
    return UNIFORM_MODEL_TEMPLATE.format(
        w=", ".join(normal_sql("w1", "w2", "id", str(k)) for k in range(D)),
        wc=", ".join(normal_sql("wc1", "wc2", "id", str(k)) for k in range(D)), ids=ids)


VOCAB_IDS = "SELECT range AS id FROM range(1, (SELECT n FROM vocab_size) + 1)"


def _run_step_ctes(k: int, total: int, entries: str) -> str:
    """Like one batch step of :func:`training_ctes`, for many runs at once: models
    ``r{k}`` are keyed by ``(run_id, id)`` and carry ``start_it``; a run steps
    only while ``start_it + k <= total``."""
    prev = f"r{k - 1}"
    s = f"{dot_sql('mi.w', 'mj.wc')} + mi.b + mj.bc"
    wsum = ", ".join(f"sum(g * wc_j[{q + 1}]) AS gw{q}" for q in range(D))
    csum = ", ".join(f"sum(g * w_i[{q + 1}]) AS gwc{q}" for q in range(D))

    def G(name):
        return f"coalesce({name}, 0.0)"

    def vec(fmt):
        return "[" + ", ".join(fmt.format(q=q, q1=q + 1) for q in range(D)) + "]"

    acc_w = vec("m.acc_w[{q1}] + " + G("ws.gw{q}") + " * " + G("ws.gw{q}"))
    acc_wc = vec("m.acc_wc[{q1}] + " + G("cs.gwc{q}") + " * " + G("cs.gwc{q}"))
    w = vec("m.w[{q1}] - 0.05 * " + G("ws.gw{q}") + " / sqrt(m.acc_w[{q1}] + " + G("ws.gw{q}") + " * "
            + G("ws.gw{q}") + ")")
    wc = vec("m.wc[{q1}] - 0.05 * " + G("cs.gwc{q}") + " / sqrt(m.acc_wc[{q1}] + " + G("cs.gwc{q}") + " * "
             + G("cs.gwc{q}") + ")")
    acc_b = f"m.acc_b + {G('ws.gb')} * {G('ws.gb')}"
    acc_bc = f"m.acc_bc + {G('cs.gbc')} * {G('cs.gbc')}"
    return f""",
rt{k} AS (
  SELECT mi.run_id, mi.start_it, e.i, e.j, mi.w AS w_i, mj.wc AS wc_j,
    {weight_sql('e.x')} * ({s} - ln(e.x)) AS g,
    0.5 * ({weight_sql('e.x')} * ({s} - ln(e.x))) * ({s} - ln(e.x)) AS cost
  FROM {entries} e JOIN {prev} mi ON mi.id = e.i JOIN {prev} mj ON mj.id = e.j AND mj.run_id = mi.run_id
  WHERE mi.start_it + {k} <= {total}),
rc{k} AS (SELECT run_id, start_it + {k} AS iteration, sum(cost) AS cost FROM rt{k} GROUP BY run_id, start_it),
rws{k} AS (SELECT run_id, i AS id, {wsum}, sum(g) AS gb FROM rt{k} GROUP BY run_id, i),
rcs{k} AS (SELECT run_id, j AS id, {csum}, sum(g) AS gbc FROM rt{k} GROUP BY run_id, j),
r{k} AS (
  SELECT m.run_id, m.start_it, m.id, {w} AS w, {wc} AS wc,
    m.b - 0.05 * {G('ws.gb')} / sqrt({acc_b}) AS b, m.bc - 0.05 * {G('cs.gbc')} / sqrt({acc_bc}) AS bc,
    {acc_w} AS acc_w, {acc_wc} AS acc_wc, {acc_b} AS acc_b, {acc_bc} AS acc_bc
  FROM {prev} m LEFT JOIN rws{k} ws ON ws.run_id = m.run_id AND ws.id = m.id
  LEFT JOIN rcs{k} cs ON cs.run_id = m.run_id AND cs.id = m.id)"""


def resume_ctes(entries: str, total: int = 3) -> str:
    """Continue every run of ``r0`` (models with ``run_id, start_it``) to ``total``
    iterations; defines ``resumed`` with ``(run_id, iteration, cost)``."""
    steps = range(1, total)
    body = "".join(_run_step_ctes(k, total, entries) for k in steps)
    union = " UNION ALL ".join(f"SELECT * FROM rc{k}" for k in steps)
    return body + f""",
resumed AS ({union})"""
