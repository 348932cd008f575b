"""Jobs that view the validated entries: projections, the reproducible sample,
the sparse count matrix, and summaries of the counts and the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofactor.operators import diagnostics as G
from cofactor.operators import entries as E
from cofactor.operators import matrix as X
from cofactor.plans.common import record_entries, vocab_size
from cofactor.plans.sql import ENTRIES_CTE, uniform_sql, weight_sql, with_
from cofactor.sources import tables as T


def _entries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    n = vocab_size(spark, tables_dir)
    return record_entries(spark, tables_dir, n), n


def sampled_entries(spark, tables_dir):
    """The reproducible 1% sample of the entries (seed 8)."""
    return E.sample_entries(_entries(spark, tables_dir)[0], 0.01)


def entry_neg_logs(spark, tables_dir):
    """``-ln x`` of every entry."""
    return E.neg_log_counts(_entries(spark, tables_dir)[0])


def entry_weights(spark, tables_dir):
    """The capped power weight of every entry."""
    return E.weight_counts(_entries(spark, tables_dir)[0])


def mirrored_pairs(spark, tables_dir):
    """Every entry's pair in both directions, duplicates kept."""
    return E.symmetrize_pairs(_entries(spark, tables_dir)[0])


def count_matrix_shape(spark, tables_dir):
    """The inferred shape and cell count of the count matrix."""
    return X.inferred_shape(X.coordinate_matrix(_entries(spark, tables_dir)[0]))


def transposed_counts(spark, tables_dir):
    """The count matrix with rows and columns swapped."""
    return X.transpose(X.coordinate_matrix(_entries(spark, tables_dir)[0]))


def symmetric_counts(spark, tables_dir):
    """The count matrix plus its transpose."""
    cells = X.coordinate_matrix(_entries(spark, tables_dir)[0])
    return X.matrix_add(cells, X.transpose(cells))


def mutual_count_products(spark, tables_dir):
    """The count matrix times its transpose, cell by cell."""
    cells = X.coordinate_matrix(_entries(spark, tables_dir)[0])
    return X.hadamard(cells, X.transpose(cells))


def dense_count_rows(spark, tables_dir):
    """One dense row of ``V`` counts per row word; column ``j`` sits at position ``j - 1``."""
    entries, n = _entries(spark, tables_dir)
    return X.cells_to_rows(X.coordinate_matrix(entries), n_cols=n, col_base=1)


def id_marginals(spark, tables_dir):
    """Per id, totals and entry counts as row word and as context word."""
    return G.word_marginals(_entries(spark, tables_dir)[0])


def strongest_contexts(spark, tables_dir):
    """Per row word, its ten strongest contexts, spelled out."""
    entries, n = _entries(spark, tables_dir)
    return G.top_contexts(entries, T.read_table(spark, tables_dir, T.VOCAB), n)


def entry_count_quantiles(spark, tables_dir):
    """Approximate quantiles of the entry counts."""
    return G.count_quantiles(_entries(spark, tables_dir)[0])


def capped_weight_share(spark, tables_dir):
    """How many entries reach the weight cap, and the total weight."""
    return G.weight_cap_share(_entries(spark, tables_dir)[0])


def colliding_words(spark, tables_dir):
    """Vocabulary words that collide after case, space and Unicode normalisation."""
    return G.vocab_collisions(T.read_table(spark, tables_dir, T.VOCAB))


# Reference SQL of the queries above.

ENTRY_SAMPLE_SQL = with_(ENTRIES_CTE) + f"SELECT i, j, x FROM entries WHERE {uniform_sql('sample', 'i', 'j')} < 0.01"
NEG_LOG_SQL = with_(ENTRIES_CTE) + "SELECT i, j, -ln(x) AS value FROM entries"
WEIGHT_SQL = with_(ENTRIES_CTE) + f"SELECT i, j, {weight_sql()} AS f FROM entries"
MIRRORED_PAIRS_SQL = with_(ENTRIES_CTE) + "SELECT i, j FROM entries UNION ALL SELECT j AS i, i AS j FROM entries"
MATRIX_SHAPE_SQL = with_(ENTRIES_CTE) + (
    "SELECT max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, count(*) AS nnz FROM entries")
TRANSPOSE_SQL = with_(ENTRIES_CTE) + "SELECT j AS i, i AS j, x AS value FROM entries"
SYMMETRIC_SQL = with_(ENTRIES_CTE) + (
    "SELECT i, j, sum(x) AS value FROM (SELECT i, j, x FROM entries UNION ALL SELECT j, i, x FROM entries) "
    "GROUP BY i, j")
MUTUAL_PRODUCT_SQL = with_(ENTRIES_CTE) + (
    "SELECT a.i, a.j, a.x * b.x AS value FROM entries a JOIN entries b ON a.i = b.j AND a.j = b.i")
MARGINALS_SQL = with_(ENTRIES_CTE) + """SELECT id, sum(rt) AS row_total, sum(ct) AS col_total,
  sum(re)::BIGINT AS row_entries, sum(ce)::BIGINT AS col_entries
FROM (SELECT i AS id, x AS rt, 0.0 AS ct, 1 AS re, 0 AS ce FROM entries
      UNION ALL SELECT j AS id, 0.0, x, 0, 1 FROM entries) GROUP BY id"""
TOP_CONTEXTS_SQL = with_(ENTRIES_CTE) + """SELECT t.i, t.rank::INTEGER AS rank, t.j, v.word, t.x FROM (
  SELECT i, j, x, row_number() OVER (PARTITION BY i ORDER BY x DESC, j) AS rank FROM entries) t
LEFT JOIN vocab v ON v.id = t.j WHERE t.rank <= 10"""
CAP_SHARE_SQL = with_(ENTRIES_CTE) + f"""SELECT count(*) AS entries, sum((x > 100.0)::BIGINT) AS capped,
  sum((x > 100.0)::BIGINT) / count(*) AS share, sum({weight_sql()}) AS weight_sum FROM entries"""
DENSE_ROWS_SQL = with_(ENTRIES_CTE) + """SELECT e.i AS id,
  list_transform(range(1, (SELECT n FROM vocab_size) + 1),
                 lambda k: coalesce(map_from_entries(list(struct_pack(k := e.j, v := e.x)))[k], 0.0)) AS vec
FROM entries e GROUP BY e.i"""
COLLIDING_WORDS_SQL = """SELECT form, count(*) AS n, list(id ORDER BY id) AS ids, list(word ORDER BY id) AS words
FROM (SELECT id, word, trim(lower(nfc_normalize(word))) AS form FROM vocab) GROUP BY form HAVING count(*) >= 2"""
