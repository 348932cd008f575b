"""Every job that has reference SQL, compared with it in DuckDB on the sf0.001 tables."""

import duckdb
import pytest

from compare import assert_same_rows
from cofactor.plans import  views

TABLES = ["cooc_records", "cooc_lines", "shard_log", "vocab", "model_snapshots", "word_judgements",
          "documents", "lineitem", "embeddings"]


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/sf0.001/{t}.parquet'")
    return con


def test_top_contexts_counts_by_rank(spark, duck, data_root):
    actual = [tuple(r) for r in views.strongest_contexts(spark, f"{data_root}/sf0.001").select(
        "i", "rank", "x").collect()]
    expected = duck.execute(f"SELECT i, rank, x FROM ({views.TOP_CONTEXTS_SQL})").fetchall()
    assert_same_rows(actual, expected, rel=1e-7, abs_=1e-9)
