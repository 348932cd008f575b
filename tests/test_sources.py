"""Readers, validation and quarantine of count shards, on small tables built here.

The shard names, lines and counts below are made up for the tests.
"""

import math
import os

import pytest
from pyspark.sql import functions as F

from cofactor import session
from cofactor.sources import lines as L
from cofactor.sources import records as R

SR_SCHEMA = "shard string, rec long, i long, j long, x double"


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


# Text files read with a fixed schema.

@pytest.mark.parametrize("lines,expected", [
    (["1 2 10.0"], [(1, 2, 10.0)]),
    (["2 1 1"], [(2, 1, 1.0)]),
    (["1 3 1e2"], [(1, 3, 100.0)]),
    (["5000000000 1 2.5"], [(5000000000, 1, 2.5)]),
    (["1 2 4.0", "1 2 6.0"], [(1, 2, 10.0)]),
    (["1 2 0"], []),
])
def test_text_reader_accepts(spark, tmp_dir, lines, expected):
    path = write_text(os.path.join(tmp_dir, "counts.txt"), lines)
    got = [tuple(r) for r in L.strict_entries(L.read_cooccurrence(spark, path)).collect()]
    assert sorted(got) == expected


@pytest.mark.parametrize("line", ["1 2 -1", "1 2 NaN"])
def test_text_reader_rejects_bad_counts(spark, tmp_dir, line):
    path = write_text(os.path.join(tmp_dir, "counts.txt"), [line])
    with pytest.raises(Exception):
        L.strict_entries(L.read_cooccurrence(spark, path)).collect()


@pytest.mark.parametrize("line", ["x 1 2.0", "4 4", "1 2 3.0 9", "1  2 3.0"])
def test_text_reader_rejects_malformed_lines(spark, tmp_dir, line):
    path = write_text(os.path.join(tmp_dir, "counts.txt"), [line])
    with pytest.raises(Exception):
        L.read_cooccurrence(spark, path).collect()


# Lines of text shards.

LINES = [
    ("s1.txt", 1, "1 2 0.5"),
    ("s1.txt", 2, "3 4 .5"),
    ("s1.txt", 3, "5 6 1.250e+01"),
    ("s1.txt", 4, "7 8 NaN"),
    ("s1.txt", 5, "7 8 -Inf"),
    ("s1.txt", 6, "-3 9 -2"),
    ("s1.txt", 7, "1 2 +3"),
    ("s1.txt", 8, "1  2 3"),
    ("s1.txt", 9, " 1 2 3"),
    ("s1.txt", 10, "1 2 3 "),
    ("s1.txt", 11, "1\t2\t3"),
    ("s1.txt", 12, "﻿1 2 3"),
    ("s1.txt", 13, "i j x"),
    ("s1.txt", 14, "1 2"),
    ("s1.txt", 15, "1 2 3 4"),
    ("s1.txt", 16, "１ ２ ３"),
    ("s1.txt", 17, "1 2 abc"),
    ("s1.txt", 18, "99999999999999999999 1 2"),
    ("s1.txt", 19, ""),
    ("s1.txt", 20, "1 2 inf"),
    ("s1.txt", 21, "5000000000 1 2.5"),
]


@pytest.fixture()
def lines(spark):
    # The second delivery of s1.txt repeats every line.
    return spark.createDataFrame(LINES + LINES, "shard string, line_no long, line string")


def test_line_grammar(lines):
    good = {r["line_no"]: (r["i"], r["j"], r["x"]) for r in L.read_count_lines(lines).collect()}
    assert good[1] == (1, 2, 0.5) and good[2] == (3, 4, 0.5) and good[3] == (5, 6, 12.5)
    assert math.isnan(good[4][2]) and good[5][2] == float("-inf")
    assert good[6] == (-3, 9, -2.0) and good[7] == (1, 2, 3.0) and good[21] == (5000000000, 1, 2.5)
    assert set(good) == {1, 2, 3, 4, 5, 6, 7, 21}


def test_line_quarantine_is_the_complement(lines):
    good = {r["line_no"] for r in L.read_count_lines(lines).collect()}
    bad = {r["line_no"]: r for r in L.quarantine_count_lines(lines).collect()}
    assert good.isdisjoint(bad)
    assert good | set(bad) == {n for _, n, text in LINES if text != ""}
    assert bad[12]["reason"] == "byte_order_mark" and bad[13]["reason"] == "header"
    assert bad[11]["reason"] == "tab" and bad[16]["reason"] == "non_ascii"
    assert bad[8]["reason"] == "spacing" and bad[14]["reason"] == "field_count"
    assert bad[18]["reason"] == "id_overflow" and bad[12]["line"] == "﻿1 2 3"


def test_line_entries_validate_values(spark, lines):
    recs = L.read_count_lines(lines)
    entries = {(r["i"], r["j"]): r["x"] for r in L.line_entries(recs, 10).collect()}
    assert entries == {(1, 2): 3.5, (3, 4): 0.5, (5, 6): 12.5}
    reasons = {r["line_no"]: r["reason"] for r in L.line_entry_quarantine(recs, 10).collect()}
    assert reasons == {4: "bad_count", 5: "bad_count", 6: "id_out_of_range", 21: "id_out_of_range"}


# Binary records.

RECORDS = [
    ("a.bin", 0, 1, 2, 1.5),
    ("a.bin", 1, 1, 2, 0.5),
    ("a.bin", 2, 2, 1, 1.0),
    ("a.bin", 3, 3, 3, 2.0),
    ("a.bin", 4, None, 2, 1.0),
    ("a.bin", 5, 1, 9, 1.0),
    ("a.bin", 6, 1, 2, None),
    ("a.bin", 7, 1, 2, float("nan")),
    ("a.bin", 8, 1, 2, float("inf")),
    ("a.bin", 9, 1, 2, -1.0),
    ("a.bin", 10, 1, 2, 0.0),
    ("a.bin", 11, 0, 2, 1.0),
    ("b.bin", 0, 1, 2, 4.0),
]


@pytest.fixture()
def records(spark):
    # Shard a.bin was delivered twice, row for row.
    return spark.createDataFrame(RECORDS + RECORDS[:12], "shard string, rec long, i long, j long, x double")


def test_entries_count_each_record_once(records):
    entries = {(r["i"], r["j"]): r["x"] for r in R.to_entries(records, 3).collect()}
    assert entries == {(1, 2): 6.0, (2, 1): 1.0, (3, 3): 2.0}


def test_record_quarantine_reasons(records):
    got = {(r["shard"], r["rec"]): r["reason"] for r in R.quarantine_records(records, 3).collect()}
    assert got == {("a.bin", 4): "null_id", ("a.bin", 5): "id_out_of_range", ("a.bin", 6): "null_count",
                   ("a.bin", 7): "bad_count", ("a.bin", 8): "bad_count", ("a.bin", 9): "bad_count",
                   ("a.bin", 11): "id_out_of_range"}


def test_distinct_records_keep_values(records):
    rows = R.distinct_records(records).collect()
    assert len(rows) == len(RECORDS)


def test_record_sample_is_a_bernoulli_draw(spark):
    recs = spark.range(200000).select(F.lit("s.bin").alias("shard"), F.col("id").alias("rec"),
                                      F.lit(1).cast("long").alias("i"), F.lit(2).cast("long").alias("j"),
                                      F.lit(1.0).alias("x"))
    n = R.sample_records(recs.unionByName(recs), 0.01).count()
    assert abs(n - 2000) <= 4 * math.sqrt(0.0099 * 200000)
    again = R.sample_records(recs.repartition(7), 0.01).count()
    assert again == n


def parts_read(df):
    """In how many partitions the rows of ``df`` were dealt out."""
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def test_more_records_are_deduplicated_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 50)
    ids = spark.range(2000)
    records = ids.select(F.concat(F.lit("s"), F.col("id") % 7).alias("shard"), F.col("id").alias("rec"), (F.col("id") % 5 + 1).alias("i"),
                         (F.col("id") % 3 + 1).alias("j"), F.lit(1.0).alias("x"))
    kept = R.valid_records(records.unionByName(records), 4)
    assert parts_read(kept) > 60
    assert kept.count() == 1600
    assert {(r["i"], r["j"]): r["x"] for r in R.to_entries(records.unionByName(records), 4).collect()} == {
        (i + 1, j + 1): float(sum(n % 5 == i and n % 3 == j for n in range(2000))) for i in range(4) for j in range(3)}
