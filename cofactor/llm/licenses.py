"""Licence notices in documents, found by their word bigrams.

Each line, each paragraph of several lines, and the whole text are compared with
licence templates. Both are normalised to lower-case words of letters and digits, and
their similarity is the Dice coefficient of their sets of word bigrams:
``2 * common / (a + b)``.

Two sets of ``a`` and ``b`` bigrams cannot be more alike than ``2 * min(a, b) / (a + b)``. So the
sizes that can reach the threshold are listed for each template, and passages meet
templates in an ordinary hash join on their size; most passages fit none and go no
further. Before that, a text is only taken apart if it holds one of a few telling words: a passage
that reaches the threshold lacks so few bigrams of a template that it must hold one of them. The templates are a small table given by the caller and are broadcast.

Notices also stand inside sentences, or run over several lines and paragraphs among other text. So the places of all
template bigrams are looked up in the words of the whole text, and each run of words that begins and ends
with one and can reach the threshold is compared too. In such a run, words foreign to the notice count each time.
The similarity of a notice that makes up a whole line, paragraph or text is that of the whole.

Some notices differ in a word or two. Of runs that overlap, only the most similar one counts, and
of equally similar ones the longest, so each passage names one licence.

Defined cases: a null or empty text, and a passage of one word, match nothing. A licence
found more than once in a document is reported once, with its best similarity. Repeated rows
count as one document.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.sources.tables import DOCUMENTS, read_table

THRESHOLD = 0.92

# Licence identifiers with their usual notices.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("LGPL-2.0", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
your option) any later version."""),
    ("LGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]


def words_of(passage: Column) -> Column:
    return F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def neighbours(words: str) -> Column:
    """All pairs of neighbouring words in their order; fewer than two words have none."""
    pairs = F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat_ws(
        " ", F.get(words, i), F.get(words, i + 1)))
    return F.when(F.size(words) > 1, pairs).otherwise(F.array().cast("array<string>"))


def bigrams_of(words: str) -> Column:
    """The set of neighbouring words."""
    return F.array_distinct(neighbours(words))


def telling_words(templates: list[tuple[str, str]], threshold: float) -> list[str]:
    """A few words of which any text with a match holds one.

    A match has at least ``m * t / (2 - t)`` of a template's ``m`` bigrams. Words that occur in
    more bigrams than may be missing cannot all be absent."""
    chosen: list[str] = []
    for _, notice in templates:
        words = re.findall(r"[^\W_]+", notice.lower())
        left = set(zip(words, words[1:]))
        spare = len(left) - math.ceil(len(left) * threshold / (2 - threshold) - 1e-9)
        covered = {b for b in left if set(b) & set(chosen)}
        while left and len(covered) <= spare:
            rest = left - covered
            best = max(sorted({w for b in rest for w in b}), key=lambda w: sum(w in b for b in rest) * len(w) ** 2)
            chosen.append(best)
            covered |= {b for b in rest if best in b}
    return chosen


def passages(documents: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``(doc_id, words)`` for lines, paragraphs and whole texts."""
    whole = F.col(text)
    lines = F.split(whole, "\n")
    paragraphs = F.when(whole.contains("\n"), F.concat(F.split(whole, r"\n[ \t\r]*\n"), F.array(whole)))
    units = F.array_distinct(F.concat(lines, F.coalesce(paragraphs, F.array().cast("array<string>"))))
    return documents.where(whole.isNotNull()).select(F.col(doc_id).alias("doc_id"), F.explode(units).alias("unit")).select(
        "doc_id", words_of(F.col("unit")).alias("words"))


def runs(documents: DataFrame, templates: list[tuple[str, str]], threshold: float, text: str, doc_id: str) -> DataFrame:
    """``(doc_id, version, license, run)`` for runs of words that are like a template, wherever they stand; ``run`` holds
    ``(similarity, first, last)``, the best run from each beginning. ``version`` is a hash of the text."""
    spark = documents.sparkSession
    known = spark.createDataFrame([(n, *t) for n, t in enumerate(templates)], "template int, license string, notice string").select(
        "template", "license", words_of(F.col("notice")).alias("words")).select(
        "template", "license", neighbours("words").alias("all"), bigrams_of("words").alias("bigrams"))
    m = F.size("bigrams")
    # A run with d of m bigrams and u foreign ones is alike by 2 d / (d + u + m).
    sizes = known.select("template", "license", m.alias("m"), F.ceil(m * threshold / (2 - threshold) - 1e-9).cast("int").alias("least"),
                         F.floor(2 * m * (1 - threshold) / threshold + 1e-9).cast("int").alias("foreign"),
                         F.floor(F.size("all") * (2 - threshold) / threshold + 1e-9).cast("int").alias("longest"))
    parts = known.select("template", F.posexplode("bigrams").alias("part", "bigram"))
    words = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), words_of(F.col(text)).alias("words"))
    placed = words.select("doc_id", "version", F.posexplode_outer(neighbours("words")).alias("at", "bigram"))
    hits = placed.join(F.broadcast(parts), "bigram").groupBy("doc_id", "version", "template").agg(
        F.sort_array(F.collect_set(F.struct("at", "part"))).alias("hits")).join(F.broadcast(sizes), "template").where(
        F.size("hits") >= F.col("least")).withColumns({"at": F.col("hits.at"), "part": F.col("hits.part")})
    foreign = lambda i, k: F.get("at", k) - F.get("at", i) - (k - i)
    starts = F.filter(F.sequence(F.lit(0), F.size("at") - F.col("least")), lambda i: foreign(
        i, i + F.col("least") - 1) <= F.col("foreign"))

    def best(i: Column) -> Column:
        ends = F.sequence(i + F.col("least") - 1, F.least(F.size("at"), i + F.col("longest")) - 1)

        def compared(k: Column) -> Column:
            common = F.size(F.array_distinct(F.slice("part", i + 1, k - i + 1)))
            return F.struct((2 * common / (common + foreign(i, k) + F.col("m"))).alias("similarity"),
                            F.get("at", i).alias("first"), F.get("at", k).alias("last"))
        return F.array_max(F.transform(ends, compared))

    return hits.withColumn("start", F.explode(starts)).select("doc_id", "version", "license", best(F.col("start")).alias("run")).where(
        F.col("run.similarity") >= threshold)


def best_runs(found: DataFrame) -> DataFrame:
    """``(doc_id, license, similarity)`` of the licences in ``runs``; ``similarity`` is null for those whose runs all overlap
    better ones."""
    ranked = found.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("run.similarity")).alias("order"), (F.col("run.first") - F.col("run.last")).alias("size"), "license",
        F.col("run.first").alias("first"), F.col("run.last").alias("last")))).alias("ranked"))
    none = F.filter("ranked", lambda r: F.lit(False))
    kept = F.aggregate("ranked", none, lambda kept, r: F.when(F.exists(kept, lambda k: (k["first"] <= r["last"]) & (
        r["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(r))))
    return ranked.select("doc_id", F.array_distinct("ranked.license").alias("licenses"), kept.alias("kept")).select(
        "doc_id", "kept", F.explode("licenses").alias("license")).select("doc_id", "license", (-F.array_min(F.transform(F.filter(
            "kept", lambda k: k["license"] == F.col("license")), lambda k: k["order"]))).alias("similarity"))


def license_matches(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, license, similarity)`` for every licence found in a document."""
    spark = documents.sparkSession
    known = spark.createDataFrame(templates, "license string, notice string").select(
        "license", words_of(F.col("notice")).alias("words")).select("license", bigrams_of("words").alias("template"))
    known = known.withColumn("m", F.size("template"))
    # With b bigrams, 2 min(b, m) / (b + m) >= t holds from m t / (2 - t) to m (2 - t) / t.
    fitting = known.withColumn("size", F.explode(F.sequence(
        F.ceil(F.col("m") * threshold / (2 - threshold) - 1e-9), F.floor(F.col("m") * (2 - threshold) / threshold + 1e-9))))
    # The size is never null, so the join adds no null check, which Spark would move down to where
    # it splits each text once more.
    lower = F.lower(text)
    hopeful = documents.where(reduce(or_, [lower.contains(w) for w in telling_words(templates, threshold)], F.lit(False)))
    sized = passages(hopeful, text, doc_id).select("doc_id", bigrams_of("words").alias("bigrams")).withColumn(
        "size", F.coalesce(F.size("bigrams"), F.lit(0)).cast("long"))
    common = F.size(F.array_intersect("bigrams", "template"))
    whole = sized.join(F.broadcast(fitting), "size").withColumn("similarity", 2 * common / (F.col("size") + F.col("m"))).where(
        F.col("similarity") >= threshold).select("doc_id", "license", F.col("similarity").alias("whole"),
                                                 F.lit(None).cast("double").alias("run"), F.lit(False).alias("has_runs"))
    inside = best_runs(runs(hopeful, templates, threshold, text, doc_id)).select(
        "doc_id", "license", F.lit(None).cast("double").alias("whole"), F.col("similarity").alias("run"), F.lit(True).alias("has_runs"))
    return whole.unionByName(inside).groupBy("doc_id", "license").agg(
        F.max("whole").alias("whole"), F.max("run").alias("run"), F.max("has_runs").alias("has_runs")).where(
        F.col("run").isNotNull() | ~F.col("has_runs")).select("doc_id", "license", F.coalesce("whole", "run").alias("similarity"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the licences it names, from the most similar notice on."""
    documents = read_table(spark, tables_dir, DOCUMENTS)
    found = license_matches(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("similarity")).alias("order"), "license", "similarity"))).alias("found"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("found"), F.lit(0)).alias("n_licenses"),
        F.coalesce(F.col("found.license"), F.array().cast("array<string>")).alias("licenses"),
        F.coalesce(F.get("found.similarity", F.lit(0)), F.lit(0.0)).alias("similarity"))
