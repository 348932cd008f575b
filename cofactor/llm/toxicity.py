"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms: lower-cased words and the first four and five
bytes of longer words, each hashed into ``BUCKETS``. The machine adds a weight per
term and, for each pair of terms, the product of their factor vectors, so that two
terms can count for more together than apart: an insult next to the name of a
group, for one. A sum over factors gives all pairs at the cost of single terms.

It is fitted where the job is planned, on a bounded random sample of labelled rows
(``PER_LABEL`` of each label). Only terms whose share differs clearly between the
labels are used, or that do so in pairs, which keeps the model small enough
to travel with the tasks, and long clean texts from adding up noise.

Defined cases: a null or empty text has no terms and gets the score of
a text without any term of the model. Repeated rows get equal scores. If all labelled
rows have one label, all scores are next to it; without labelled rows they are next to 0.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.llm.sampling import labelled_sample
from cofactor.llm.words import NOT_ALNUM, WordHasher, pieces
from cofactor.sources.tables import DOCUMENTS, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABELS = "labels"
BUCKETS = 1 << 20
AFFIXES = (4, 5)
PER_LABEL = 5000
FACTORS = 4
LEAST_DOCUMENTS = 3
LEAST_Z = 3.5
# Pairs are tested among the most frequent terms. There are millions, and copies of documents are not independent, so far
# more standard errors are asked for.
PAIRED_TERMS = 2048
PAIR_Z = 8.0
EPOCHS = 40
RATE = 0.1
DECAY = 1e-3
THRESHOLD = 0.7


class TermHasher:
    """The distinct term buckets of each text."""

    def __init__(self):
        self.hasher = WordHasher(NOT_ALNUM)

    def terms(self, column: pa.Array, slots: np.ndarray | None = None):
        """``(text, term)`` pairs per piece of texts, without repeats and sorted. With ``slots``, which maps
        buckets to places in a model, only terms of the model are returned, by place."""
        for start, _, raw, offsets in pieces(column):
            words = self.hasher.find(raw, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
            sizes = words.ends - words.starts
            texts, terms = [], []
            for kind, size in enumerate((0, *AFFIXES)):
                long = slice(None) if size == 0 else sizes > size
                starts = words.starts[long]
                ends = words.ends[long] if size == 0 else starts + size
                found = (self.hasher.hashes(words, starts, ends, kind) >> np.uint64(44)).astype(np.int64)
                of = text[long]
                if slots is not None:
                    found = slots[found]
                    of, found = of[found >= 0], found[found >= 0]
                texts.append(of)
                terms.append(found)
            pairs = np.unique(np.concatenate(texts) * BUCKETS + np.concatenate(terms))
            yield start + pairs // BUCKETS, pairs % BUCKETS


@dataclass
class FactorizationMachine:
    """``buckets[n]`` has the weight ``weights[n]`` and the factors ``factors[n]``."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, n: int, rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of ``n`` documents that hold ``terms`` at ``rows``, and their factor sums."""
        sums = np.stack([np.bincount(rows, f[terms], n) for f in self.factors.T], axis=1)
        squares = np.bincount(rows, (self.factors ** 2).sum(1)[terms], n)
        return self.bias + np.bincount(rows, self.weights[terms], n) + ((sums ** 2).sum(1) - squares) / 2, sums


def ratio_test(a: np.ndarray, b: np.ndarray, toxic: np.ndarray | int, clean: np.ndarray | int) -> np.ndarray:
    """Likelihood ratios for a term in ``a`` of ``toxic`` and ``b`` of ``clean`` documents having one share in both. They also hold for
    terms that one label never has."""
    share = (a + b) / np.maximum(toxic + clean, 1)
    ratio = np.zeros(share.shape)
    for seen, expected in ((a, toxic * share), (b, clean * share), (toxic - a, toxic * (1 - share)), (clean - b, clean * (1 - share))):
        ratio += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return ratio


def chosen_terms(terms: np.ndarray, label: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Buckets in at least ``LEAST_DOCUMENTS`` documents whose share differs between the labels by ``LEAST_Z`` standard errors. Of as
    many toxic as clean documents, nine with a term suffice, and fewer where toxic ones are rarer."""
    a = np.bincount(terms[label == 1], minlength=BUCKETS)
    b = np.bincount(terms[label == 0], minlength=BUCKETS)
    known = np.flatnonzero(a + b >= LEAST_DOCUMENTS)
    return known[ratio_test(a[known], b[known], toxic, clean) >= LEAST_Z ** 2]


def paired_terms(rows: np.ndarray, terms: np.ndarray, label: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Buckets of frequent terms that tell the labels apart only where another one occurs, and of those others. Terms ``chosen`` by
    themselves take no part: nearly everything differs between documents with and without an insult."""
    counts = np.bincount(terms, minlength=BUCKETS)
    counts[chosen] = 0
    frequent = np.argsort(-counts, kind="stable")[:PAIRED_TERMS]
    frequent = frequent[counts[frequent] >= LEAST_DOCUMENTS]
    place = np.full(BUCKETS, -1)
    place[frequent] = np.arange(len(frequent))
    rows, terms = rows[place[terms] >= 0], place[terms[place[terms] >= 0]]
    both = []
    for value in (1, 0):
        number = np.cumsum(label == value) - 1
        mine = label[rows] == value
        held = np.zeros((number[-1] + 1, len(frequent)), np.float32)
        held[number[rows[mine]], terms[mine]] = 1
        both.append(held.T @ held)
        del held
    a, b = both
    telling = np.zeros(len(frequent), bool)
    for i in range(0, len(frequent), 128):  # a few terms at a time: the test needs many numbers for each pair
        part = slice(i, i + 128)
        toxic, clean = (m.diagonal()[part, None].astype(np.float64) for m in both)
        found = ratio_test(a[part].astype(np.float64), b[part].astype(np.float64), toxic, clean) >= PAIR_Z ** 2
        telling[part] |= found.any(1)
        telling |= found.any(0)
    return frequent[telling]


def fit(rows: np.ndarray, terms: np.ndarray, label: np.ndarray) -> FactorizationMachine:
    """Adaptive gradient descent on the logistic loss, both labels weighing the same."""
    n, toxic = len(label), int(label.sum())
    if toxic in (0, n):
        only = 20.0 if toxic else -20.0
        return FactorizationMachine(only, np.zeros(0, int), np.zeros(0), np.zeros((0, FACTORS)))
    chosen = chosen_terms(terms, label[rows], toxic, n - toxic)
    buckets = np.union1d(chosen, paired_terms(rows, terms, label, chosen))
    place = np.full(BUCKETS, -1)
    place[buckets] = np.arange(len(buckets))
    rows, terms = rows[place[terms] >= 0], place[terms[place[terms] >= 0]]
    m = len(buckets)
    model = FactorizationMachine(0.0, buckets, np.zeros(m), np.random.default_rng(1).normal(0, 0.05, (m, FACTORS)))
    weight = np.where(label == 1, 0.5 / toxic, 0.5 / (n - toxic)) * n
    seen = [1e-8, np.full(m, 1e-8), np.full((m, FACTORS), 1e-8)]
    for _ in range(EPOCHS):
        margin, sums = model.margins(n, rows, terms)
        error = weight * (1 / (1 + np.exp(-margin)) - label) / n
        of = error[rows]
        pull = np.stack([np.bincount(terms, of * s[rows], m) for s in sums.T], axis=1)
        grads = [error.sum(), np.bincount(terms, of, m) + DECAY * model.weights / m,
                 pull - np.bincount(terms, of, m)[:, None] * model.factors + DECAY * model.factors]
        seen = [s + g * g for s, g in zip(seen, grads)]
        steps = [RATE * g / np.sqrt(s) for g, s in zip(grads, seen)]
        model.bias, model.weights, model.factors = model.bias - steps[0], model.weights - steps[1], model.factors - steps[2]
    return model


def train(documents: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> FactorizationMachine:
    """Fit on documents and their ``(doc_id, label)`` rows, label 1 meaning toxic."""
    sample = labelled_sample(documents, labels, per_label)

    def run(batches):
        hasher = TermHasher()
        for batch in batches:
            for rows, terms in hasher.terms(batch[0]):
                for row in np.unique(rows).tolist():
                    yield pa.RecordBatch.from_arrays([pa.array([terms[rows == row]], pa.list_(pa.int32())), pa.array(
                        [batch[1][row].as_py()], pa.int32())], names=["terms", "label"])

    table = sample.select("text", F.col("label").cast("int")).mapInArrow(run, "terms array<int>, label int").toArrow()
    lists = table["terms"].combine_chunks()
    rows = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
    return fit(rows, lists.flatten().to_numpy().astype(np.int64), table["label"].to_numpy().astype(np.int64))


class Scorer:
    """Probabilities of label 1 for columns of texts."""

    def __init__(self, model: FactorizationMachine):
        self.model, self.hasher = model, TermHasher()
        self.slots = np.full(BUCKETS, -1)
        self.slots[model.buckets] = np.arange(len(model.buckets))

    def scores(self, column: pa.Array) -> np.ndarray:
        margin = np.full(len(column), float(self.model.bias))
        for rows, terms in self.hasher.terms(column, self.slots):
            if len(rows):
                some, place = np.unique(rows, return_inverse=True)
                margin[some] = self.model.margins(len(some), place, terms)[0]
        return 1 / (1 + np.exp(-margin))


def score(documents: DataFrame, model: FactorizationMachine, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, score)`` for every row, ``score`` being the probability of label 1."""
    sent = documents.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches):
        scorer = Scorer(FactorizationMachine(**sent.value))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(scorer.scores(batch[1]))], names=["doc_id", "score"])

    return documents.select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: FactorizationMachine, text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """The same rows and columns without texts that score ``threshold`` or more."""
    sent = documents.sparkSession.sparkContext.broadcast(vars(model))
    at = documents.columns.index(text)

    def run(batches):
        scorer = Scorer(FactorizationMachine(**sent.value))
        for batch in batches:
            yield batch.filter(pa.array(scorer.scores(batch[at]) < threshold))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """A third of all ids, whose labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, LABELS)
    return labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model that has not seen the held-out labels."""
    documents = read_table(spark, tables_dir, DOCUMENTS)
    scored = score(documents, train(documents, training_labels(spark, tables_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
