"""Language identification by a linear-chain conditional random field.

Every word of a text gets a language, given its own features and its neighbours: the
word, its first and last bytes, its byte trigrams, and membership in the lists of
words that are frequent in one language only. The transitions between languages are
learned too, so a text that switches languages is labelled word by word with
forward-backward sums, and its own language is the one with the largest share of
word probabilities. A chain is a stretch of at most ``CHAIN`` words; longer texts have
several, and all of them count.

Labelled documents are of one language each, so the training chains are made by
joining runs of words from different ones; that is where the switches come from. The
field is fitted where the job is planned, on at most ``PER_LANGUAGE`` documents each.

Defined cases: a null text, or one without a letter, is ``und`` with score 0. Words are
bytes between ASCII signs, so a text of letters always has some. Repeated rows get equal
predictions; equal shares go to the language first in order.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofactor.llm.sampling import labelled_sample
from cofactor.llm.words import NOT_ALNUM, WordHasher, Words, pieces, spread
from cofactor.sources.tables import DOCUMENTS, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 17
AFFIXES = (2, 3, 4)
GRAM = 3
LEXICON = 300
CHAIN = 128
PER_LANGUAGE = 400
RUN_WORDS = 24  # mean words before a training chain changes its language
EPOCHS = 6
LEAST_STEPS = 100  # small samples are gone through more often
CHAINS_AT_ONCE = 64
RATE = 0.2
UNKNOWN = "und"


def word_features(hasher: WordHasher, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature buckets of the words ``at``, word after word, and how many each has. The first is
    the word itself."""
    starts, ends = words.starts[at], words.ends[at]
    bucket = lambda a, b, kind: (hasher.hashes(words, a, b, kind) % np.uint64(BUCKETS)).astype(np.int64)
    fixed = [bucket(starts, ends, 0)]
    for n, size in enumerate(AFFIXES):
        fixed.append(bucket(starts, np.minimum(starts + size, ends), 1 + n))
        fixed.append(bucket(np.maximum(ends - size, starts), ends, 11 + n))
    grams = np.maximum(ends - starts - GRAM + 1, 0)
    begin = spread(starts, grams)
    counts = grams + len(fixed)
    out = np.empty(counts.sum(), np.int64)
    first = np.cumsum(counts) - counts
    for n, column in enumerate(fixed):
        out[first + n] = column
    out[spread(first + len(fixed), grams)] = bucket(begin, begin + GRAM, 21)
    return out, counts


@dataclass
class LanguageField:
    """``emissions[bucket, language]``, ``lexicon[word bucket]`` (a language or -1) with one weight for all,
    and ``transitions[from, to]``."""

    languages: list[str]
    emissions: np.ndarray
    lexicon: np.ndarray
    lexicon_weight: float
    transitions: np.ndarray

    def word_scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        first = np.cumsum(counts) - counts
        scores = np.add.reduceat(self.emissions[features], first, axis=0) if len(counts) else np.zeros((0, len(self.languages)))
        listed = self.lexicon[features[first]] if len(counts) else np.zeros(0, int)
        hit = np.flatnonzero(listed >= 0)
        scores[hit, listed[hit]] += self.lexicon_weight
        return scores


def marginals(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains side by side. ``scores[chain, place, language]`` is padded
    behind ``sizes``. Returns the probability of each language at each place, and the expected transitions."""
    n, length, _ = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    switches = np.zeros_like(step)
    for t in range(length - 2, -1, -1):
        on = (sizes > t + 1)[:, None]
        after = local[:, t + 1] * behind[:, t + 1]
        back = after @ step.T
        behind[:, t] = np.where(on, back / back.sum(1, keepdims=True), 1.0)
        both = ahead[:, t] * on / np.maximum((ahead[:, t] * back).sum(1, keepdims=True), 1e-300)
        switches += (both.T @ after) * step
    share = ahead * behind
    return share / share.sum(2, keepdims=True), switches


def fit(texts: pa.Array, labels: list[str]) -> LanguageField:
    """Adaptive gradient ascent on the likelihood of chains made from the texts."""
    languages = sorted(set(labels))
    k, rng, hasher = len(languages), np.random.default_rng(2), WordHasher(NOT_ALNUM)
    label = np.array([languages.index(x) for x in labels])
    features, counts, of = [], [], []
    for start, stop, raw, offsets in pieces(texts):
        words = hasher.find(raw, offsets)
        f, c = word_features(hasher, words, np.arange(len(words.starts)))
        features.append(f)
        counts.append(c)
        of.append(np.repeat(label[start:stop], np.diff(words.first)))
    features, counts, of = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (features, counts, of))
    first = np.cumsum(counts) - counts
    field = LanguageField(languages, np.zeros((BUCKETS, k)), np.full(BUCKETS, -1), 0.0, np.zeros((k, k)))
    if not len(counts) or k < 2:
        return field
    seen = np.stack([np.bincount(features[first[of == n]], minlength=BUCKETS) for n in range(k)])
    for n in range(k):
        common = np.argsort(-seen[n], kind="stable")[:LEXICON]
        field.lexicon[common[(seen[n, common] > 4 * (seen[:, common].sum(0) - seen[n, common])) & (seen[n, common] > 2)]] = n
    # Chains: runs of neighbouring words, each run from another place of the sample.
    runs = max(1, len(counts) // RUN_WORDS)
    totals = [np.full((BUCKETS, k), 1e-6), 1e-6, np.full((k, k), 1e-6)]
    places = [np.flatnonzero(of == n) for n in range(k)]
    places = [p for p in places if len(p)]
    steps = -(-len(counts) // (CHAIN * CHAINS_AT_ONCE))
    for _ in range(max(EPOCHS, -(-LEAST_STEPS // steps))):
        lengths = rng.geometric(1 / RUN_WORDS, runs)
        side = rng.integers(0, len(places), runs)
        starts = np.array([places[s][i] for s, i in zip(side, (rng.random(runs) * [len(places[s]) for s in side]).astype(int))])
        order = np.minimum(spread(starts, lengths), len(counts) - 1)
        order = order[:max(CHAIN, len(order) // CHAIN * CHAIN)]
        for at in range(0, len(order), CHAIN * CHAINS_AT_ONCE):
            chain = order[at:at + CHAIN * CHAINS_AT_ONCE]
            length = min(CHAIN, len(chain))
            f, c, truth = features[spread(first[chain], counts[chain])], counts[chain], of[chain].reshape(-1, length)
            share, switches = marginals(field.word_scores(f, c).reshape(-1, length, k), np.full(len(truth), length), field.transitions)
            miss = (np.eye(k)[truth] - share).reshape(-1, k)
            real = np.zeros((k, k))
            np.add.at(real, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
            listed = field.lexicon[f[np.cumsum(c) - c]]
            hit = np.flatnonzero(listed >= 0)
            each = np.repeat(np.arange(len(c)), c)
            used, back = np.unique(f, return_inverse=True)
            grads = [np.stack([np.bincount(back, miss[each, n], len(used)) for n in range(k)], axis=1) / len(chain),
                     miss[hit, listed[hit]].sum() / len(chain), (real - switches) / len(chain)]
            totals[0][used] += grads[0] ** 2
            totals[1] += grads[1] ** 2
            totals[2] += grads[2] ** 2
            field.emissions[used] += RATE * grads[0] / np.sqrt(totals[0][used])
            field.lexicon_weight += RATE * grads[1] / np.sqrt(totals[1])
            field.transitions += RATE * grads[2] / np.sqrt(totals[2])
    return field


def train(documents: DataFrame, labels: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageField:
    """Fit on documents and their ``(doc_id, label)`` rows."""
    sample = labelled_sample(documents, labels, per_language).toArrow()
    return fit(sample["text"].combine_chunks(), sample["label"].to_pylist())


def text_shares(field: LanguageField, hasher: WordHasher, column: pa.Array) -> np.ndarray:
    """For each text, the mean probability of each language over its words."""
    k = len(field.languages)
    out = np.zeros((len(column), k))
    for start, stop, raw, offsets in pieces(column):
        words = hasher.find(raw, offsets)
        total = len(words.starts)
        if not total:
            continue
        # Each distinct word is scored once.
        _, at, where = np.unique(hasher.hashes(words, words.starts, words.ends), return_index=True, return_inverse=True)
        scores = field.word_scores(*word_features(hasher, words, at))[where]
        per_text = np.diff(words.first)
        chains = -(-per_text // CHAIN)
        text = np.repeat(np.arange(stop - start), chains)
        begin = spread(np.zeros(len(chains), np.int64), chains) * CHAIN + words.first[:-1][text]
        sizes = np.minimum(begin + CHAIN, words.first[1:][text]) - begin
        for size in sorted(set((-(-sizes // 16) * 16).tolist())):  # chains of about one length together
            some = np.flatnonzero((sizes > size - 16) & (sizes <= size))
            padded = np.minimum(begin[some][:, None] + np.arange(size), total - 1)
            share, _ = marginals(scores[padded], sizes[some], field.transitions)
            share *= (np.arange(size) < sizes[some][:, None])[:, :, None]
            np.add.at(out, start + text[some], share.sum(1))
    return out / np.maximum(out.sum(1, keepdims=True), 1e-300)


def identify(documents: DataFrame, field: LanguageField, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row."""
    sent = documents.sparkSession.sparkContext.broadcast(vars(field))

    def run(batches):
        field, hasher = LanguageField(**sent.value), WordHasher(NOT_ALNUM)
        names = np.array([*field.languages, UNKNOWN], object)
        for batch in batches:
            shares = text_shares(field, hasher, batch[1])
            letters = pc.match_substring_regex(batch[1], r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            known = letters & bool(field.languages)
            best = np.where(known, shares.argmax(1) if field.languages else -1, -1)
            score = np.where(known, shares.max(1, initial=0.0), 0.0)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A quarter of all ids, whose languages are never learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    documents = read_table(spark, tables_dir, DOCUMENTS)
    field = train(documents, documents.where(~held_out()).select("doc_id", F.col("lang").alias("label")))
    return identify(documents, field).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
