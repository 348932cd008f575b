"""Similarity joins, collocations and conversation tries against brute-force versions, on small
rows made up for the tests: texts and chat turns below are invented."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cofactor.llm import groups, near, phrases, tries

WORDS = [f"{a}{b}" for a in ("tor", "bel", "min", "sa", "qu", "ran") for b in ("ta", "no", "li", "ers", "u", "ik")]
SHINGLE = 5


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def components(rows):
    """``{(doc_id, text): smallest linked doc_id}`` from all pairs."""
    sets, parts = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and parts[i] != parts[j] and 100 * len(x & y) >= 80 * len(x | y):
                parts = [parts[j] if p == parts[i] else p for p in parts]
    least = {p: min(d for (d, _), q in zip(rows, parts) if p == q) for p in parts}
    return sorted((d, len(s), least[p]) for (d, _), s, p in zip(rows, sets, parts))


def copies_near_the_threshold():
    """A large group of copies with a few edits, chains of ever more edits, texts that only share a passage, and odd rows."""
    rng = random.Random(3)
    texts = []
    for n in range(4):
        base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(90)]
        for _ in range((90, 12, 12, 12)[n]):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS) + "x"
            texts.append(" ".join(copy))
            if n > 1:
                base = copy
    passage = " ".join(rng.choice(WORDS) for _ in range(60))
    texts += [passage + " " + " ".join(rng.choice(WORDS) + str(n) for _ in range(14)) for n in range(20)]
    texts += [None, "", " \n", "one two", "ONE two", "one", texts[0], texts[0].upper(), "word " * 30_000]
    return [(1000 - n, t) for n, t in enumerate(texts)] + [(7, texts[3]), (7, texts[3])]


def test_group_links_grow_with_the_group(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_MEMBERS", 50)
    rng = random.Random(8)
    base = [rng.choice(WORDS) + str(n) for n in range(100)]
    links = {}
    for size in (200, 800):
        copies = [(n, " ".join(base[:n % 97] + [str(n)] + base[n % 97 + 1:])) for n in range(size)]
        data = near.signed_sets(spark.createDataFrame(copies, "node long, text string"), SHINGLE).selectExpr("0 AS key", "*")
        found = groups.group_links(data, ["key"], lambda d, places: near.SetIndex(d, places, 80), near.components,
                                   near.new_run_dir(spark, "growth"))
        links[size] = found.count()
    assert links[800] < 6 * links[200]


def brute_phrases(rows, limit, min_count):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({n: n + 32 for n in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        dropped = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * candidates[q]}
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                s, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:limit])]
    return sorted(out)


def phrase_rows():
    rng = random.Random(11)
    names = [("Éa", "de", "Torli"), ("new", "bel"), ("ab", "cd", "ef")]
    rows = []
    for n in range(150):
        words = []
        for _ in range(40):
            words += rng.choice(names) if rng.random() < 0.15 else [rng.choice(WORDS[:20])]
            words.append(rng.choice(["", "", "", ",", ".\n", "\t", "; "]))
        rows.append((("en", "fr", None)[n % 3], " ".join(words)))
    return rows + [("en", None), ("de", ""), ("de", "just. one! time"), rows[0], rows[0], ("fr", "a a a " * 40_000)]


@pytest.mark.parametrize("limit, share", [(3, 1), (20, 1), (2000, 2)])
def test_phrases(spark, monkeypatch, limit, share):
    monkeypatch.setattr(phrases, "FIRST_SHARE", share)  # so that floors have to be lowered
    monkeypatch.setattr(phrases, "DEEPER", 2)
    rows = phrase_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, score int, w1 string")
    got = phrases.mine_phrases(docs, limit=limit, min_count=3)
    assert sorted(tuple(r) for r in got.collect()) == brute_phrases(rows, limit, 3)
    assert phrases.mine_phrases(docs.where("score = 2")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_037_000_499_123, 3_037_000_500_000, 3_037_000_600_000
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases.score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (l * r)


def brute_trie(turns, ids):
    talks = {c: [] for c in ids}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
            if d:
                children[tuple(talk[:d - 1])].add(talk[d - 1])
    rows = []
    for node, inside in members.items():
        below = [m for m in members if m[:len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(inside) if len(talks[c]) == len(node))
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children[node]),
                     sum(not children[m] for m in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("conversations, piece", [(2048, 512), (3, 2)])
def test_conversation_trie(spark, monkeypatch, conversations, piece):
    monkeypatch.setattr(tries, "SHARD_CONVERSATIONS", conversations)  # nodes lie in several shards
    monkeypatch.setattr(tries, "PIECE_IDS", piece)
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "hi there", "", None]) if t else "Hello  you")
             for c in range(-5, 60) for t in range(rng.randint(1, 4))]
    turns += [(70, t, "user", "same again") for t in range(300)] + [(71, t, "user", "same again") for t in range(299)]
    turns += [(80, None, "user", "first"), (80, 0, None, None), (81, None, "user", "first"), (82, 1, "user", "twice"), (82, 1, "user", "twice")]
    frame = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn int, role string, text string, depth int, h1 string")
    ids = [90, 91, 3]
    got = tries.conversation_trie(frame, spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_trie(turns, ids)
    assert tries.conversation_trie(frame.where("depth = 2")).count() == 0
