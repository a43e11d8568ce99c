"""Lexical search, removal of shared words and hard negatives against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import hard_negatives, lexical_search, substrings
from reviewlens.llm.ranking import Best


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: shared passages with other words around them, copies, odd characters, empty and null ones."""
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdeÉf1") for _ in range(draw.randint(1, 5))) for _ in range(200)]
    passage = draw.choices(words, k=60)
    made: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(0, 50)) + passage[draw.randint(0, 15) :] + draw.choices(words, k=20)) for _ in range(80)]
    return [*made, made[0], made[1], "", None, None, "a", "A　b\t\n c\x00d", "tic tac " * 60, "same " * 100, "日本語 " * 40]


def test_search_matches_brute_force(spark, texts):
    folded = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) for t in texts]
    docs = [(i, Counter(t)) for i, t in enumerate(folded) if t]
    n, total, held = len(docs), sum(map(len, folded)), Counter(w for _, own in docs for w in own)
    items = [(1, texts[0]), (2, texts[3]), (3, texts[0]), (3, "tic TAC nowhere"), (4, None), (5, "!"), (None, "same"), (6, "nowhere")]
    queries: dict = {}
    for item, text in items:
        queries.setdefault(item, set()).update(re.findall(r"[^\W_]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
    want = []
    for item, words in queries.items():
        ranked = []
        for i, own in docs:
            m = 50 + 50 * sum(own.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 20 * m)) for w in words & set(own))
            ranked += [(-score, i)] * (score > 0)
        want += [(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(ranked)[:7])]
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(table, asked, 7).collect()), key=str) == sorted(want, key=str)
    assert lexical_search.search(table.limit(0), asked).count() == lexical_search.search(table, asked.limit(0)).count() == 0


def test_queries_share_common_term_sets(monkeypatch, spark, texts):
    shared = lexical_search.share([{b"a", b"b", b"c", b"x"}, {b"a", b"b", b"c", b"y"}, {b"a", b"b"}])
    # "a" and "b" are added once for all three queries, and "c" to them at most once for two.
    assert len(shared.operands) <= 6 and shared.steps[0].shape[1] == 1
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if t], "item_id long, text string")
    one = lexical_search.search(table, asked, 5).collect()
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 20)
    assert sorted(lexical_search.search(table, asked, 5).collect()) == sorted(one)


@pytest.mark.parametrize("pieces", [2, 64])
def test_shared_words_match_brute_force(spark, texts, pieces, monkeypatch):
    monkeypatch.setattr(substrings, "MAX_PIECES", pieces)
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k : k + 35]) for w in split for k in range(len(w) - 34))
    want = {}
    for i, words in enumerate(split):
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(35)}
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone), "mine")
    # Extra columns have names that the operator uses itself.
    table = spark.createDataFrame([(i, t, "mine", "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string, kept string").repartition(3)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"], r["spans"]) for r in substrings.remove_shared_words(table).collect()}
    assert got == want
    assert substrings.remove_shared_words(table.limit(0)).count() == 0


def test_index_gives_the_longest_repeated_runs():
    draw = np.random.default_rng(2)
    pieces = [draw.integers(1, 4, draw.integers(1, 30)) for _ in range(40)]
    text = [tuple(p) for p in pieces]
    for piece, start, n in substrings.repeated_runs(pieces, np.arange(len(pieces)), 5):
        for p, a, size in zip(piece, start, n):
            def times(run, text=text):
                return sum(t[k : k + len(run)] == run for t in text for k in range(len(t) - len(run) + 1))

            assert times(text[p][a : a + size]) > 1
            assert a == 0 or times(text[p][a - 1 : a + size]) == 1


@pytest.mark.parametrize("rows", [30, 8192])
def test_hard_negatives_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(3, 12))
    made = [(i, int(i % 3), [float(x) for x in centres[i % 3] * 0.5 + draw.normal(size=12) * 0.4]) for i in range(120)]
    made += [(200 + i, i % 2, made[7][2]) for i in range(15)]  # ties
    odd = [(300, None, [1.0] * 12), (301, 1, None), (302, 1, [math.nan] * 12), (303, 1, [1.0, None]), (304, 2, [math.inf] * 12), (None, 1, [1.0] * 12), (310, 0, []), (320, 1, [2.0, 1.0])]
    table = spark.createDataFrame([(*r, 0) for r in made + odd], "id long, label int, vector array<double>, score int").repartition(3)
    sound = {i: (label, np.array([math.floor(256 * x) for x in v] + [0] * (12 - len(v)))) for i, label, v in made + [odd[6], odd[7]]}
    want = []
    for a in (i for i in sound if i % 10 == 0):
        label, vector = sound[a]
        ranked = sorted((-int(v @ vector), i, own) for i, (own, v) in sound.items() if i != a)
        for near, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [(-s, i) for s, i, own in ranked if own != label and 30 * -near <= 100 * -s <= 90 * -near][:10]
            want += [(a, positive, k + 1, i, -near, s) for k, (s, i) in enumerate(hard)]
    assert want
    assert sorted(map(tuple, hard_negatives.mine(table, F.expr("id % 10 = 0")).collect())) == sorted(want)
    assert hard_negatives.mine(table.limit(0), F.expr("id % 10 = 0")).count() == 0


def test_best_rows_keep_ties_by_id():
    best = Best(2, 2)
    for row in (5, 3, 4):
        best.add(np.array([0, 1]), np.array([7, row]), np.array([row, row]))
    ranking, score, row = best.settle()
    assert list(zip(ranking.tolist(), score.tolist(), row.tolist())) == [(0, 7, 3), (0, 7, 4), (1, 5, 5), (1, 4, 4)]
    assert best.floor.tolist() == [7, 4]
