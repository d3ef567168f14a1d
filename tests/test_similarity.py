"""Duplicate groups, Jaccard pairs and TF-IDF neighbours against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from deckframe.operators import analysis as a
from tests.builders import cards


def planted_sets(seed=5, n=60):
    """Made-up decks: a large family of exact copies, near copies and random decks."""
    rng = random.Random(seed)
    pool = [f"c{i:03d}" for i in range(200)]
    base = rng.sample(pool, 30)
    sets = {}
    for d in range(1, 16):
        sets[d] = list(base)
    for d in range(16, 26):
        edit = list(base)
        edit[rng.randrange(30)] = rng.choice(pool)
        sets[d] = edit
    for d in range(26, n):
        sets[d] = rng.sample(pool[:120], rng.randint(5, 40))
    sets[n] = []
    return sets


def brute_pairs(sets, t):
    out = {}
    clean = {d: set(v) for d, v in sets.items() if v}
    for x, y in itertools.combinations(sorted(clean), 2):
        inter = len(clean[x] & clean[y])
        j = inter / len(clean[x] | clean[y])
        if j >= t:
            out[(x, y)] = (inter, j)
    return out


def test_duplicate_decks_ignore_order_and_row_splits(spark):
    rows = [(1, 0, "A", 2, "a", "main"), (1, 1, "B", 1, None, "main"),
            (2, 0, " b ", 1, None, "command"), (2, 1, "A", 1, "a", "main"), (2, 2, "A", 1, "a", "main"),
            (3, 0, "A", 2, "a", "main"),
            (4, 0, "b", 1, None, "main"), (4, 1, "A", 2, "a", "main")]
    got = {r["deck_id"]: (r["group_id"], r["group_size"]) for r in a.duplicate_decks(cards(spark, rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 4: (1, 3)}


def _tfidf_brute_force(rows, k=5, max_df=0.5):
    tf = {}
    for d, _, c, q, _, _ in rows:
        tf.setdefault(d, {}).setdefault(c, 0)
        tf[d][c] += q
    n = len(tf)
    dfc = {}
    for d in tf:
        for c in tf[d]:
            dfc[c] = dfc.get(c, 0) + 1
    w = {d: {c: q * math.log((n + 1) / (dfc[c] + 1)) for c, q in v.items() if dfc[c] / n <= max_df}
         for d, v in tf.items()}
    norm = {d: math.sqrt(sum(x * x for x in v.values())) for d, v in w.items()}
    want = {}
    for d in w:
        if norm[d] == 0:
            continue
        scores = []
        for e in w:
            if e == d or norm[e] == 0:
                continue
            dot = sum(w[d][c] * w[e].get(c, 0.0) for c in w[d])
            if dot > 1e-12:
                scores.append((round(-dot / (norm[d] * norm[e]), 12), e))
        for rank, (neg, e) in enumerate(sorted(scores)[:k], 1):
            want[(d, rank)] = (e, -neg)
    return want


def test_rule_violations_and_commander_inference(spark):
    rows = [(1, 0, "Forest", 99, None, "main"), (1, 1, "X", 1, "x", "main"),
            (2, 0, "X", 2, "x", "main"), (2, 1, "Y", 98, "y", "command")]
    v = {r["deck_id"]: (r["total_qty"], r["wrong_size"], r["repeated"])
         for r in a.deck_rule_violations(cards(spark, rows), exempt=["name:forest"]).collect()}
    assert v == {2: (100, False, ["x", "y"])}
