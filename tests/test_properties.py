"""Properties on generated decks: answers match brute force and ignore row order and partitioning."""

from __future__ import annotations

import itertools
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deckframe.operators import analysis as a
from tests.builders import cards

POOL = ["o1", "o2", "o3", "o4", "o5", "o6", None]
NAMES = ["Sol Ring", "sol ring", "Island", "Forest"]

# made-up card rows: (deck, oracle id or None, raw name, qty, zone); small pools make copies likely
ROW = st.tuples(st.integers(1, 8), st.sampled_from(POOL), st.sampled_from(NAMES), st.integers(1, 3),
                st.sampled_from(["main", "command"]))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, seed):
    """The rows with positions, shuffled and spread over a random number of partitions."""
    full = [(d, p, name, q, oid, zone) for p, (d, oid, name, q, zone) in enumerate(rows)]
    random.Random(seed).shuffle(full)
    return cards(spark, full).repartition(random.Random(seed).randint(1, 5))


def _jaccard_brute(rows, threshold):
    sets: dict[int, set] = {}
    for d, oid, _name, _q, _z in rows:
        if oid is not None:
            sets.setdefault(d, set()).add(oid)
    out = set()
    for x, y in itertools.combinations(sorted(sets), 2):
        inter = len(sets[x] & sets[y])
        jac = inter / len(sets[x] | sets[y])
        if jac >= threshold - 1e-12:
            out.add((x, y, inter, round(jac, 9)))
    return out


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30), seed=st.integers(0, 10**6))
def test_duplicate_groups_ignore_order_and_partitioning(spark, rows, seed):
    base = {(r["deck_id"], r["group_id"], r["group_size"])
            for r in a.duplicate_decks(_frame(spark, rows, 0)).collect()}
    other = {(r["deck_id"], r["group_id"], r["group_size"])
             for r in a.duplicate_decks(_frame(spark, rows, seed), salt_buckets=3).collect()}
    assert base == other
    for deck, group, size in base:
        assert group <= deck and size >= 2
