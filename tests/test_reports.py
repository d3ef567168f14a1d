"""Commander pairings and author activity on small made-up tables."""

from __future__ import annotations

import datetime as dt

from deckframe.operators import queries as q

UTC = dt.timezone.utc
CMD_SCHEMA = "deck_id bigint, oracle_id string, name string"
DECK_SCHEMA = "id bigint, author string, created_at timestamp"


def test_commander_pairings_count_two_commander_decks_only(spark):
    # made-up commander rows
    rows = [(1, "a", "Alpha"), (1, "b", "Beta"), (1, "b", "Beta"),   # repeated row of one deck
            (2, "b", "beta"), (2, "a", "Alpha"),                    # same pair, other order and name case
            (3, "a", "Alpha"), (3, "b", "Beta"), (3, "c", "Gamma"),  # three commanders: not a pair
            (4, "c", "Gamma"), (4, None, "Unknown"),                 # one id and one null id
            (5, "c", "Gamma"), (5, "d", "Delta")]
    got = {(r["oracle_a"], r["oracle_b"]): (r["name_a"], r["name_b"], r["decks"], r["share"])
           for r in q.commander_pairings(spark.createDataFrame(rows, CMD_SCHEMA)).collect()}
    assert got == {("a", "b"): ("Alpha", "Beta", 2, 2 / 3), ("c", "d"): ("Gamma", "Delta", 1, 1 / 3)}


def test_author_activity_groups_null_authors_and_months(spark):
    # made-up authors and decks
    jan, feb = dt.datetime(2024, 1, 31, 23, 59, tzinfo=UTC), dt.datetime(2024, 2, 1, 0, 0, tzinfo=UTC)
    decks = spark.createDataFrame([(1, "ann", jan), (2, "ann", jan), (3, "ann", feb), (4, None, feb),
                                   (5, None, feb), (6, "bob", None), (7, "bob", jan)], DECK_SCHEMA)
    cmds = spark.createDataFrame([(1, "x", "X"), (2, "x", "X"), (2, "y", "Y"), (3, "x", "X"),
                                  (4, "z", "Z"), (5, "z", "Z"), (6, "x", "X")], CMD_SCHEMA)
    got = {(r["author"], r["month"].isoformat()): (r["decks"], r["commanders"])
           for r in q.author_activity(decks, cmds).collect()}
    assert got == {("ann", "2024-01-01"): (2, 2), ("ann", "2024-02-01"): (1, 1),
                   (None, "2024-02-01"): (2, 1), ("bob", "2024-01-01"): (1, 0)}


CARD_SCHEMA = "deck_id bigint, pos int, name string, qty int, oracle_id string, zone string"


def test_commander_card_lift_discounts_staples(spark):
    # made-up decks: commander k leads decks 1-4; decks 5-8 have no commander row
    cmds = spark.createDataFrame([(d, "k", "K") for d in range(1, 5)], CMD_SCHEMA)
    rows = []
    for d in range(1, 9):
        rows.append((d, 0, "Staple", 1, "staple", "main"))          # in every deck: lift 1
        if d <= 4:
            rows.append((d, 1, "Signature", 1, "sig", "main"))     # only with k: lift 2
            rows.append((d, 2, "K", 1, "k", "main"))               # the commander itself
        if d in (1, 2, 5, 6):
            rows.append((d, 3, "Half", 1, "half", "main"))         # half everywhere: lift 1
        if d == 1:
            rows.append((d, 4, "Sideboard", 1, "side", "side"))    # not main zone
    got = [(r["rank"], r["card_id"], r["decks"], r["lift"])
           for r in q.commander_card_lift(cmds, spark.createDataFrame(rows, CARD_SCHEMA), k=5, min_decks=4,
                                          min_pair_decks=2).orderBy("rank").collect()]
    assert got == [(1, "sig", 4, 2.0), (2, "staple", 4, 1.0), (3, "half", 2, 1.0)]


def test_takedowns_remove_decks_authors_and_children(spark):
    from deckframe.operators.analysis import apply_takedowns
    # made-up decks, authors and opt-out requests
    decks = spark.createDataFrame([(1, " Ann ", None), (2, "ann", None), (3, "bob", None), (4, None, None),
                                   (5, "", None), (6, "carl", None)], DECK_SCHEMA)
    cards = spark.createDataFrame([(d, 0, "X", 1, "x", "main") for d in range(1, 7)], CARD_SCHEMA)
    cmds = spark.createDataFrame([(d, "k", "K") for d in range(1, 7)], CMD_SCHEMA)
    requests = spark.createDataFrame([("author", "ANN"), ("deck", "6"), ("deck", "99"), ("author", "  ")],
                                     "kind string, value string")
    kept, kc, kcmd, per = apply_takedowns(decks, cards, cmds, requests)
    assert sorted(r["id"] for r in kept.collect()) == [3, 4, 5]
    assert sorted(r["deck_id"] for r in kc.collect()) == [3, 4, 5]
    assert sorted(r["deck_id"] for r in kcmd.collect()) == [3, 4, 5]
    assert {(r["kind"], r["value"]): r["removed_decks"] for r in per.collect()} == {
        ("author", "ANN"): 2, ("deck", "6"): 1, ("deck", "99"): 0, ("author", "  "): 0}
