"""Deck profiles, card pairs and the request report on small made-up tables."""

from __future__ import annotations

import datetime as dt

from deckframe.operators import profiles
from tests import builders as b


def test_card_types_and_costs_per_commander(spark):
    commanders = spark.createDataFrame([(1, "k", "K"), (2, "k", "K"), (2, "p", "P")],
                                       "deck_id long, oracle_id string, name string")
    cards = spark.createDataFrame([(1, "g", 2), (1, None, 1), (2, "g", 1), (2, "blank", 3), (2, "gone", 1)],
                                  "deck_id long, oracle_id string, qty int")
    details = spark.createDataFrame([("g", "Legendary Artifact Creature — Golem", 1.5), ("blank", " ", None)],
                                    "oracle_id string, type_line string, price_usd double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in profiles.commander_deck_profile(commanders, cards, details).collect()}
    assert got == {("k", "Creature"): (2, 1.5, 2.25, 0), ("k", "Unknown"): (2, 2.5, 0.0, 5),
                   ("p", "Creature"): (1, 1.0, 1.5, 0), ("p", "Unknown"): (1, 4.0, 0.0, 4)}


def test_pairs_need_lift_and_decks(spark):
    decks = {d: ["land", "a", "b"] if d < 3 else ["land", f"x{d}"] for d in range(6)}
    rows = [(d, c, z) for d, own in decks.items() for c in own for z in ("main", "main", "side")]
    cards = spark.createDataFrame(rows + [(0, None, "main")], "deck_id long, oracle_id string, zone string")
    got = profiles.cards_played_together(cards, min_decks=3).collect()
    assert [tuple(r) for r in got] == [("a", "b", 3, 2.0)]


def test_pairs_of_cards_are_shuffled_as_numbers(spark):
    cards = spark.createDataFrame([(1, "a", "main"), (1, "b", "main")], "deck_id long, oracle_id string, zone string")
    plan = profiles.cards_played_together(cards)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and "hashpartitioning(card_a" not in plan


def test_requests_are_compared_across_hours_and_days(spark):
    midnight = dt.datetime(2024, 3, 2, tzinfo=b.UTC)
    times = [(-0.5, 200), (0.499999, 429), (1.499999, 200), (2.4, None)]
    rows = [b.response(i, "deck_json", source="s", status=status, at=midnight + dt.timedelta(seconds=s))
            for i, (s, status) in enumerate(times)]
    got = {r["day"].day: tuple(r[2:]) for r in profiles.request_report(b.responses(spark, rows + rows[:1])).collect()}
    assert got == {1: (1, 0, 0, 0.0, 0, True), 2: (3, 2, 1, 2 / 3, 2, False)}
