"""Deck history and recommendations against brute force, on made-up decks."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from deckframe.operators import history

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
VERSIONS = ("version_id long, source_name string, source_deck_id string, fetched_at timestamp, "
            "cards array<struct<name string, qty int, zone string, oracle_id string>>")


def made_up_versions(rng, count):
    rows = []
    for i in range(count):
        cards = [(rng.choice(["Bog", "bog", "Elf", "?", None]), rng.choice([1, 1, 2, None]), "main", rng.choice([None, None, "o-elf"]))
                 for _ in range(rng.randint(0, 3))]
        rows.append((i, rng.choice("ab"), str(rng.randint(1, 4)), T0 + timedelta(days=rng.randint(0, 12)),
                     None if rng.random() < 0.1 else cards))
    return rows


def test_any_past_state_can_be_read(spark):
    rows = made_up_versions(random.Random(3), 90)
    aliases = spark.createDataFrame([("bog", "o-bog"), ("elf", "o-elf")], "name_key string, oracle_id string")
    table = spark.createDataFrame(rows, VERSIONS)
    got = history.deck_history(table, aliases).collect()
    counting = {}
    for version, source, deck, at, cards in sorted(rows, key=lambda r: r[0]):
        if cards is not None:
            counting[source, deck, at] = cards
    for day in range(-1, 14):
        now, state = T0 + timedelta(days=day), defaultdict(Counter)
        for deck in {k[:2] for k in counting}:
            times = [at for *d, at in counting if tuple(d) == deck and at <= now]
            for name, qty, _, oracle in counting[*deck, max(times)] if times else []:
                card = oracle or (name and {"bog": "o-bog", "elf": "o-elf"}.get(name.lower(), f"name:{name.lower()}"))
                if card:
                    state[deck][card] += qty or 1
        read = defaultdict(Counter)
        for r in got:
            if r["valid_from"].astimezone(timezone.utc) <= now and (r["valid_to"] is None or r["valid_to"].astimezone(timezone.utc) > now):
                read[r["source_name"], r["source_deck_id"]][r["card"]] += r["qty"]
        assert read == {d: c for d, c in state.items() if c}
    periods = sorted(((r["source_name"], r["source_deck_id"], r["card"], r["valid_from"], r["valid_to"], r["qty"]) for r in got),
                     key=lambda p: p[:4])
    assert not any(a[:3] == b[:3] and a[4] == b[3] and a[5] == b[5] for a, b in zip(periods, periods[1:]))

    early, late = table.where("version_id % 3 > 0"), table.where("version_id % 3 = 0")
    extended = history.extend_history(history.deck_history(early, aliases), table, late, aliases)
    assert sorted(map(str, extended.collect())) == sorted(map(str, got))


def _shuffled_rows(node):
    """The most rows that any exchange of an executed plan wrote."""
    metric = node.metrics().get("shuffleRecordsWritten")
    children = [node.children().apply(i) for i in range(node.children().size())]
    return max([metric.get().value() if metric.isDefined() else 0, *map(_shuffled_rows, children)])
