"""Plain-text decklists, reposts and misspelled names, on made-up rows."""

import random
from datetime import datetime, timedelta, timezone
from deckframe.operators import name_review, reposts, text_lists

LIST = "list_id long, title string, author string, content string, posted_at timestamp"
T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def lines_of(spark, *contents):
    rows = [(i, None, None, c, T0) for i, c in enumerate(contents)]
    return sorted((r["list_id"], r["line_no"], r["qty"], r["name"], r["zone"])
                  for r in text_lists.read_lines(spark.createDataFrame(rows, LIST)).collect())


def test_headings_quantities_and_endings(spark):
    text = ("Ash Elf\r\n\r\n# 1 Note\r\n COMMANDER: \r\n1 Esk, Rune Forger (ASH) 12\r\nSideboard\r\n4 Bog\n"
            "mainboard:\n3X  Bog  \n007 Bog\n3xBog\nDeck of Many (2)\nMaybeboard:\n1 Elf")
    assert lines_of(spark, text) == [
        (0, 1, 1, "Ash Elf", "main"), (0, 5, 1, "Esk, Rune Forger", "command"), (0, 9, 3, "Bog", "main"),
        (0, 10, 7, "Bog", "main"), (0, 11, 1, "3xBog", "main"), (0, 12, 1, "Deck of Many (2)", "main")]


def test_unreadable_lines_and_empty_lists(spark):
    bad = ["3", "3x", "0 Bog", "2147483648 Bog", "99999999999999999999999 Bog", "2 (ASH) 12", "(ASH) 12"]
    assert lines_of(spark, "\n".join(bad), None, "", "Deck") == [(0, i, None, None, "main") for i in range(1, 8)]
    assert lines_of(spark, "2147483647 Bog")[0][2] == 2147483647
    assert lines_of(spark, "commander\n" + "1 Bog\n" * 20_000)[-1] == (0, 20_001, 1, "Bog", "command")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_alias_equals_brute_force(spark):
    rng = random.Random(4)
    aliases = {"".join(rng.choice("abcñ \U0001f600") for _ in range(rng.randint(1, 9))): str(i) for i in range(150)}
    keys = ["", "zzzzzz", *list(aliases)[:20]]
    for alias in list(aliases)[20:90]:
        text = list(alias)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "x", "ñ"])
        keys.append("".join(text))
    expected = {}
    for key in keys:
        distance, alias = min((edits(key, a), a) for a in aliases)
        if distance <= 2:
            expected[key] = (alias, aliases[alias], distance)
    got = name_review.nearest_aliases(
        spark.createDataFrame([(k,) for k in keys], "name_key string"),
        spark.createDataFrame(list(aliases.items()), "name_key string, oracle_id string")).collect()
    assert {r["name_key"]: (r["suggestion"], r["oracle_id"], r["distance"]) for r in got} == expected
    assert len(got) == len(expected) > 60 and "" in expected and "zzzzzz" not in expected


def test_review_counts_blocked_rows(spark):
    aliases = spark.createDataFrame([("ash bog", "o1"), ("ash boy", "o2")], "name_key string, oracle_id string")
    unmapped = spark.createDataFrame([("Ash Bo", 7), ("Ash Bog", 3), ("Ünknown", None)], "name string, frequency long")
    cards = spark.createDataFrame([("Ash Bo", None), ("Ash Bo", None), ("ASH BO", None), ("Ash Bo", "o9"), ("Ash Bog", None)],
                                  "name string, oracle_id string")
    got = name_review.review_unmapped_names(unmapped, cards, aliases).collect()
    assert sorted(map(tuple, got)) == [("ASH BO", 1, 0, "ash bog", "o1", 1), ("Ash Bo", 2, 7, "ash bog", "o1", 1),
                                       ("Ünknown", 0, 0, None, None, None)]


def test_reposts_equal_brute_force(spark):
    rng = random.Random(6)
    cards = [f"c{i}" for i in range(30)]
    bases = [rng.sample(cards, 12) + ["common"] for _ in range(8)]

    def edited():
        own = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            own[rng.randrange(len(own))] = rng.choice(cards)
        return own
    decks = {i: (edited() if i % 17 else [], None if i % 13 == 0 else T0 + timedelta(days=i % 9)) for i in range(1, 90)}
    lists = {i: (edited() if i % 11 else [], T0 + timedelta(days=rng.randint(-1, 9))) for i in range(1, 40)}
    expected = []
    for i, (own, posted) in lists.items():
        found = []
        for d, (other, created) in decks.items():
            a, b = set(own), set(other)
            if created and created <= posted and a and b and len(a & b) / len(a | b) >= 0.7:
                found.append((-len(a & b) / len(a | b), created, d, len(a & b)))
        if found:
            best = min(found)
            expected.append((i, best[2], best[3], -best[0], len(found)))
    rows = lambda table, name: spark.createDataFrame(
        [(i, c) for i, (own, _) in table.items() for c in [*own, *own[:2], None]], f"{name} long, oracle_id string")
    got = reposts.match_reposts(
        spark.createDataFrame([(i, at) for i, (_, at) in lists.items()], "list_id long, posted_at timestamp"), rows(lists, "list_id"),
        spark.createDataFrame([(i, at) for i, (_, at) in decks.items()], "id long, created_at timestamp"), rows(decks, "deck_id"), 0.7)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 20


def test_shortened_forms_are_never_broadcast(spark):
    keys = spark.createDataFrame([("ash bo",)], "name_key string")
    aliases = spark.createDataFrame([("ash bog", "o1")], "name_key string, oracle_id string")
    plan = name_review.nearest_aliases(keys, aliases)._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "variant" in line and "SortMergeJoin" in line]
    assert not [line for line in plan.splitlines() if "variant" in line and "BroadcastHashJoin" in line]
