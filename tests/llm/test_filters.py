"""Filters keep all columns of the rows they keep, whatever the names; texts are made up."""

import random
import re

from deckframe.llm import decontaminate, toxicity


def test_items_of_any_length_are_found(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["ab", "cd", "ef", "gh", "é"]) + rng.choice(["", ",", "x", "y", "z"]) for _ in range(n))
    items = {i: text(n) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 20, 60])} | {98: None, 99: "..."}
    docs = [(i, " ".join(filter(None, [text(5), items[i % 9] if i % 4 else "", text(rng.randint(0, 40))]))) for i in range(60)]
    docs += [(60, items[1]), (61, None), (62, ""), (63, "ab")]
    words = lambda s: re.findall(r"[^\W_]+", (s or "").lower())
    runs = lambda w, n: {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
    expected = set()
    for i, doc in docs:
        for item, wanted in items.items():
            own = runs(words(wanted), min(5, len(words(wanted)))) if words(wanted) else set()
            if own and 100 * len(own & runs(words(doc), min(5, len(words(wanted))))) >= 80 * len(own):
                expected.add((i, item))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, row_key string")
    wanted = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.contained_items(frame, wanted).collect()}
    assert got == expected and {i for _, i in got} == set(range(9))
    kept = decontaminate.drop_contaminated(frame, wanted)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in docs} - {i for i, _ in got}
    assert decontaminate.contained_items(frame, wanted.limit(0)).count() == 0


def test_scores_replace_no_column(spark):
    model = toxicity.fit(["you idiot scum", "nice day", "idiot scum", "a fine day"] * 20, [1, 0, 1, 0] * 20)
    frame = spark.createDataFrame([(1, "idiot scum", 5, "a"), (2, "fine day", 6, "b"), (3, None, 7, "c")],
                                  "doc_id long, text string, toxicity int, is_toxic string")
    assert sorted(map(tuple, toxicity.drop_toxic(frame, model).collect()))[0] == (2, "fine day", 6, "b")
    assert toxicity.drop_toxic(frame.limit(0), model).count() == 0
