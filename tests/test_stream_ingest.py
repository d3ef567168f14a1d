"""The responses stream gives the same tables however it is split.  All decks are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deckframe.streaming import ingest as si
from tests import builders as b

RUN = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def day(n):
    return b.T0 + dt.timedelta(days=n)


def page(seq, at, *decks):
    return b.response(seq, "bulk_page", {"results": list(decks)}, at=day(at))


def api(seq, deck_id, at, body):
    return b.response(seq, "deck_json", body, source="moxfield", deck_id=deck_id, at=day(at))


def html(seq, deck_id, at, body):
    import json
    text = 'window.__INITIAL_STATE__ = {"deck": {"deck": %s}};' % json.dumps(body)
    return b.response(seq, "deck_html", f"<script>{text}</script>", source="moxfield", deck_id=deck_id, at=day(at))


LANDED = [
    page(1, 5, b.archidekt_deck(1, [b.card("Sol Ring", oracle=None)], "first"), b.archidekt_deck(2, [b.card("A")], "two")),
    html(2, "m1", 9, b.moxfield_deck([("Page", 1)], ["Cmd"], "from the page")),
    page(3, 2, b.archidekt_deck(1, [b.card("Late")], "late")),
    api(4, "m1", 4, b.moxfield_deck([("Api", 2), ("Api two", 1)], [], "from the api")),
    html(5, "m1", 12, b.moxfield_deck([("Page", 1)], ["Cmd"], "newer page")),
    page(6, 7, b.archidekt_deck(1, [b.card("Sol Ring", oracle=None), b.card("Nobody", oracle=None)], "newest")),
    html(7, "old", 9, b.moxfield_deck([("Page", 1)], [], "replaced for a while")),
    api(8, "old", 1, b.moxfield_deck([("Api", 1)], [], "older than the stored deck")),
    page(9, 8, b.archidekt_deck(2, [{"quantity": 1, "card": {"name": 5}}], "malformed")),
    page(6, 7, b.archidekt_deck(1, [b.card("Sol Ring", oracle=None), b.card("Nobody", oracle=None)], "newest")),
]


@pytest.fixture(scope="module")
def stored(spark, data_root):
    """One stored deck of the second site, with a card that no catalog knows."""
    t = si.open_tables(spark, f"{data_root}/sf0.001")
    decks = spark.createDataFrame([(70, 2, "old", "commander", "stored", None, None, None, day(0), day(0), day(0), day(3))],
                                  b.DECK_SCHEMA)
    cards = spark.createDataFrame([(70, 0, "Unheard Of", 1, None, "main", day(0))], b.CARD_SCHEMA)
    commanders = spark.createDataFrame([(70, "o-C", "C")], "deck_id BIGINT, oracle_id STRING, name STRING")
    t._cache |= {"decks": decks, "deck_cards": cards, "deck_commanders": commanders}
    return t


def run(spark, t, out_dir, batches):
    store = si.open_store(spark, out_dir, 4)
    aliases = spark.createDataFrame([("sol ring", "o-sol", 1)], "name_key STRING, oracle_id STRING, catalog_pos BIGINT")
    si.lay_out(store, t, aliases, RUN)
    for number, rows in enumerate(batches):
        si.apply_batch(store, aliases, b.responses(spark, rows), RUN, number)
    return store


def content(store, t):
    names = ("decks", "deck_cards", "deck_commanders", "misses")
    rows = {n: sorted(map(repr, store.read(n).collect())) for n in names}
    rows["unmapped"] = sorted(map(repr, si.unmapped_cards(store, t.unmapped_cards, RUN).collect()))
    return rows


def test_any_split_and_order_gives_the_same_tables(spark, stored, tmp_path):
    whole = run(spark, stored, str(tmp_path / "1"), [LANDED])
    decks = {d["source_deck_id"]: d for d in whole.read("decks").collect()}
    cards = whole.read("deck_cards").groupBy("deck_id").agg(F.sort_array(F.collect_list("name")).alias("names")).collect()
    names = {c["deck_id"]: c["names"] for c in cards}
    # An API payload counts before any page, a newer malformed version stops a deck, older ones leave the stored deck.
    assert {k: d["title"] for k, d in decks.items()} == {"1": "newest", "m1": "from the api", "old": "stored"}
    assert names == {decks["1"]["id"]: ["Nobody", "Sol Ring"], decks["m1"]["id"]: ["Api", "Api two"], 70: ["Unheard Of"]}
    assert {m["name"]: m["misses"] for m in whole.read("misses").collect()} == {"Nobody": 1, "Unheard Of": 1}

    expected = content(whole, stored)
    splits = [[LANDED[:3], LANDED[3:7], LANDED[7:]], [LANDED[7:], LANDED[1::-1], LANDED[2:7]]]
    for n, split in enumerate(splits):
        assert content(run(spark, stored, str(tmp_path / f"split{n}"), split), stored) == expected


def test_a_batch_writes_only_the_buckets_it_changes(spark, stored, tmp_path):
    store = run(spark, stored, str(tmp_path), [LANDED, LANDED[:2], [page(20, 20, b.archidekt_deck(1, [], "changed"))]])
    written = {r["number"]: r["buckets"] for r in store.loads().collect()}
    assert written[1] == [] and len(written[2]) == 1
    for table in ("decks", "deck_cards", "deck_commanders", "versions"):
        load = next(r["load"] for r in store.loads().collect() if r["number"] == 2)
        pieces = [d for d in os.listdir(tmp_path / "tables" / table) if d.startswith(f"piece={load}")]
        assert len(pieces) <= 1
    logs = store.read_added("ingestion_logs")
    assert logs.count() == stored.ingestion_logs.count() + 3 * 2
    assert logs.select("id").distinct().count() == logs.count()


def test_stream_resumes_and_leaves_out_unfinished_loads(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path)
    first = sorted(map(repr, si.stream_ingest(spark, folder, out, RUN).collect()))
    store = si.open_store(spark, out)
    # A load that stopped before its end leaves rows that no reader sees.
    (store.read("decks").withColumn("piece", F.lit("broken_1")).write.mode("append").partitionBy("piece")
     .parquet(f"{out}/tables/decks"))
    assert sorted(map(repr, si.stream_ingest(spark, folder, out, RUN).collect())) == first
