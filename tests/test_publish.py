"""Only public decks are published, with names resolved.  All rows are made up for the test."""

from __future__ import annotations

from deckframe.operators import parse, publish
from deckframe.sources.responses import read_bulk_pages
from tests import builders as b


def test_only_public_decks_leave(spark):
    extras = ['{"private": false}', '{"visibility": "public", "private": null}', '{"private": "false"}',
              '{"private": false, "visibility": "unlisted"}', '{"private": true, "visibility": "public"}', "{}", None,
              "[1]"]
    decks = spark.createDataFrame([(i, 1, f"t{i}", "ann", "u", e) for i, e in enumerate(extras)],
                                  "id long, source_id long, title string, author string, url string, extra string")
    rows = [(0, "Sol Stone", 1, "s"), (0, "sol  stone", 2, None), (0, "Nothing", 1, None), (3, "Sol Stone", 1, "s"),
            (1, "Old", 1, "gone")]
    cards = spark.createDataFrame(rows, "deck_id long, name string, qty int, oracle_id string")
    catalog = spark.createDataFrame([(0, "s", "Sol Stone", None, None)], "catalog_pos long, oracle_id string, "
                                    "name string, printed_name string, card_faces array<struct<name:string>>")
    sources = spark.createDataFrame([(1, "site")], "id long, name string")
    triples, attribution, left_out = publish.publishable(decks, sources, cards, catalog)
    assert sorted(map(tuple, triples.collect())) == [(0, "s", "Sol Stone", 3), (1, "gone", None, 1)]
    assert sorted(r["deck_id"] for r in attribution.collect()) == [0, 1]
    assert [tuple(r) for r in left_out.collect()] == [(0, "Nothing", 1)]


def test_text_of_another_type_is_malformed(spark):
    decks = [b.archidekt_deck(1, [], name=5), b.archidekt_deck(2, [], name={"a": 1}), b.archidekt_deck(3, [], owner=7),
             b.archidekt_deck(4, [], name=None), b.archidekt_deck(5, [], name="5")]
    pages = b.responses(spark, [b.response(0, "bulk_page", {"count": 5, "results": decks})])
    got = parse.parse_archidekt(read_bulk_pages(pages)[0]).orderBy("idx").collect()
    assert [(r["title"], r["reject_reason"]) for r in got] == [(None, "malformed")] * 3 + [("", None), ("5", None)]
