"""Page extraction and payload parsing on hand-made responses."""

from __future__ import annotations

import json

from deckframe.operators import extract as x
from deckframe.operators import parse as p
from deckframe.sources import responses as resp
from tests.builders import archidekt_deck, card, moxfield_deck, response, responses


def test_classify_null_error_key_is_failure(spark):
    r = responses(spark, [
        response(1, "deck_json", {"error": None}, source="moxfield", deck_id="a"),
        response(2, "deck_json", {"name": "x"}, source="moxfield", deck_id="b"),
        response(3, "deck_json", '{"name": "x"', source="moxfield", deck_id="c"),
        response(4, "deck_json", None, source="moxfield", deck_id="d", status=None, error="timeout"),
        response(5, "deck_json", {"name": "x"}, source="moxfield", deck_id="e", status=429),
        response(5, "deck_json", {"name": "x"}, source="moxfield", deck_id="e", status=429),
    ])
    got = {row["deck_id"]: (row["success"], row["error_kind"]) for row in resp.classify_responses(r).collect()}
    assert got == {"a": (False, "api"), "b": (True, None), "c": (False, "decode"),
                   "d": (False, "request"), "e": (False, "request")}


def test_anchor_ids_follow_markup(spark):
    html = ('<a href="/decks/12/a">x</a><A HREF=\'/decks/12/b\'>y</A><a class="z" href="/decks/7/">'
            '<a href="/decks/9">no slash</a><a href="/decks/x1/a"></a><a href="https://h/decks/5/a"></a>'
            '<link href="/decks/3/a"><a href=/decks/4/a>u</a>'
            '<!-- <a href="/decks/66/c"> --><script>var s = \'<a href="/decks/67/s">\';</script>'
            '<a title="has > inside" href="/decks/8/q">q</a>')
    r = responses(spark, [response(1, "search_html", html, term="T", pos=0, page=1)])
    anchors = sorted(row["deck_id"] for row in x.extract_anchor_ids(r).collect())
    hrefs = sorted(row["deck_id"] for row in x.extract_href_ids(r).collect())
    assert anchors == ["12", "4", "7", "8"]
    assert hrefs == ["12", "3", "66", "67", "7", "8"]


def test_browse_ids_take_twenty_then_filter(spark):
    short = "".join(f'<a href="/decks/t{i}">' for i in range(20))
    r = responses(spark, [
        response(1, "browse_html", '<a href="/decks/abcde"><a href="/decks/abcdef"><a href="/decks/browse/x">',
                 source="moxfield", term="T", pos=0),
        response(2, "browse_html", short + '<a href="/decks/longenough">', source="moxfield", term="U", pos=1),
    ])
    got = [(row["seq"], row["idx"], row["deck_id"]) for row in x.extract_browse_ids(r).orderBy("seq", "idx").collect()]
    assert got == [(1, 1, "abcdef"), (1, 2, "browse")]


def test_public_ids_need_public_visibility(spark):
    body = {"data": [{"publicId": "pub1", "visibility": "public"}, {"publicId": "u", "visibility": "unlisted"},
                     {"publicId": "n"}, {"publicId": "", "visibility": "public"}]}
    r = responses(spark, [response(1, "search_json", body, source="moxfield", term="T", pos=0, page=1)])
    assert [row["deck_id"] for row in x.extract_public_ids(r).collect()] == ["pub1"]


def test_embedded_state_cut_by_brace_semicolon(spark):
    good = 'x<script>window.__INITIAL_STATE__ = {"deck": {"deck": {"name": "A", "n": 1.5}}};</script>'
    cut = 'x<script>window.__INITIAL_STATE__ = {"deck": {"deck": {"description": "a };b"}}};</script>'
    r = responses(spark, [response(1, "deck_html", good, source="moxfield", deck_id="g"),
                          response(2, "deck_html", cut, source="moxfield", deck_id="c")])
    got = {row["deck_id"]: row for row in x.extract_embedded_decks(r).collect()}
    assert got["g"]["found"] and json.loads(got["g"]["deck_json"]) == {"name": "A", "n": 1.5}
    assert not got["c"]["found"] and got["c"]["deck_json"] is None


def _archidekt(spark, decks_):
    page = {"count": len(decks_), "results": decks_}
    docs, unused = resp.read_bulk_pages(responses(spark, [response(1, "bulk_page", page, page=1)]))
    return p.parse_archidekt(docs).orderBy("idx").collect()


def test_archidekt_zones_defaults_and_rejects(spark):
    deck = archidekt_deck(5, [card("A", categories=["Commander"]), card("B", categories=["COMMANDER"]),
                              card("C", categories=["Sideboard"]), {"quantity": None, "categories": None,
                                                                      "card": {"name": "D", "oracleId": ""}}])
    no_id = {"name": "x", "cards": []}
    null_owner = {"id": 6, "owner": None, "cards": []}
    wrong = {"id": 7, "viewCount": "many"}
    no_cards = {"id": 8, "name": None}
    rows = _archidekt(spark, [deck, no_id, null_owner, wrong, no_cards])
    first = rows[0]
    assert [(c["name"], c["qty"], c["zone"], c["oracle_id"]) for c in first["cards"]] == [
        ("A", 1, "command", "o-A"), ("B", 1, "main", "o-B"), ("C", 1, "main", "o-C"), ("D", 1, "main", None)]
    assert first["commander_count"] == 1 and first["source_deck_id"] == "5" and first["format"] == "Commander"
    assert json.loads(first["extra"]) == {"archidekt_id": 5, "featured": False, "private": True, "views": 0,
                                          "created_at": None, "updated_at": None}
    assert rows[1]["reject_reason"] == "missing_id" and rows[1]["title"] is None
    assert rows[2]["reject_reason"] is None and rows[2]["author"] == ""
    assert rows[3]["reject_reason"] == "malformed"
    assert rows[4]["cards"] is None and rows[4]["title"] == ""


def test_moxfield_boards_in_document_order(spark):
    body = moxfield_deck([("Zed", 2), ("Amy", 1)], ["Cmd2", "Cmd1"], sideboard={"S": {"quantity": 1}})
    body["mainboard"]["Amy"]["quantity"] = None
    r = responses(spark, [response(1, "deck_json", body, source="moxfield", deck_id="m1"),
                          response(2, "deck_json", {}, source="moxfield", deck_id="m2")])
    pay = p.moxfield_payloads(r).select("seq", "deck_id", "deck_json", "fetched_at")
    rows = {row["seq"]: row for row in p.parse_moxfield(pay).collect()}
    assert [(c["name"], c["qty"], c["zone"]) for c in rows[1]["cards"]] == [
        ("Zed", 2, "main"), ("Amy", 1, "main"), ("Cmd2", 1, "command"), ("Cmd1", 1, "command")]
    assert rows[1]["commander_count"] == 2 and rows[1]["format"] == "commander"
    assert rows[2]["reject_reason"] == "malformed"


def test_validate_totals_and_commanders(spark):
    def deck(i, n, cmd=True):
        cs = [card(f"c{i}-{k}") for k in range(n - (1 if cmd else 0))]
        if cmd:
            cs.append(card(f"cmd{i}", categories=["Commander"]))
        return archidekt_deck(i, cs)
    page = {"results": [deck(1, 79), deck(2, 80), deck(3, 120), deck(4, 121), deck(5, 100, cmd=False)]}
    docs, _ = resp.read_bulk_pages(responses(spark, [response(1, "bulk_page", page)]))
    got = {r["source_deck_id"]: (r["total_qty"], r["bad_size"], r["no_commander"])
           for r in p.validate_decks(p.parse_archidekt(docs)).collect()}
    assert got == {"1": (79, True, False), "2": (80, False, False), "3": (120, False, False),
                   "4": (121, True, False), "5": (100, False, True)}
    mox = moxfield_deck([(f"m{k}", 1) for k in range(79)], ["C"])
    r = responses(spark, [response(9, "deck_json", mox, source="moxfield", deck_id="x")])
    pay = p.moxfield_payloads(r).select("seq", "deck_id", "deck_json", "fetched_at")
    v = p.validate_decks(p.parse_moxfield(pay)).first()
    assert (v["total_qty"], v["bad_size"], v["no_commander"]) == (79, True, False)


def test_constraint_violations(spark):
    bad = archidekt_deck(1, [card("A", categories=["Commander"], oracle=""), card("B")])
    twice = archidekt_deck(2, [card("A", categories=["Commander"], oracle="o"),
                               card("B", categories=["Commander"], oracle="o")])
    fine = archidekt_deck(3, [card("A", categories=["Commander"])])
    docs, _ = resp.read_bulk_pages(responses(spark, [response(1, "bulk_page", {"results": [bad, twice, fine]})]))
    got = {r["source_deck_id"]: r["reasons"] for r in p.find_constraint_violations(p.parse_archidekt(docs)).collect()}
    assert got == {"1": ["null_commander_id"], "2": ["repeated_commander_id"]}


def test_anchor_ids_on_tags_without_href_and_very_long_tags(spark):
    html = f'<a name="top"><a data-x={"y" * 100_000} href="/decks/5/a">'
    r = responses(spark, [response(1, "search_html", html, term="T", pos=0, page=1)])
    assert [row["deck_id"] for row in x.extract_anchor_ids(r).collect()] == ["5"]


def test_wrong_types_inside_cards_reject_the_deck(spark):
    import datetime as dt
    at = dt.datetime(2024, 3, 1)
    good = card("Bog", categories=["Land"])
    bad_cards = [dict(good, card={"name": 5}), dict(good, card={"name": "Bog", "oracleId": 7}), dict(good, categories=[1]),
                 dict(good, quantity="two"), "Bog"]
    decks = [archidekt_deck(1, [good, None, dict(good, card=None)]), *(archidekt_deck(1, [good, c]) for c in bad_cards),
             archidekt_deck(1, [good], createdAt=3), archidekt_deck(1, [good], owner=None, createdAt=None)]
    docs = spark.createDataFrame([(i, 0, json.dumps(d), at) for i, d in enumerate(decks)],
                                 "seq long, idx int, deck_json string, fetched_at timestamp")
    got = {r["seq"]: r for r in p.parse_archidekt(docs).collect()}
    assert [i for i in got if got[i]["reject_reason"] is None] == [0, 7]
    assert [tuple(c) for c in got[0]["cards"]] == [("Bog", 1, "main", "o-Bog"), ("", 1, "main", None)]

    mox = [moxfield_deck([("Bog", 2)], ["Esk"]), moxfield_deck([("Bog", 2)], ["Esk"], description=1)]
    for board in ("mainboard", "commanders"):
        mox.append(moxfield_deck([("Bog", 2)], ["Esk"]))
        mox[-1][board]["X"] = {"quantity": 1, "card": {"name": "X", "oracleId": 7}}
    docs = spark.createDataFrame([(i, "d", json.dumps(d), at) for i, d in enumerate(mox)],
                                 "seq long, deck_id string, deck_json string, fetched_at timestamp")
    got = {r["seq"]: r for r in p.parse_moxfield(docs).collect()}
    assert [got[i]["reject_reason"] for i in range(4)] == [None] + ["malformed"] * 3
    assert [tuple(c) for c in got[0]["cards"]] == [("Bog", 2, "main", "o-Bog"), ("Esk", 1, "command", "o-Esk")]
