"""Seed lists, discovery files, page planning and the fetch frontier."""

from __future__ import annotations

import datetime as dt
import json

from deckframe.operators import frontier as fr
from deckframe.sources import saved_files as sf
from tests.builders import T0, response, responses, saved


def test_seed_list_strips_and_drops_comments(spark):
    s = saved(spark, [("lists/a.txt", "  # note\n\n Ann \nBo # x\r\nAnn\n"), ("other/b.txt", "Zed")])
    got = [(r["line_no"], r["name"]) for r in sf.read_seed_list(s).orderBy("line_no").collect()]
    assert got == [(3, "Ann"), (4, "Bo # x"), (5, "Ann")]


def test_discovery_files_defaults_and_skips(spark):
    s = saved(spark, [("discovery/a_deck_ids.json", json.dumps({"commander": "A", "deck_ids": ["2", "1", "2"]})),
                      ("discovery/empty.json", "{}"), ("discovery/broken.json", '{"commander": "Q'),
                      ("discovery/_u.json", '{"deck_ids": ["9"]}'), ("discovery/notes.txt", "x")])
    records, skipped = sf.read_discovery_files(s)
    got = {r["source_file"]: (r["commander"], r["deck_ids"], r["deck_count"]) for r in records.collect()}
    assert got == {"a_deck_ids.json": ("A", ["2", "1", "2"], 3), "empty.json": ("Unknown", [], 0),
                   "_u.json": ("Unknown", ["9"], 1)}
    assert [r["path"] for r in skipped.collect()] == ["discovery/broken.json"]


def test_consolidate_ids_numeric_order(spark):
    s = saved(spark, [("discovery/a.json", json.dumps({"deck_ids": ["10", "9"]})),
                      ("discovery/b.json", json.dumps({"deck_ids": ["9", "100", "x"]}))])
    records, _ = sf.read_discovery_files(s)
    got = [(r["pos"], r["deck_id"]) for r in fr.consolidate_ids(records).orderBy("pos").collect()]
    assert got == [(0, "9"), (1, "10"), (2, "100"), (3, "x")]
    total = [r for r in fr.consolidation_summary(records).collect() if r["level"] == "total"][0]
    assert (total["deck_count"], total["files_read"], total["commanders_processed"]) == (4, 2, 2)


def test_plan_page_requests(spark):
    def plan(count):
        r = responses(spark, [response(1, "bulk_page", {"count": count, "results": []})])
        return [row["page"] for row in fr.plan_page_requests(r).collect()]
    assert plan(0) == [] and plan(100) == [1] and plan(101) == [1, 2] and plan(5000) == list(range(1, 11))
    q = fr.plan_page_requests(responses(spark, [response(1, "bulk_page", {"count": 1})])).first()["query"]
    assert q == "page=1&pageSize=100&formats=Commander&orderBy=-createdAt&owner__isnull=false&public=true"


def _html(ids):
    return "".join(f'<a href="/decks/{i}/x">d</a>' for i in ids)


def test_pages_until_empty_and_ids_by_commander(spark):
    r = responses(spark, [
        response(1, "search_html", _html([1, 2, 3]), term="T", pos=0, page=1),
        response(2, "search_html", _html([]), term="T", pos=0, page=2),
        response(3, "search_html", _html([4, 5]), term="T", pos=0, page=3),
        response(4, "search_html", _html([7]), term="U", pos=1, page=1, status=503),
        response(5, "search_html", _html([10, 9]), term="V", pos=2, page=1),
        response(6, "search_html", _html([8]), term="V", pos=2, page=1, at=T0 - dt.timedelta(days=1)),
    ])
    kept = fr.take_pages_until_empty(fr.page_outcomes(r))
    assert sorted((k["search_term"], k["page"]) for k in kept.collect()) == [("T", 1), ("V", 1)]
    got = {row["search_term"]: row["deck_ids"] for row in fr.ids_by_commander(r).collect()}
    assert got == {"T": ["1", "2", "3"], "U": [], "V": ["9", "10"]}


def test_budgeted_discovery_counts_raw_ids(spark):
    def page(seq, term, pos, ids):
        body = {"data": [{"publicId": i, "visibility": "public"} for i in ids]}
        return response(seq, "search_json", body, source="moxfield", term=term, pos=pos, page=1)
    r = responses(spark, [page(1, "A", 0, [f"a{i}" for i in range(60)]),
                          page(2, "B", 1, [f"b{i}" for i in range(60)]),
                          page(3, "C", 2, [f"c{i}" for i in range(60)])])
    assert fr.budgeted_discovery(r).count() == 120
    got = fr.moxfield_discovery(r)
    assert got.count() == 120 and {row["first_search_pos"] for row in got.collect()} == {0, 1}


def test_moxfield_discovery_falls_back_to_browse(spark):
    r = responses(spark, [
        response(1, "search_json", None, source="moxfield", term="A", pos=0, page=1, status=403),
        response(2, "browse_html", '<a href="/decks/browsed1">', source="moxfield", term="A", pos=0),
    ])
    assert [row["deck_id"] for row in fr.moxfield_discovery(r).collect()] == ["browsed1"]


def test_slice_and_skip_fetched(spark):
    manifest = json.dumps({"unique_deck_ids": ["1", "2", "3", "4", "5"]})
    s = saved(spark, [("manifests/consolidated_deck_ids.json", manifest),
                      ("fetched/deck_2.json", json.dumps({"deck_id": "2", "success": False, "error": "x"}))])
    ids = sf.read_id_manifest(s, path="manifests/consolidated_deck_ids.json")
    sliced = fr.slice_frontier(ids, 1, 2)
    env = sf.read_envelopes(s)
    assert [r["deck_id"] for r in fr.skip_fetched(sliced, env).collect()] == ["3"]
    assert sorted(r["deck_id"] for r in fr.skip_fetched(sliced, env, retry_failed=True).collect()) == ["2", "3"]
    assert fr.slice_frontier(ids, 0, 0).count() == 5


def test_fetch_summary_counts_every_row_of_the_slice(spark):
    import datetime as dt
    start = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    old, new = start - dt.timedelta(days=1), start
    envelopes = spark.createDataFrame(
        [("1", old, True), ("1", new, True), ("2", new, True), ("2", new, False), ("3", new, None), ("9", new, True)],
        "path_deck_id string, written_at timestamp, success boolean")
    ids = ["1", "2", "2", "3", "4", "1"]
    frontier = spark.createDataFrame(list(enumerate(ids)), "pos long, deck_id string")
    assert tuple(fr.fetch_summary(frontier, envelopes, start).first()) == (6, 2, 1, 2, 1)
    assert tuple(fr.fetch_summary(frontier.limit(0), envelopes, start).first()) == (0, 0, 0, 0, 0)
