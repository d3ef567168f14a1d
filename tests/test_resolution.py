"""Alias table, name resolution, backfill and unmapped-name merges."""

from __future__ import annotations

import datetime as dt

from deckframe.operators import resolve as r
from tests.builders import cards

CATALOG = "catalog_pos bigint, oracle_id string, name string, printed_name string, card_faces array<struct<name:string>>"


def catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG)


def test_alias_collisions_last_wins(spark):
    cat = catalog(spark, [(0, "o1", "Ash // Oak", None, None), (1, "o2", "Oak", None, []),
                          (2, None, "Broken", None, None), (3, "o3", "Aether Gear", "Éther", [("Face A",)])])
    got = {row["name_key"]: row["oracle_id"] for row in r.build_alias_table(cat).collect()}
    assert got["ash"] == "o1" and got["oak"] == "o2" and got["ash // oak"] == "o1"
    assert got["ether"] == "o3" and got["face a"] == "o3" and "broken" not in got


def test_resolve_probes(spark):
    cat = catalog(spark, [(0, "red", "Red Bolt", None, None), (1, "ann", "Ann, the Bold", None, None),
                          (2, "ae", "Aether Gear", None, None)])
    names = spark.createDataFrame([("  ÆTHER   gear ",), ('"Red Bolt"',), ("Red' Bolt",), ("Red, Bolt",),
                                   ('"Red, Bolt"',), ("Ann the Bold",), ("red bolt",)], "name string")
    got = {row["name"]: (row["oracle_id"], row["match_kind"])
           for row in r.resolve_names(names, r.build_alias_table(cat)).collect()}
    assert got == {"  ÆTHER   gear ": ("ae", "direct"), '"Red Bolt"': ("red", "no_quotes"),
                   "Red' Bolt": ("red", "no_apostrophes"), "Red, Bolt": ("red", "no_commas"),
                   '"Red, Bolt"': (None, "miss"), "Ann the Bold": (None, "miss"), "red bolt": ("red", "direct")}
    overrides = spark.createDataFrame([("ann the bold", "ann")], "name_key string, oracle_id string")
    with_ov = r.resolve_names(names, r.build_alias_table(cat), overrides).filter("name = 'Ann the Bold'").first()
    assert (with_ov["oracle_id"], with_ov["match_kind"]) == ("ann", "override")


def test_normalize_resolves_every_pending_row(spark):
    cat = catalog(spark, [(0, "a", "Alpha", None, None), (1, "b", "Beta", None, None), (2, "g", "Gamma", None, None)])
    dc = cards(spark, [(1, 0, "alpha", 1, None, "main"), (1, 1, "BETA", 1, None, "main"),
                       (1, 2, "gamma", 1, None, "command"), (1, 3, "gamma", 2, "old", "main"),
                       (2, 0, "nope", 1, None, "main"), (2, 1, "nope", 3, None, "main")])
    res = r.pending_resolutions(dc, r.build_alias_table(cat))
    assert res.filter("oracle_id is not null").count() == 3
    nxt = {(row["deck_id"], row["pos"]): row["oracle_id"] for row in r.backfill_oracle_ids(dc, res).collect()}
    assert nxt[(1, 0)] == "a" and nxt[(1, 1)] == "b" and nxt[(1, 2)] == "g" and nxt[(1, 3)] == "g"
    assert nxt[(2, 0)] is None
    run = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    old = spark.createDataFrame([("nope", 4, run - dt.timedelta(days=9), run - dt.timedelta(days=9)),
                                 ("other", 1, run - dt.timedelta(days=3), run - dt.timedelta(days=3))],
                                "name string, frequency bigint, first_seen timestamp, last_seen timestamp")
    merged = {row["name"]: row for row in r.merge_unmapped(old, r.misses_by_name(dc, res), run).collect()}
    assert merged["nope"]["frequency"] == 6 and merged["nope"]["last_seen"].day == 1
    assert merged["other"]["frequency"] == 1
