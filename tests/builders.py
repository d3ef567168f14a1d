"""Small hand-made tables for edge-case tests.

All decks, names, pages and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)

RESPONSE_SCHEMA = ("seq BIGINT, source_name STRING, kind STRING, search_term STRING, search_pos INT, "
                   "page INT, deck_id STRING, http_status INT, transport_error STRING, body STRING, "
                   "fetched_at TIMESTAMP")


def response(seq, kind, body=None, source="archidekt", term=None, pos=None, page=None, deck_id=None,
             status=200, error=None, at=None):
    if body is not None and not isinstance(body, str):
        body = json.dumps(body)
    return (seq, source, kind, term, pos, page, deck_id, status, error, body,
            at or T0 + dt.timedelta(minutes=seq))


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def archidekt_deck(deck_id, cards, name="Deck", owner="ann", **extra):
    d = {"id": deck_id, "name": name, "owner": {"username": owner}, "cards": cards}
    d.update(extra)
    return d


def card(name, qty=1, categories=None, oracle="auto"):
    oid = f"o-{name}" if oracle == "auto" else oracle
    return {"quantity": qty, "categories": categories or [], "card": {"name": name, "oracleId": oid}}


def moxfield_deck(main, commanders, name="Mox", fmt="commander", **extra):
    d = {"name": name, "format": fmt, "createdByUser": {"userName": "bo"},
         "mainboard": {n: {"quantity": q, "card": {"name": n, "oracleId": f"o-{n}"}} for n, q in main},
         "commanders": {n: {"quantity": 1, "card": {"name": n, "oracleId": f"o-{n}"}} for n in commanders}}
    d.update(extra)
    return d


def saved(spark, files):
    rows = [(p, c, T0 + dt.timedelta(hours=i)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, content string, written_at timestamp")


DECK_SCHEMA = ("id BIGINT, source_id BIGINT, source_deck_id STRING, format STRING, title STRING, author STRING, "
               "url STRING, extra STRING, created_at TIMESTAMP, updated_at TIMESTAMP, last_seen_at TIMESTAMP, "
               "fetched_at TIMESTAMP")
CARD_SCHEMA = "deck_id BIGINT, pos INT, name STRING, qty INT, oracle_id STRING, zone STRING, created_at TIMESTAMP"


def decks(spark, rows):
    return spark.createDataFrame(rows, DECK_SCHEMA)


def deck_row(i, source_id=1, sdid=None, fmt="Commander", title="t", author="ann", created=None, fetched=None):
    c = created or T0
    return (i, source_id, sdid or str(i), fmt, title, author, f"u{i}", None, c, c, c, fetched)


def cards(spark, rows):
    """Rows of (deck_id, pos, name, qty, oracle_id, zone)."""
    return spark.createDataFrame([(*r, T0) for r in rows], CARD_SCHEMA)


def cards_from_sets(spark, sets: dict[int, list[str]]):
    rows = []
    for deck, ids in sets.items():
        for pos, oid in enumerate(ids):
            rows.append((deck, pos, oid, 1, oid, "main"))
    return cards(spark, rows)
