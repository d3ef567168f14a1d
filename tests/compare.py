"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("deck_sources", "card_catalog", "deck_responses", "saved_files", "decks", "deck_cards",
          "deck_commanders", "unmapped_cards", "ingestion_logs", "metric_events", "timed_spans", "check_runs",
          "card_details")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of one value: timestamps as UTC microseconds, floats rounded, lists flattened."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return ("f", float(f"{f:.9g}"))
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}")) if abs(v) < 2**53 else v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if len(sa) != len(sb):
        return False, f"row counts differ: {len(sa)} vs {len(sb)}"
    for x, y in zip(sa, sb):
        if x != y:
            return False, f"first difference:\n  spark  {x}\n  duckdb {y}"
    return True, ""
