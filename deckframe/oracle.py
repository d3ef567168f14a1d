"""SQL statements of query answers, for checking the Spark jobs with another engine.

Each ``deckframe/operators/sql/<query>.sql`` states, in DuckDB SQL over views
named after the stored tables, what the query of that name returns with its
default parameters.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("deckframe.operators").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


QUERIES: dict[str, str] = _load()
