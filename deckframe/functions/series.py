"""Metric series keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_key(name: Column | str, tags: Column | str) -> Column:
    """``name`` alone without tags, else ``name[k1=v1,k2=v2]`` sorted by key."""
    n = F.col(name) if isinstance(name, str) else name
    t = F.col(tags) if isinstance(tags, str) else tags
    pairs = F.transform(
        F.array_sort(F.map_entries(t)),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("None"))),
    )
    return F.when(t.isNull() | (F.size(t) == 0), n).otherwise(
        F.concat(n, F.lit("["), F.array_join(pairs, ","), F.lit("]")))
