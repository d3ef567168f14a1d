"""Helpers for one-row reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates next to each other.

    Each input is a global aggregate with exactly one row; they are joined on
    a constant key, so the plan is a chain of broadcast hash joins of single
    rows.
    """
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    out = reduce(lambda a, b: a.join(F.broadcast(b), "_one"), keyed)
    return out.drop("_one")
