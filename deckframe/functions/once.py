"""Evaluate an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name`` set to ``value``, evaluated once per row.

    The value comes out of a one-element ``explode``.  Columns derived from it
    then refer to it by name: a filter on one of them can only be pushed down
    to just above the explode, and projections cannot inline it into each use.
    Through a plain projection the optimizer would copy an expensive parse
    (JSON, page markup) into every filter and column that uses it.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
