"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deckframe.config import run_dir


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once to the shared folder as Parquet and read from there.

    Like a checkpoint this cuts the lineage and survives lost executors, but it
    is compressed, and Spark knows its size when it chooses a join.
    """
    place = run_dir(rows.sparkSession, name)
    rows.write.parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place)
