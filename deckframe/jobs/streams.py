"""Streaming jobs run to completion over the currently landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckframe.config import DEFAULT_RUN_AT, run_dir
from deckframe.streaming import discovery, health, ingest


def stream_ingest(spark: SparkSession, tables_dir: str, run_at=DEFAULT_RUN_AT,
                  out_dir: str | None = None) -> DataFrame:
    """Stored deck tables kept current from the responses stream."""
    return ingest.stream_ingest(spark, tables_dir, out_dir or run_dir(spark, "stream_ingest"), run_at)


def stream_discovery(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Queue of discovered, not yet fetched public deck ids."""
    return discovery.stream_discovery(spark, tables_dir, out_dir or run_dir(spark, "stream_discovery"))


def stream_health(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly rolling 24-hour counts of new decks."""
    return health.stream_health(spark, tables_dir, out_dir or run_dir(spark, "stream_health"))
