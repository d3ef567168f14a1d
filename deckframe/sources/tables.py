"""Load the stored tables of a collection from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckframe.config import use_utc

TABLE_NAMES = (
    "deck_sources", "card_catalog", "deck_responses", "saved_files", "decks",
    "deck_cards", "deck_commanders", "unmapped_cards", "ingestion_logs",
    "metric_events", "timed_spans", "check_runs", "card_details",
    "text_lists", "deck_versions", "card_catalog_update",
)


class Tables:
    """Lazy access to ``<root>/<name>.parquet``; each table is read once per object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self.get(name)


def open_tables(spark: SparkSession, root: str) -> Tables:
    """Tables of one collection; sets the session time zone to UTC."""
    use_utc(spark)
    return Tables(spark, root)
