"""Jobs that export the deck list and write fetch envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckframe.config import run_dir
from deckframe.operators import queries as q
from deckframe.operators import sinks
from deckframe.sources.responses import classify_responses
from deckframe.sources.tables import open_tables


def _view(spark, tables_dir, fmt):
    t = open_tables(spark, tables_dir)
    return q.export_view(t.decks, t.deck_sources, fmt)


def export_csv(spark: SparkSession, tables_dir: str, fmt: str = "Commander",
               out_dir: str | None = None) -> DataFrame:
    """Export one format's deck list as CSV; returns the rows read back."""
    return sinks.export_csv(_view(spark, tables_dir, fmt), out_dir or run_dir(spark, "export_csv"))


def export_json(spark: SparkSession, tables_dir: str, fmt: str = "Commander",
                out_dir: str | None = None) -> DataFrame:
    """Export one format's deck list as JSON Lines; returns the rows read back."""
    return sinks.export_json(_view(spark, tables_dir, fmt), out_dir or run_dir(spark, "export_json"))


def export_parquet(spark: SparkSession, tables_dir: str, fmt: str = "Commander",
                   out_dir: str | None = None) -> DataFrame:
    """Export one format's deck list as Parquet; returns the rows read back."""
    return sinks.export_parquet(_view(spark, tables_dir, fmt), out_dir or run_dir(spark, "export_parquet"))


def export_decks(spark: SparkSession, tables_dir: str, fmt: str = "Commander",
                 out_dir: str | None = None) -> DataFrame:
    """Export one format's deck list in all three formats; returns the Parquet rows read back."""
    out = out_dir or run_dir(spark, "export_decks")
    view = _view(spark, tables_dir, fmt)
    sinks.export_csv(view, f"{out}/csv")
    sinks.export_json(view, f"{out}/json")
    return sinks.export_parquet(view, f"{out}/parquet")


def write_fetch_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the second site's classified deck fetches as envelopes; returns them read back."""
    t = open_tables(spark, tables_dir)
    classified = classify_responses(t.deck_responses, ("deck_json",), "moxfield")
    back = sinks.write_fetch_results(classified, out_dir or run_dir(spark, "write_fetch_results"))
    return back.select("seq", "deck_id", "success", "error_kind", "fetch_timestamp")
