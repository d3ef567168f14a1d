"""Jobs for the card catalog and name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckframe.config import DEFAULT_AS_OF, DEFAULT_BUILT_AT, DEFAULT_RUN_AT, run_dir
from deckframe.operators import catalog_update, name_review
from deckframe.operators import resolve as r
from deckframe.operators.queries import corpus_stats
from deckframe.sources.catalog import read_card_catalog as _read_catalog
from deckframe.sources.tables import open_tables

REFRESH_HOURS = 168.0


def read_card_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog in file order with face names and a validity flag."""
    return _read_catalog(open_tables(spark, tables_dir).card_catalog)


def build_alias_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-key dictionary of the catalog."""
    return r.build_alias_table(open_tables(spark, tables_dir).card_catalog)


def resolve_names(spark: SparkSession, tables_dir: str, overrides: DataFrame | None = None) -> DataFrame:
    """Resolution of every distinct raw card name of the stored cards."""
    t = open_tables(spark, tables_dir)
    return r.resolve_names(t.deck_cards.select("name"), r.build_alias_table(t.card_catalog), overrides)


def pending_cards(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Stored card entries still lacking an oracle id."""
    return r.pending_cards(open_tables(spark, tables_dir).deck_cards, limit)


def backfill_oracle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next card rows with resolved ids written back."""
    t = open_tables(spark, tables_dir)
    res = r.pending_resolutions(t.deck_cards, r.build_alias_table(t.card_catalog))
    return r.backfill_oracle_ids(t.deck_cards, res)


def merge_unmapped(spark: SparkSession, tables_dir: str, run_at=DEFAULT_RUN_AT) -> DataFrame:
    """Next unmapped-name table after resolving the pending cards."""
    t = open_tables(spark, tables_dir)
    res = r.pending_resolutions(t.deck_cards, r.build_alias_table(t.card_catalog))
    return r.merge_unmapped(t.unmapped_cards, r.misses_by_name(t.deck_cards, res), run_at)


def review_unmapped_names(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Names that no alias matches, with the catalog name that each may misspell."""
    t = open_tables(spark, tables_dir)
    return name_review.review_unmapped_names(t.unmapped_cards, t.deck_cards, r.build_alias_table(t.card_catalog),
                                             max_distance)


def _ingestion_log_row(spark, logs: DataFrame, source: str, operation: str, status: str,
                       decks: int, cards: int, errors: int, run_at) -> DataFrame:
    new_id = logs.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
    return new_id.select(
        "id", F.lit(source).alias("source_name"), F.lit(operation).alias("operation"),
        F.lit(status).alias("status"), F.lit(decks).cast("bigint").alias("decks_processed"),
        F.lit(cards).cast("bigint").alias("cards_processed"),
        F.lit(errors).cast("bigint").alias("errors_count"),
        F.lit(0).cast("bigint").alias("http_429_count"),
        F.lit(None).cast("double").alias("duration_seconds"),
        F.lit(None).cast("string").alias("message"),
        F.lit(run_at).cast("timestamp").alias("created_at"))


def normalize_pending_cards(spark: SparkSession, tables_dir: str, run_at=DEFAULT_RUN_AT,
                            out_dir: str | None = None) -> DataFrame:
    """Resolve all pending card rows, write hits back, fold misses, log the run.

    Writes ``deck_cards``, ``unmapped_cards``, ``ingestion_logs`` (the new row)
    and ``report`` under ``out_dir``; returns the per-(deck, name) resolutions.
    """
    t = open_tables(spark, tables_dir)
    out = out_dir or run_dir(spark, "normalize_pending_cards")
    aliases = r.build_alias_table(t.card_catalog)
    res = r.pending_resolutions(t.deck_cards, aliases)
    res.write.mode("overwrite").parquet(f"{out}/resolutions")
    res = spark.read.parquet(f"{out}/resolutions")
    r.backfill_oracle_ids(t.deck_cards, res).write.mode("overwrite").parquet(f"{out}/deck_cards")
    r.merge_unmapped(t.unmapped_cards, r.misses_by_name(t.deck_cards, res), run_at) \
        .write.mode("overwrite").parquet(f"{out}/unmapped_cards")
    report = res.agg(F.count_if(F.col("oracle_id").isNotNull()).alias("normalized"),
                     F.count_if(F.col("oracle_id").isNull()).alias("failed"),
                     F.countDistinct("deck_id").alias("unique_decks_processed"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    rep = spark.read.parquet(f"{out}/report").first()
    _ingestion_log_row(spark, t.ingestion_logs, "scryfall", "normalize", "success", 0,
                       rep["normalized"] + rep["failed"], rep["failed"], run_at) \
        .write.mode("overwrite").parquet(f"{out}/ingestion_logs")
    return res


def renormalize_decks(spark: SparkSession, tables_dir: str, deck_ids: list[int] | None = None,
                      run_at=DEFAULT_RUN_AT, out_dir: str | None = None) -> DataFrame:
    """Resolve all cards of the chosen decks (every deck by default) and count hits and misses."""
    t = open_tables(spark, tables_dir)
    chosen = t.decks.select(F.col("id").alias("deck_id"))
    if deck_ids is not None:
        chosen = chosen.filter(F.col("deck_id").isin(deck_ids))
    per_deck, next_cards, misses = r.renormalize_decks(
        t.deck_cards, r.build_alias_table(t.card_catalog), chosen)
    out = out_dir or run_dir(spark, "renormalize_decks")
    next_cards.write.mode("overwrite").parquet(f"{out}/deck_cards")
    r.merge_unmapped(t.unmapped_cards, misses, run_at).write.mode("overwrite").parquet(f"{out}/unmapped_cards")
    return per_deck


def catalog_refresh(spark: SparkSession, tables_dir: str, built_at=DEFAULT_BUILT_AT,
                    as_of=DEFAULT_AS_OF, max_age_hours: float = REFRESH_HOURS,
                    out_dir: str | None = None) -> DataFrame:
    """Build and write the alias table, quarantine invalid cards, report its status."""
    t = open_tables(spark, tables_dir)
    out = out_dir or run_dir(spark, "catalog_refresh")
    cat = _read_catalog(t.card_catalog)
    r.build_alias_table(t.card_catalog).write.mode("overwrite").parquet(f"{out}/aliases")
    cat.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/rejected_cards")
    aliases = spark.read.parquet(f"{out}/aliases")
    counts = cat.agg(F.count_if("valid").alias("cards_used"), F.count_if(~F.col("valid")).alias("cards_rejected"))
    built = F.lit(built_at).cast("timestamp")
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(built)).cast("double") / 3.6e9
    return (aliases.agg(F.count(F.lit(1)).alias("alias_count")).withColumn("_one", F.lit(1))
            .join(F.broadcast(counts.withColumn("_one", F.lit(1))), "_one")
            .select("alias_count", "cards_used", "cards_rejected", built.alias("built_at"),
                    (age > max_age_hours).alias("needs_refresh")))


def apply_catalog_update(spark: SparkSession, tables_dir: str, run_at=DEFAULT_RUN_AT,
                         out_dir: str | None = None) -> DataFrame:
    """Names that the next card dump resolves differently; writes the card rows with their new ids.

    Lost names are folded into ``unmapped_cards``, with one miss per card row, and
    cards of the new dump without an id are written as ``rejected_cards``.
    """
    t = open_tables(spark, tables_dir)
    out = out_dir or run_dir(spark, "apply_catalog_update")
    changes = catalog_update.changed_names(t.deck_cards, r.build_alias_table(t.card_catalog),
                                           r.build_alias_table(t.card_catalog_update))
    catalog_update.count_rewrites(t.deck_cards, changes).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    catalog_update.with_new_ids(t.deck_cards, changes).write.parquet(f"{out}/deck_cards")
    lost = changes.where("change = 'lost'").select("name", F.col("card_rows").alias("misses"))
    r.merge_unmapped(t.unmapped_cards, lost, run_at).write.parquet(f"{out}/unmapped_cards")
    _read_catalog(t.card_catalog_update).where("not valid").write.parquet(f"{out}/rejected_cards")
    return changes


def resolver_status(spark: SparkSession, tables_dir: str, built_at=DEFAULT_BUILT_AT,
                    as_of=DEFAULT_AS_OF, max_age_hours: float = REFRESH_HOURS) -> DataFrame:
    """Alias count, build time and refresh flag beside the corpus resolution statistics."""
    t = open_tables(spark, tables_dir)
    built = F.lit(built_at).cast("timestamp")
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(built)).cast("double") / 3.6e9
    stale = built.isNull() | (age > max_age_hours)
    alias = r.build_alias_table(t.card_catalog).agg(F.count(F.lit(1)).alias("alias_count"))
    stats = corpus_stats(t.decks, t.deck_cards, t.unmapped_cards)
    return (alias.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one")
            .select("alias_count", built.alias("built_at"), F.coalesce(stale, F.lit(True)).alias("needs_refresh"),
                    "total_decks", "total_cards", "normalized_cards", "unmapped_unique_names",
                    "normalization_percentage"))
