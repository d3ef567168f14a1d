"""Jobs for collection analytics and deck similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckframe.config import DEFAULT_AS_OF, run_dir
from deckframe.operators import analysis as a
from deckframe.operators import history, profiles, publish, recommend, reposts, text_lists, themes
from deckframe.operators.resolve import build_alias_table
from deckframe.operators import similarity as s
from deckframe.sources.tables import open_tables


def duplicate_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of decks with identical card content."""
    return a.duplicate_decks(open_tables(spark, tables_dir).deck_cards)


def jaccard_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """All deck pairs with Jaccard similarity at or above ``threshold``."""
    return s.jaccard_pairs(open_tables(spark, tables_dir).deck_cards, threshold)


def approx_jaccard_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """MinHash-banded similar deck pairs with exact scores."""
    return s.approx_jaccard_pairs(open_tables(spark, tables_dir).deck_cards, threshold)


def tfidf_neighbors(spark: SparkSession, tables_dir: str, k: int = 5, max_df: float = 0.5) -> DataFrame:
    """Each deck's nearest decks by TF-IDF cosine."""
    return s.tfidf_neighbors(open_tables(spark, tables_dir).deck_cards, k, max_df)


def recommend_cards(spark: SparkSession, tables_dir: str, neighbors: int = 20, n: int = 10) -> DataFrame:
    """Cards that each deck's nearest decks play and it lacks."""
    cards = open_tables(spark, tables_dir).deck_cards
    return recommend.recommend_cards(cards, s.tfidf_neighbors(cards, neighbors), n)


def deck_themes(spark: SparkSession, tables_dir: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """Each deck's theme; the cards that mark the themes are written as ``themes``."""
    decks, marking = themes.deck_themes(open_tables(spark, tables_dir).deck_cards, k)
    marking.write.parquet(f"{out_dir or run_dir(spark, 'deck_themes')}/themes")
    return decks


def deck_history(spark: SparkSession, tables_dir: str, stored_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Which cards every deck held from when to when.

    Writes the history and the ids of the versions in it under ``out_dir``.  With the
    ``out_dir`` of an earlier run as ``stored_dir``, only decks with new versions are built again.
    """
    t = open_tables(spark, tables_dir)
    out = out_dir or run_dir(spark, "deck_history")
    aliases = build_alias_table(t.card_catalog)
    if stored_dir:
        new = t.deck_versions.join(spark.read.parquet(f"{stored_dir}/loaded_versions"), "version_id", "left_anti")
        rows = history.extend_history(spark.read.parquet(f"{stored_dir}/history"), t.deck_versions, new, aliases)
    else:
        rows = history.deck_history(t.deck_versions, aliases)
    rows.write.parquet(f"{out}/history")
    t.deck_versions.select("version_id").write.parquet(f"{out}/loaded_versions")
    return spark.read.parquet(f"{out}/history")


def match_reposts(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Posted text lists that repeat a stored deck, and which one."""
    t = open_tables(spark, tables_dir)
    aliases = build_alias_table(t.card_catalog)
    list_cards = text_lists.resolved_lines(text_lists.read_lines(t.text_lists), aliases)
    return reposts.match_reposts(t.text_lists, list_cards, t.decks, reposts.with_resolved_ids(t.deck_cards, aliases),
                                 threshold)


def deck_rule_violations(spark: SparkSession, tables_dir: str, size: int = 100,
                         exempt: list[str] | None = None) -> DataFrame:
    """Decks of the wrong size or with non-exempt repeated cards."""
    return a.deck_rule_violations(open_tables(spark, tables_dir).deck_cards, size, exempt)


def infer_commanders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commander proposals for decks without stored commanders."""
    t = open_tables(spark, tables_dir)
    return a.infer_commanders(t.decks, t.deck_cards, t.deck_commanders)


def refresh_candidates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       max_age_days: float = 7.0) -> DataFrame:
    """Decks to fetch again."""
    return a.refresh_candidates(open_tables(spark, tables_dir).decks, as_of, max_age_days)


def corpus_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly deck growth."""
    t = open_tables(spark, tables_dir)
    return a.corpus_growth(t.decks, t.deck_commanders)


def trend_alerts(spark: SparkSession, tables_dir: str, max_429: int = 5, drop_ratio: float = 0.5,
                 spike_ratio: float = 2.0) -> DataFrame:
    """Daily rate-limit, deck-drop and miss-spike alerts."""
    return a.trend_alerts(open_tables(spark, tables_dir).ingestion_logs, max_429, drop_ratio, spike_ratio)


def apply_takedowns(spark: SparkSession, tables_dir: str, requests: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Remove opted-out decks and authors, write the published tables, return remaining decks.

    The published ``decks``, ``deck_cards``, ``deck_commanders`` and a per-request
    count of removed decks are written under ``out_dir`` (a fresh folder of
    the shared output folder by default).
    """
    t = open_tables(spark, tables_dir)
    kept, cards, cmds, per_request = a.apply_takedowns(t.decks, t.deck_cards, t.deck_commanders, requests)
    out = out_dir or run_dir(spark, "apply_takedowns")
    kept.write.mode("overwrite").parquet(f"{out}/decks")
    cards.write.mode("overwrite").parquet(f"{out}/deck_cards")
    cmds.write.mode("overwrite").parquet(f"{out}/deck_commanders")
    per_request.write.mode("overwrite").parquet(f"{out}/removed_per_request")
    return spark.read.parquet(f"{out}/decks")


def commander_deck_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the average deck of each commander consists of and costs, by card type."""
    t = open_tables(spark, tables_dir)
    return profiles.commander_deck_profile(t.deck_commanders, t.deck_cards, t.card_details)


def cards_played_together(spark: SparkSession, tables_dir: str, min_decks: int = 5,
                          min_lift: float = 2.0) -> DataFrame:
    """Pairs of cards that decks share far more often than their popularity explains."""
    return profiles.cards_played_together(open_tables(spark, tables_dir).deck_cards, min_decks, min_lift)


def request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and broken rate limits per site and day."""
    return profiles.request_report(open_tables(spark, tables_dir).deck_responses)


def publish_dataset(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the card triples of all public decks with their attribution; return the triples.

    Decks that ``requests`` (``kind, value``) opts out are left out of every output.
    """
    t = open_tables(spark, tables_dir)
    decks = t.decks
    if requests is not None:
        decks = a.apply_takedowns(decks, t.deck_cards, t.deck_commanders, requests)[0]
    out = out_dir or run_dir(spark, "publish_dataset")
    tables = publish.publishable(decks, t.deck_sources, t.deck_cards, t.card_catalog)
    for name, rows in zip(("triples", "attribution", "left_out"), tables):
        rows.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/triples")
