"""Finds the stored deck that a posted decklist repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.functions.ordering import with_group_position
from deckframe.functions.skew import salted_join
from deckframe.operators.resolve import resolve_names
from deckframe.operators.similarity import deck_card_sets, set_classes, similar_sets


def with_resolved_ids(deck_cards: DataFrame, aliases: DataFrame) -> DataFrame:
    """``deck_id, oracle_id`` of all card rows, missing ids looked up by name."""
    missing = deck_cards.where("oracle_id is null").select("deck_id", "name")
    ids = resolve_names(missing, aliases).where("oracle_id is not null").select("name", "oracle_id")
    return (deck_cards.where("oracle_id is not null").select("deck_id", "oracle_id")
            .union(salted_join(missing, ids, ["name"], ["deck_id"]).select("deck_id", "oracle_id")))


def _decks_by(asked: DataFrame, decks: DataFrame) -> DataFrame:
    """How many of ``decks(set_key, created_at)`` existed at each ``asked(set_key, posted_at)``.

    Decks and questions of a card set are sorted by time together.  A
    question's place among all, less its place among the questions, is the
    answer, so a large family of copies is neither gathered nor paired.
    """
    asked = asked.distinct()
    both = (decks.select("set_key", F.col("created_at").alias("at"), F.lit(0).alias("asks"), "deck_id")
            .union(asked.select("set_key", "posted_at", F.lit(1), F.lit(None).cast("long"))))
    among_all = (with_group_position(both, ["set_key"], ["at", "asks", "deck_id"], "place").where("asks = 1")
                 .select("set_key", F.col("at").alias("posted_at"), "place"))
    among_asked = with_group_position(asked, ["set_key"], ["posted_at"], "earlier")
    return (among_all.join(among_asked, ["set_key", "posted_at"])
            .select("set_key", "posted_at", (F.col("place") - F.col("earlier")).alias("decks")))


def _hashed(cards: DataFrame, owner: str) -> DataFrame:
    """``deck_id, oracle_id`` with 64-bit hashes of the ids, which take a fifth of the room in every later step."""
    return cards.where("oracle_id is not null").select(F.col(owner).alias("deck_id"), F.xxhash64("oracle_id").alias("oracle_id"))


def match_reposts(lists: DataFrame, list_cards: DataFrame, decks: DataFrame, deck_cards: DataFrame,
                  threshold: float = 0.8) -> DataFrame:
    """The stored deck that each posted list most likely repeats.

    ``list_cards(list_id, oracle_id)`` and ``deck_cards(deck_id, oracle_id)`` hold
    resolved cards; quantities and repeats don't matter.  A list's candidates
    are the decks created by its ``posted_at`` whose card sets have a Jaccard
    similarity of at least ``threshold`` to its own.  Returns one row per list
    with a candidate: ``list_id, deck_id, shared, jaccard, candidates``, with the most
    similar deck (ties: the earliest, then the lowest id) and the number of candidates.

    Cards are told apart by 64-bit hashes: among a million cards, any two
    agree with a chance of one in 30 million.
    """
    list_sets, list_classes = set_classes(deck_card_sets(_hashed(list_cards, "list_id")))
    dated = decks.where("created_at is not null").select(F.col("id").alias("deck_id"), "created_at")
    deck_sets, deck_classes = set_classes(deck_card_sets(_hashed(deck_cards, "deck_id").join(dated, "deck_id", "left_semi")))
    stored = deck_sets.join(dated, "deck_id").select("set_key", "deck_id", "created_at")
    first = stored.groupBy("set_key").agg(F.min(F.struct("created_at", "deck_id")).alias("first"))
    posted = (list_sets.withColumnRenamed("deck_id", "list_id").join(lists.select("list_id", "posted_at"), "list_id")
              .withColumnRenamed("set_key", "ka"))
    matches = (similar_sets(list_classes, deck_classes, threshold).withColumnRenamed("kb", "set_key")
               .join(first, "set_key").join(posted, "ka").where(F.col("first.created_at") <= F.col("posted_at"))
               .select("list_id", "posted_at", "set_key", "first", "shared", "jaccard").checkpoint())
    best = F.min(F.struct((-F.col("jaccard")).alias("minus"), F.col("first.created_at"), F.col("first.deck_id"), "shared"))
    return (matches.join(_decks_by(matches.select("set_key", "posted_at"), stored), ["set_key", "posted_at"])
            .groupBy("list_id").agg(best.alias("best"), F.sum("decks").alias("candidates"))
            .select("list_id", "best.deck_id", "best.shared", (-F.col("best.minus")).alias("jaccard"), "candidates"))
