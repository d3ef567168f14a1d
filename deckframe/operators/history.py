"""The history of decks, from their fetched versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckframe.functions.skew import salted_join
from deckframe.functions.text import name_key
from deckframe.operators.resolve import resolve_names

DECK = ["source_name", "source_deck_id"]


def counting_versions(versions: DataFrame) -> DataFrame:
    """``source_name, source_deck_id, fetched_at, cards, place, until`` of the versions that count.

    Versions without a card list are skipped, and of those that a deck has at
    the same ``fetched_at`` only the latest landed one counts.  ``place`` numbers a
    deck's versions by time, and ``until`` is when the next one takes over.
    """
    latest = (versions.where("cards is not null").groupBy(*DECK, "fetched_at")
              .agg(F.max_by("cards", "version_id").alias("cards")))
    by_time = Window.partitionBy(*DECK).orderBy("fetched_at")
    return latest.withColumn("place", F.row_number().over(by_time)).withColumn("until", F.lead("fetched_at").over(by_time))


def version_cards(counting: DataFrame, aliases: DataFrame) -> DataFrame:
    """``source_name, source_deck_id, fetched_at, place, until, card, qty``: what each version holds.

    A card is known by its oracle id, else by the one its name resolves to,
    else by its name.  Quantities are summed over all entries and zones; a
    missing one counts as 1.
    """
    version = [*DECK, "fetched_at", "place", "until"]
    entries = counting.select(*version, F.inline("cards")).select(*version, "name", "qty", "oracle_id")
    unnamed = entries.where("oracle_id is null and name is not null")
    ids = resolve_names(unnamed, aliases).select("name", F.coalesce("oracle_id", F.concat(F.lit("name:"), name_key("name"))).alias("card"))
    known = entries.where("oracle_id is not null").withColumnRenamed("oracle_id", "card")
    found = salted_join(unnamed.drop("oracle_id"), ids, ["name"], ["source_deck_id"])
    return (known.select(*version, "card", "qty").union(found.select(*version, "card", "qty"))
            .groupBy(*version, "card").agg(F.sum(F.coalesce("qty", F.lit(1))).cast("long").alias("qty")))


def deck_history(versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per deck, card and longest period in which the deck held it in the same quantity.

    Returns ``source_name, source_deck_id, card, valid_from, valid_to, qty``.  The rows with
    ``valid_from <= t`` and ``valid_to`` null or after ``t`` are the deck as it was at ``t``.
    """
    held = Window.partitionBy(*DECK, "card").orderBy("place")
    goes_on = (F.lag("place").over(held) == F.col("place") - 1) & (F.lag("qty").over(held) == F.col("qty"))
    return (version_cards(counting_versions(versions), aliases)
            .withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
            .withColumn("period", F.sum("starts").over(held))
            .groupBy(*DECK, "card", "period", "qty")
            .agg(F.min("fetched_at").alias("valid_from"), F.max_by("until", "place").alias("valid_to"))
            .select(*DECK, "card", "valid_from", "valid_to", "qty"))


def extend_history(history: DataFrame, versions: DataFrame, new: DataFrame, aliases: DataFrame) -> DataFrame:
    """``history`` after the versions ``new`` landed; only the decks that they belong to are built again.

    ``versions`` holds all versions, the new ones included, in any order.
    """
    decks = new.select(*DECK).distinct()
    return (history.join(decks, DECK, "left_anti")
            .unionByName(deck_history(versions.join(decks, DECK, "left_semi"), aliases)))
