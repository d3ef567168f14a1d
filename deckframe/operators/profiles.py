"""What decks are made of, which cards go together, and how politely sites were asked."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckframe.functions.ordering import with_global_position
from deckframe.functions.skew import salted_join

# Seconds that must lie between two requests to a site; other sites allow one a second.
MIN_GAPS = {"moxfield": 2.0}
DEFAULT_GAP = 1.0


def card_types(details: DataFrame) -> DataFrame:
    """``oracle_id, card_type, price_usd``: the main type of each card's front face.

    It is the last word of the type line before its subtypes (``Creature`` for
    ``Legendary Artifact Creature — Golem``), and null for a blank line.
    """
    front = F.substring_index(F.substring_index("type_line", " // ", 1), " — ", 1)
    return details.select("oracle_id", F.nullif(F.regexp_extract(front, r"(\S+)\s*$", 1), F.lit("")).alias("card_type"),
                          "price_usd")


def commander_deck_profile(commanders: DataFrame, deck_cards: DataFrame, details: DataFrame) -> DataFrame:
    """Copies and cost per card type in the average deck of each commander.

    A deck with two commanders counts for both.  Cards without a known type are
    ``Unknown``; a card without a price costs nothing and is counted in
    ``unpriced_copies``.  Every card row counts, in any zone.
    """
    led = commanders.select(F.col("oracle_id").alias("commander_id"), "deck_id").distinct()
    typed = salted_join(deck_cards.select("deck_id", "oracle_id", "qty"), card_types(details), ["oracle_id"],
                        ["deck_id"], how="left")
    per_deck = (typed.groupBy("deck_id", F.coalesce("card_type", F.lit("Unknown")).alias("card_type"))
                .agg(F.sum("qty").alias("copies"),
                     F.sum(F.col("qty") * F.coalesce("price_usd", F.lit(0.0))).alias("cost"),
                     F.sum(F.when(F.col("price_usd").isNull(), F.col("qty")).otherwise(0)).alias("unpriced")))
    totals = per_deck.join(led, "deck_id").groupBy("commander_id", "card_type").agg(
        *[F.sum(c).alias(c) for c in ("copies", "cost", "unpriced")])
    decks = led.groupBy("commander_id").agg(F.count(F.lit(1)).alias("decks"))
    return totals.join(decks, "commander_id").select(
        "commander_id", "card_type", "decks", (F.col("copies") / F.col("decks")).alias("avg_copies"),
        (F.col("cost") / F.col("decks")).alias("avg_cost"), F.col("unpriced").alias("unpriced_copies"))


def cards_played_together(deck_cards: DataFrame, min_decks: int = 5, min_lift: float = 2.0) -> DataFrame:
    """Pairs of main-zone cards that decks share far more often than chance.

    The lift of a pair is its number of decks over the number expected if both
    cards were spread independently.  A card that more than ``1 / min_lift`` of
    all decks play cannot reach that lift with any partner, so basic lands and
    other staples leave before pairs are formed, and no pair is missed.  Pairs
    are shuffled as one number each, made of the cards' places in the order of ids.
    """
    plays = (deck_cards.where("zone = 'main' and oracle_id is not null")
             .select("deck_id", F.col("oracle_id").alias("card")).distinct())
    total = plays.agg(F.count_distinct("deck_id").alias("total"))
    played = (plays.groupBy("card").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_decks)
              .crossJoin(F.broadcast(total)).where(F.col("n") * min_lift <= F.col("total")))
    played = with_global_position(played, ["card"], "place")
    able = salted_join(plays, played.select("card", "place"), ["card"], ["deck_id"])
    one, two = (able.select("deck_id", F.col("place").alias(c)) for c in ("place_a", "place_b"))
    pairs = (one.join(two, "deck_id").where("place_a < place_b")
             .groupBy(F.expr("shiftleft(place_a, 32) | place_b").alias("pair"))
             .agg(F.count(F.lit(1)).alias("decks")).where(F.col("decks") >= min_decks)
             .select(F.expr("shiftright(pair, 32)").alias("place_a"), F.expr("pair & 4294967295").alias("place_b"), "decks"))
    first = played.select(F.col("place").alias("place_a"), F.col("card").alias("card_a"), F.col("n").alias("n_a"), "total")
    second = played.select(F.col("place").alias("place_b"), F.col("card").alias("card_b"), F.col("n").alias("n_b"))
    return (pairs.join(first, "place_a").join(second, "place_b")
            .select("card_a", "card_b", "decks",
                    (F.col("decks") * F.col("total") / (F.col("n_a") * F.col("n_b"))).alias("lift"))
            .where(F.col("lift") >= min_lift))


def request_report(responses: DataFrame, min_gaps: Mapping[str, float] = MIN_GAPS,
                   default_gap: float = DEFAULT_GAP, max_error_rate: float = 0.01) -> DataFrame:
    """Requests per site and UTC day: failed, throttled and sent too soon after the one before.

    Requests are compared with their predecessor within each hour, and the
    first of an hour with the last of the site's previous busy hour, so no task
    has to sort all requests of a site.
    """
    at = F.unix_micros("fetched_at")
    gap = F.lit(round(default_gap * 1e6))
    for source, seconds in min_gaps.items():
        gap = F.when(F.col("source_name") == source, round(seconds * 1e6)).otherwise(gap)
    rows = responses.select(
        "seq", "source_name", at.alias("at"), F.date_trunc("hour", "fetched_at").alias("hour"),
        (F.col("transport_error").isNotNull() | ~F.col("http_status").eqNullSafe(200)).alias("failed"),
        F.col("http_status").eqNullSafe(429).alias("throttled")).dropDuplicates(["seq"])
    before = F.lag("at").over(Window.partitionBy("source_name", "hour").orderBy("at", "seq"))
    hours = rows.withColumn("before", before).groupBy("source_name", "hour").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failed"),
        F.count_if("throttled").alias("throttled"), F.count_if(F.col("at") - F.col("before") < gap).alias("too_soon"),
        F.min("at").alias("first"), F.max("at").alias("last"))
    last = F.lag("last").over(Window.partitionBy("source_name").orderBy("hour"))
    opens_soon = F.coalesce((F.col("first") - last < gap).cast("long"), F.lit(0))
    days = (hours.withColumn("too_soon", F.col("too_soon") + opens_soon)
            .groupBy("source_name", F.to_date("hour").alias("day"))
            .agg(*[F.sum(c).alias(c) for c in ("requests", "failed", "throttled", "too_soon")])
            .withColumn("error_rate", F.col("failed") / F.col("requests")))
    return days.select("source_name", "day", "requests", "failed", "throttled", "error_rate", "too_soon",
                       (F.col("error_rate") < max_error_rate).alias("healthy"))
