"""Collection analytics: duplicates, deck rules, commanders, freshness, growth, trends, takedowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir
from deckframe.functions.skew import salted_join
from deckframe.functions.text import name_key, strip


def card_identity() -> Column:
    """A card's identity: its oracle id, else ``name:`` plus the name key."""
    return F.coalesce(F.col("oracle_id"), F.concat(F.lit("name:"), name_key("name")))


def deck_contents(deck_cards: DataFrame) -> DataFrame:
    """``(deck_id, identity, qty)``: total quantity of each card identity per deck."""
    return (deck_cards.select("deck_id", card_identity().alias("identity"), "qty")
            .groupBy("deck_id", "identity")
            .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty")))


def duplicate_decks(deck_cards: DataFrame, salt_buckets: int = 16) -> DataFrame:
    """Decks whose card content equals another deck's, grouped under the lowest deck id.

    A deck's content is hashed from its sorted (identity, quantity) pairs,
    which is bounded by the deck's size.  Group sizes come from an aggregate
    per fingerprint; the way back to the decks is a salted join, so one huge
    group of copies is spread over many tasks.
    """
    contents = deck_contents(deck_cards)
    fp = (contents.groupBy("deck_id")
          .agg(F.sort_array(F.collect_list(F.struct("identity", "qty"))).alias("_items"))
          .select("deck_id", F.sha2(F.to_json("_items"), 256).alias("fingerprint")))
    groups = (fp.groupBy("fingerprint")
              .agg(F.min("deck_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return (salted_join(fp, groups, ["fingerprint"], ["deck_id"], "inner", salt_buckets)
            .select("deck_id", "group_id", "group_size"))


def deck_rule_violations(deck_cards: DataFrame, size: int = 100,
                         exempt: list[str] | None = None) -> DataFrame:
    """Decks of the wrong size, or repeating cards that are not exempt."""
    contents = deck_contents(deck_cards)
    exempt_list = list(exempt or [])
    repeat = (F.col("qty") > 1)
    if exempt_list:
        repeat = repeat & ~F.col("identity").isin(exempt_list)
    per_deck = contents.groupBy("deck_id").agg(
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.array_sort(F.collect_list(F.when(repeat, F.col("identity")))).alias("repeated"))
    return (per_deck.withColumn("wrong_size", F.col("total_qty") != size)
            .filter(F.col("wrong_size") | (F.size("repeated") > 0))
            .select("deck_id", "total_qty", "wrong_size", "repeated"))


def infer_commanders(decks: DataFrame, deck_cards: DataFrame, commanders: DataFrame) -> DataFrame:
    """Commander proposals for decks without stored commanders.

    Command-zone rows if the deck has any (``command_zone``), else its first
    card (``first_card``).
    """
    lacking = (decks.select(F.col("id").alias("deck_id"))
               .join(commanders.select("deck_id"), "deck_id", "left_anti"))
    rows = deck_cards.join(lacking, "deck_id", "left_semi")
    per_deck = rows.groupBy("deck_id").agg(
        F.count_if(F.col("zone") == "command").alias("_cmd"), F.min("pos").alias("_first"))
    tagged = rows.join(per_deck, "deck_id")
    chosen = tagged.filter(F.when(F.col("_cmd") > 0, F.col("zone") == "command")
                           .otherwise(F.col("pos") == F.col("_first")))
    return chosen.select("deck_id", "pos", "name", "oracle_id",
                         F.when(F.col("_cmd") > 0, F.lit("command_zone"))
                         .otherwise(F.lit("first_card")).alias("method"))


def refresh_candidates(decks: DataFrame, as_of, max_age_days: float = 7.0) -> DataFrame:
    """Decks never fetched, or fetched longer ago than ``max_age_days``."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=F.lit(max_age_days * 86400.0))
    reason = (F.when(F.col("fetched_at").isNull(), F.lit("never"))
              .when(F.col("fetched_at") < cutoff, F.lit("stale")))
    return (decks.select("id", "source_id", "source_deck_id", "fetched_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def corpus_growth(decks: DataFrame, commanders: DataFrame) -> DataFrame:
    """New, cumulative and commander-identified decks per UTC calendar month.

    Months without new decks appear with zeros.  The month table is bounded
    by the collection's time span.
    """
    identified = commanders.select(F.col("deck_id").alias("id")).distinct().withColumn("_has", F.lit(1))
    d = (decks.filter(F.col("created_at").isNotNull())
         .select("id", F.trunc(F.to_date("created_at"), "month").alias("month"))
         .join(identified, "id", "left"))
    monthly = d.groupBy("month").agg(F.count(F.lit(1)).alias("new_decks"),
                                     F.count("_has").alias("with_commander"))
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(monthly, "month", "left").select(
        "month", F.coalesce("new_decks", F.lit(0)).cast("bigint").alias("new_decks"),
        F.coalesce("with_commander", F.lit(0)).cast("bigint").alias("with_commander"))
    w = Window.orderBy("month")
    return full.select(
        "month", "new_decks",
        F.sum("new_decks").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")
        .alias("cumulative_decks"),
        "with_commander",
        (F.col("new_decks") - F.lag("new_decks").over(w)).cast("bigint").alias("change"))


def trend_alerts(logs: DataFrame, max_429: int = 5, drop_ratio: float = 0.5,
                 spike_ratio: float = 2.0, lookback_days: int = 7) -> DataFrame:
    """Per source and UTC day: many 429s, a drop in decks, a spike in resolver misses.

    Baselines are the mean daily value over the source's days with rows in
    the previous ``lookback_days`` days.
    """
    day = F.to_date("created_at")
    daily = (logs.withColumn("day", day).groupBy("source_name", "day").agg(
        F.coalesce(F.sum("http_429_count"), F.lit(0)).cast("double").alias("r429"),
        F.coalesce(F.sum("decks_processed"), F.lit(0)).cast("double").alias("decks"),
        F.coalesce(F.sum(F.when(F.col("operation") == "normalize", F.col("errors_count"))),
                   F.lit(0)).cast("double").alias("misses")))
    w = (Window.partitionBy("source_name").orderBy(F.unix_date("day"))
         .rangeBetween(-lookback_days, -1))
    base = daily.select("source_name", "day", "r429", "decks", "misses",
                        F.avg("decks").over(w).alias("b_decks"), F.avg("misses").over(w).alias("b_misses"))
    alerts = F.array(
        F.when(F.col("r429") > max_429, F.struct(F.lit("rate_limited").alias("alert"),
                                                 F.col("r429").alias("value"),
                                                 F.lit(None).cast("double").alias("baseline"))),
        F.when((F.col("b_decks") > 0) & (F.col("decks") < drop_ratio * F.col("b_decks")),
               F.struct(F.lit("deck_drop").alias("alert"), F.col("decks").alias("value"),
                        F.col("b_decks").alias("baseline"))),
        F.when((F.col("b_misses") > 0) & (F.col("misses") > spike_ratio * F.col("b_misses")),
               F.struct(F.lit("miss_spike").alias("alert"), F.col("misses").alias("value"),
                        F.col("b_misses").alias("baseline"))),
    )
    return (base.select("source_name", "day", F.explode(F.array_compact(alerts)).alias("a"))
            .select("source_name", "day", "a.alert", "a.value", "a.baseline"))


def apply_takedowns(decks: DataFrame, deck_cards: DataFrame, commanders: DataFrame,
                    requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Remove opted-out decks and every deck of opted-out authors, with child rows.

    ``requests`` has ``kind`` (``deck`` or ``author``) and ``value``.  Authors
    compare after trimming and Unicode lower-casing; null or empty authors
    never match.  Returns ``(decks, deck_cards, deck_commanders, per_request)``
    where ``per_request`` counts the decks each request removes.
    """
    def norm(c: Column) -> Column:
        return F.lower(strip(c))

    by_deck = (requests.filter(F.col("kind") == "deck")
               .select("kind", "value", F.col("value").try_cast("bigint").alias("id"))
               .join(decks.select("id"), "id"))
    authors = (requests.filter(F.col("kind") == "author")
               .select("kind", "value", norm(F.col("value")).alias("_a")).filter(F.col("_a") != ""))
    by_author = (decks.select("id", norm(F.col("author")).alias("_a")).filter(F.col("_a") != "")
                 .join(authors, "_a").select("kind", "value", "id"))
    # the matches are few (the opted-out decks) but feed four outputs; built once
    ensure_checkpoint_dir(decks.sparkSession)
    hits = by_deck.select("kind", "value", "id").unionByName(by_author).checkpoint(eager=True)
    removed = hits.select("id").distinct()
    kept = decks.join(removed, "id", "left_anti")
    cards = deck_cards.join(removed.select(F.col("id").alias("deck_id")), "deck_id", "left_anti")
    cmds = commanders.join(removed.select(F.col("id").alias("deck_id")), "deck_id", "left_anti")
    per_request = (requests.select("kind", "value").distinct()
                   .join(hits.groupBy("kind", "value").agg(F.countDistinct("id").alias("removed_decks")),
                         ["kind", "value"], "left")
                   .select("kind", "value", F.coalesce("removed_decks", F.lit(0)).alias("removed_decks")))
    return kept, cards, cmds, per_request
