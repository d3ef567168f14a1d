"""Read queries over the stored deck tables.

Limits here are the feature (top-N reports); each limit has a total order so
its answer is deterministic, and Spark plans it as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckframe.functions.text import contains_like


def _format_filter(fmt: str, ignore_case: bool = False):
    if ignore_case:
        return F.lower(F.col("format")) == fmt.lower()
    return F.col("format") == fmt


def _rank(df: DataFrame, order) -> DataFrame:
    """1-based rank of the rows of an already limited result."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def corpus_stats(decks: DataFrame, deck_cards: DataFrame, unmapped: DataFrame) -> DataFrame:
    """Deck, card-row, resolved-row and unmapped-name counts with the resolved share.

    The three tables are stacked into one narrow stream of indicator columns
    and summed in a single aggregate, so one job scans each table once.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    stacked = (decks.select(one.alias("d"), zero.alias("c"), zero.alias("n"), zero.alias("u"))
               .unionByName(deck_cards.select(zero.alias("d"), one.alias("c"),
                                              F.col("oracle_id").isNotNull().cast("bigint").alias("n"),
                                              zero.alias("u")))
               .unionByName(unmapped.select(zero.alias("d"), zero.alias("c"), zero.alias("n"),
                                            one.alias("u"))))
    totals = stacked.agg(
        F.coalesce(F.sum("d"), zero).alias("total_decks"),
        F.coalesce(F.sum("c"), zero).alias("total_cards"),
        F.coalesce(F.sum("n"), zero).alias("normalized_cards"),
        F.coalesce(F.sum("u"), zero).alias("unmapped_unique_names"))
    pct = F.coalesce(F.try_divide(F.col("normalized_cards").cast("double"),
                                  F.col("total_cards").cast("double")) * 100, F.lit(0.0))
    return totals.withColumn("normalization_percentage", pct)


def list_decks(decks: DataFrame, sources: DataFrame, commanders: DataFrame,
               fmt: str = "Commander", limit: int = 10, commander: str | None = None,
               author: str | None = None, ignore_case: bool = False) -> DataFrame:
    """Newest decks of a format, optionally filtered by commander and author substrings."""
    d = decks.filter(_format_filter(fmt, ignore_case))
    if author is not None:
        d = d.filter(contains_like("author", author))
    if commander is not None:
        hits = commanders.filter(contains_like("name", commander)).select(F.col("deck_id").alias("id"))
        d = d.join(hits, "id", "left_semi")
    joined = d.join(sources.select(F.col("id").alias("source_id"), F.col("name").alias("source_name")),
                    "source_id")
    order = [F.col("created_at").desc(), F.col("id").asc()]
    top = joined.orderBy(*order).limit(limit)
    return _rank(top, order).select("rank", "id", "title", "author", "url", "source_id",
                                    "source_name", "created_at")


def deck_details(decks: DataFrame, sources: DataFrame, deck_cards: DataFrame,
                 commanders: DataFrame, deck_ids: list[int] | None = None) -> DataFrame:
    """Chosen decks as nested documents with source name, commanders and cards.

    Child rows are collected per deck before the joins, so each join is
    one-to-one on the deck id; a deck's list is bounded by its size.
    """
    d = decks
    cards = deck_cards
    cmds = commanders.dropDuplicates(["deck_id", "oracle_id"])
    if deck_ids is not None:
        d = d.filter(F.col("id").isin(deck_ids))
        cards = cards.filter(F.col("deck_id").isin(deck_ids))
        cmds = cmds.filter(F.col("deck_id").isin(deck_ids))
    card_lists = cards.groupBy(F.col("deck_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("zone", "name", "pos", "qty", "oracle_id"))).alias("_c"))
    card_lists = card_lists.select("id", F.transform("_c", lambda c: F.struct(
        c["name"].alias("name"), c["qty"].alias("qty"), c["oracle_id"].alias("oracle_id"),
        c["zone"].alias("zone"))).alias("cards"))
    cmd_lists = cmds.groupBy(F.col("deck_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("name", "oracle_id"))).alias("commanders"))
    src = sources.select(F.col("id").alias("source_id"), F.col("name").alias("source_name"))
    out = (d.join(src, "source_id", "left").join(cmd_lists, "id", "left").join(card_lists, "id", "left"))
    return out.select(
        "id", "source_id", "source_deck_id", "format", "title", "author", "url", "extra",
        "created_at", "updated_at", "last_seen_at", "fetched_at", "source_name",
        F.coalesce("commanders", F.array().cast("array<struct<name:string,oracle_id:string>>")).alias("commanders"),
        F.coalesce("cards", F.array().cast(
            "array<struct<name:string,qty:int,oracle_id:string,zone:string>>")).alias("cards"))


def _text(col) -> F.Column:
    """Python-style text of a value: null prints as ``None``."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def render_decklists(details: DataFrame) -> DataFrame:
    """Plain-text decklists from :func:`deck_details` rows (``deck_id, text``)."""
    created = F.coalesce(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"), F.lit("None"))
    header = F.array(
        F.lit(""),
        F.concat(F.lit("=== "), _text(F.col("title")), F.lit(" ===")),
        F.concat(F.lit("Author: "), _text(F.col("author"))),
        F.concat(F.lit("Source: "), _text(F.col("source_name"))),
        F.concat(F.lit("Format: "), _text(F.col("format"))),
        F.concat(F.lit("URL: "), _text(F.col("url"))),
        F.concat(F.lit("Created: "), created),
    )
    cmds = F.col("commanders")
    cmd_lines = F.when(F.size(cmds) > 0, F.concat(
        F.array(F.lit(""), F.concat(F.lit("Commanders ("), F.size(cmds).cast("string"), F.lit("):"))),
        F.transform(cmds, lambda c: F.concat(F.lit("  - "), _text(c["name"]))),
    )).otherwise(F.array().cast("array<string>"))
    main = F.filter(F.col("cards"), lambda c: c["zone"] == "main")
    main_lines = F.when(F.size(main) > 0, F.concat(
        F.array(F.lit(""), F.concat(F.lit("Mainboard ("), F.size(main).cast("string"), F.lit(" cards):"))),
        F.transform(main, lambda c: F.concat(F.lit("  "), _text(c["qty"]), F.lit("x "), _text(c["name"]))),
    )).otherwise(F.array().cast("array<string>"))
    return details.select(F.col("id").alias("deck_id"),
                          F.array_join(F.concat(header, cmd_lines, main_lines), "\n").alias("text"))


def top_cards(deck_cards: DataFrame, decks: DataFrame, fmt: str = "Commander", limit: int = 20,
              ignore_case: bool = False) -> DataFrame:
    """Raw card names of the main zone ranked by rows, then copies.

    A name listed twice in a deck counts twice.  The deck filter is a semi
    join, and the count is a two-phase aggregate, so a very common name is
    pre-summed in every task before the shuffle.
    """
    chosen = decks.filter(_format_filter(fmt, ignore_case)).select(F.col("id").alias("deck_id"))
    rows = deck_cards.filter(F.col("zone") == "main").select("deck_id", "name", "qty")
    counts = (rows.join(chosen, "deck_id", "left_semi").groupBy("name")
              .agg(F.count(F.lit(1)).alias("deck_count"),
                   F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total_copies")))
    order = [F.col("deck_count").desc(), F.col("total_copies").desc(), F.col("name").asc()]
    return _rank(counts.orderBy(*order).limit(limit), order).select(
        "rank", "name", "deck_count", "total_copies")


def top_cards_by_oracle(deck_cards: DataFrame, decks: DataFrame, fmt: str = "Commander",
                        limit: int = 20, ignore_case: bool = False) -> DataFrame:
    """Resolved main-zone cards ranked by distinct decks, merging raw-name variants.

    Counting is done per (card, deck) first and then per card, which keeps
    a distinct count exact without a per-card set.
    """
    chosen = decks.filter(_format_filter(fmt, ignore_case)).select(F.col("id").alias("deck_id"))
    rows = (deck_cards.filter((F.col("zone") == "main") & F.col("oracle_id").isNotNull())
            .select("deck_id", "oracle_id", "qty").join(chosen, "deck_id", "left_semi"))
    per_deck = rows.groupBy("oracle_id", "deck_id").agg(
        F.count(F.lit(1)).alias("r"), F.coalesce(F.sum("qty"), F.lit(0)).alias("q"))
    counts = per_deck.groupBy("oracle_id").agg(
        F.count(F.lit(1)).alias("distinct_decks"), F.sum("r").cast("bigint").alias("rows"),
        F.sum("q").cast("bigint").alias("total_copies"))
    order = [F.col("distinct_decks").desc(), F.col("total_copies").desc(), F.col("oracle_id").asc()]
    return _rank(counts.orderBy(*order).limit(limit), order).select(
        "rank", "oracle_id", "distinct_decks", "rows", "total_copies")


def commander_staples(commanders: DataFrame, deck_cards: DataFrame, k: int = 10,
                      min_decks: int = 5) -> DataFrame:
    """Per commander, the cards most often played in its decks and their share.

    The per-commander top-k is a ranked window with a filter, which Spark
    turns into a partial group limit before the shuffle.
    """
    cmd = commanders.select("deck_id", F.col("oracle_id").alias("commander_id")).distinct()
    sizes = (cmd.groupBy("commander_id").agg(F.count(F.lit(1)).alias("cmd_decks"))
             .filter(F.col("cmd_decks") >= min_decks))
    cards = (deck_cards.filter((F.col("zone") == "main") & F.col("oracle_id").isNotNull())
             .select("deck_id", F.col("oracle_id").alias("card_id")).distinct())
    pairs = (cmd.join(sizes.select("commander_id"), "commander_id", "left_semi")
             .join(cards, "deck_id").filter(F.col("card_id") != F.col("commander_id")))
    counts = pairs.groupBy("commander_id", "card_id").agg(F.count(F.lit(1)).alias("decks"))
    w = Window.partitionBy("commander_id").orderBy(F.col("decks").desc(), F.col("card_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (ranked.join(sizes, "commander_id")
            .select("commander_id", F.col("rank").cast("int").alias("rank"), "card_id", "decks",
                    (F.col("decks") / F.col("cmd_decks")).alias("share")))


def commander_card_lift(commanders: DataFrame, deck_cards: DataFrame, k: int = 10, min_decks: int = 5,
                        min_pair_decks: int = 3) -> DataFrame:
    """Per commander, the cards whose play rate in its decks most exceeds their overall rate.

    The population is the decks with at least one resolved main-zone card.
    ``share`` is the card's rate among the commander's decks, ``overall`` its
    rate among all decks and ``lift`` their ratio, so generic staples that
    every deck plays score near 1.  Commanders need ``min_decks`` decks and a
    pair ``min_pair_decks`` decks; the commander's own card is left out.  Ties
    in lift go to more decks, then the smaller card id.  The deck total is a
    one-row aggregate; per-card and per-commander counts are two-phase
    aggregates, and the per-commander top k is a window with a group limit.
    """
    cards = (deck_cards.filter((F.col("zone") == "main") & F.col("oracle_id").isNotNull())
             .select("deck_id", F.col("oracle_id").alias("card_id")).distinct())
    population = cards.select("deck_id").distinct()
    total = population.agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    card_decks = cards.groupBy("card_id").agg(F.count(F.lit(1)).alias("card_decks"))
    cmd = (commanders.filter(F.col("oracle_id").isNotNull())
           .select("deck_id", F.col("oracle_id").alias("commander_id")).distinct()
           .join(population, "deck_id", "left_semi"))
    sizes = (cmd.groupBy("commander_id").agg(F.count(F.lit(1)).alias("cmd_decks"))
             .filter(F.col("cmd_decks") >= min_decks))
    pairs = (cmd.join(sizes.select("commander_id"), "commander_id", "left_semi")
             .join(cards, "deck_id").filter(F.col("card_id") != F.col("commander_id")))
    counts = (pairs.groupBy("commander_id", "card_id").agg(F.count(F.lit(1)).alias("decks"))
              .filter(F.col("decks") >= min_pair_decks))
    share = F.col("decks").cast("double") / F.col("cmd_decks")
    overall = F.col("card_decks").cast("double") / F.col("n")
    scored = (counts.join(sizes, "commander_id").join(card_decks, "card_id")
              .withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
              .select("commander_id", "card_id", "decks", share.alias("share"), overall.alias("overall"))
              .withColumn("lift", F.col("share") / F.col("overall")))
    w = Window.partitionBy("commander_id").orderBy(F.col("lift").desc(), F.col("decks").desc(),
                                                   F.col("card_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("commander_id", F.col("rank").cast("int").alias("rank"), "card_id",
                    F.col("decks").cast("bigint").alias("decks"), "share", "overall", "lift"))


def export_view(decks: DataFrame, sources: DataFrame, fmt: str = "Commander") -> DataFrame:
    """Decks of one format with their source name, newest first, without cards."""
    src = sources.select(F.col("id").alias("source_id"), F.col("name").alias("source"))
    return (decks.filter(F.col("format") == fmt).join(src, "source_id")
            .select("id", "title", "author", "url", "source", "created_at", "updated_at")
            .orderBy(F.col("created_at").desc(), F.col("id").asc()))


def job_history(logs: DataFrame, limit: int = 10) -> DataFrame:
    """The latest job runs of the run log, newest first."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = logs.orderBy(*order).limit(limit)
    return _rank(top, order).select(
        "rank", "source_name", "operation", "status", "decks_processed", "cards_processed",
        "errors_count", "duration_seconds", "message", "created_at")


def commander_pairings(deck_commanders: DataFrame) -> DataFrame:
    """Two-commander (partner) decks per commander pair, with each pair's share of such decks.

    A deck counts when it has exactly two distinct commander oracle ids; it
    gives one pair ``(oracle_a < oracle_b)``, so no pairs are generated within
    a deck.  Names are the smallest stored name of each oracle id.  Counting
    is a two-phase aggregate, so a popular pair is pre-summed in every task.
    """
    cmd = deck_commanders.filter(F.col("oracle_id").isNotNull()).select("deck_id", "oracle_id").distinct()
    pairs = (cmd.groupBy("deck_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("oracle_id").alias("oracle_a"),
                  F.max("oracle_id").alias("oracle_b"))
             .filter(F.col("_n") == 2))
    counts = pairs.groupBy("oracle_a", "oracle_b").agg(F.count(F.lit(1)).alias("decks"))
    total = pairs.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    names = (deck_commanders.filter(F.col("oracle_id").isNotNull())
             .groupBy("oracle_id").agg(F.min("name").alias("name")))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .join(names.select(F.col("oracle_id").alias("oracle_a"), F.col("name").alias("name_a")),
                  "oracle_a", "left")
            .join(names.select(F.col("oracle_id").alias("oracle_b"), F.col("name").alias("name_b")),
                  "oracle_b", "left")
            .select("oracle_a", "name_a", "oracle_b", "name_b", F.col("decks").cast("bigint").alias("decks"),
                    (F.col("decks") / F.col("_total")).cast("double").alias("share")))


def author_activity(decks: DataFrame, deck_commanders: DataFrame) -> DataFrame:
    """Decks first stored and distinct commanders they lead, per author and UTC month.

    Meant for spotting bulk uploaders before results are published.  The
    month is that of ``created_at``; a null author is its own group.  Distinct
    commanders go through a ``(author, month, oracle_id)`` pre-aggregate, so
    one author holding a large share of the decks is still split by commander
    across tasks.
    """
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    headers = decks.filter(F.col("created_at").isNotNull()).select(F.col("id").alias("deck_id"), "author", month)
    counts = headers.groupBy("author", "month").agg(F.count(F.lit(1)).alias("decks"))
    cmd = deck_commanders.filter(F.col("oracle_id").isNotNull()).select("deck_id", "oracle_id")
    led = (headers.join(cmd, "deck_id").select("author", "month", "oracle_id").distinct()
           .groupBy("author", "month").agg(F.count(F.lit(1)).alias("commanders")))
    c, l_ = counts.alias("c"), led.alias("l")
    same = F.col("c.author").eqNullSafe(F.col("l.author")) & (F.col("c.month") == F.col("l.month"))
    return (c.join(l_, same, "left")
            .select("c.author", "c.month", F.col("c.decks").cast("bigint").alias("decks"),
                    F.coalesce(F.col("l.commanders"), F.lit(0)).cast("bigint").alias("commanders")))
