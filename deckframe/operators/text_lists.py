"""Plain-text decklists: their lines, and the decks they make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckframe.functions.skew import salted_join
from deckframe.functions.text import strip
from deckframe.operators.parse import CARDS_TYPE
from deckframe.operators.resolve import resolve_names

SOURCE_NAME = "text_lists"
# The zone that the cards below a heading go to; null where they are ignored.
HEADINGS = {"commander": "command", "commanders": "command", "deck": "main", "mainboard": "main",
            "sideboard": None, "maybeboard": None}
_QUANTITY = r"(?U)^([0-9]+)[xX]?(?:\s+|$)"
# A print of the card, such as ``(ASH) 123``.
_PRINTING = r"(?U)(?:^|\s+)\([\p{L}0-9]+\)\s+[0-9]+$"


def read_lines(lists: DataFrame) -> DataFrame:
    """``list_id, line_no, line, qty, name, zone`` for each card line of ``lists(list_id, content)``.

    A heading sets the zone of the lines below it; a list starts in the main
    zone.  Blank lines, comments and cards under ignored headings are left
    out.  ``qty`` and ``name`` are null for unreadable lines: those without a
    name, and those with a quantity of 0 or one that is no 32-bit number.
    """
    lines = (lists.select("list_id", F.posexplode(F.split("content", "\n")).alias("at", "line"))
             .select("list_id", (F.col("at") + 1).alias("line_no"), strip("line").alias("line"))
             .where("line <> '' and not startswith(line, '#')"))
    heading = F.lower(F.regexp_replace("line", ":$", ""))
    zones = F.create_map(*(F.lit(x) for name, zone in HEADINGS.items() for x in (name, zone or "ignored")))
    above = Window.partitionBy("list_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    cards = (lines.withColumn("opens", F.try_element_at(zones, heading))
             .withColumn("zone", F.coalesce(F.last("opens", ignorenulls=True).over(above), F.lit("main")))
             .where("opens is null and zone <> 'ignored'"))
    digits = F.regexp_extract("line", _QUANTITY, 1)
    qty = F.when(digits == "", F.lit(1)).otherwise(digits.try_cast("int"))
    name = strip(F.regexp_replace(F.regexp_replace("line", _QUANTITY, ""), _PRINTING, ""))
    readable = (F.col("qty") > 0) & (F.col("name") != "")
    return (cards.select("list_id", "line_no", "line", "zone", qty.alias("qty"), name.alias("name"))
            .select("list_id", "line_no", "line", *(F.when(readable, F.col(c)).alias(c) for c in ("qty", "name")), "zone"))


def resolved_lines(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """The readable ``lines`` with the ``oracle_id`` that each name resolves to."""
    cards = lines.where("name is not null").select("list_id", "line_no", "qty", "name", "zone")
    ids = resolve_names(cards, aliases).select("name", "oracle_id")
    # Basic lands make up a large part of all lines.
    return salted_join(cards, ids, ["name"], ["list_id", "line_no"]).select(
        "list_id", "line_no", "qty", "name", "zone", "oracle_id")


def deck_versions(lists: DataFrame, cards: DataFrame, fmt: str = "Commander") -> DataFrame:
    """One canonical deck record per list with content, for the merge into the stored tables."""
    card = F.struct("line_no", "name", "qty", "zone", "oracle_id")
    decks = (cards.groupBy("list_id").agg(F.array_sort(F.collect_list(card)).alias("cards"))
             .select("list_id", F.transform("cards", lambda c: F.struct(
                 *(c[f].alias(f) for f in ("name", "qty", "zone", "oracle_id")))).cast(CARDS_TYPE).alias("cards")))
    deck_id, text = F.col("list_id").cast("string"), lambda c: F.coalesce(F.col(c), F.lit(""))
    found = F.coalesce("cards", F.array().cast(CARDS_TYPE))
    return (lists.where("content is not null").join(decks, "list_id", "left").select(
        F.lit(SOURCE_NAME).alias("source_name"), F.col("list_id").alias("seq"), F.lit(0).alias("idx"),
        deck_id.alias("source_deck_id"), text("title").alias("title"), text("author").alias("author"),
        F.lit(None).cast("string").alias("url"), F.lit(fmt).alias("format"), found.alias("cards"),
        F.size(F.filter(found, lambda c: c["zone"] == "command")).alias("commander_count"),
        F.lit(None).cast("string").alias("extra"), F.lit(None).cast("string").alias("reject_reason"),
        F.col("posted_at").alias("fetched_at"), deck_id.alias("raw_deck_id")))
