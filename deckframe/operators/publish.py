"""The part of the collection that may be published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckframe.functions.jsonx import is_object
from deckframe.functions.skew import salted_join
from deckframe.operators.resolve import build_alias_table, resolve_names


def is_public(extra: Column) -> Column:
    """Whether a deck's stored site fields call it public and none of them denies it.

    ``private`` false and ``visibility`` ``public`` call it so; a missing or null
    field says nothing.  Null and unreadable text is not public.
    """
    fields = F.when(is_object(extra), F.from_json(extra, "private variant, visibility variant"))

    def says(name: str, kind: str, value: str) -> Column:
        field = fields[name]
        right = (F.schema_of_variant(field) == kind) & (F.try_variant_get(field, "$", "string") == value)
        return F.when(field.isNotNull() & ~F.is_variant_null(field), F.coalesce(right, F.lit(False)))

    open_, shown = says("private", "BOOLEAN", "false"), says("visibility", "STRING", "public")
    return F.coalesce(open_, shown, F.lit(False)) & F.coalesce(shown, F.lit(True))


def publishable(decks: DataFrame, sources: DataFrame, deck_cards: DataFrame,
                catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Triples, attribution and left-out rows of all public decks.

    Triples are ``deck_id, oracle_id, card, qty``: copies of a card over all its
    rows and zones, under its catalog name.  Card rows without an id get the
    one their name resolves to; those without either are counted per deck and
    name in the third table.  Attribution names title, author, source and url.
    """
    public = decks.where(is_public(F.col("extra")))
    cards = (deck_cards.join(public.select(F.col("id").alias("deck_id")), "deck_id", "left_semi")
             .select("deck_id", "name", "qty", "oracle_id"))
    unnamed = cards.where("oracle_id is null").drop("oracle_id")
    found = resolve_names(unnamed, build_alias_table(catalog)).select("name", "oracle_id")
    resolved = salted_join(unnamed, found, ["name"], ["deck_id"], how="left")
    copies = (cards.where("oracle_id is not null").unionByName(resolved.where("oracle_id is not null"))
              .groupBy("deck_id", "oracle_id").agg(F.sum("qty").alias("qty")))
    names = (catalog.where("oracle_id is not null").groupBy("oracle_id")
             .agg(F.max_by("name", "catalog_pos").alias("card")))
    triples = (salted_join(copies, names, ["oracle_id"], ["deck_id"], how="left")
               .select("deck_id", "oracle_id", "card", "qty"))
    attribution = (public.join(sources.select(F.col("id").alias("source_id"), F.col("name").alias("source")),
                               "source_id", "left")
                   .select(F.col("id").alias("deck_id"), "title", "author", "source", "url"))
    left_out = (resolved.where("oracle_id is null").groupBy("deck_id", "name")
                .agg(F.count(F.lit(1)).alias("card_rows")))
    return triples, attribution, left_out
