"""Moves stored cards to the ids of the next card dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.functions.skew import salted_join
from deckframe.operators.resolve import resolve_names


def changed_names(names: DataFrame, old_aliases: DataFrame, new_aliases: DataFrame) -> DataFrame:
    """``name, old_oracle_id, new_oracle_id, change`` for each raw name that the two dumps resolve differently.

    ``change`` is ``gained`` if only the new dump resolves the name, ``lost`` if only the
    old one does, else ``moved``.
    """
    old = resolve_names(names, old_aliases).select("name", F.col("oracle_id").alias("old_oracle_id"))
    new = resolve_names(names, new_aliases).select("name", F.col("oracle_id").alias("new_oracle_id"))
    change = (F.when(F.col("old_oracle_id").isNull(), "gained").when(F.col("new_oracle_id").isNull(), "lost")
              .otherwise("moved"))
    return (old.join(new, "name").where(~F.col("old_oracle_id").eqNullSafe(F.col("new_oracle_id")))
            .withColumn("change", change))


def with_new_ids(deck_cards: DataFrame, changes: DataFrame) -> DataFrame:
    """``deck_cards`` with the new id on every row whose name gained or moved; all other rows stay."""
    moved = changes.where("change <> 'lost'").select("name", "new_oracle_id")
    return (salted_join(deck_cards, moved, ["name"], ["deck_id", "pos"], "left")
            .withColumn("oracle_id", F.coalesce("new_oracle_id", "oracle_id")).select(*deck_cards.columns))


def count_rewrites(deck_cards: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` with ``card_rows``, the rows of each name, and ``rewritten``, those whose stored id changes."""
    stored = deck_cards.groupBy("name", "oracle_id").agg(F.count("*").alias("n"))
    rewritten = (F.col("change") != "lost") & ~F.col("oracle_id").eqNullSafe(F.col("new_oracle_id"))
    return (changes.join(stored, "name").groupBy("name", "old_oracle_id", "new_oracle_id", "change")
            .agg(F.sum("n").alias("card_rows"), F.sum(F.when(rewritten, F.col("n")).otherwise(0)).alias("rewritten")))
