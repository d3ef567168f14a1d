"""Suggests the catalog name that an unmapped card name most likely misspells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.operators.resolve import resolve_names


def _with_deletions(keys: DataFrame, most: int) -> DataFrame:
    """``id, variant``: hashes of each key, and of the key with up to ``most`` characters deleted."""
    levels = ["array(name_key)"]
    for _ in range(most):
        levels.append(f"""array_distinct(flatten(transform(filter({levels[-1]}, t -> t <> ''), t ->
            transform(sequence(1, length(t)), i -> concat(left(t, i - 1), substring(t, i + 1))))))""")
    variants = f"transform(concat({', '.join(levels)}), t -> xxhash64(t))"
    return keys.select(F.xxhash64("name_key").alias("id"), F.explode(F.expr(variants)).alias("variant"))


def nearest_aliases(keys: DataFrame, aliases: DataFrame, max_distance: int = 2) -> DataFrame:
    """``name_key, suggestion, oracle_id, distance``: the alias nearest to each key of ``keys``.

    Distance counts inserted, deleted and replaced characters.  Keys without
    an alias within ``max_distance`` are left out, and ties go to the smallest alias.
    If two texts are that near, deleting at most ``max_distance`` characters from
    each can make them equal.  So both sides are indexed under all their
    shortened forms and joined on those, and only pairs that meet are compared.
    """
    keys = keys.select("name_key").distinct()
    # There are hundreds of forms per name, which the planner does not foresee: neither side may be broadcast.
    known = _with_deletions(aliases, max_distance).withColumnRenamed("id", "alias_id").hint("merge")
    met = _with_deletions(keys, max_distance).join(known, "variant").select("id", "alias_id").distinct()
    named = aliases.select(F.xxhash64("name_key").alias("alias_id"), F.col("name_key").alias("suggestion"), "oracle_id")
    distance = F.levenshtein("name_key", "suggestion")
    return (met.join(keys.withColumn("id", F.xxhash64("name_key")), "id").join(named, "alias_id")
            .groupBy("name_key").agg(F.min(F.struct(distance.alias("distance"), "suggestion", "oracle_id")).alias("best"))
            .where(F.col("best.distance") <= max_distance).select("name_key", "best.suggestion", "best.oracle_id", "best.distance"))


def review_unmapped_names(unmapped: DataFrame, deck_cards: DataFrame, aliases: DataFrame,
                          max_distance: int = 2) -> DataFrame:
    """One row per raw name that no alias matches, with what to know for mapping it by hand.

    Names come from ``unmapped`` and from card rows without an oracle id.
    ``card_rows`` counts those rows and ``frequency`` the earlier misses; the
    suggestion columns are null if no alias is near enough.
    """
    blocked = deck_cards.where("oracle_id is null").groupBy("name").agg(F.count("*").alias("card_rows"))
    names = (blocked.join(unmapped.select("name", "frequency"), "name", "full_outer")
             .select("name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("card_rows", "frequency"))))
    missed = resolve_names(names, aliases).where("match_kind = 'miss'").select("name", "name_key")
    return (names.join(missed, "name").join(nearest_aliases(missed, aliases, max_distance), "name_key", "left")
            .select("name", "card_rows", "frequency", "suggestion", "oracle_id", "distance"))
