"""Card-name resolution against the catalog.

The catalog is bounded by the number of printed cards, so the alias table is
small; it is joined as a hash table after Spark has measured it (adaptive
execution turns the join into a broadcast when the built table is small).
Raw names are resolved once per distinct name and then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir
from deckframe.functions.text import name_key
from deckframe.sources.catalog import read_card_catalog

# Lookup probes in priority order: the key itself, then the key with one kind
# of punctuation removed (each probe removes only its own character).
PROBES = [
    ("direct", None),
    ("no_quotes", '"'),
    ("no_apostrophes", "'"),
    ("no_commas", ","),
]


def card_aliases(catalog: DataFrame) -> DataFrame:
    """Every ``(name_key, oracle_id, catalog_pos)`` alias a valid catalog card gives.

    Aliases are the name, each face name, each part of a ``A // B`` name and
    the printed name.  Empty keys are dropped.
    """
    cards = read_card_catalog(catalog).filter("valid")
    names = F.concat(
        F.array(F.col("name")),
        F.col("face_names"),
        F.coalesce(F.split(F.col("name"), " // "), F.array().cast("array<string>")),
        F.array(F.col("printed_name")),
    )
    aliases = cards.select("oracle_id", "catalog_pos", F.explode(names).alias("alias"))
    return (aliases.filter(F.col("alias").isNotNull())
            .select(name_key("alias").alias("name_key"), "oracle_id", "catalog_pos")
            .filter(F.col("name_key") != ""))


def build_alias_table(catalog: DataFrame) -> DataFrame:
    """One row per name key: the alias of the latest catalog card wins a collision."""
    return (card_aliases(catalog).groupBy("name_key")
            .agg(F.max_by("oracle_id", "catalog_pos").alias("oracle_id"),
                 F.max("catalog_pos").alias("catalog_pos")))


def resolve_names(names: DataFrame, aliases: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Resolve distinct raw names (column ``name``) to oracle ids.

    First hit wins: the key, the key without ``"``, without ``'``, without
    ``,``, then the override table ``(name_key, oracle_id)``.  Returns
    ``name, name_key, oracle_id, match_kind`` (``miss`` when nothing matched).
    """
    distinct = names.select("name").filter(F.col("name").isNotNull()).distinct()
    keyed = distinct.withColumn("name_key", name_key("name"))
    probes = F.array(*[
        F.struct(F.lit(i).alias("priority"), F.lit(kind).alias("match_kind"),
                 (F.col("name_key") if ch is None else F.replace(F.col("name_key"), F.lit(ch), F.lit("")))
                 .alias("probe"))
        for i, (kind, ch) in enumerate(PROBES)
    ])
    # a character that the key lacks leaves the same key, which is looked up once
    differing = F.filter(probes, lambda p: (p["priority"] == 0) | (p["probe"] != F.col("name_key")))
    exploded = keyed.select("name", "name_key", F.explode(differing).alias("p")).select(
        "name", "name_key", "p.priority", "p.match_kind", "p.probe")
    table = aliases.select(F.col("name_key").alias("probe"), "oracle_id")
    hits = exploded.join(table, "probe")
    if overrides is not None:
        ov = (keyed.join(overrides.select("name_key", "oracle_id"), "name_key")
              .select("name", "name_key", F.lit(len(PROBES)).alias("priority"),
                      F.lit("override").alias("match_kind"), "oracle_id"))
        hits = hits.select("name", "name_key", "priority", "match_kind", "oracle_id").unionByName(ov)
    best = (hits.groupBy("name")
            .agg(F.min_by(F.struct("oracle_id", "match_kind"), "priority").alias("_b")))
    return (keyed.join(best, "name", "left")
            .select("name", "name_key", F.col("_b.oracle_id").alias("oracle_id"),
                    F.coalesce(F.col("_b.match_kind"), F.lit("miss")).alias("match_kind")))


def pending_cards(deck_cards: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct ``(deck_id, name, qty, zone)`` entries still lacking an oracle id."""
    out = (deck_cards.filter(F.col("oracle_id").isNull())
           .select("deck_id", "name", "qty", "zone").distinct())
    if limit is not None:
        out = out.orderBy("deck_id", "name", "qty", "zone").limit(limit)
    return out


def pending_resolutions(deck_cards: DataFrame, aliases: DataFrame,
                        overrides: DataFrame | None = None) -> DataFrame:
    """One row per distinct pending ``(deck_id, name)`` with its resolution.

    The pending pairs are a small part of the card rows but feed several
    branches (name resolution, the join back, the write-back), so they are
    checkpointed once instead of each branch scanning the card table.
    """
    ensure_checkpoint_dir(deck_cards.sparkSession)
    pairs = (deck_cards.filter(F.col("oracle_id").isNull()).select("deck_id", "name").distinct()
             .checkpoint(eager=True))
    resolved = resolve_names(pairs.select("name"), aliases, overrides)
    return pairs.join(resolved.select("name", "oracle_id", "match_kind"), "name").select(
        "deck_id", "name", "oracle_id", "match_kind")


def backfill_oracle_ids(deck_cards: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Set the resolved id on every row with the same ``(deck_id, name)``, in any zone.

    ``resolutions`` holds ``deck_id, name, oracle_id``; only hits change rows,
    and an id already set is overwritten.  Row count is unchanged.
    """
    hits = (resolutions.filter(F.col("oracle_id").isNotNull())
            .select("deck_id", "name", F.col("oracle_id").alias("_new")))
    cols = deck_cards.columns
    return (deck_cards.join(hits, ["deck_id", "name"], "left")
            .withColumn("oracle_id", F.coalesce(F.col("_new"), F.col("oracle_id")))
            .select(*cols))


def misses_by_name(deck_cards: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Resolver misses per raw name: one per pending ``(deck_id, name, qty, zone)`` entry."""
    missed = resolutions.filter(F.col("oracle_id").isNull()).select("deck_id", "name")
    entries = pending_cards(deck_cards)
    return (entries.join(missed, ["deck_id", "name"])
            .groupBy("name").agg(F.count(F.lit(1)).alias("misses")))


def merge_unmapped(unmapped: DataFrame, misses: DataFrame, run_at) -> DataFrame:
    """Fold a run's misses (``name, misses``) into the unmapped-name table.

    Frequency grows by the number of misses, ``first_seen`` keeps the old
    value, ``last_seen`` moves to ``run_at`` for names missed in this run.
    Rows are never removed.
    """
    run = F.lit(run_at).cast("timestamp")
    old = unmapped.select("name", "frequency", "first_seen", "last_seen")
    m = misses.filter(F.col("misses") > 0)
    return (old.join(m, "name", "full_outer").select(
        "name",
        (F.coalesce(F.col("frequency"), F.lit(0)) + F.coalesce(F.col("misses"), F.lit(0)))
        .cast("bigint").alias("frequency"),
        F.coalesce(F.col("first_seen"), run).alias("first_seen"),
        F.when(F.col("misses").isNotNull(), run).otherwise(F.col("last_seen")).alias("last_seen"),
    ))


def renormalize_decks(deck_cards: DataFrame, aliases: DataFrame, deck_ids: DataFrame,
                      overrides: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve every card row of the chosen decks again.

    Returns ``(per_deck, next_deck_cards, misses)``: hit and miss counts per
    deck, the card rows with hits applied (a miss keeps the old id) and the
    miss count per raw name.
    """
    chosen = deck_cards.join(deck_ids.select("deck_id").distinct(), "deck_id", "left_semi")
    resolved = resolve_names(chosen.select("name"), aliases, overrides).select(
        "name", F.col("oracle_id").alias("_hit"))
    rows = chosen.join(resolved, "name", "left")
    per_deck = rows.groupBy("deck_id").agg(
        F.count_if(F.col("_hit").isNotNull()).alias("resolved"),
        F.count_if(F.col("_hit").isNull()).alias("missed"))
    hits = rows.filter(F.col("_hit").isNotNull()).select("deck_id", "pos", "_hit")
    cols = deck_cards.columns
    next_cards = (deck_cards.join(hits, ["deck_id", "pos"], "left")
                  .withColumn("oracle_id", F.coalesce(F.col("_hit"), F.col("oracle_id")))
                  .select(*cols))
    misses = rows.filter(F.col("_hit").isNull()).groupBy("name").agg(F.count(F.lit(1)).alias("misses"))
    return per_deck, next_cards, misses
