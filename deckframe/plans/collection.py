"""One collection cycle over the landed pages and the files of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.functions.text import slug
from deckframe.operators import frontier as fr
from deckframe.sources import saved_files as sf
from deckframe.sources.responses import read_bulk_pages

# Ids in one part of a manifest.
PART_IDS = 100_000


def discovery_files(records: DataFrame, run_at) -> DataFrame:
    """``path, content, written_at``: one file per commander and run."""
    run = F.lit(run_at).cast("timestamp")
    # Names may share a slug.
    name = F.concat_ws("_", slug("commander"), F.left(F.sha2("commander", 256), F.lit(8)), F.date_format(run, "yyyyMMddHHmmss"))
    content = F.to_json(F.struct("commander", "deck_ids", "total_decks", run.cast("string").alias("crawl_timestamp"),
                                 "max_pages_searched", "error"))
    return records.select(F.concat(F.lit("discovery/"), name, F.lit("_deck_ids.json")).alias("path"),
                          content.alias("content"), run.alias("written_at"))


def manifest_files(ids: DataFrame, path: str, run_at, part_ids: int = PART_IDS) -> DataFrame:
    """The manifest of ``ids(pos, deck_id)`` in parts, which the manifest reader puts together."""
    part = F.expr(f"pos div {part_ids}")
    listed = F.transform(F.array_sort(F.collect_list(F.struct("pos", "deck_id"))), lambda x: x["deck_id"])
    content = F.to_json(F.struct("unique_deck_ids", F.size("unique_deck_ids").alias("total_count"),
                                 (F.col("part") * part_ids).alias("first_position")))
    return (ids.groupBy(part.alias("part")).agg(listed.alias("unique_deck_ids"))
            .select(F.when(F.col("part") == 0, F.lit(path)).otherwise(F.concat(F.lit(f"{path}/"), "part")).alias("path"),
                    content.alias("content"), F.lit(run_at).cast("timestamp").alias("written_at")))


def deck_states(ids: DataFrame, saved: DataFrame, responses: DataFrame) -> DataFrame:
    """``pos, deck_id, state, seq, deck_json`` for each manifest id.

    An id is ``saved`` if it has an envelope, failed ones included; ``fetched`` if a
    landed page holds the deck, of which the latest version is taken; else ``waiting``.
    """
    done = sf.read_envelopes(saved).select(F.col("path_deck_id").alias("deck_id")).distinct()
    open_ids = ids.join(done, "deck_id", "left_anti")
    landed = (read_bulk_pages(responses)[0].withColumn("deck_id", F.get_json_object("deck_json", "$.id"))
              .join(open_ids.select("deck_id"), "deck_id", "left_semi").groupBy("deck_id")
              .agg(F.max_by(F.struct("seq", "deck_json"), F.struct("fetched_at", "seq", "idx")).alias("found")))
    state = F.when(F.col("found").isNotNull(), F.lit("fetched")).otherwise(F.lit("waiting"))
    return (open_ids.join(landed, "deck_id", "left").select("pos", "deck_id", state.alias("state"), "found.seq", "found.deck_json")
            .union(ids.join(done, "deck_id", "left_semi").select("pos", "deck_id", F.lit("saved"), F.lit(None), F.lit(None))))


def envelope_files(fetched: DataFrame, run_at) -> DataFrame:
    """A successful envelope for each deck of ``fetched(deck_id, deck_json)``."""
    head = F.to_json(F.struct("deck_id", F.lit(True).alias("success")))
    return fetched.select(F.concat(F.lit("fetched/deck_"), "deck_id", F.lit(".json")).alias("path"),
                          F.concat(F.rtrim(head, F.lit("}")), F.lit(',"deck_data":'), "deck_json", F.lit("}")).alias("content"),
                          F.lit(run_at).cast("timestamp").alias("written_at"))


def run_cycle(saved: DataFrame, responses: DataFrame, manifest_path: str, run_at, max_pages: int, out_dir: str) -> DataFrame:
    """Write the files that the next run starts from, and return the state of every manifest id.

    ``saved_files.parquet`` under ``out_dir`` holds the earlier files, the new discovery
    records and envelopes, and the manifest in place of the old one.  Skipped
    discovery files and the counts of ids by state are written beside it.
    """
    spark = saved.sparkSession
    crawled = fr.crawl_commanders(sf.read_seed_list(saved), responses, max_pages).checkpoint()
    records, skipped = sf.read_discovery_files(saved)
    skipped.write.parquet(f"{out_dir}/skipped_files")
    ids = fr.consolidate_ids(records.select("deck_ids").union(crawled.select("deck_ids")))
    deck_states(ids, saved, responses).write.parquet(f"{out_dir}/states")
    states = spark.read.parquet(f"{out_dir}/states")

    old_manifest = (F.col("path") == manifest_path) | F.startswith("path", F.lit(f"{manifest_path}/"))
    kept = saved.select("path", "content", "written_at").where(~old_manifest)
    new = discovery_files(crawled, run_at).union(envelope_files(states.where("state = 'fetched'"), run_at))
    (kept.union(new.join(kept.select("path"), "path", "left_anti"))
     .union(manifest_files(states, manifest_path, run_at)).write.parquet(f"{out_dir}/saved_files.parquet"))
    states.agg(F.count("*").alias("processed"), *(F.count_if(F.col("state") == s).alias(name) for s, name in
                                                  (("fetched", "fetched"), ("saved", "skipped"), ("waiting", "waiting")))
               ).write.parquet(f"{out_dir}/counts")
    return states.select("pos", "deck_id", "state", "seq")
