"""Jobs for discovery, consolidation and the standalone fetch frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckframe.config import DEFAULT_FETCH_RUN_START, DEFAULT_RUN_AT, ensure_checkpoint_dir, run_dir
from deckframe.functions.rows import side_by_side
from deckframe.operators import frontier as fr
from deckframe.operators.parse import parse_archidekt
from deckframe.operators import sinks
from deckframe.plans import collection
from deckframe.sources import saved_files as sf
from deckframe.sources.tables import open_tables

MANIFEST_PATH = "manifests/consolidated_deck_ids.json"


def read_seed_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commander names of the saved list files."""
    return sf.read_seed_list(open_tables(spark, tables_dir).saved_files)


def read_discovery_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per readable discovery file; skipped files are written with the reason."""
    records, skipped = sf.read_discovery_files(open_tables(spark, tables_dir).saved_files)
    skipped.write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'read_discovery_files')}/skipped_files")
    return records.select("source_file", "commander", "deck_ids", "deck_count", "error")


def read_id_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered deck ids of the saved manifests."""
    return sf.read_id_manifest(open_tables(spark, tables_dir).saved_files)


def take_pages_until_empty(spark: SparkSession, tables_dir: str, max_pages: int = 5) -> DataFrame:
    """Search pages kept before each term's first empty page."""
    t = open_tables(spark, tables_dir)
    return fr.take_pages_until_empty(fr.page_outcomes(t.deck_responses), max_pages).select(
        "source_name", "search_term", "page", "seq")


def ids_by_commander(spark: SparkSession, tables_dir: str, max_pages: int = 5) -> DataFrame:
    """Distinct discovered ids per searched commander."""
    return fr.ids_by_commander(open_tables(spark, tables_dir).deck_responses, max_pages)


def _commander_records(spark: SparkSession, tables_dir: str, max_pages: int) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = open_tables(spark, tables_dir)
    return fr.crawl_commanders(sf.read_seed_list(t.saved_files), t.deck_responses, max_pages).checkpoint()


def crawl_commanders(spark: SparkSession, tables_dir: str, max_pages: int = 2,
                     out_dir: str | None = None) -> DataFrame:
    """One discovery record per listed commander, each also written under its slug."""
    records = _commander_records(spark, tables_dir, max_pages)
    sinks.write_discovery(records, out_dir or run_dir(spark, "crawl_commanders"))
    return records


def write_discovery(spark: SparkSession, tables_dir: str, max_pages: int = 2,
                    out_dir: str | None = None) -> DataFrame:
    """Write each commander's record under its slug and read the records back."""
    records = _commander_records(spark, tables_dir, max_pages)
    out = out_dir or run_dir(spark, "write_discovery")
    return sinks.write_discovery(records, out)


def consolidate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All discovered ids in numeric order."""
    records, _ = sf.read_discovery_files(open_tables(spark, tables_dir).saved_files)
    return fr.consolidate_ids(records)


def consolidation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file and overall discovery counts."""
    records, _ = sf.read_discovery_files(open_tables(spark, tables_dir).saved_files)
    return fr.consolidation_summary(records)


def write_id_manifest(spark: SparkSession, tables_dir: str, minimal: bool = False,
                      out_dir: str | None = None, created_at=DEFAULT_RUN_AT) -> DataFrame:
    """Write the consolidated manifest and read its ids back."""
    records, _ = sf.read_discovery_files(open_tables(spark, tables_dir).saved_files)
    out = out_dir or run_dir(spark, "write_id_manifest")
    return sinks.write_id_manifest(fr.consolidate_ids(records), fr.consolidation_summary(records),
                                   out, minimal, created_at)


def consolidate_discovery(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          created_at=DEFAULT_RUN_AT) -> DataFrame:
    """Numbered manifest of all discovered ids with overall counts; writes the manifest."""
    records, skipped = sf.read_discovery_files(open_tables(spark, tables_dir).saved_files)
    out = out_dir or run_dir(spark, "consolidate_discovery")
    summary = fr.consolidation_summary(records)
    ids = sinks.write_id_manifest(fr.consolidate_ids(records), summary, f"{out}/manifest", False, created_at)
    skipped.write.mode("overwrite").json(f"{out}/skipped_files")
    # the written summary holds exactly one total row; its three counts become constants
    total = (spark.read.json(f"{out}/manifest/summary", schema=sinks.SUMMARY_SCHEMA)
             .filter(F.col("level") == "total").first())
    return ids.select("pos", "deck_id",
                      F.lit(total["deck_count"]).cast("bigint").alias("unique_ids"),
                      F.lit(total["files_read"]).cast("bigint").alias("files_read"),
                      F.lit(total["commanders_processed"]).cast("bigint").alias("commanders_processed"))


def _manifest(t) -> DataFrame:
    return sf.read_id_manifest(t.saved_files, path=MANIFEST_PATH)


def slice_frontier(spark: SparkSession, tables_dir: str, start_from: int = 0,
                   max_decks: int | None = None) -> DataFrame:
    """A window of the manifest's ordered ids."""
    return fr.slice_frontier(_manifest(open_tables(spark, tables_dir)), start_from, max_decks)


def skip_fetched(spark: SparkSession, tables_dir: str, start_from: int = 0,
                 max_decks: int | None = None, retry_failed: bool = False) -> DataFrame:
    """Sliced ids without a saved fetch result."""
    t = open_tables(spark, tables_dir)
    return fr.skip_fetched(fr.slice_frontier(_manifest(t), start_from, max_decks),
                           sf.read_envelopes(t.saved_files), retry_failed)


def fetch_frontier(spark: SparkSession, tables_dir: str, start_from: int = 0,
                   max_decks: int | None = None, retry_failed: bool = False,
                   out_dir: str | None = None) -> DataFrame:
    """The ids the fetcher should request next; writes processed/skipped/remaining counts."""
    t = open_tables(spark, tables_dir)
    sliced = fr.slice_frontier(_manifest(t), start_from, max_decks)
    remaining = fr.skip_fetched(sliced, sf.read_envelopes(t.saved_files), retry_failed)
    out = out_dir or run_dir(spark, "fetch_frontier")
    remaining.write.mode("overwrite").parquet(f"{out}/frontier")
    remaining = spark.read.parquet(f"{out}/frontier")
    counts = (sliced.agg(F.count(F.lit(1)).alias("processed")).withColumn("_one", F.lit(1))
              .join(remaining.agg(F.count(F.lit(1)).alias("remaining")).withColumn("_one", F.lit(1)), "_one")
              .select("processed", (F.col("processed") - F.col("remaining")).alias("skipped"), "remaining"))
    counts.write.mode("overwrite").json(f"{out}/counts")
    return remaining


def collection_cycle(spark: SparkSession, tables_dir: str, max_pages: int = 2, run_at=DEFAULT_RUN_AT,
                     out_dir: str | None = None) -> DataFrame:
    """Crawl, merge all ids into a manifest and save landed decks; the next run continues from the files written."""
    ensure_checkpoint_dir(spark)
    t = open_tables(spark, tables_dir)
    return collection.run_cycle(t.saved_files, t.deck_responses, MANIFEST_PATH, run_at, max_pages,
                                out_dir or run_dir(spark, "collection_cycle"))


def fetch_summary(spark: SparkSession, tables_dir: str, run_start=DEFAULT_FETCH_RUN_START,
                  start_from: int = 0, max_decks: int | None = None) -> DataFrame:
    """Outcome counts of one fetch run over a frontier slice."""
    t = open_tables(spark, tables_dir)
    return fr.fetch_summary(fr.slice_frontier(_manifest(t), start_from, max_decks),
                            sf.read_envelopes(t.saved_files), run_start)


def plan_page_requests(spark: SparkSession, tables_dir: str, page_size: int = 100,
                       max_pages: int = 10, fmt: str = "Commander") -> DataFrame:
    """Bulk page requests to make next."""
    return fr.plan_page_requests(open_tables(spark, tables_dir).deck_responses, page_size, max_pages, fmt)


def budgeted_discovery(spark: SparkSession, tables_dir: str, max_terms: int = 3,
                       budget: int = 100) -> DataFrame:
    """Distinct ids of the first search terms within the raw id budget."""
    return fr.budgeted_discovery(open_tables(spark, tables_dir).deck_responses, max_terms, budget)


def moxfield_discovery(spark: SparkSession, tables_dir: str, max_terms: int = 3, budget: int = 100,
                       run_at=DEFAULT_RUN_AT, out_dir: str | None = None) -> DataFrame:
    """Discovered public ids of one run; writes the id queue and one run-log row."""
    t = open_tables(spark, tables_dir)
    out = out_dir or run_dir(spark, "moxfield_discovery")
    ids = fr.moxfield_discovery(t.deck_responses, max_terms, budget)
    ids.write.mode("overwrite").parquet(f"{out}/discovered_ids")
    ids = spark.read.parquet(f"{out}/discovered_ids")
    from deckframe.operators.merge import log_rows
    runs = side_by_side(ids.agg(F.count("*").alias("decks_processed")), fr.throttled_searches(t.deck_responses)).select(
        F.lit("moxfield").alias("source_name"), F.lit("discovery").alias("operation"),
        F.lit("success").alias("status"), "decks_processed",
        F.lit(0).cast("bigint").alias("cards_processed"), F.lit(0).cast("bigint").alias("errors_count"),
        "http_429_count", F.lit(run_at).cast("timestamp").alias("created_at"))
    log_rows(t.ingestion_logs, runs).write.mode("overwrite").parquet(f"{out}/ingestion_logs")
    return ids


def discovery_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered first-site ids not yet stored."""
    t = open_tables(spark, tables_dir)
    records, _ = sf.read_discovery_files(t.saved_files)
    return fr.discovery_backlog(records, t.decks)


def load_fetched_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved fetch envelopes parsed into canonical decks, one row per file."""
    env = sf.read_envelopes(open_tables(spark, tables_dir).saved_files)
    ok = env.filter(F.col("readable") & F.coalesce(F.col("success"), F.lit(False)))
    parsed = parse_archidekt(
        ok.select(F.lit(0).cast("bigint").alias("seq"), F.lit(0).alias("idx"),
                  F.col("deck_data").alias("deck_json"), F.col("written_at").alias("fetched_at"), "path"),
        keep=["path"])
    cards = F.coalesce(F.col("cards"), F.array().cast("array<struct<name:string,qty:int,zone:string,oracle_id:string>>"))
    parsed = parsed.select(
        "path", F.when(F.col("reject_reason").isNull(), "parsed").otherwise("rejected").alias("p_outcome"),
        F.col("reject_reason").alias("p_error"), "title", "author", "format",
        F.when(F.col("reject_reason").isNull(), F.size(cards)).alias("card_rows"),
        F.when(F.col("reject_reason").isNull(),
               F.aggregate(cards, F.lit(0).cast("bigint"), lambda a, c: a + F.coalesce(c["qty"], F.lit(0))))
        .alias("total_qty"))
    outcome = (F.when(~F.col("readable"), F.lit("unreadable"))
               .when(~F.coalesce(F.col("success"), F.lit(False)), F.lit("failed"))
               .otherwise(F.col("p_outcome")))
    error = F.when(F.col("readable") & ~F.coalesce(F.col("success"), F.lit(False)), F.col("error")) \
        .otherwise(F.col("p_error"))
    return env.join(parsed, "path", "left").select(
        "path", F.col("deck_id").alias("source_deck_id"), outcome.alias("outcome"), error.alias("error"),
        "title", "author", "format", F.col("card_rows").cast("int").alias("card_rows"), "total_qty")
