"""Keep the stored deck tables current from the landed-responses stream.

For every deck the stream has seen, the few versions that decide its rows are
kept beside the tables.  A micro-batch that changes them works out the deck anew
from the rows stored before the stream and these versions, so the tables are the
same for any order and any split into batches.  Only the buckets of changed
decks are rewritten, and a batch becomes visible in all tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir
from deckframe.functions.ids import stable_id
from deckframe.operators import merge as mg
from deckframe.operators import parse as p
from deckframe.operators import resolve as r
from deckframe.plans.ingest import archidekt_versions
from deckframe.sources.buckets import BucketedTables
from deckframe.sources.tables import Tables, open_tables
from deckframe.streaming.sources import run_available, stream_table

BUCKETS = 32
# The load that lays out the stored tables; micro-batches count from 0.
STORED = -1

SCHEMAS = {
    "decks": "id BIGINT, source_id BIGINT, source_deck_id STRING, format STRING, title STRING, author STRING, "
             "url STRING, extra STRING, created_at TIMESTAMP, updated_at TIMESTAMP, last_seen_at TIMESTAMP, "
             "fetched_at TIMESTAMP, bucket INT",
    "deck_cards": "deck_id BIGINT, pos INT, name STRING, qty INT, oracle_id STRING, zone STRING, "
                  "created_at TIMESTAMP, bucket INT",
    "deck_commanders": "deck_id BIGINT, oracle_id STRING, name STRING, bucket INT",
    "versions": "source_name STRING, key STRING, seq BIGINT, idx INT, source_deck_id STRING, title STRING, "
                f"author STRING, url STRING, format STRING, cards {p.CARDS_TYPE}, commander_count INT, extra STRING, "
                "reject_reason STRING, fetched_at TIMESTAMP, raw_deck_id STRING, preferred BOOLEAN, bucket INT",
    "misses": "name STRING, misses BIGINT, bucket INT",
    "deck_sources": "id BIGINT, name STRING, created_at TIMESTAMP",
    "quarantine": "source_name STRING, seq BIGINT, idx INT, source_deck_id STRING, reject_reason STRING, "
                  "fetched_at TIMESTAMP",
    "ingestion_logs": "id BIGINT, source_name STRING, operation STRING, status STRING, decks_processed BIGINT, "
                      "cards_processed BIGINT, errors_count BIGINT, http_429_count BIGINT, duration_seconds DOUBLE, "
                      "message STRING, created_at TIMESTAMP",
}


def open_store(spark: SparkSession, out_dir: str, buckets: int = BUCKETS) -> BucketedTables:
    """The tables that the stream keeps under ``out_dir``."""
    return BucketedTables(spark, f"{out_dir}/tables", SCHEMAS, buckets)


def _resolved(cards: DataFrame, aliases: DataFrame) -> DataFrame:
    return r.backfill_oracle_ids(cards, r.pending_resolutions(cards, aliases)).checkpoint()


def _misses(cards: DataFrame) -> DataFrame:
    """Cards that stayed without oracle id, counted by bucket and name."""
    entries = cards.where("oracle_id is null and name is not null").select("bucket", "deck_id", "name", "qty", "zone")
    return entries.distinct().groupBy("bucket", "name").agg(F.count("*").alias("misses"))


def lay_out(store: BucketedTables, t: Tables, aliases: DataFrame, run_at) -> None:
    """Copy the stored tables into buckets, with their pending card names resolved."""
    bucket = store.bucket_of("source_id", "source_deck_id")
    decks = t.decks.withColumn("bucket", bucket)
    places = decks.groupBy(F.col("id").alias("deck_id")).agg(F.min("bucket").alias("bucket"))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(places, "deck_id", "left").withColumn("bucket", F.coalesce("bucket", F.lit(0)))

    cards = _resolved(placed(t.deck_cards), aliases)
    sites = store.spark.createDataFrame([(job[0],) for job in mg.INGEST_JOBS], "name STRING")
    nothing = store.spark.createDataFrame([], SCHEMAS["versions"])
    store.write(STORED, list(range(store.buckets)),
                {"decks": decks, "deck_cards": cards, "deck_commanders": placed(t.deck_commanders),
                 "versions": nothing, "misses": _misses(cards)},
                {"deck_sources": mg.register_sources(t.deck_sources, sites, run_at),
                 "ingestion_logs": t.ingestion_logs, "quarantine": mg.quarantine(nothing)})


def parsed_versions(responses: DataFrame) -> DataFrame:
    """Deck versions of both sites; those from a page's state are not ``preferred``."""
    payloads = p.moxfield_payloads(responses, require_nonempty=True, dedupe=False)
    api, page = (p.parse_moxfield(payloads.where(F.col("origin") == origin)).withColumn("preferred", F.lit(origin == "api"))
                 for origin in ("api", "html"))
    versions = archidekt_versions(responses).withColumn("preferred", F.lit(True)).unionByName(
        api.unionByName(page).select(*p.CANONICAL_COLUMNS, "raw_deck_id", "preferred"))
    return (versions.dropDuplicates(["source_name", "seq", "idx"])
            .withColumn("key", F.coalesce("source_deck_id", "raw_deck_id")))


def _buckets(rows: DataFrame) -> list[int]:
    return sorted(row["bucket"] for row in rows.select("bucket").distinct().collect())


def apply_batch(store: BucketedTables, aliases: DataFrame, responses: DataFrame, run_at, number: int) -> None:
    """Merge a micro-batch of responses, as load ``number``."""
    sources = store.read_added("deck_sources")
    site = sources.select(F.col("id").alias("source_id"), F.col("name").alias("source_name"))
    parsed = parsed_versions(responses).checkpoint()
    new = (parsed.where("key is not null").join(site, "source_name")
           .withColumn("bucket", store.bucket_of("source_id", "key")).drop("source_id"))

    newest, stored_state = store.newest(), store.newest(up_to=STORED)
    known = store.read("versions", newest, _buckets(new))
    unseen = new.join(known, ["source_name", "seq", "idx"], "left_anti")
    deciding = mg.deciding_versions(known.withColumn("is_new", F.lit(False)).unionByName(
        unseen.withColumn("is_new", F.lit(True)))).checkpoint()
    changed = deciding.where("is_new").select("source_name", "key", "bucket").distinct()
    buckets = _buckets(changed)

    before = {name: store.read(name, stored_state, buckets) for name in ("decks", "deck_cards", "deck_commanders")}
    now = {name: store.read(name, newest, buckets) for name in before}
    latest = mg.latest_versions(deciding.join(changed, ["source_name", "key"], "left_semi"), sources)
    batch = (mg.resolve_batch(latest, before["decks"])
             .withColumn("id", F.coalesce("stored_id", stable_id(F.col("source_id"), F.col("source_deck_id"))))
             .withColumn("bucket", store.bucket_of("source_id", "source_deck_id")).checkpoint())
    others = store.read("decks", newest).join(batch, ["source_id", "source_deck_id"], "left_anti")
    if not mg.check_new_ids(batch, others).isEmpty():
        raise RuntimeError("new deck ids collide with stored ids; re-run with another id seed")

    def replaced(name: str, id_col: str, merged) -> DataFrame:
        """The changed buckets of a table, with the rows of changed decks as ``merged`` gives them."""
        ids = batch.select(F.col("id").alias(id_col), "bucket")
        stored = before[name].drop("bucket").join(ids, id_col, "left_semi")
        return now[name].join(ids, id_col, "left_anti").unionByName(merged(stored).join(ids, id_col))

    first_stored = now["decks"].select("id", F.col("created_at").alias("first_at"))
    decks = (replaced("decks", "id", lambda rows: mg.upsert_decks(rows, batch, run_at)).join(first_stored, "id", "left")
             .withColumn("created_at", F.coalesce("first_at", "created_at")).drop("first_at"))
    cards = _resolved(replaced("deck_cards", "deck_id", lambda rows: mg.replace_deck_cards(rows, batch, run_at)), aliases)
    commanders = replaced("deck_commanders", "deck_id", lambda rows: mg.replace_deck_commanders(rows, batch))
    versions = deciding.where(F.col("bucket").isin(buckets)).drop("is_new")
    runs = mg.summarize_ingest(mg.outcome_rows(batch), responses, run_at)
    store.write(number, buckets,
                {"decks": decks, "deck_cards": cards, "deck_commanders": commanders, "versions": versions,
                 "misses": _misses(cards)},
                {"ingestion_logs": mg.log_rows(store.read_added("ingestion_logs"), runs),
                 "quarantine": mg.quarantine(parsed)})


def unmapped_cards(store: BucketedTables, stored: DataFrame, run_at) -> DataFrame:
    """The unmapped names ``stored`` before the stream, with those of the current cards counted once."""
    misses = store.read("misses").groupBy("name").agg(F.sum("misses").alias("misses"))
    return r.merge_unmapped(stored, misses, run_at)


def stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str, run_at, buckets: int = BUCKETS,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the responses stream to the end and return per-deck totals of the final state.

    Returns ``id, source_id, source_deck_id, card_rows, resolved_rows,
    fetched_at`` for every stored deck.  A run on the same ``out_dir`` goes on
    after the last finished batch; a batch that is replayed changes nothing.
    Read the tables themselves through :func:`open_store` and :func:`unmapped_cards`.
    """
    ensure_checkpoint_dir(spark)
    t = open_tables(spark, tables_dir)
    store = open_store(spark, out_dir, buckets)
    aliases = r.build_alias_table(t.card_catalog).checkpoint()
    if not store.is_finished(STORED):
        lay_out(store, t, aliases, run_at)

    def handle(batch: DataFrame, number: int) -> None:
        if not store.is_finished(number):
            apply_batch(store, aliases, batch, run_at, number)

    run_available(stream_table(spark, tables_dir, "deck_responses", max_files_per_trigger), handle,
                  f"{out_dir}/checkpoint")
    newest = store.newest()
    per_deck = store.read("deck_cards", newest).groupBy(F.col("deck_id").alias("id")).agg(
        F.count(F.lit(1)).alias("card_rows"), F.count("oracle_id").alias("resolved_rows"))
    return (store.read("decks", newest).join(per_deck, "id", "left")
            .select("id", "source_id", "source_deck_id",
                    F.coalesce("card_rows", F.lit(0)).cast("bigint").alias("card_rows"),
                    F.coalesce("resolved_rows", F.lit(0)).cast("bigint").alias("resolved_rows"),
                    "fetched_at"))
