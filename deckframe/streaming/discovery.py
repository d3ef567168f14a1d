"""A deduplicated queue of discovered public deck ids, kept from the responses stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckframe.functions.jsonx import is_object
from deckframe.functions.jsonx import json_text
from deckframe.operators.extract import SEARCH_JSON_SCHEMA, browse_tokens
from deckframe.sources.responses import ok_status
from deckframe.streaming.sources import run_available, stream_table


def discovery_events(responses: DataFrame, source: str = "moxfield") -> DataFrame:
    """``(deck_id, seen_at, fetched)`` events from landed responses (batch or stream).

    Search pages give sightings; a successful deck request marks its id as
    fetched.  Repeated landings give repeated events, which the per-id
    aggregate absorbs, so no de-duplication state is kept.
    """
    r = responses.filter((F.col("source_name") == source) & ok_status())
    api = (r.filter((F.col("kind") == "search_json") & is_object(F.col("body")))
           .select("fetched_at", F.explode(F.from_json("body", SEARCH_JSON_SCHEMA)["data"]).alias("d"))
           .filter((json_text(F.col("d.publicId")) != "") & (F.col("d.visibility") == "public"))
           .select(json_text(F.col("d.publicId")).alias("deck_id"), F.col("fetched_at").alias("seen_at")))
    browse = (r.filter(F.col("kind") == "browse_html")
              .select("fetched_at", F.explode(browse_tokens(F.col("body"))).alias("deck_id"))
              .filter(F.length("deck_id") > 5)
              .select("deck_id", F.col("fetched_at").alias("seen_at")))
    seen = api.unionByName(browse).withColumn("fetched", F.lit(False))
    fetched = (r.filter(F.col("kind").isin("deck_json", "deck_html") & F.col("deck_id").isNotNull())
               .select("deck_id", F.lit(None).cast("timestamp").alias("seen_at"), F.lit(True).alias("fetched")))
    return seen.unionByName(fetched)


def id_states(events: DataFrame) -> DataFrame:
    """Per id: earliest sighting and whether it was ever fetched."""
    return events.groupBy("deck_id").agg(F.min("seen_at").alias("first_seen"),
                                         F.max("fetched").alias("fetched"))


def discovery_queue(states: DataFrame) -> DataFrame:
    """Ids that were seen on a search page and not fetched."""
    return (states.filter(F.col("first_seen").isNotNull() & ~F.col("fetched"))
            .select("deck_id", "first_seen"))


def stream_discovery(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Keep per-id states current from the responses stream; return the pending queue.

    Streaming state holds one row per discovered id (the queue plus fetched
    ids, so a later sighting of a fetched id stays excluded); each micro-batch
    rewrites the complete state table under ``out_dir``.
    """
    responses = stream_table(spark, tables_dir, "deck_responses").select(
        "source_name", "kind", "deck_id", "http_status", "body", "fetched_at")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/id_states")

    run_available(id_states(discovery_events(responses)), publish, f"{out_dir}/checkpoint", "complete")
    return discovery_queue(spark.read.parquet(f"{out_dir}/id_states"))
