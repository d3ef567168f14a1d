"""Rolling 24-hour count of newly ingested decks, kept current from the decks stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckframe.streaming.sources import run_available, stream_table

_HOUR = 3600


def hourly_buckets(decks: DataFrame) -> DataFrame:
    """Per-hour counts of decks by creation time, in two bucketings.

    ``start`` buckets hold decks created in ``[h, h + 1h)``; ``end`` buckets
    (keyed by ``h``) hold decks created in ``(h, h + 1h]``.  The state is one
    row per hour of the collection, however many decks arrive.
    """
    secs = F.unix_micros("created_at")
    start = F.floor(secs / (_HOUR * 1_000_000)).cast("bigint")
    end = (F.ceil(secs / (_HOUR * 1_000_000)) - 1).cast("bigint")
    d = decks.filter(F.col("created_at").isNotNull())
    both = d.select(F.explode(F.array(
        F.struct(F.lit("start").alias("bucket"), start.alias("hour_index")),
        F.struct(F.lit("end").alias("bucket"), end.alias("hour_index")))).alias("b")).select("b.*")
    return both.groupBy("bucket", "hour_index").agg(F.count(F.lit(1)).alias("n"))


def rolling_counts(buckets: DataFrame) -> DataFrame:
    """Hourly rows from the first to the last creation hour.

    ``new_decks_24h`` counts decks created in ``(h + 1h - 24h, h + 1h]`` and
    ``total_decks`` those created before ``h + 1h``.  The table has one row per
    hour of the collection's span, so its windows are small.
    """
    starts = buckets.filter(F.col("bucket") == "start").select("hour_index", F.col("n").alias("s"))
    ends = buckets.filter(F.col("bucket") == "end").select("hour_index", F.col("n").alias("e"))
    span = starts.agg(F.min("hour_index").alias("lo"), F.max("hour_index").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi")).alias("hour_index"))
    grid = (hours.withColumn("_in", F.lit(True)).join(starts, "hour_index", "full_outer")
            .join(ends, "hour_index", "full_outer"))
    w = Window.orderBy("hour_index")
    out = grid.select(
        "hour_index", "_in",
        F.sum(F.coalesce("e", F.lit(0))).over(w.rangeBetween(-23, 0)).alias("new_decks_24h"),
        F.sum(F.coalesce("s", F.lit(0))).over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("total_decks"))
    return (out.filter(F.col("_in"))
            .select(F.timestamp_seconds(F.col("hour_index") * _HOUR).alias("hour"),
                    F.col("new_decks_24h").cast("bigint"), F.col("total_decks").cast("bigint")))


def stream_health(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Keep the hourly bucket counts current from the decks stream; return the rolling counts.

    The aggregation state lives in the streaming checkpoint under ``out_dir``;
    every micro-batch rewrites the complete (small) bucket table.
    """
    decks = stream_table(spark, tables_dir, "decks").select("created_at")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/buckets")

    run_available(hourly_buckets(decks), publish, f"{out_dir}/checkpoint", "complete")
    return rolling_counts(spark.read.parquet(f"{out_dir}/buckets"))
