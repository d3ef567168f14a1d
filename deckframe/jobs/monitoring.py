"""Jobs for alerts, health checks and metric summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckframe.config import DEFAULT_AS_OF
from deckframe.functions.rows import side_by_side
from deckframe.operators import monitor as m
from deckframe.operators.queries import corpus_stats
from deckframe.sources.tables import open_tables


def _stats(t) -> DataFrame:
    return corpus_stats(t.decks, t.deck_cards, t.unmapped_cards)


def error_rate_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      days: int = 7) -> DataFrame:
    """Source and operation pairs with too many errors per run."""
    return m.error_rate_alerts(open_tables(spark, tables_dir).ingestion_logs, as_of, days)


def stale_source_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sources whose last ingestion run is too old."""
    return m.stale_source_alerts(open_tables(spark, tables_dir).ingestion_logs, as_of)


def low_coverage_alert(spark: SparkSession, tables_dir: str, threshold: float = 80.0) -> DataFrame:
    """Warning when too few card rows are resolved."""
    return m.low_coverage_alert(_stats(open_tables(spark, tables_dir)), threshold)


def all_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Every alert in display order."""
    t = open_tables(spark, tables_dir)
    return m.all_alerts(t.ingestion_logs, _stats(t), as_of, days)


def recent_activity(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored decks and those added in the last 24 hours."""
    return m.recent_activity(open_tables(spark, tables_dir).decks, as_of)


def normalization_health(spark: SparkSession, tables_dir: str, min_rate: float = 85.0,
                         max_unmapped: int = 1000) -> DataFrame:
    """Resolver health status."""
    return m.normalization_health(_stats(open_tables(spark, tables_dir)), min_rate, max_unmapped)


def health_rollup(spark: SparkSession, tables_dir: str,
                  thresholds: dict[str, float] | None = None) -> DataFrame:
    """Overall status of every recorded health-check run."""
    return m.health_rollup(open_tables(spark, tables_dir).check_runs, thresholds)


def counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter sums per series."""
    return m.counter_totals(open_tables(spark, tables_dir).metric_events)


def latest_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last gauge value per series."""
    return m.latest_gauges(open_tables(spark, tables_dir).metric_events)


def histogram_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact histogram summaries per series."""
    return m.histogram_summary(open_tables(spark, tables_dir).metric_events)


def approx_histogram_summary(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based histogram summaries per series."""
    return m.approx_histogram_summary(open_tables(spark, tables_dir).metric_events, accuracy)


def span_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and run-counter series of timed spans."""
    return m.span_metrics(open_tables(spark, tables_dir).timed_spans)


def monitoring_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        days: int = 7) -> DataFrame:
    """One status row: corpus statistics, activity, resolver health, checks and alerts."""
    t = open_tables(spark, tables_dir)
    # one aggregate row, read by three branches that prune it differently; computed once and
    # kept as a literal row, so the card table is scanned once instead of once per branch
    computed = _stats(t)
    row = computed.first()
    stats = spark.range(1).select(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name)
                                    for f in computed.schema.fields])
    activity = m.recent_activity(t.decks, as_of).select("decks_last_24h")
    health = m.normalization_health(stats).select("healthy")
    rollup = m.health_rollup(t.check_runs)
    last = rollup.agg(F.max_by("overall", "run_id").alias("last_check_status"))
    alerts = m.all_alerts(t.ingestion_logs, stats, as_of, days).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("severity") == "critical").alias("critical_alerts"))
    return side_by_side(stats, activity, health, last, alerts).select(
        "total_decks", "total_cards", "normalized_cards", "unmapped_unique_names",
        "normalization_percentage", "decks_last_24h", "healthy", "last_check_status", "alerts",
        "critical_alerts")
