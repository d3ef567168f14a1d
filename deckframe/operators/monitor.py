"""Run-log alerts, health checks and metric-series summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckframe.functions.ordering import with_group_position
from deckframe.functions.series import series_key


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _days_before(as_of, days: float) -> Column:
    return _ts(as_of) - F.make_dt_interval(secs=F.lit(float(days) * 86400.0))


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 3.6e9


def error_rate_alerts(logs: DataFrame, as_of, days: int = 7, warn_above: float = 20.0,
                      critical_from: float = 50.0) -> DataFrame:
    """Source and operation pairs whose errors per run over the last days exceed 20%.

    The rate is errors per run and can pass 100%.
    """
    recent = logs.filter(F.col("created_at") > _days_before(as_of, days))
    agg = recent.groupBy("source_name", "operation").agg(
        F.coalesce(F.sum("errors_count"), F.lit(0)).cast("bigint").alias("total_errors"),
        F.count(F.lit(1)).alias("total_runs"))
    rate = F.col("total_errors").cast("double") / F.col("total_runs") * 100
    return (agg.withColumn("error_rate", rate)
            .filter((F.col("total_errors") > 0) & (F.col("error_rate") > warn_above))
            .withColumn("severity", F.when(F.col("error_rate") < critical_from, F.lit("warning"))
                        .otherwise(F.lit("critical"))))


def stale_source_alerts(logs: DataFrame, as_of, max_hours: float = 48.0,
                        operations: tuple[str, ...] = ("incremental", "export")) -> DataFrame:
    """Sources whose latest ingestion run, of any status, is more than 48 hours old."""
    last = (logs.filter(F.col("operation").isin(list(operations)))
            .groupBy("source_name").agg(F.max("created_at").alias("last_run")))
    return (last.withColumn("hours_since", _hours_between(_ts(as_of), F.col("last_run")))
            .filter(F.col("hours_since") > max_hours)
            .withColumn("severity", F.lit("warning")))


def low_coverage_alert(stats: DataFrame, threshold: float = 80.0) -> DataFrame:
    """A warning row when under ``threshold`` percent of card rows are resolved."""
    return (stats.filter(F.col("normalization_percentage") < threshold)
            .select("normalization_percentage", F.lit("warning").alias("severity")))


def all_alerts(logs: DataFrame, stats: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Error-rate, staleness and coverage alerts in that order.

    Columns ``ord, type, severity, message, details``; ``details`` is a JSON
    object of the alert's values.
    """
    err = error_rate_alerts(logs, as_of, days).select(
        F.lit(0).alias("_sec"), F.col("source_name").alias("_k1"), F.col("operation").alias("_k2"),
        F.lit("high_error_rate").alias("type"), "severity",
        F.format_string("%s.%s has %.1f%% error rate", "source_name", "operation", "error_rate")
        .alias("message"),
        F.to_json(F.struct("source_name", "operation", "total_errors", "total_runs", "error_rate"))
        .alias("details"))
    stale = stale_source_alerts(logs, as_of).select(
        F.lit(1).alias("_sec"), F.col("source_name").alias("_k1"), F.lit("").alias("_k2"),
        F.lit("stale_data").alias("type"), "severity",
        F.format_string("%s hasn't run successfully in %.1f hours", "source_name", "hours_since")
        .alias("message"),
        F.to_json(F.struct("source_name", F.col("last_run").cast("string").alias("last_run"),
                           "hours_since")).alias("details"))
    cov = low_coverage_alert(stats).select(
        F.lit(2).alias("_sec"), F.lit("").alias("_k1"), F.lit("").alias("_k2"),
        F.lit("low_normalization").alias("type"), "severity",
        F.format_string("Card normalization rate is %.1f%% (target: >90%%)",
                        "normalization_percentage").alias("message"),
        F.to_json(F.struct("normalization_percentage")).alias("details"))
    alerts = err.unionByName(stale).unionByName(cov)
    # the alert list is bounded by the number of source/operation pairs
    w = Window.orderBy("_sec", "_k1", "_k2")
    return alerts.select((F.row_number().over(w) - 1).cast("int").alias("ord"), "type", "severity",
                         "message", "details")


def recent_activity(decks: DataFrame, as_of, hours: float = 24.0) -> DataFrame:
    """All stored decks and those first ingested in the 24 hours before ``as_of``."""
    since = _ts(as_of) - F.make_dt_interval(secs=F.lit(hours * 3600.0))
    return decks.agg(F.count(F.lit(1)).alias("total_decks"),
                     F.count_if(F.col("created_at") > since).alias("decks_last_24h"))


def normalization_health(stats: DataFrame, min_rate: float = 85.0,
                         max_unmapped: int = 1000) -> DataFrame:
    """Resolver health from the resolved share and the number of unmapped names."""
    return stats.select(
        F.col("normalization_percentage").alias("normalization_rate"),
        F.col("unmapped_unique_names").alias("unmapped_cards"),
        ((F.col("normalization_percentage") > min_rate)
         & (F.col("unmapped_unique_names") < max_unmapped)).alias("healthy"))


# Slow-check thresholds in seconds per check name; other checks use the default.
CHECK_THRESHOLDS = {"database": 2.0, "normalization": 3.0}
DEFAULT_CHECK_THRESHOLD = 5.0


def rate_checks(check_runs: DataFrame, thresholds: dict[str, float] | None = None,
                default: float = DEFAULT_CHECK_THRESHOLD) -> DataFrame:
    """Status of every recorded check: ``error``, ``warning`` (slow) or ``healthy``."""
    table = thresholds if thresholds is not None else CHECK_THRESHOLDS
    pairs = []
    for name, secs in table.items():
        pairs += [F.lit(name), F.lit(float(secs))]
    limit = F.coalesce(F.element_at(F.create_map(*pairs), F.col("check_name")), F.lit(float(default))) \
        if pairs else F.lit(float(default))
    runs = check_runs.dropDuplicates(["run_id", "check_name"])
    return runs.withColumn(
        "status", F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(F.col("duration_seconds") > limit, F.lit("warning")).otherwise(F.lit("healthy")))


def health_rollup(check_runs: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Overall status per check run: ``unhealthy`` if any check threw, else the worst."""
    rated = rate_checks(check_runs, thresholds)
    agg = rated.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "warning").alias("warnings"))
    overall = (F.when(F.col("errors") > 0, F.lit("unhealthy"))
               .when(F.col("warnings") > 0, F.lit("warning")).otherwise(F.lit("healthy")))
    return agg.select("run_id", overall.alias("overall"), "checks", "errors", "warnings")


def counter_totals(events: DataFrame) -> DataFrame:
    """Sum of counter events per series (tags sorted by key)."""
    rows = events.filter(F.col("kind") == "counter").select(
        series_key("name", "tags").alias("series"), "value")
    return rows.groupBy("series").agg(F.sum("value").alias("total"),
                                      F.count(F.lit(1)).alias("events"))


def latest_gauges(events: DataFrame) -> DataFrame:
    """The last value of each gauge series (greatest ``ts``, then ``seq``)."""
    rows = events.filter(F.col("kind") == "gauge").select(
        series_key("name", "tags").alias("series"), "value", "ts", "seq")
    return (rows.groupBy("series")
            .agg(F.max_by(F.struct("value", "ts"), F.struct("ts", "seq")).alias("_l"))
            .select("series", "_l.value", "_l.ts"))


PERCENTILES = {"p95": 0.95, "p99": 0.99}


def _index(n: Column, p: float) -> Column:
    """Zero-based sample index of a percentile: ``min(floor(n * p), n - 1)``."""
    return F.least(F.floor(n.cast("double") * F.lit(p)), n - 1)


def summarize_samples(samples: DataFrame, percentiles: dict[str, float] | None = None) -> DataFrame:
    """Exact count, min, max, mean and percentiles of ``(series, value)`` samples.

    A percentile is the sorted sample at index ``min(floor(n * p), n - 1)``.
    The samples are range-partitioned on (series, value), so even a series
    holding most of the rows is sorted by many tasks; only the wanted ranks
    are kept.
    """
    pct = percentiles or PERCENTILES
    stats = samples.groupBy("series").agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"))
    ranked = with_group_position(samples.select("series", "value"), ["series"], ["value"], "_rank")
    targets = stats.select("series", *[_index(F.col("count"), p).alias(f"_i_{k}") for k, p in pct.items()])
    hit = reduce(lambda x, y: x | y, [F.col("_rank") == F.col(f"_i_{k}") for k in pct])
    wanted = ranked.join(targets, "series").filter(hit)
    picked = wanted.groupBy("series").agg(*[
        F.max(F.when(F.col("_rank") == F.col(f"_i_{k}"), F.col("value"))).alias(k) for k in pct])
    return stats.join(picked, "series", "left")


def histogram_samples(events: DataFrame) -> DataFrame:
    """Histogram samples keyed by series; NaN values are ignored."""
    return events.filter((F.col("kind") == "histogram") & ~F.isnan("value")).select(
        series_key("name", "tags").alias("series"), "value")


def histogram_summary(events: DataFrame) -> DataFrame:
    """Exact per-series summary of histogram samples."""
    return summarize_samples(histogram_samples(events)).select(
        "series", "count", "min", "max", "mean", "p95", "p99")


def approx_histogram_summary(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-series summary with sketch percentiles for very large series.

    ``percentile_approx`` merges per-task sketches, so no series is ever
    sorted; its rank error is at most ``n / accuracy``.  The percentage is
    nudged up by a tiny amount so that, where the sketch is exact, it picks
    the same sample as ``min(floor(n * p), n - 1)``.
    """
    s = histogram_samples(events)
    nudge = 1e-9
    return s.groupBy("series").agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", F.lit(min(0.95 + nudge, 1.0)), accuracy).alias("p95"),
        F.percentile_approx("value", F.lit(min(0.99 + nudge, 1.0)), accuracy).alias("p99"))


def span_events(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Duration samples and run counters derived from finished timed spans.

    Each span gives one sample of ``<name>.duration_seconds`` with its tags,
    and adds 1 to ``<name>.total`` whose ``status`` tag is set to ``error`` or
    ``success`` (replacing any status it had).
    """
    done = spans.filter(F.col("ended_at").isNotNull())
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / 1e6
    samples = done.select(series_key(F.concat(F.col("name"), F.lit(".duration_seconds")), F.col("tags"))
                          .alias("series"), seconds.alias("value"))
    tags = F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>"))
    status = F.when(F.col("failed"), F.lit("error")).otherwise(F.lit("success"))
    counter_tags = F.map_concat(F.map_filter(tags, lambda k, v: k != "status"),
                                F.create_map(F.lit("status"), status))
    counters = done.select(series_key(F.concat(F.col("name"), F.lit(".total")), counter_tags)
                           .alias("series"), F.lit(1.0).alias("value"))
    return samples, counters


def span_metrics(spans: DataFrame) -> DataFrame:
    """Duration series (count, mean, p95) and run counters per span name and tags."""
    samples, counters = span_events(spans)
    hist = summarize_samples(samples, {"p95": 0.95}).select(
        "series", F.lit("histogram").alias("kind"), "count", "mean", "p95")
    cnt = counters.groupBy("series").agg(F.count(F.lit(1)).alias("count")).select(
        "series", F.lit("counter").alias("kind"), "count", F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("p95"))
    return hist.unionByName(cnt)
