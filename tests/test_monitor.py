"""Alert thresholds, health roll-up and metric summaries."""

from __future__ import annotations

import datetime as dt

from deckframe.operators import monitor as m
from deckframe.operators.queries import corpus_stats, top_cards
from tests.builders import cards, deck_row, decks

AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
LOGS = ("id bigint, source_name string, operation string, status string, decks_processed bigint, "
        "cards_processed bigint, errors_count bigint, http_429_count bigint, duration_seconds double, "
        "message string, created_at timestamp")
EVENTS = "seq bigint, kind string, name string, tags map<string,string>, value double, ts timestamp"


def log(i, source, op, errors, hours_ago):
    return (i, source, op, "success", 1, 1, errors, 0, 1.0, None, AS_OF - dt.timedelta(hours=hours_ago))


def test_error_rate_thresholds(spark):
    rows, i = [], 0
    for source, errs in (("a", [1, 0, 0, 0, 0]), ("b", [1, 0, 0, 0]), ("c", [1, 0]), ("d", [3])):
        for e in errs:
            i += 1
            rows.append(log(i, source, "op", e, 2))
    got = {r["source_name"]: (r["error_rate"], r["severity"])
           for r in m.error_rate_alerts(spark.createDataFrame(rows, LOGS), AS_OF).collect()}
    assert got == {"b": (25.0, "warning"), "c": (50.0, "critical"), "d": (300.0, "critical")}


def test_stale_boundary(spark):
    logs = spark.createDataFrame([log(1, "a", "incremental", 0, 48), log(2, "b", "export", 0, 48.5),
                                  log(3, "c", "discovery", 0, 100)], LOGS)
    got = [(r["source_name"], r["hours_since"]) for r in m.stale_source_alerts(logs, AS_OF).collect()]
    assert got == [("b", 48.5)]


def test_empty_corpus_stats_and_coverage_alert(spark):
    d = decks(spark, [])
    c = cards(spark, [])
    u = spark.createDataFrame([], "name string, frequency bigint, first_seen timestamp, last_seen timestamp")
    stats = corpus_stats(d, c, u)
    assert tuple(stats.first()) == (0, 0, 0, 0, 0.0)
    assert m.low_coverage_alert(stats).count() == 1


def test_top_cards_counts_rows(spark):
    d = decks(spark, [deck_row(1), deck_row(2, fmt="commander")])
    c = cards(spark, [(1, 0, "X", 1, None, "main"), (1, 1, "X", 2, None, "main"), (1, 2, "Y", 1, None, "command"),
                      (2, 0, "X", 5, None, "main")])
    assert [tuple(r) for r in top_cards(c, d).collect()] == [(1, "X", 2, 3)]


def test_histogram_percentile_rule_and_series_keys(spark):
    t = AS_OF
    rows = [(i, "histogram", "h", {"b": "2", "a": "1"}, float(i), t) for i in range(1, 21)]
    rows += [(100, "histogram", "h", {"a": "1", "b": "2"}, float("nan"), t)]
    rows += [(200, "counter", "c", None, 2.0, t), (201, "counter", "c", {}, 3.0, t)]
    rows += [(300, "gauge", "g", None, 1.0, t), (301, "gauge", "g", None, 2.0, t), (302, "gauge", "g", None, 3.0,
                                                                                      t - dt.timedelta(seconds=1))]
    ev = spark.createDataFrame(rows, EVENTS)
    h = m.histogram_summary(ev).first()
    assert (h["series"], h["count"], h["mean"], h["p95"], h["p99"]) == ("h[a=1,b=2]", 20, 10.5, 20.0, 20.0)
    a = m.approx_histogram_summary(ev).first()
    assert (a["p95"], a["p99"]) == (20.0, 20.0)
    assert [tuple(r) for r in m.counter_totals(ev).collect()] == [("c", 5.0, 2)]
    assert m.latest_gauges(ev).first()["value"] == 2.0


def test_span_metrics_replace_status(spark):
    t = AS_OF
    spans = spark.createDataFrame(
        [(1, "fetch", {"status": "pending", "s": "x"}, t, t + dt.timedelta(seconds=2), True),
         (2, "fetch", None, t, t + dt.timedelta(seconds=1), False),
         (3, "fetch", None, t, None, False)],
        "span_id bigint, name string, tags map<string,string>, started_at timestamp, ended_at timestamp, failed boolean")
    got = {r["series"]: (r["kind"], r["count"], r["mean"]) for r in m.span_metrics(spans).collect()}
    assert got == {"fetch.duration_seconds[s=x,status=pending]": ("histogram", 1, 2.0),
                   "fetch.duration_seconds": ("histogram", 1, 1.0),
                   "fetch.total[s=x,status=error]": ("counter", 1, None),
                   "fetch.total[status=success]": ("counter", 1, None)}


def test_health_rollup(spark):
    runs = spark.createDataFrame([(1, "database", 2.5, None), (1, "normalization", 1.0, None),
                                  (2, "database", 0.1, "boom"), (3, "other", 5.0, None)],
                                 "run_id bigint, check_name string, duration_seconds double, error string")
    got = {r["run_id"]: r["overall"] for r in m.health_rollup(runs).collect()}
    assert got == {1: "warning", 2: "unhealthy", 3: "healthy"}
