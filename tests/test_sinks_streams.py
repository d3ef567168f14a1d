"""Export round trips and streaming jobs equal to their batch answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from deckframe.streaming import discovery as sd
from deckframe.streaming import health as sh

T = dt.datetime(2024, 2, 3, 4, 5, 6, 789012, tzinfo=dt.timezone.utc)


def test_stream_health_equals_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    streamed = sh.stream_health(spark, folder, str(tmp_path / "h"))
    decks = spark.read.parquet(f"{folder}/decks.parquet").filter(F.col("created_at").isNotNull())
    rows = decks.select("created_at").collect()
    times = [r[0].replace(tzinfo=dt.timezone.utc) for r in rows]
    got = {r["hour"].replace(tzinfo=dt.timezone.utc): (r["new_decks_24h"], r["total_decks"]) for r in streamed.collect()}
    lo = min(times).replace(minute=0, second=0, microsecond=0)
    hi = max(times).replace(minute=0, second=0, microsecond=0)
    assert min(got) == lo and max(got) == hi and len(got) == int((hi - lo).total_seconds() // 3600) + 1
    for h in list(got)[::97]:
        end = h + dt.timedelta(hours=1)
        want = (sum(1 for t in times if end - dt.timedelta(hours=24) < t <= end), sum(1 for t in times if t < end))
        assert got[h] == want, h


def test_stream_discovery_equals_batch_and_resumes(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out = str(tmp_path / "d")
    first = {tuple(r) for r in sd.stream_discovery(spark, folder, out).collect()}
    again = {tuple(r) for r in sd.stream_discovery(spark, folder, out).collect()}
    responses = spark.read.parquet(f"{folder}/deck_responses.parquet")
    batch = {tuple(r) for r in sd.discovery_queue(sd.id_states(sd.discovery_events(responses))).collect()}
    assert first == batch == again
