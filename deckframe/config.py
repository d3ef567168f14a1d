"""Session settings, default parameters and output locations."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

UTC = _dt.timezone.utc

# Default as-of time for time-relative reports and merges: the end of the
# collection window of the stored tables.
DEFAULT_AS_OF = _dt.datetime(2024, 7, 1, tzinfo=UTC)
DEFAULT_RUN_AT = DEFAULT_AS_OF
# Default start of a standalone fetch run, used to tell old results from new.
DEFAULT_FETCH_RUN_START = _dt.datetime(2024, 4, 1, tzinfo=UTC)
# Default time the name dictionary was built.
DEFAULT_BUILT_AT = _dt.datetime(2024, 6, 30, tzinfo=UTC)

# Settings a production session should carry; tests build a local session with
# the same values.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Partition sizing for a large cluster (hundreds of executors, tables of many terabytes).  Scan
# splits and post-shuffle partitions aim at about 256 MB, which fits in a task's share of a
# typical executor with room for sorts and hash tables; the shuffle starts wide and adaptive
# execution coalesces it to the advisory size, so small stages do not pay for the width.
# Skewed join partitions over 1 GB (and 5x the median) are split.  Local tests override the
# shuffle width with a few partitions.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
}


def build_session(master: str | None = None, app_name: str = "deckframe",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC; day and month boundaries are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.deckframe.output.dir`` or the session's
    ``spark.checkpoint.dir``; a job never falls back to a machine-local folder.
    """
    for key in ("spark.deckframe.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir (or spark.deckframe.output.dir) to a shared folder")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/deckframe/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/deckframe/_ckpt")
