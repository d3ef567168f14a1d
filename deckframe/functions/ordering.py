"""Distributed row positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir

_LOCAL_MASK = (1 << 33) - 1


def with_group_position(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                        name: str = "pos") -> DataFrame:
    """Add the 0-based position of each row within its group, in ``order_cols`` order.

    The rows are range-partitioned on (group, order) so one large group is
    spread over many tasks.  Each task numbers its rows; a small table of
    per-(group, partition) counts gives every partition its starting offset.
    The sorted rows are checkpointed to the shared folder so the counts and
    the numbering read exactly the same partitions.  ``order_cols`` must be a
    total order within a group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    gcols = list(group_cols)
    base = df
    if not gcols:
        base = base.withColumn("_grp", F.lit(0))
        gcols = ["_grp"]
    keys = [F.col(c) for c in gcols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    sorted_rows = (base.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    stats = sorted_rows.groupBy(*gcols, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = (sorted_rows.join(stats.select(*gcols, "_pid", "_offset", "_first"), [*gcols, "_pid"])
           .withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_first")))
           .drop("_pid", "_mid", "_offset", "_first"))
    if "_grp" in out.columns:
        out = out.drop("_grp")
    return out


def with_global_position(df: DataFrame, order_cols: list[Column | str], name: str = "pos") -> DataFrame:
    """0-based position of each row in one total order over the whole DataFrame."""
    return with_group_position(df, [], order_cols, name)
