"""Deck tables stored in buckets, so that a load rewrites only the buckets it changes.

``<root>/<table>/piece=<load>_<bucket>`` holds a bucket as one load left it, and
``<root>/loads`` has one row per finished load.  Readers take each bucket from
the last finished load that wrote it, in every table at once: a load that is
still running, or that failed, is never seen.  Tables that only grow are stored
whole, in ``piece=<load>``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOADS = "number BIGINT, load STRING, buckets ARRAY<INT>"


class BucketedTables:
    """Tables under ``root``; ``schemas`` gives the columns of each.

    Tables kept in buckets have a column ``bucket``.  Choose ``buckets`` so that
    one bucket of the largest table has some hundred megabytes; the number can't
    change once the tables exist.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str], buckets: int):
        self.spark, self.root, self.schemas, self.buckets = spark, root.rstrip("/"), schemas, buckets

    def bucket_of(self, *key: Column | str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def loads(self) -> DataFrame:
        """Finished loads: their number, name and the buckets they wrote."""
        try:
            return self.spark.read.schema(_LOADS).parquet(f"{self.root}/loads")
        except AnalysisException:
            return self.spark.createDataFrame([], _LOADS)

    def is_finished(self, number: int) -> bool:
        return not self.loads().where(F.col("number") == number).isEmpty()

    def _pieces(self, table: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schemas[table]}, piece STRING").parquet(f"{self.root}/{table}")

    def newest(self, up_to: int | None = None) -> dict[int, str]:
        """Where each bucket lies after the last finished load, or after load ``up_to``."""
        written = self.loads().select("number", "load", F.explode("buckets").alias("bucket"))
        if up_to is not None:
            written = written.where(F.col("number") <= up_to)
        rows = written.groupBy("bucket").agg(F.max_by("load", "number").alias("load")).collect()  # one per bucket
        return {r["bucket"]: f"{r['load']}_{r['bucket']}" for r in rows}

    def read(self, table: str, newest: dict[int, str] | None = None, buckets: list[int] | None = None) -> DataFrame:
        """``table``, or some of its buckets; ``newest`` keeps several reads at one state."""
        newest = self.newest() if newest is None else newest
        pieces = [newest[b] for b in (newest if buckets is None else buckets)]
        return self._pieces(table).where(F.col("piece").isin(pieces)).drop("piece")

    def read_added(self, table: str) -> DataFrame:
        """All rows that finished loads added to a table that only grows."""
        finished = self.loads().select(F.col("load").alias("piece"))
        return self._pieces(table).join(finished, "piece", "left_semi").drop("piece")

    def write(self, number: int, buckets: list[int], replaced: dict[str, DataFrame],
              added: dict[str, DataFrame]) -> None:
        """Finish load ``number``: replace ``buckets`` in some tables and add rows to others, all at once."""
        load = uuid4().hex
        for name, rows in replaced.items():
            (rows.withColumn("piece", F.concat_ws("_", F.lit(load), "bucket")).repartition("piece")
             .write.mode("append").partitionBy("piece").parquet(f"{self.root}/{name}"))
        for name, rows in added.items():
            (rows.withColumn("piece", F.lit(load))
             .write.mode("append").partitionBy("piece").parquet(f"{self.root}/{name}"))
        (self.spark.createDataFrame([(number, load, buckets)], _LOADS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/loads"))
