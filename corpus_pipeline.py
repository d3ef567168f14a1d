"""Cleans a corpus of documents and packs what remains for training.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns what it keeps; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckframe.config import run_dir
from deckframe.llm import decontaminate, exact_dedup, near_dedup, packing, toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not call toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of power-of-two length."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
