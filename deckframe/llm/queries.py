"""Runs the operators over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckframe.config import shared_dir
from deckframe.llm import (archives, chat_format, collocations, decontaminate, exact_dedup, near_dedup, packing,
                           page_text, spelling, token_counts, toxicity, url_filter)

# Domains that are kept out as a whole, and the parts of them that are let in.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# One in so many words loses a letter, so that there are known variants to find.
TYPO_EVERY = 199


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3,
                                      percent=85)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    pages = _table(spark, tables_dir, "pages")
    records = archives.read_archives(archives.write_archives(pages), shared_dir(spark),
                                     with_payload=False)
    return records.select(F.expr("try_cast(page as bigint)").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type",
                          F.expr("try_cast(refers_to as bigint)").alias("refers_to"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.train(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return chat_format.rotate_perspectives(_table(spark, tables_dir, "conversations"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(_table(spark, tables_dir, "pages"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences of all documents, by checksum."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), with_ids=False)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each text, the one with the largest identifier."""
    return exact_dedup.mark_copies(_table(spark, tables_dir, "documents"), keep="largest")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontaminate.contained_items(_table(spark, tables_dir, "documents"),
                                         _table(spark, tables_dir, "benchmark"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common spelling behind each rare one."""
    words = spelling.count_words(_table(spark, tables_dir, "documents"), typo_every=TYPO_EVERY)
    return spelling.group_variants(words)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by their addresses alone."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules=SITE_RULES)
