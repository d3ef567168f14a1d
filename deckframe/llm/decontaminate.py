"""Finds short benchmark items inside long documents.

A benchmark item is small and a document may be huge, so comparing the two
whole sets says little.  The question is how much of the item the document
contains.  Each item is represented by its smallest shingle hashes, as many as
its size class needs for certainty; a document that holds one of them is a
candidate, and the exact share of the item's shingles decides.  Only built-in
expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir
from deckframe.llm.saved import saved

SHINGLE_WORDS = 5
PERCENT = 80
# The shingles of the items are broadcast up to this count (about 40 bytes each).
MAX_BROADCAST_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text.cast("string")), r"[^\p{L}\p{N}]+"), "")


def _hashed_shingles(rows: DataFrame, width: Column) -> DataFrame:
    """``rows`` with ``words`` replaced by one row per run of ``width`` words, hashed as ``shingle``."""
    runs = F.when(F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width))
    window = [F.when(width > k, F.get("words", F.col("at") + k)) for k in range(SHINGLE_WORDS)]
    # Missing words do not change the hash.
    return rows.select("*", F.explode(runs).alias("at")).withColumn("shingle", F.xxhash64(*window)).drop("words", "at")


def item_shingles(items: DataFrame, item_col: str, text_col: str, percent: int) -> DataFrame:
    """``item, width, shingle, n_shingles, in_sketch`` for each distinct shingle of each item.

    Shingles have five words; an item of fewer words is one shingle of that ``width``.

    Items are partitioned by the power of two below their number of shingles.
    In a class of up to ``m`` shingles a document may miss ``m * (100 -
    percent) / 100`` of them, so one more than that many of the smallest
    hashes form the sketch, and a match always hits it.
    """
    words = items.select(F.col(item_col).alias("item"), _words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    hashed = _hashed_shingles(words.withColumn("width", width), F.col("width")).distinct()
    by_item = Window.partitionBy("item")
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    return (hashed.withColumn("n_shingles", F.count("*").over(by_item))
            .withColumn("place", F.row_number().over(by_item.orderBy("shingle")))
            .withColumn("in_sketch",
                        F.col("place") <= F.floor(largest * (100 - percent) / 100) + 1)
            .drop("place"))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    A document contains an item when it has at least ``percent`` % of the
    item's distinct five-word shingles.  Words are runs of letters and digits
    in lower case, so line breaks and punctuation do not hide a passage.  An
    item of fewer than five words is found where these words stand together.
    Null and empty texts match nothing.

    Returns ``<id_col>, <item_col>, matched, n_shingles, containment``, one row
    per pair; rows that repeat a document's identifier count as one document.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    wanted = item_shingles(items, item_col, item_text_col, percent).checkpoint()
    # Nearly always five alone.
    widths = sorted(r["width"] for r in wanted.select("width").distinct().collect()) or [SHINGLE_WORDS]

    def shared(rows: DataFrame, shingles: DataFrame) -> DataFrame:
        """The ``shingles`` of items that the texts of ``rows`` hold."""
        if shingles.count() <= MAX_BROADCAST_SHINGLES:
            shingles = F.broadcast(shingles)
        # One explode hands the words on as a column, so the text is split once per document.
        words = rows.select("id", F.explode(F.array(_words(F.col("text")))).alias("words"))
        own = (_hashed_shingles(words, F.lit(w)).withColumn("width", F.lit(w)) for w in widths)
        return reduce(DataFrame.union, own).join(shingles, ["width", "shingle"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Only documents that hold part of a sketch are compared with whole items.  Few do, and Spark
    # sees that from the size of the saved table, so the texts need no shuffle.
    found = saved(shared(texts, wanted.where("in_sketch")).select("id", "item").distinct(), "leak_candidates")
    holders = found.select(F.col("id").alias("holder")).distinct()
    candidates = found.select(F.col("id").alias("holder"), F.col("item").alias("held"))
    hits = (shared(texts.join(holders, F.col("id").eqNullSafe(F.col("holder")), "left_semi"), wanted)
            .join(candidates, F.col("id").eqNullSafe(F.col("holder")) & F.col("item").eqNullSafe(F.col("held")), "left_semi"))
    pairs = (hits.groupBy("id", "item", "n_shingles").agg(F.size(F.collect_set("shingle")).cast("long").alias("matched"))
             .where(F.col("matched") * 100 >= F.col("n_shingles") * percent))
    return pairs.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "matched",
                        "n_shingles", (F.col("matched") / F.col("n_shingles")).alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", **params) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item.

    Rows are told apart by identifier and text, so rows without identifier are
    judged as well.  Takes the parameters of :func:`contained_items`.
    """
    key = F.struct(F.coalesce(docs[id_col].cast("string"), F.lit("")).alias("id"),
                   F.xxhash64(docs[text_col]).alias("text"))
    keyed = docs.select(key.alias("row_key"), docs[text_col].alias("row_text"))
    found = contained_items(keyed, items, "row_key", "row_text", **params).select("row_key").distinct()
    return docs.join(found, key == found["row_key"], "left_anti")
