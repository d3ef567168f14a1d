"""Exact duplicates by sorting content.

Rows are range-partitioned by their normalised text with sampled splitters and
sorted there, so equal texts end up next to each other, where whole texts are
compared.  Nothing but built-in expressions runs on the main path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A text with at least this many copies is spread over several sort partitions.
HOT_COPIES = 1000
# At most this many texts are spread; the rest stay whole, which is only slower.
MAX_HOT_TEXTS = 1000
SALTS = 64
# Leading characters that the sampled splitters compare before the text's hash.
SPLITTER_CHARS = 32


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` would also change letters such as É.  In percent-encoded form
    those letters are hexadecimal digits, whose case has no meaning, so there
    ``lower`` touches A-Z only.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.url_decode(F.lower(F.url_encode(text))))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest", carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs`` that says which row of its equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty.  ``keep`` names the identifier that stays, ``smallest`` or
    ``largest``.  Exactly one row per text is kept: null identifiers lose
    against others, and of rows that repeat identifier and text one stays.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256`` and, if
    ``carry`` names columns of ``docs``, a struct ``row`` with them.  Other
    columns of ``docs`` are ignored, whatever their names.

    A text with ``HOT_COPIES`` copies or more is sorted in ``SALTS`` parts, and
    its totals come from sums made before the shuffle.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.xxhash64(F.lower(text)).alias("loose"),
                       *([F.struct(*carry).alias("row")] if carry else []))

    # Equal texts have equal loose hashes, so counting those finds every hot text.
    hot = (rows.groupBy("loose").agg(F.count("*").alias("copies"))
           .where(F.col("copies") >= HOT_COPIES)
           .orderBy(F.desc("copies"), "loose").limit(MAX_HOT_TEXTS)
           .select("loose", F.lit(True).alias("hot")))
    best = F.min("id") if keep == "smallest" else F.max("id")
    totals = (rows.select("id", "text", "loose").join(F.broadcast(hot), "loose")
              .groupBy(lower_ascii(F.col("text")).alias("norm"))
              .agg(best.alias("hot_id"), F.count("*").alias("hot_size"))
              .select(F.sha2("norm", 256).alias("text_sha256"), "hot_id", "hot_size"))

    salted = (rows.join(F.broadcast(hot), "loose", "left")
              .withColumn("norm", lower_ascii(F.col("text")))
              .withColumn("head", F.substring("norm", 1, SPLITTER_CHARS))
              .withColumn("hash", F.xxhash64("norm"))
              .withColumn("salt", F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(SALTS)))
                          .otherwise(F.lit(0)))
              .drop("text", "loose", "hot"))
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")
    # The range partitioning keeps equal keys together, so the windows need no further shuffle.
    equal = Window.partitionBy("head", "hash", "salt", "norm").orderBy(order)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (salted.repartitionByRange(width, "head", "hash", "salt")
              .withColumn("place", F.row_number().over(equal))
              .withColumn("part_id", F.first("id").over(whole))
              .withColumn("part_size", F.count("*").over(whole))
              .withColumn("text_sha256", F.sha2("norm", 256))
              .drop("norm", "head", "hash", "salt")
              .join(F.broadcast(totals), "text_sha256", "left"))
    is_hot = F.col("hot_size").isNotNull()
    keep_id = F.when(is_hot, F.col("hot_id")).otherwise(F.col("part_id"))
    return marked.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("hot_size", "part_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256", *(["row"] if carry else []))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` without exact copies, with all their columns."""
    marked = mark_copies(docs, id_col, text_col, keep, carry=docs.columns)
    return marked.where("kept").select("row.*")
