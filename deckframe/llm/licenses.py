"""Licences of files: by similarity to known texts, else from the nearest folder above."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir
from deckframe.llm.known_licenses import NOTICES, known_texts

LICENSE_FILE = r"(?i)^(licen[cs]e|copying)(\.\w+)?$"
MIN_COSINE = 0.6
# The comments that a file starts with, after an interpreter line or the like.
HEADER = (r"(?s)^[\s\x{FEFF}]*+(?:#![^\n]*+\s*+)?(?:<\?[^\n]*+\s*+)?"
          r"((?:(?:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?'''|\(\*.*?\*\)|\{-.*?-\}"
          r"|(?://|#|--|;|%|!|\.\.|dnl\b|rem\b|REM\b)[^\n]*+)\s*+)++)")
# Paragraphs end at lines without a word; those of a header that say nothing of these describe the file.
PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
# Who holds the rights is no part of the terms.
HOLDERS = r"(?im)^[^\p{L}\n]*+(?:copyright\b(?! (?:holder|owner|notice))|\(c\)|©|all rights reserved)[^\n]*+"
LEGAL = r"(?i)licen[cs]e|copyright|permi(?:t|ssion)|warrant|redistribut"


def _terms(texts: DataFrame) -> DataFrame:
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    return (texts.select("key", F.explode(words).alias("term")).groupBy("key", "term")
            .agg(F.count("*").alias("times")))


def _blocks(path: Column, text: Column) -> Column:
    """What is compared as a whole: all of a licence file, the legal paragraphs of another file's header."""
    paragraphs = F.filter(F.split(F.regexp_extract(text, HEADER, 1), PARAGRAPH_END), lambda x: x.rlike(LEGAL))
    header = F.when(F.size(paragraphs) > 0, F.array_join(paragraphs, "\n"))
    is_license = F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENSE_FILE)
    return F.regexp_replace(F.when(is_license, text).otherwise(header), HOLDERS, "")


def _best_licenses(texts: DataFrame, known: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """``key, found(license, cosine)`` for the ``key, text`` that resemble a ``license, text`` of ``known``."""
    spark = texts.sparkSession
    rarest = F.log(F.lit(1.0 + len({license for license, _ in known})))
    names = F.broadcast(spark.createDataFrame([(i, license) for i, (license, _) in enumerate(known)],
                                              "key int, license string"))
    terms = _terms(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(known)], "key int, text string"))
    weight = (terms.join(names, "key").groupBy("term")
              .agg((rarest - F.log(F.countDistinct("license"))).alias("idf")))
    weighed = terms.join(weight, "term").withColumn("w", F.col("times") * F.col("idf"))
    norms = weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    # Per term its weight and its share in each known text.
    index = (weighed.join(norms, "key").join(names, "key").groupBy("term", "idf")
             .agg(F.collect_list(F.struct("key", "license", (F.col("w") / F.col("norm")).alias("v"))).alias("known"))
             .checkpoint())
    # One more product per term, that with itself, gives the length of the compared vector.
    itself = F.array(F.expr("named_struct('key', -1, 'license', cast(null as string), 'v', cast(null as double))"))
    products = (_terms(texts).join(F.broadcast(index), "term", "left")
                .select(F.col("key").alias("text_key"), (F.col("times") * F.coalesce("idf", rarest)).alias("w"),
                        F.explode(F.concat(itself, F.coalesce("known", F.array()))).alias("one"))
                .groupBy("text_key", "one.key", "one.license")
                .agg(F.sum(F.col("w") * F.coalesce("one.v", "w")).alias("product")))
    length = F.sqrt(F.max(F.when(F.col("key") == -1, F.col("product"))))
    best = F.min(F.when(F.col("key") >= 0, F.struct((-F.round("product", 9)).alias("less"), "license")))
    return (products.groupBy(F.col("text_key").alias("key")).agg(length.alias("length"), best.alias("best"))
            .select("key", F.struct("best.license", F.round(-F.col("best.less") / F.col("length"), 9).alias("cosine"))
                    .alias("found"))
            .where(F.col("found.cosine") >= min_cosine))


def scan_licenses(files: DataFrame, notices: dict[str, str] | None = None,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path, license, cosine, inherited_from`` for every file of ``files(path, text)``.

    A licence file (``LICENSE``, ``COPYING``) is compared as a whole with the known
    full texts, headers and notices by the cosine of their TF-IDF vectors, and so
    are the legal paragraphs in the comments that start any other file.  Where
    that finds nothing, each line that speaks of a licence is compared with the
    short notices.  ``notices``, if given, replace all known texts.  A file takes the best licence from ``min_cosine`` on
    (ties: first identifier).  A file without one inherits from the licence file
    in the nearest folder at or above its own, named in ``inherited_from``; if that
    one is not recognised, nothing is inherited, and licence files never inherit.
    Otherwise ``license`` is null.  Null texts have no notice, null paths inherit
    nothing, and repeated rows stay.

    Aggregates are checkpointed before they join files or folders, so adaptive
    execution can split a line or folder that a large share of files have.
    """
    ensure_checkpoint_dir(files.sparkSession)
    lines_known = list((notices or NOTICES).items())
    blocks_known = lines_known if notices else known_texts()
    lines = F.filter(F.split("text", r"\n"), lambda x: F.lower(x).rlike("licen[cs]e"))
    block = _blocks(F.col("path"), F.col("text"))
    part = lambda text, whole: F.struct(text.alias("text"), F.lit(whole).alias("whole"))
    spoken = (files.select("path", F.explode(F.concat(
        F.transform(F.array_compact(F.array(block)), lambda x: part(x, True)),
        F.transform(F.coalesce(lines, F.array()), lambda x: part(x, False)))).alias("part"))
        .select("path", "part.whole", "part.text", F.sha2("part.text", 256).alias("key")))
    # Equal texts are compared once, however many files carry them.
    texts = spoken.select("whole", "key", "text").distinct()
    licenses = (_best_licenses(texts.where("whole"), blocks_known, min_cosine).withColumn("whole", F.lit(True))
                .unionByName(_best_licenses(texts.where("not whole"), lines_known, min_cosine)
                             .withColumn("whole", F.lit(False))).checkpoint())
    best = F.struct(~F.col("whole"), -F.col("found.cosine"), "found.license")
    own = (spoken.select("path", "whole", "key").join(licenses, ["whole", "key"]).groupBy("path")
           .agg(F.min_by("found", best).alias("found")).checkpoint())

    folder, name = F.regexp_extract("path", r"^(.*/)?[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    # A licence file that is not recognised still governs its folder; a recognised one beside it goes first.
    folders = (files.where(name.rlike(LICENSE_FILE)).select("path").distinct().join(own, "path", "left")
               .groupBy(folder.alias("folder"))
               .agg(F.min(F.struct(F.col("found").isNull().alias("unknown"), "path", "found")).alias("above")).checkpoint())
    places = files.select(folder.alias("own_folder")).where("own_folder is not null").distinct()
    parts = F.split("own_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))))
    nearest = (places.select("own_folder", F.explode(F.array_distinct(above)).alias("folder"))
               .join(folders, "folder").groupBy("own_folder")
               .agg(F.max_by("above", F.length("folder")).alias("above")).checkpoint())
    inherits = F.col("found").isNull() & F.col("above.found").isNotNull() & ~name.rlike(LICENSE_FILE)
    inherited = lambda value: F.when(inherits, value)
    return (files.select("path", folder.alias("own_folder")).join(own, "path", "left")
            .join(nearest, "own_folder", "left")
            .select("path", F.coalesce("found.license", inherited(F.col("above.found.license"))).alias("license"),
                    F.coalesce("found.cosine", inherited(F.col("above.found.cosine"))).alias("cosine"),
                    inherited(F.col("above.path")).alias("inherited_from")))
