"""Groups spelling variants of the words of a corpus.

Two spellings that differ by one character have nearly the same letters.  A
word's letters with their repeats form a binary vector, and one edit changes at
most two of its places.  The places are dealt into parts; leaving out every two
parts in turn gives signatures of which two such words share at least one
(PartEnum: Arasu, Ganti and Kaushik, VLDB 2006).  So an equi-join on signatures
finds every pair, and the edit distance decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckframe.config import ensure_checkpoint_dir
from deckframe.llm.exact_dedup import lower_ascii
from deckframe.llm.saved import saved

LETTER = "[A-Za-zÀ-ÿ]"
PARTS = 7
MIN_LETTERS = 6
MIN_COUNT = 5
# How many times more often than a variant its form must occur.
FORM_RATIO = 5


def signatures(word: str, parts: int = PARTS) -> list[int]:
    """Hashes of which two words share at least one if one edit separates them.

    A replaced letter changes two places of vectors of equal size, an inserted
    or deleted one changes one place and the size by one.  The size is part of
    each signature, so only words of fitting length meet.
    """
    places: list[list[str]] = [[] for _ in range(parts)]
    for letter, count in Counter(word).items():
        for repeat in range(count):
            place = f"{letter}{repeat}"
            places[crc32(place.encode()) % parts].append(place)
    texts = ["".join(sorted(p)) for p in places]
    sizes = [(left_out, size) for count, lengths in ((1, (len(word), len(word) + 1)), (2, (len(word),)))
             for left_out in combinations(range(parts), count) for size in lengths]
    keep = lambda left_out: "|".join("" if i in left_out else t for i, t in enumerate(texts))
    return [xxhash.xxh3_64_intdigest(f"{left_out}{size}{keep(left_out)}") - (1 << 63) for left_out, size in sizes]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", typo_every: int | None = None,
                min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the runs of letters of all texts, with A-Z in lower case, and how often each occurs.

    With ``typo_every`` one in so many occurrences loses a letter, chosen by a
    checksum of identifier and word, to measure how well variants are found.
    """
    long_run = f"({LETTER}{{{min_letters},}})"
    runs = (docs.select(F.col(id_col).cast("string").alias("id"),
                        F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(long_run))).alias("run"))
            .select("id", lower_ascii(F.col("run")).alias("word")))
    word: Column = F.col("word")
    if typo_every:
        check = F.crc32(F.concat(F.coalesce("id", F.lit("")), F.lit(":"), "word").cast("binary"))
        runs = runs.select("word", check.alias("check"))
        word = F.when(F.col("check") % typo_every == 0,
                      F.expr("overlay(word placing '' from cast(check % length(word) as int) + 1 for 1)")).otherwise(word)
    return (runs.groupBy(word.alias("word")).agg(F.count("*").alias("n"))
            .where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """``word, near, near_n``: all ordered pairs of ``words(word, n)`` with an edit distance of one."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([signatures(w, parts) for w in batch])

    posted = saved(words.select("word", "n", F.explode(signed("word")).alias("signature")), "spelling_signatures")
    other = posted.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    return (posted.join(other, (posted.signature == other.signature) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "near", "near_n").distinct())


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``, the last word that forms lead to.

    A form is more frequent than its variant, so there are no circles, and each
    pass doubles the distance covered.
    """
    led = words.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = led.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                        F.col("next").isNotNull().alias("moved")).checkpoint()
        led = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return words.join(led, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame, ratio: int = FORM_RATIO, parts: int = PARTS) -> DataFrame:
    """The common spelling that each word of ``words(word, n)`` is a variant of.

    Near words differ by one inserted, deleted or replaced character.  The most
    frequent near word (ties: the smallest) is the word's ``form`` if it occurs
    at least ``ratio`` times as often.  Returns ``word, form, root, n, n_near,
    form_n``: ``root`` is reached by going from form to form, ``n_near`` counts
    near words, and ``form`` and ``form_n`` are null for words without a form.
    Words must be distinct and not null.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = saved(words.select("word", F.col("n").cast("long").alias("n")), "words")
    best = (near_words(words, parts).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = (words.join(best, "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(frequent, F.col("best.near")).alias("form"),
                      F.when(frequent, -F.col("best.minus_n")).alias("form_n")).checkpoint())
    return _with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
