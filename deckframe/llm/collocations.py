"""Mines phrases whose words stand together more often than chance explains.

Every shard of texts gets an index that lists its phrases with their counts,
and the counts are summed across shards.  Most phrases are rare, so this goes
level by level: only phrases whose shorter parts are frequent in the whole
corpus are counted at all.  Shards report hashes, and one shard that has a
frequent phrase then names it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir
from deckframe.llm.phrase_index import PhraseIndex, ShardText
from deckframe.llm.saved import saved
from deckframe.llm.shingles import mix

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# Words of one shard; counting them takes about 100 bytes each.
SHARD_WORDS = 1 << 19
# Bits that remember frequent phrases (4 MB).  More phrases than bits only make counting slower.
FILTER_BITS = 1 << 25
# Bits of a shard's number: Spark's row numbers of up to a million partitions.
SHARD_BITS = 53
SALTS = 8
# Texts that Spark hands to Python at a time.
TEXTS_AT_ONCE = 1000


@contextmanager
def _at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run meanwhile hand so many rows at a time to Python.

    By default it is 10,000, which is all shards of a task: they would be in memory
    together, on both sides.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _index(depth: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, ShardText] = {}

        def finished() -> Iterator[pa.RecordBatch]:
            for lang, shard in shards.items():
                before = shard.preceding(depth)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang]), "n": pa.array([int(np.count_nonzero(before))], pa.int64()),
                    "words": pa.array([shard.words()], pa.list_(pa.binary())),
                    "hashes": pa.array([shard.hashes(lang).view(np.int64)], pa.list_(pa.int64())),
                    "preceding": pa.ListArray.from_arrays(np.array([0, len(before)], np.int32), before)})
            shards.clear()

        for batch in batches:
            for lang, text in zip(*batch.columns):
                shards.setdefault(lang.as_py(), ShardText()).add(text.as_py())
                if sum(map(len, shards.values())) >= SHARD_WORDS:
                    yield from finished()
        yield from finished()
    return index


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[PhraseIndex, dict[str, pa.Scalar]]]:
    """The index of each shard, and the row it comes from."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield PhraseIndex(row["preceding"].values.to_numpy(), _unsigned(row["hashes"])), row


def _unsigned(values: pa.Scalar) -> np.ndarray:
    return values.values.to_numpy().view(np.uint64)


def _test(bits: np.ndarray):
    """Whether ``bits`` holds each hash; true for all hashes of frequent phrases."""
    def frequent(hashes: np.ndarray) -> np.ndarray:
        place = hashes % np.uint64(FILTER_BITS)
        return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return frequent


def _counts(shortest: int, longest: int, shared):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, row in _indexes(batches):
            shard = np.uint64(row["shard"].as_py())
            for _, n, hashes in islice(index.levels(_test(shared.value), shortest - 1), shortest - 1, longest):
                # The least of these numbers picks one of the shards that have a phrase, evenly.
                chance = mix(hashes ^ shard) >> np.uint64(54) << np.uint64(SHARD_BITS)
                yield pa.RecordBatch.from_pydict({"phrase": pa.array(hashes.view(np.int64)), "n": pa.array(n.astype(np.int64)),
                                                  "pick": pa.array((chance | shard).view(np.int64))})
    return counted


def _named(max_words: int, shared):
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, row in _indexes(batches):
            wanted, totals = _unsigned(row["wanted"]), row["totals"].values.to_numpy()
            order = np.argsort(wanted)
            wanted, totals, words = wanted[order], totals[order], row["words"].as_py()
            for length, (rows, _, hashes) in enumerate(islice(index.levels(_test(shared.value), max_words), max_words), 1):
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                asked = wanted[place] == hashes
                phrases = index.phrases(words, rows[asked], length)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([row["lang"].as_py()] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()),
                    "length": pa.array([length] * len(phrases), pa.int32()), "n": pa.array(totals[place[asked]])})
    return named


def _remember(bits: np.ndarray, frequent: DataFrame) -> None:
    """Set the bit of each ``phrase`` hash; at most one row for 64 bits comes to the driver."""
    # The number of bits is a power of two, so a signed remainder agrees with the unsigned one.
    place = F.pmod("phrase", F.lit(FILTER_BITS))
    found = (frequent.select(place.alias("place")).groupBy(F.expr("place div 64").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow())
    bits[found.column("at").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases, and the size of each language.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line
    breaks, and the pieces into words at spaces and tabs.  The first result has
    ``lang, phrase, length, n`` for the phrases of up to ``max_words`` words that occur at
    least ``min_count`` times within pieces, overlaps included.  The second has
    ``lang, total``, the number of all words.  A null language is ``und``, and null
    texts are empty.  Other columns are ignored, and repeated rows count again.

    Phrases are summed by 64-bit hashes: among 10**10 different phrases, the count of one is
    too high with a chance of one in a billion.
    """
    spark = docs.sparkSession
    with _at_once(spark, TEXTS_AT_ONCE):
        shards = saved(docs.where(F.col(text_col).isNotNull())
                       .select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.col(text_col).cast("string"))
                       .mapInArrow(_index(max_words), "lang string, n long, words array<binary>, hashes array<long>, preceding array<int>")
                       .withColumn("shard", F.monotonically_increasing_id()), "phrase_shards")
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    frequent = []
    # Words and pairs are counted together, since most words are frequent in a large corpus.
    # Few phrases remain after three words.
    for shortest, longest in ((1, 2), (3, 3), (4, max_words)):
        if shortest <= max_words:
            shared = spark.sparkContext.broadcast(bits)
            with _at_once(spark, 1):
                counts = (shards.select("shard", "hashes", "preceding")
                          .mapInArrow(_counts(shortest, min(longest, max_words), shared), "phrase long, n long, pick long"))
                frequent.append(saved(counts.groupBy("phrase").agg(F.sum("n").alias("n"), F.min("pick").alias("pick"))
                                      .where(F.col("n") >= min_count), "frequent_phrases"))
            shared.unpersist()
            _remember(bits, frequent[-1])
    asked = (reduce(DataFrame.union, frequent).groupBy(F.expr(f"pick & {(1 << SHARD_BITS) - 1}").alias("shard"))
             .agg(F.collect_list(F.struct("phrase", "n")).alias("asked"))
             .select("shard", F.col("asked.phrase").alias("wanted"), F.col("asked.n").alias("totals")))
    with _at_once(spark, 1):
        phrases = saved(shards.drop("n").join(asked, "shard")
                        .mapInArrow(_named(max_words, spark.sparkContext.broadcast(bits)),
                                    "lang string, phrase string, length int, n long"), "phrases")
    return phrases, shards.groupBy("lang").agg(F.sum("n").alias("total"))


def _in_two(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with every cut ``k`` and the counts ``l, r`` of both parts."""
    cuts = (phrases.where("length > 1").withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - length)")))
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    return cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                      min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    Takes the phrases of :func:`count_phrases` with two words or more.  A phrase that
    occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times among all ``n``
    words, scores ``floor(1000 * a * n / (l * r))``; its weakest cut counts (ties:
    the earliest).  A phrase is left out if a longer one that holds it occurs as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score, then
    ``a``, then phrase.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    phrases, totals = count_phrases(docs, text_col, lang_col, max_words, min_count)
    cuts = _in_two(phrases).withColumnRenamed("n", "a").checkpoint()
    # If any longer phrase is as frequent, so is one with a single word more.
    covered = (cuts.where("k = length - 1 and l = a").select("lang", F.col("left").alias("phrase"))
               .union(cuts.where("k = 1 and r = a").select("lang", F.col("right").alias("phrase"))))
    # Products of two counts may need more than 64 bits.
    wide = lambda name: f"cast({name} as decimal(19,0))"
    score = F.expr(f"({wide('a')} * {wide('total')} * 1000) div ({wide('l')} * {wide('r')})")
    scored = (cuts.join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .join(covered, ["lang", "phrase"], "left_anti")
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no language is sorted in one task.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
