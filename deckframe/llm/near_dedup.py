"""Near duplicates from an inverted index of MinHash signature coordinates.

Every document is posted under each of its (coordinate, value) pairs.  Two
documents whose signatures agree in enough coordinates are candidates, and a
candidate pair is linked when the full shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckframe.config import ensure_checkpoint_dir
from deckframe.llm.components import connected_components
from deckframe.llm.saved import saved
from deckframe.llm.shingles import mix, shingle_hashes

COORDINATES = 32
# Chance that the signatures of a pair just at the threshold agree too rarely.
MISS_CHANCE = 1e-6


def matches_needed(similarity: float, coordinates: int = COORDINATES,
                   miss_chance: float = MISS_CHANCE) -> int:
    """Largest count that a pair of this similarity reaches but for ``miss_chance``."""
    below, count = 0.0, 0
    while count < coordinates:
        below += comb(coordinates, count) * similarity**count * (1 - similarity)**(coordinates - count)
        if below > miss_chance:
            break
        count += 1
    return max(1, count)


def _signatures(width: int, coordinates: int):
    rng = np.random.Generator(np.random.PCG64(7))
    flip = rng.integers(0, 2**63, coordinates, dtype=np.uint64)
    scale = rng.integers(1, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, mixes, keys = [], [], [], []
            for own in shingle_hashes(batch.column(1).to_pylist(), width):
                counts.append(len(own))
                sums.append(own.sum(dtype=np.uint64))
                mixes.append(mix(own ^ flip[0]).sum(dtype=np.uint64))
                keys.append(np.array([((own ^ f) * s).min() for f, s in zip(flip, scale)])
                            if len(own) else np.zeros(coordinates, dtype=np.uint64))
            signed = lambda values: pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            flat = mix(np.array(keys, dtype=np.uint64).reshape(-1, coordinates) + scale).ravel()
            offsets = np.arange(len(counts) + 1, dtype=np.int32) * coordinates
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), signed(sums), signed(mixes),
                 pa.ListArray.from_arrays(offsets, signed(flat))],
                names=["id", "n", "set_a", "set_b", "keys"])
    return sign


def _sets(width: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a few texts at a time, since a set takes more room than its text
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = [x.view(np.int64) for x in shingle_hashes(part.column(1).to_pylist(), width)]
                offsets = np.cumsum([0] + [len(x) for x in own], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(own))],
                    names=["id", "shingles"])
    return collect


def _similar(width: int, percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [batch.column(i).to_pylist() for i in (0, 1)]
            texts: dict = {}
            for side in (0, 1):
                texts.update(zip(ids[side], batch.column(2 + side).to_pylist()))
            sets = dict(zip(texts, shingle_hashes(list(texts.values()), width)))
            linked = []
            for a, b in zip(*ids):
                one, two = sets[a], sets[b]
                common = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return check


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked when ``100 * common >= percent * union`` holds for
    their sets of ``shingle_words``-word shingles (A-Z in lower case; a shorter
    text is one shingle).  Returns ``<id_col>, n_shingles, component_id, kept``
    for every row: ``component_id`` is the smallest identifier reachable over
    links and that document is kept.  Null and empty texts have no shingles and
    stand alone.  A row without identifier gets no component and is kept.
    Repeated rows get the same answer each.  Other columns are ignored.

    Equal sets count once.  Of a document's coordinate values, those that no
    other document has are dropped, and the most frequent ones are skipped:
    two documents that agree in ``t`` values must also share one outside the
    ``t - 1`` most frequent of either.  Each posting list is first compared
    with one of its members only.  Members that this leaves in different groups
    are posted again under their rarest shingles, which finds every pair that
    may still be linked.  So a large group of copies costs one comparison per
    copy, and no link between different groups is lost.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType
    need = matches_needed(percent / 100)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    long = T.LongType()
    signed = saved(rows.mapInArrow(_signatures(shingle_words, COORDINATES), T.StructType(
        [T.StructField("id", id_type)] + [T.StructField(c, long) for c in ("n", "set_a", "set_b")]
        + [T.StructField("keys", T.ArrayType(long))])), "signatures")

    same_set = ["n", "set_a", "set_b"]
    classes = (signed.where("n > 0 and id is not null").groupBy(*same_set)
               .agg(F.min("id").alias("id")).checkpoint())
    leaders = signed.join(classes.select("id"), "id", "left_semi")
    posts = saved(_rare_postings(leaders, need), "postings")
    texts = saved(rows.join(posts.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]),
                  "posted_texts")

    link = lambda pairs: _linked(pairs, texts, id_type, shingle_words, percent)
    links = link(_pairs_with_pivot(posts, percent)).checkpoint()
    groups = connected_components(links).checkpoint()
    more = link(_pairs_between_groups(posts, texts, groups, shingle_words, percent)).checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.union(more)).checkpoint()

    component = (classes.join(groups, "id", "left")
                 .select(*same_set, F.coalesce("component", "id").alias("component")).checkpoint())
    own = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    own = F.when(F.col("id").isNotNull(), own)
    return (signed.select("id", *same_set).join(component, same_set, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    own.alias("component_id"),
                    F.col("id").eqNullSafe(own).alias("kept")))


def _rare_postings(leaders: DataFrame, need: int) -> DataFrame:
    """``id, n, key``: the postings under which every candidate pair meets."""
    posted = leaders.select("id", "n", F.explode("keys").alias("key"))
    shared = (posted.groupBy("key").agg(F.count("*").alias("posts"), F.min("id").alias("first"),
                                        F.max("id").alias("last"))
              .where("first < last").select("key", "posts").checkpoint())
    ranked = (posted.join(shared, "key").groupBy("id", "n")
              .agg(F.sort_array(F.collect_set(F.struct("posts", "key"))).alias("found"))
              .where(F.size("found") >= need))
    return (ranked.select("id", "n", F.explode(F.expr(f"slice(found, 1, size(found) - {need - 1})"))
                          .alias("found"))
            .select("id", "n", "found.key"))


def _sizes_fit(percent: int, one: str, two: str):
    return F.greatest(one, two) * percent <= F.least(one, two) * 100


def _pairs_with_pivot(posts: DataFrame, percent: int) -> DataFrame:
    pivots = (posts.groupBy("key").agg(F.min(F.struct("id", "n")).alias("pivot"),
                                       F.max("id").alias("last"))
              .where("pivot.id < last")
              .select("key", F.col("pivot.id").alias("other"), F.col("pivot.n").alias("other_n"))
              .checkpoint())
    return (posts.join(pivots, "key").where("id <> other").where(_sizes_fit(percent, "n", "other_n"))
            .select("id", "other").distinct())


def _pairs_between_groups(posts: DataFrame, texts: DataFrame, groups: DataFrame, width: int,
                          percent: int) -> DataFrame:
    """Pairs from different groups whose full sets may still be similar enough.

    Only members of posting lists that span groups take part.  They are posted
    under the rarest of their shingles: similar sets share one of those, early
    enough in both orders that the rest can hold the overlap the threshold asks
    for (Xiao et al., WWW 2008).
    """
    grouped = (posts.join(groups, "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = (grouped.groupBy("key").agg(F.min("component").alias("first"),
                                        F.max("component").alias("last"))
             .where("first < last").select("key").checkpoint())
    open_docs = (grouped.join(mixed, "key", "left_semi").select("id", "n", "component").distinct()
                 .checkpoint())
    id_field = texts.schema["id"]
    sets = saved(texts.join(open_docs, "id", "left_semi").select("id", "text")
                 .mapInArrow(_sets(width), T.StructType(
                     [id_field, T.StructField("shingles", T.ArrayType(T.LongType()))])),
                 "shingles").select("id", F.explode("shingles").alias("shingle"))
    shared = (sets.groupBy("shingle").agg(F.count("*").alias("posts")).where("posts > 1")
              .checkpoint())
    ranked = (sets.join(shared, "shingle").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("posts", "shingle"))).alias("found"))
              .join(open_docs, "id").withColumn("alone", F.expr("n - size(found)")))
    # A similar set can miss at most (100 - percent) % of the shingles.
    first = F.expr(f"cast(n - (n * {percent} + 99) div 100 + 1 - alone as int)")
    early = saved(ranked.where(first > 0)
                  .select("id", "n", "component", "alone",
                          F.posexplode(F.slice("found", F.lit(1), first)).alias("at", "found"))
                  .select("id", "n", "component", F.expr("n - alone - at").alias("left"),
                          F.col("found.shingle").alias("shingle")), "rare_shingles")
    other = early.select("shingle", *[F.col(c).alias(f"other_{c}")
                                      for c in ("id", "n", "component", "left")])
    room = F.least("left", "other_left") * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    return (early.join(other, (early.shingle == other.shingle)
                       & (F.col("component") < F.col("other_component"))
                       & _sizes_fit(percent, "n", "other_n") & room)
            .select("id", F.col("other_id").alias("other")).distinct())


def _linked(pairs: DataFrame, texts: DataFrame, id_type: T.DataType, width: int,
            percent: int) -> DataFrame:
    other = texts.select(F.col("id").alias("other"), F.col("text").alias("other_text"))
    both = pairs.join(texts, "id").join(other, "other").select("id", "other", "text", "other_text")
    return both.mapInArrow(_similar(width, percent), T.StructType(
        [T.StructField("a", id_type), T.StructField("b", id_type)]))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **params) -> DataFrame:
    """``docs`` with one document of every group of near duplicates.

    Takes the parameters of :func:`near_duplicates`.  Rows without identifier stay.
    """
    extra = (near_duplicates(docs, id_col, text_col, **params).where("not kept")
             .select(F.col(id_col)).distinct())
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)
