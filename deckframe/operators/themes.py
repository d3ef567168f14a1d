"""Groups decks into themes by the cards they play (k-means on TF-IDF vectors).

The decks stay where they are: every pass sends the centres to the tasks and
brings back one sum per theme and card, so what moves is bounded by the card
catalog and not by the number of decks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.functions.ordering import with_global_position
from deckframe.operators.similarity import tfidf_vectors

# Distances that differ by less count as equal.
TOLERANCE = 1e-6


def _vectors(deck_cards: DataFrame, max_df: float) -> tuple[DataFrame, DataFrame]:
    """``deck_id, places, weights`` per deck, and ``place, card`` for each card."""
    entries = tfidf_vectors(deck_cards, max_df).checkpoint()
    cards = with_global_position(entries.select("card").distinct(), ["card"], "place").checkpoint()
    vectors = (entries.join(cards, "card").groupBy("deck_id").agg(F.collect_list(F.struct("place", "u")).alias("e"))
               .select("deck_id", F.col("e.place").alias("places"), F.col("e.u").alias("weights")).checkpoint())
    return vectors, cards


def _distances(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    """Distance of every deck of ``batch`` (rows) from every centre (columns)."""
    places, weights = batch.column("places"), batch.column("weights")
    starts = places.offsets.to_numpy()[:-1] - places.offsets[0].as_py()
    shares = centres[:, places.flatten().to_numpy()].T * weights.flatten().to_numpy()[:, None]
    squared = 1 + (centres**2).sum(axis=1) - 2 * np.add.reduceat(shares, starts)
    return np.sqrt(np.maximum(squared, 0))


def _sums(before: np.ndarray, now: np.ndarray):
    """Partial sums of the decks nearest to each centre of ``now``.

    ``place`` -1 counts a theme's decks; ``theme`` -1 counts those that are nearer to
    another centre of ``now`` than to that of their theme in ``before``.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts, moved = np.zeros_like(now), np.zeros(len(now)), 0
        for batch in filter(len, batches):
            distances = _distances(batch, now)
            own = _distances(batch, before).argmin(axis=1)
            theme = distances.argmin(axis=1)
            moved += (distances[np.arange(len(own)), own] > distances.min(axis=1) + TOLERANCE).sum()
            counts += np.bincount(theme, minlength=len(now))
            lengths = np.diff(batch.column("places").offsets.to_numpy())
            np.add.at(totals, (np.repeat(theme, lengths), batch.column("places").flatten().to_numpy()),
                      batch.column("weights").flatten().to_numpy())
        themes, places = totals.nonzero()
        yield pa.RecordBatch.from_pydict({
            "theme": np.concatenate((themes, np.arange(len(now)), [-1])), "place": np.concatenate((places, [-1] * (len(now) + 1))),
            "total": np.concatenate((totals[themes, places], counts, [float(moved)]))})
    return summed


def _pass(vectors: DataFrame, before: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The mean vectors and sizes of the themes that ``now`` gives, and how many decks moved."""
    rows = (vectors.mapInArrow(_sums(before, now), "theme long, place long, total double")
            .groupBy("theme", "place").agg(F.sum("total").alias("total")).toArrow())
    theme, place, total = (rows.column(c).to_numpy() for c in ("theme", "place", "total"))
    sizes, means = np.zeros(len(now)), np.zeros_like(now)
    counted = (place < 0) & (theme >= 0)
    sizes[theme[counted]] = total[counted]
    means[theme[place >= 0], place[place >= 0]] = total[place >= 0]
    return means / np.maximum(sizes, 1)[:, None], sizes, int(total[theme < 0].sum())


def _far_deck(vectors: DataFrame, centres: np.ndarray, draw: int) -> np.ndarray | None:
    """The vector of a deck drawn with a chance that grows with its squared distance from ``centres``."""
    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            squared = _distances(batch, centres).min(axis=1)**2 if len(centres) else np.ones(len(batch))
            late = np.where(squared > TOLERANCE**2, -np.log(batch.column("chance").to_numpy()) / np.maximum(squared, TOLERANCE**2), np.inf)
            best = int(late.argmin())
            if np.isfinite(late[best]):
                yield pa.RecordBatch.from_pydict({"late": [late[best]], "places": batch.column("places")[best:best + 1],
                                                  "weights": batch.column("weights")[best:best + 1]})
    chance = (F.pmod(F.xxhash64("deck_id", F.lit(draw)), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    found = (vectors.withColumn("chance", chance)
             .mapInArrow(farthest, "late double, places array<long>, weights array<double>").orderBy("late").first())
    if found is None:
        return None
    vector = np.zeros(centres.shape[1])
    vector[found["places"]] = found["weights"]
    return vector


def _settled(vectors: DataFrame, k: int, n_cards: int, most_moved: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres that deal the decks into themes, the mean vectors of these themes, and their sizes."""
    before, draw = np.zeros((0, n_cards)), 0
    while True:
        # Empty themes are given up, and others begin at decks far from all centres.
        while len(before) < k and (seed := _far_deck(vectors, before, draw)) is not None:
            before, draw = np.vstack((before, seed)), draw + 1
        now, sizes, _ = _pass(vectors, before, before)
        while sizes.all():
            means, next_sizes, moved = _pass(vectors, before, now)
            if moved <= most_moved * sizes.sum():
                return before, now, sizes
            before, now, sizes = now, means, next_sizes
        before = before[sizes > 0]


def deck_themes(deck_cards: DataFrame, k: int = 8, max_df: float = 0.5, most_moved: float = 0.01,
                top: int = 10) -> tuple[DataFrame, DataFrame]:
    """``deck_id, theme, distance`` for every deck with a vector, and the cards that mark each theme.

    ``distance`` is the Euclidean one between the deck's unit TF-IDF vector and
    the mean vector of its theme.  At most the share ``most_moved`` of the decks is
    nearer to another theme's mean.  There are ``k`` themes, or as many as there
    are different vectors.  The second result has ``theme, decks, rank, card, weight``.
    """
    vectors, cards = _vectors(deck_cards, max_df)
    spark = vectors.sparkSession
    if vectors.isEmpty():
        return (spark.createDataFrame([], "deck_id long, theme int, distance double"),
                spark.createDataFrame([], "theme int, decks long, rank int, card string, weight double"))
    before, now, sizes = _settled(vectors, k, cards.count(), most_moved)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            own = _distances(batch, before).argmin(axis=1)
            yield pa.RecordBatch.from_pydict({"deck_id": batch.column("deck_id"), "theme": own.astype(np.int32),
                                              "distance": _distances(batch, now)[np.arange(len(own)), own]})
    marks = [(theme, int(sizes[theme]), rank, int(place), float(row[place]))
             for theme, row in enumerate(now) for rank, place in enumerate(np.argsort(-row, kind="stable")[:top], 1) if row[place] > 0]
    marking = (spark.createDataFrame(marks, "theme int, decks long, rank int, place long, weight double")
               .join(cards, "place").select("theme", "decks", "rank", "card", "weight"))
    return vectors.mapInArrow(dealt, "deck_id long, theme int, distance double"), marking
