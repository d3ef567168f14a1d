"""Toxicity scores from a linear model that identity terms hardly move.

The model is fitted on labelled texts and on copies of them in which identity
terms are swapped (``women`` for ``men``, one religion for another).  A penalty
on the difference between both scores keeps the terms themselves from counting
as toxic, so neutral mentions of a group stay clean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Groups of interchangeable terms; a term is swapped for the next one of its group.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("she", "he"), ("her", "his"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"), ("immigrants", "natives"), ("refugees", "residents"),
    ("disabled", "blind", "deaf"), ("african", "european", "american", "mexican", "chinese"),
)
# The model is fitted on at most this many labelled texts, drawn by a hash of the identifier.
MAX_TRAINING_TEXTS = 10_000
MIN_TEXTS_PER_FEATURE = 5
# The features that differ most between toxic and clean texts get a weight.
MAX_FEATURES = 4000
PREFIXES = (3, 4, 5)
# Words whose features a scoring task remembers at a time.
REMEMBERED_WORDS = 200_000
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """A word and its first letters, marked with ``*``.

    Prefixes let the model recognise inflected and compounded forms that the
    labelled texts do not have.
    """
    return [word] + [word[:size] + "*" for size in PREFIXES if len(word) > size]


def features(text: str | None) -> set[str]:
    """The distinct features of a text's words in lower case."""
    return {f for word in set(_WORD.findall((text or "").lower())) for f in word_features(word)}


def swap_identities(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """``text`` in lower case with every identity term replaced by the next of its group."""
    following = {t: g[(i + 1) % len(g)] for g in groups for i, t in enumerate(g)}
    return _WORD.sub(lambda m: following.get(m[0], m[0]), text.lower())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of a logistic model over :func:`features`."""

    bias: float
    weights: dict[str, float]

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        """The score of each text, between 0 and 1."""
        known: dict[str, tuple[str, ...]] = {}
        for text in texts:
            found: set[str] = set()
            for word in set(_WORD.findall((text or "").lower())):
                own = known.get(word)
                if own is None:
                    own = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                if own:
                    found.update(own)
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            total = self.bias + sum(self.weights[f] for f in sorted(found))
            yield 1 / (1 + exp(-max(-30.0, min(30.0, total))))


def _telling(seen: Counter, seen_toxic: Counter, texts: int, toxic: float,
             terms: set[str]) -> list[str]:
    """The features whose presence says most about the label (G-test), and the terms."""
    names = sorted(f for f, n in seen.items() if n >= MIN_TEXTS_PER_FEATURE)
    both = np.array([[seen_toxic[f], seen[f] - seen_toxic[f]] for f in names]).reshape(-1, 2)
    of = np.array([toxic, texts - toxic])
    gain = np.zeros(len(names))
    for part in (both, of - both):
        expected = part.sum(axis=1, keepdims=True) * of / texts
        gain += np.where(part > 0, part * np.log(np.maximum(part, 1) / np.maximum(expected, 1e-9)), 0
                         ).sum(axis=1)
    best = [names[i] for i in np.argsort(-gain, kind="stable")[:MAX_FEATURES]]
    return sorted({*best, *(t for t in terms if t in seen)})


def fit(texts: Sequence[str | None], labels: Sequence[int],
        groups: Sequence[Sequence[str]] = IDENTITY_TERMS, counterfactual: float = 1.0,
        shrink: float = 1e-4, steps: int = 300) -> ToxicityModel:
    """Fit the model by gradient steps on ``texts`` and their swapped copies.

    ``counterfactual`` weighs the squared difference between the raw scores of a
    text and of its copy.  Without texts, or with one label only, the model
    returns the share of toxic texts for everything.
    """
    labels = np.asarray(labels, dtype=float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share))) if len(labels) else -10.0
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(bias, {})
    terms = {t for g in groups for t in g}
    # Features are found twice rather than kept, which would take many times the texts' size.
    seen, seen_toxic = Counter(), Counter()
    for text, label in zip(texts, labels):
        found = features(text)
        seen.update(found)
        if label:
            seen_toxic.update(found)
    index = {f: i for i, f in enumerate(_telling(seen, seen_toxic, len(texts), labels.sum(), terms))}
    del seen, seen_toxic

    def columns(text: str | None) -> np.ndarray:
        return np.array(sorted(index[f] for f in features(text) if f in index), dtype=np.int32)

    def matrix(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(found)), [len(x) for x in found]),
                np.concatenate([np.empty(0, dtype=np.int64), *found]))

    own = [columns(t) for t in texts]
    term_columns = [index[t] for t in sorted(terms) if t in index]
    at = np.array([i for i, found in enumerate(own) if np.isin(found, term_columns).any()], dtype=np.int64)
    rows, cols = matrix(own)
    new_rows, new_cols = matrix([columns(swap_identities(texts[i], groups)) for i in at])
    n, width = len(own), len(index)
    # Features weigh by how unevenly they spread over the labels, so common words do not drown rare ones.
    toxic = np.bincount(cols, labels[rows], width) + 0.5 * share
    clean = np.bincount(cols, 1 - labels[rows], width) + 0.5 * (1 - share)
    scale = np.abs(np.log(toxic / clean) - bias)
    w, speed, b = np.zeros(width), np.zeros(width + 1), bias
    momentum = np.zeros(width + 1)
    for step in range(1, steps + 1):
        v = w * scale
        raw = b + np.bincount(rows, v[cols], n)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / n
        grad = np.bincount(cols, error[rows], width)
        if len(at):
            gap = raw[at] - b - np.bincount(new_rows, v[new_cols], len(at))
            pull = 2 * counterfactual * np.clip(gap, -5, 5) / n
            back = np.zeros(n)
            back[at] = pull
            grad += np.bincount(cols, back[rows], width) - np.bincount(new_cols, pull[new_rows], width)
        grad = np.append(grad * scale + shrink * w, error.sum())
        momentum = 0.9 * momentum + 0.1 * grad
        speed = 0.99 * speed + 0.01 * grad**2
        move = 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    v = w * scale
    return ToxicityModel(float(b), {f: float(v[i]) for f, i in index.items() if abs(v[i]) > 1e-3})


def held_out(id_col: Column) -> Column:
    """Whether a row is kept from training: a quarter of the identifiers, by checksum."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model on the labelled rows of ``docs`` that are not held out.

    At most ``max_texts`` rows, the first by a hash of the identifier, go to the
    driver, where the model is fitted.  Null labels are left out.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & ~held_out(F.col("id"))).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(max_texts))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(chosen), "id").orderBy("id").toArrow())
    return fit(rows.column("text").to_pylist(), rows.column("label").to_pylist())


def _scored(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(shared.value.scores(texts)), dtype="float64")

    return scored(F.col(text_col).cast("string"))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic``, from the whole texts.

    Null and empty texts get the score of a text without known words.  Columns
    of ``docs`` with these two names are replaced.
    """
    return (docs.withColumn("toxicity", _scored(docs, model, text_col))
            .withColumn("is_toxic", F.col("toxicity") >= threshold))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns as they are."""
    return docs.where(_scored(docs, model, text_col) < threshold)
