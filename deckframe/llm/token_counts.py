"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each place
of a word.  The best path to a place carries only its score and its number of
pieces, with the rules for ties and unknown characters of the ``Unigram`` model
in the ``tokenizers`` library.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
# An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 400_000


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and log probabilities of a sentencepiece model file.

    Merge-based models store ranks instead of probabilities; rank ``r`` becomes
    ``-ln(r + 1)``, as word frequencies follow Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [(p, s) for p, s in pieces if p.strip(SPACE) or p == SPACE]
    ranked = all(float(s).is_integer() for _, s in pieces)
    return [(p, -math.log(1 - s) if ranked else s) for p, s in pieces]


class PieceCounter:
    """Counts the pieces of the best segmentation of each word."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        import ahocorasick
        self._matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """The number of pieces of ``word``; neighbouring unknown characters are one."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self._matches.iter(word):
            ending[end].append(match)
        scores, counts, unknown = [0.0], [0], [False]
        for end, matches in enumerate(ending, 1):
            best, count, alone = -math.inf, 0, True
            # Longest first, so of equal scores the path with the longer last piece stays.
            for length, score in sorted(matches, reverse=True):
                alone = alone and length > 1
                total = scores[end - length] + score
                if total > best:
                    best, count = total, counts[end - length] + 1
            last_unknown = False
            if alone and scores[end - 1] + self._unknown > best:
                best, last_unknown = scores[end - 1] + self._unknown, True
                count = counts[end - 1] + (not unknown[end - 1])
            scores.append(best)
            counts.append(count)
            unknown.append(last_unknown)
        return counts[-1]

    def text(self, text: str | None) -> int:
        """The number of pieces of all words of ``text``, each led by a space mark."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        total = 0
        for word in (text or "").split():
            count = self._known.get(word)
            if count is None:
                count = self._known[word] = self.word(SPACE + word)
            total += count
        return total


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(load_vocabulary(path))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """``<id_col>, n_tokens`` for every row; null and empty texts have 0 tokens.

    ``vocabulary`` is a sentencepiece model file, by default the one in the
    folder that ``TOKENIZER_DIR`` names.  Other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.pandas_udf(T.LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(path).text
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return docs.select(F.col(id_col), counted(F.col(text_col).cast("string")).alias("n_tokens"))
