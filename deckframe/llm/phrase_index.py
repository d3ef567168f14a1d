"""A full-text index over word numbers, for counting all short phrases of a shard of texts.

The rows of the index stand for the places of the text, sorted by the words
that follow, so the places of a phrase are an interval of rows.  The index
keeps each row's preceding word (the Burrows-Wheeler transform).  From it
follows where a row's next place stands, and so intervals extend in both
directions: an interval falls into parts by the next word after the phrase,
and its parts by preceding word are the intervals of phrases one word longer.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import xxhash

from deckframe.llm.shingles import mix

# Punctuation and line breaks end a piece; phrases lie within pieces.
_BREAKS = b".,;:!?\n\v\f\r"
_END = b"."
_LOWER = bytes(_END[0] if c in _BREAKS else c for c in bytes(range(256)).lower())
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Places of non-negative ``keys`` in sorted order, equal ones as they stand."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)


class ShardText:
    """Numbers the words of texts as they come; number 0 ends a piece."""

    def __init__(self):
        self._numbers = defaultdict(count().__next__)
        self._ids = array("i", [self._numbers[_END]])

    def __len__(self) -> int:
        return len(self._ids)

    def add(self, text: str) -> None:
        # Bytes know only ASCII letters and ASCII white space.
        data = text.encode("utf-8", "surrogatepass").translate(_LOWER).replace(_END, b" . ")
        self._ids.extend(map(self._numbers.__getitem__, data.split()))
        self._ids.append(0)

    def words(self) -> list[bytes]:
        return list(self._numbers)

    def hashes(self, seed: str) -> np.ndarray:
        """A hash of each word, the same in all shards; ``seed`` tells languages apart."""
        start = xxhash.xxh3_64_intdigest(seed.encode("utf-8", "surrogatepass"))
        return np.array([xxhash.xxh3_64_intdigest(w, start) for w in self._numbers], dtype=np.uint64)

    def preceding(self, depth: int) -> np.ndarray:
        """The word before each place, places sorted by the ``depth`` words that follow."""
        ids = np.frombuffer(self._ids, dtype=np.int32)
        rows = np.arange(len(ids))
        for _ in range(depth):
            rows -= 1
            rows = rows[_stable_order(ids[rows])]
            rows[rows < 0] += len(ids)
        return ids[rows - 1]


class PhraseIndex:
    """Finds the phrases of a shard and their counts, level by level.

    ``preceding`` is the transform, and ``hashes`` are those of the shard's
    words by number, of which the first ends pieces.
    """

    def __init__(self, preceding: np.ndarray, hashes: np.ndarray):
        self._next = _stable_order(preceding).astype(np.int32)  # the row of the place one word later
        self._first = preceding[self._next]
        self._hashes = hashes

    def levels(self, frequent, counted: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, 3 ... words: first rows, counts and hashes of their intervals.

        ``frequent(hashes)`` says which phrases of 2 to ``counted`` words may be
        frequent.  Longer phrases are left out if one of those within them is not.
        """
        rows = np.flatnonzero(self._first)
        words = self._first[rows]
        own = self._hashes[words]
        new = np.diff(words, prepend=0) != 0
        hashes = np.zeros(len(self._first), dtype=np.uint64)
        for length in count(1):
            starts = np.flatnonzero(new)
            counts = np.diff(starts, append=len(rows))
            yield rows[starts], counts, own[starts]
            interval = np.zeros(len(self._first), dtype=np.int32)  # 0 where no wanted phrase begins
            interval[rows] = np.cumsum(new)
            hashes[rows] = own
            if 1 < length <= counted:
                passed = np.repeat(frequent(own[starts]), counts)
                interval[rows[~passed]] = 0
                rows = rows[passed]
            after = self._next[rows]
            longer = interval[after] > 0
            rows, after = rows[longer], after[longer]
            words = self._first[rows]
            new = (np.diff(words, prepend=0) != 0) | (np.diff(interval[after], prepend=0) != 0)
            own = mix(hashes[after] * _STEP + self._hashes[words])

    def phrases(self, words: list[bytes], rows: np.ndarray, length: int) -> list[str]:
        """The ``length`` words that follow each of ``rows``, joined by spaces; ``words`` has them by number."""
        columns = []
        for _ in range(length):
            columns.append([words[i] for i in self._first[rows].tolist()])
            rows = self._next[rows]
        return [b" ".join(parts).decode("utf-8", "surrogatepass") for parts in zip(*columns)]
