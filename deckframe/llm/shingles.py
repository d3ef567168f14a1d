"""Hashed word shingles of many texts at a time, with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are hashed in groups of about this many bytes, so working arrays stay small.
CHUNK_BYTES = 1 << 20

_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORDS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of non-space bytes; ``data`` ends with a space."""
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    at = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) \
        if starts[0] == 0 else \
        np.concatenate((np.zeros(starts[0], dtype=np.int64),
                        np.arange(starts[0], len(data))
                        - np.repeat(starts, np.diff(np.append(starts, len(data))))))
    value = _BYTE[data] * _powers(int(lengths.max()) + 1)[np.minimum(at, lengths.max())]
    value[space] = 0
    return starts, mix(np.add.reduceat(value, starts) + lengths.astype(np.uint64))


def shingle_hashes(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer than ``width`` words has its whole sequence
    as its only shingle; a null text or one without words has none.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(group[-1]) + 1
        if size >= CHUNK_BYTES:
            yield from _group_hashes(group, width)
            group, size = [], 0
    if group:
        yield from _group_hashes(group, width)


def _group_hashes(group: list[bytes], width: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8)
    starts, words = _word_hashes(data)
    text_ends = np.cumsum([len(t) + 1 for t in group])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    full = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        full += words[k:k + len(full)] * _WORDS[k]
    full = mix(full)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = last - first
        if n >= width:
            own = np.sort(full[first:last - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif n:
            yield mix(np.sum(words[first:last] * _WORDS[:n], keepdims=True) + np.uint64(n))
        else:
            yield np.empty(0, dtype=np.uint64)
