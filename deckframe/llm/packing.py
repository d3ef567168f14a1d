"""Packs tokenised documents into training sequences without mixing documents.

A document of ``n`` tokens is cut into full sequences and one piece for each
binary digit of the rest, so every piece has a power-of-two length and is a
sequence of its own.  Batches are then built from sequences of one length, and
neither padding nor attention across documents is needed.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, count, islice
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
# Characters of the words whose ids a worker remembers, and of the texts that it encodes at a time.
REMEMBERED_CHARS = 20_000_000
GROUP_CHARS = 1 << 20

_CHUNK = re.compile(r"[^ \t\n\r\f\v]+")
# Byte-level models spell bytes that Latin-1 cannot print with the letters from U+0100 on.
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
# White space for Python only.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values``, moved to an array of at least twice the length if ``size`` exceeds it."""
    if size <= len(values):
        return values
    larger = np.zeros(max(size, 2 * len(values)), dtype=values.dtype)
    larger[:len(values)] = values
    return larger


def _lowered(text: str) -> str:
    """``text`` in the lower case that the tokenizer gives it, wherever it is cut afterwards."""
    # A sigma's lower case would depend on its place.
    return text.lower() if text.isascii() else normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


def _chunks(text: str) -> list[str]:
    return _CHUNK.findall(text) if any(c in text for c in _SEPARATORS) else text.split()


class Encoder:
    """Token ids of texts.

    If the tokenizer ignores case and spaces, each distinct word is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        probe = "It's One,\ttwo  THREE.\n"
        apart = probe.lower().replace(",", " ,").replace(".", " .").split()
        whole = self._encode([probe])[0]
        self._drops_spaces = (whole == sum(self._encode(apart), [])
                              and self._encode(["été"])[0] == self._word("été"))
        self._stops = {stop: self._encode([stop])[0] for stop in ",."}
        self._forget()

    def _forget(self) -> None:
        self._held = self._known = 0  # characters, and words with ids
        self._place = defaultdict(count().__next__)  # numbers words as they come
        self._ids = np.empty(1 << 16, dtype=np.int32)
        self._ends = np.zeros(1 << 16, dtype=np.int64)  # of each word's ids, after a leading 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, letters: str) -> list[int]:
        spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return [piece.id for piece in self._tokenizer.model.tokenize(spelled)]

    def _learn(self) -> None:
        """Store the ids of the words numbered since the last call.

        A comma or full stop after a letter is a token of its own, so such
        words get the ids of the word before it and of the stop.
        """
        new = list(islice(reversed(self._place), len(self._place) - self._known))[::-1]
        stopped = [w[-1] in ",." and w[-2:-1].isalpha() for w in new]
        plain = dict.fromkeys(w[:-1] if s else w for w, s in zip(new, stopped))
        # The tokenizer never cuts between letters, so the model can have such words directly.
        found = {w: self._word(w) for w in plain if w.isalpha()}
        others = [w for w in plain if w not in found]
        found.update(zip(others, self._encode(others)))
        ids = [found[w[:-1]] + self._stops[w[-1]] if s else found[w] for w, s in zip(new, stopped)]
        total = self._known + len(new)
        ends = self._ends[self._known] + np.cumsum([len(x) for x in ids], dtype=np.int64)
        self._ids = _with_room(self._ids, int(ends[-1]))
        self._ids[self._ends[self._known]:ends[-1]] = np.fromiter(chain.from_iterable(ids), dtype=np.int32)
        self._ends = _with_room(self._ends, total + 1)
        self._ends[self._known + 1:total + 1] = ends
        self._held += sum(map(len, new))
        self._known = total

    def ids(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, without special tokens, and how many each text has."""
        if not self._drops_spaces:
            found = self._encode(list(texts))
            return np.array(list(chain.from_iterable(found)), dtype=np.int32), np.array([len(x) for x in found], dtype=np.int64)
        if self._held > REMEMBERED_CHARS:
            self._forget()
        texts = [_chunks(_lowered(text)) for text in texts]
        at = np.fromiter(map(self._place.__getitem__, chain.from_iterable(texts)), dtype=np.int64)
        if len(self._place) > self._known:
            self._learn()
        starts, lengths = self._ends[at], self._ends[at + 1] - self._ends[at]
        total = np.cumsum(lengths)
        shift = np.repeat(starts - total + lengths, lengths)
        before = np.concatenate(([0], total))[np.cumsum([0] + [len(text) for text in texts])]
        return self._ids[shift + np.arange(len(shift))], np.diff(before)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, kept between tasks."""
    return Encoder(path)


def piece_lengths(tokens: int, sequence_tokens: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then falling powers of two."""
    rest = tokens % sequence_tokens
    return ([sequence_tokens] * (tokens // sequence_tokens)
            + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1])


def _checksums(ids: np.ndarray, lengths: np.ndarray) -> list[int]:
    data, ends = ids.astype("<u4").data.cast("B"), (np.cumsum(lengths) * 4).tolist()
    return [crc32(data[a:b]) for a, b in zip([0, *ends], ends)]


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The first row and the texts of each group of about ``GROUP_CHARS`` characters; null is empty."""
    group, held = [], 0
    for row, text in enumerate(texts):
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held >= GROUP_CHARS or row == len(texts) - 1:
            yield row + 1 - len(group), group
            group, held = [], 0


def _cut(tokenizer: str, sequence_tokens: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            for first, texts in _groups(batch.column(1)):
                flat, counts = encode(texts)
                flat, totals = np.insert(flat, np.cumsum(counts), end_id), counts + 1
                pieces = [piece_lengths(n, sequence_tokens) for n in totals.tolist()]
                lengths = np.array(list(chain.from_iterable(pieces)), dtype=np.int64)
                rows = np.repeat(np.arange(len(texts)), [len(p) for p in pieces])
                places = np.cumsum(lengths) - lengths
                columns = {"id": batch.column(0).take(pa.array(first + rows)),
                           "start": pa.array(places - (np.cumsum(totals) - totals)[rows]), "length": pa.array(lengths),
                           "doc_tokens": pa.array(totals[rows]), "ids_crc32": pa.array(_checksums(flat, lengths), pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(np.append(places, len(flat)).astype(np.int32), flat)
                yield pa.RecordBatch.from_pydict(columns)
    return cut


def cut_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents: ``<id_col>, start, length, doc_tokens, ids_crc32, ids``.

    A document is its text's token ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  ``start`` counts the document's ids before the piece and
    ``doc_tokens`` all of them; ``ids_crc32`` is the checksum of the piece's ids
    as little-endian 32-bit numbers.  Every id lies in one piece.  Repeated rows
    give repeated pieces; other columns of ``docs`` are ignored.  ``with_ids``
    false leaves the ids out, for planning batches.
    """
    if sequence_tokens & (sequence_tokens - 1):
        raise ValueError(f"sequence_tokens must be a power of two, not {sequence_tokens}")
    long = T.LongType()
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]
                          + [T.StructField(c, long) for c in ("start", "length", "doc_tokens", "ids_crc32")]
                          + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids)
    return (docs.select(F.col(id_col), F.col(text_col).cast("string"))
            .mapInArrow(_cut(tokenizer or default_tokenizer(), sequence_tokens, end_id, with_ids), schema)
            .withColumnRenamed("id", id_col))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   **params) -> DataFrame:
    """The sequences of all documents, one piece each, without padding.

    Adds to the columns of :func:`cut_documents`, whose parameters it takes,
    ``sequence_id`` and ``offset``, the piece's place in its sequence (0).  Ids
    are unique and sort the sequences into buckets of equal length: the length's
    exponent is in the top bits, above Spark's row number.
    """
    bucket = F.log2("length").cast("long")
    return (cut_documents(docs, id_col, text_col, **params)
            .withColumn("sequence_id", F.shiftleft(bucket, 58) + F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
