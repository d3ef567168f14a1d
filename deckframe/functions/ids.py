"""Identifier expressions: numeric ordering of id text and stable new ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POSITIVE = 0x7FFFFFFFFFFFFFFF


def is_digits(col: Column) -> Column:
    return F.coalesce(col.rlike(r"^[0-9]+$"), F.lit(False))


def numeric_sort_key(col: Column | str) -> Column:
    """Sort key that orders all-digit ids by value (any length), then other ids by text.

    Equal values such as ``07`` and ``7`` are ordered by their text.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = is_digits(c)
    stripped = F.regexp_replace(c, r"^0+(?=.)", "")
    return F.struct(
        (~digits).alias("non_digit"),
        F.when(digits, F.length(stripped)).otherwise(F.lit(0)).alias("width"),
        F.when(digits, stripped).otherwise(F.lit("")).alias("value"),
        c.alias("text"),
    )


def sort_ids_numerically(arr: Column) -> Column:
    """Sort an array of id strings with :func:`numeric_sort_key`."""
    keyed = F.transform(arr, lambda x: F.struct(numeric_sort_key(x).alias("k"), x.alias("v")))
    return F.transform(F.array_sort(keyed), lambda e: e["v"])


def stable_id(*cols: Column, seed: str = "deck") -> Column:
    """A positive 63-bit id hashed from natural-key columns.

    The same key always gets the same id, so a replayed batch assigns the
    same ids; callers check new ids against stored ones.
    """
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(_POSITIVE))
