"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, on: list[str], salt_cols: list[str],
                how: str = "inner", buckets: int = 16) -> DataFrame:
    """Join ``big`` to ``small`` with every key split over ``buckets`` tasks.

    ``small`` holds at most a few rows per key (an aggregate, a dictionary),
    so copying it ``buckets`` times is cheap; ``big`` rows pick a bucket from
    a hash of ``salt_cols``, which keeps the split deterministic when a task
    is retried.  A hot key then spreads over ``buckets`` reducers instead of
    one.  ``how`` is ``inner`` or ``left`` (``big`` is always the left side).
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]),
                                                F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")
