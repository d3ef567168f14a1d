"""JSON tests on raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_object(col: Column | str) -> Column:
    """True when the text is one well-formed JSON object (false for null).

    The parser stops after the object, so the last character is checked as well.
    """
    ends = F.endswith(F.rtrim(_c(col), F.lit(" \t\r\n")), F.lit("}"))
    return F.coalesce(F.json_object_keys(_c(col)).isNotNull() & ends, F.lit(False))


def json_text(value: Column) -> Column:
    """The text of a JSON string held as a variant; null for anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def wrong_text(value: Column) -> Column:
    """True when a variant that should be text is a number, an object or another type."""
    return F.coalesce(~F.is_variant_null(value) & (F.schema_of_variant(value) != "STRING"), F.lit(False))


def has_key(col: Column | str, key: str) -> Column:
    """True when the text is a JSON object holding ``key``, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(_c(col)), key), F.lit(False))


def is_nonempty_object(col: Column | str) -> Column:
    return F.coalesce(F.size(F.json_object_keys(_c(col))) > 0, F.lit(False))
