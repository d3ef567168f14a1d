"""Text expressions: name keys, slugs, stripping and SQL-style LIKE."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space: Unicode White_Space plus the four
# information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Folds applied to a lower-cased, space-collapsed card name: the two accented
# letters the card dump spells both ways, and curly quotes to ASCII quotes.
NAME_KEY_FOLDS = [
    ("æ", "ae"),
    ("é", "e"),
    ("‘", "'"),
    ("’", "'"),
    ("“", '"'),
    ("”", '"'),
]


def name_key(col: Column | str) -> Column:
    """Lookup key of a card name.

    Lower-case (Unicode), collapse white-space runs to one space, trim, then
    apply :data:`NAME_KEY_FOLDS`.  Other accents such as ``ñ`` are kept.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    c = F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))
    for old, new in NAME_KEY_FOLDS:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _STRIP, "")


def slug(col: Column | str) -> Column:
    """File-name slug of a commander name.

    Keep Unicode letters and digits, space, ``-`` and ``_``; drop trailing
    spaces; turn each space into ``_``; lower-case.
    """
    c = F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"[^\p{L}\p{N} _-]", "")
    c = F.rtrim(c)
    c = F.replace(c, F.lit(" "), F.lit("_"))
    return F.lower(c)


_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def contains_like(col: Column | str, pattern: str) -> Column:
    """SQL ``LIKE '%pattern%'`` that folds only ASCII letters.

    ``%`` and ``_`` in the pattern stay wildcards and a backslash is a literal
    character, as in an embedded SQL engine with default settings.  A null
    value never matches.
    """
    folded = pattern.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.translate(c, _UPPER, _LOWER).like(f"%{folded}%"), F.lit(False))
