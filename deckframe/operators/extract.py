"""Deck ids and embedded payloads pulled out of landed search and deck pages.

Everything runs as JVM regular expressions and higher-order array functions
inside whole-stage code generation; no page text goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckframe.functions.jsonx import is_object, json_text
from deckframe.sources.responses import landed, ok_status

# Parts of a page that are not markup: comments, scripts and styles (an
# unterminated one runs to the end of the page).
NON_MARKUP = (r"(?is)<!--.*?(?:-->|$)"
              r"|<script(?=[\s/>]).*?(?:</script\s*>|$)"
              r"|<style(?=[\s/>]).*?(?:</style\s*>|$)")
# The attribute text of every <a> start tag; quoted values may hold '>'.
# Possessive quantifiers keep a long tag from filling the stack.
ANCHOR_ATTRS = r"""(?is)<a(?=[\s/>])((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
# One attribute: a name and an optional quoted or bare value.
ATTRIBUTE = r"""(?s)(?<=[\s/"'])([^\s/>"'=][^\s/>=]*)(?:\s*=+\s*('[^']*'|"[^"]*"|(?!['"])[^>\s]*))?"""
_UNQUOTE = r"""(?s)^(?:"(.*)"|'(.*)'|(.*))$"""
DECK_PATH = r"^/decks/([0-9]+)/"
# Any quoted lower-case href to a deck path, anywhere in the raw text.
QUOTED_HREF = r"""href=["']/decks/([0-9]+)/"""
# Tokens after /decks/ on browse pages.
BROWSE_TOKEN = r"/decks/([A-Za-z0-9_-]+)"
# The JSON assigned to the page's initial state, up to the first "};".
INITIAL_STATE = r"(?s)window\.__INITIAL_STATE__\s*=\s*(.*?\})(?=;)"


def _unquote(v: Column) -> Column:
    return F.concat(F.regexp_extract(v, _UNQUOTE, 1), F.regexp_extract(v, _UNQUOTE, 2),
                    F.regexp_extract(v, _UNQUOTE, 3))


def anchor_deck_ids(html: Column) -> Column:
    """Distinct ids of ``<a href="/decks/<digits>/...">`` links in real markup."""
    markup = F.regexp_replace(html, NON_MARKUP, "")
    tags = F.regexp_extract_all(markup, F.lit(ANCHOR_ATTRS), 1)

    def href_of(attrs: Column) -> Column:
        text = F.concat(F.lit(" "), attrs)
        pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(ATTRIBUTE), 1).alias("n"),
                             F.regexp_extract_all(text, F.lit(ATTRIBUTE), 2).alias("v"))
        hrefs = F.filter(pairs, lambda p: F.lower(p["n"]) == "href")
        return _unquote(F.try_element_at(hrefs, F.lit(1))["v"])

    ids = F.transform(tags, lambda t: F.regexp_extract(href_of(t), DECK_PATH, 1))
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull() & (i != "")))


def href_deck_ids(html: Column) -> Column:
    """Distinct ids from any quoted lower-case ``href=`` in the raw page text."""
    return F.array_distinct(F.regexp_extract_all(html, F.lit(QUOTED_HREF), 1))


def browse_tokens(html: Column, first: int = 20) -> Column:
    """The first ``first`` tokens after ``/decks/`` in text order."""
    return F.slice(F.regexp_extract_all(html, F.lit(BROWSE_TOKEN), 1), 1, first)


def _search_pages(responses: DataFrame, kind: str, source: str | None = None) -> DataFrame:
    rows = landed(responses, [kind], source, columns=[
        "seq", "source_name", "search_term", "search_pos", "page", "http_status", "body",
        "fetched_at"], dedupe=False)
    return rows.filter(ok_status())


def extract_anchor_ids(responses: DataFrame) -> DataFrame:
    """``(seq, deck_id)`` for every distinct anchor deck link of a search page."""
    pages = _search_pages(responses, "search_html")
    return pages.select("seq", F.explode(anchor_deck_ids(F.col("body"))).alias("deck_id")).distinct()


def extract_href_ids(responses: DataFrame) -> DataFrame:
    """Fallback ids: any quoted lower-case ``href`` to a deck, comments and scripts included."""
    pages = _search_pages(responses, "search_html")
    return pages.select("seq", F.explode(href_deck_ids(F.col("body"))).alias("deck_id")).distinct()


def extract_browse_ids(responses: DataFrame, first: int = 20, min_length: int = 6) -> DataFrame:
    """Candidate ids of browse pages: the first 20 tokens, then those longer than 5."""
    pages = _search_pages(responses, "browse_html")
    return (pages.select("seq", "search_term", "search_pos",
                         F.posexplode(browse_tokens(F.col("body"), first)).alias("idx", "deck_id"))
            .filter(F.length("deck_id") >= min_length)
            .select("seq", F.col("idx").cast("int").alias("idx"), "deck_id", "search_term",
                    "search_pos")
            .dropDuplicates(["seq", "idx"]))


SEARCH_JSON_SCHEMA = "data ARRAY<STRUCT<publicId: VARIANT, visibility: STRING>>"


def extract_public_ids(responses: DataFrame, source: str | None = None) -> DataFrame:
    """Public ids of JSON search pages: non-empty ``publicId`` with visibility ``public``."""
    pages = _search_pages(responses, "search_json", source).filter(is_object(F.col("body")))
    items = pages.select("seq", "search_term", "search_pos", "page", "fetched_at",
                         F.posexplode(F.from_json("body", SEARCH_JSON_SCHEMA)["data"]).alias("idx", "d"))
    return (items.withColumn("deck_id", json_text(F.col("d.publicId")))
            .filter((F.col("deck_id") != "") & (F.col("d.visibility") == "public"))
            .select("seq", "search_term", "page", F.col("idx").cast("int").alias("idx"),
                    "deck_id", "search_pos", "fetched_at")
            .dropDuplicates(["seq", "idx"]))


def embedded_deck(html: Column) -> Column:
    """The ``deck.deck`` object of the page's initial state as JSON text, else null."""
    state = F.regexp_extract(html, INITIAL_STATE, 1)
    deck = F.when(is_object(state), F.get_json_object(state, "$.deck.deck"))
    return F.when(is_object(deck), deck)


def extract_embedded_decks(responses: DataFrame, source: str | None = None) -> DataFrame:
    """Deck payloads recovered from saved deck pages (``seq, deck_id, found, deck_json``)."""
    pages = landed(responses, ["deck_html"], source, columns=[
        "seq", "source_name", "deck_id", "http_status", "body", "fetched_at"], dedupe=False).filter(ok_status())
    out = (pages.select("seq", "source_name", "deck_id", "fetched_at",
                        embedded_deck(F.col("body")).alias("deck_json"))
           .dropDuplicates(["seq"]))
    return out.select("seq", "deck_id", F.col("deck_json").isNotNull().alias("found"), "deck_json",
                      "fetched_at", "source_name")
