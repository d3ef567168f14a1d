"""Landed HTTP responses: de-duplication, bulk-page splitting and classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckframe.functions.jsonx import has_key, is_object


def landed(responses: DataFrame, kinds: tuple[str, ...] | list[str],
           source_name: str | None = None, columns: list[str] | None = None,
           dedupe: bool = True) -> DataFrame:
    """Responses of the given kinds (and source), one row per ``seq``.

    Rows that share ``seq`` are copies of one landing, so any one is kept.
    The filter and the column list reach the Parquet scan.  Callers whose
    output is much smaller than the page pass ``dedupe=False`` and drop the
    copies from their output instead, so page bodies never cross a shuffle.
    """
    cond = F.col("kind").isin(list(kinds))
    if source_name is not None:
        cond = cond & (F.col("source_name") == source_name)
    df = responses.filter(cond)
    if columns is not None:
        df = df.select(*columns)
    return df.dropDuplicates(["seq"]) if dedupe else df


def ok_status(col: str = "http_status") -> Column:
    return F.coalesce(F.col(col) == 200, F.lit(False))


BULK_PAGE_SCHEMA = "count BIGINT, results ARRAY<STRING>"


def bulk_page_usable(body: Column) -> Column:
    """A page is usable when its body is a JSON object without an ``error`` key."""
    return is_object(body) & ~has_key(body, "error")


def read_bulk_pages(responses: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split usable bulk pages into one raw deck document per ``results`` element.

    Each element keeps its own JSON text, so a bad deck is rejected alone and
    never loses its page.  Returns ``(decks, unused_pages)``; ``decks`` has
    ``seq, idx, deck_json, fetched_at, source_name`` and ``unused_pages`` has ``seq, reason``.
    With ``dedupe=False`` copies of a landing are kept, so whole pages never
    cross a shuffle; the caller drops them from its smaller output by
    ``(seq, idx)``, as the first-site parse does.
    """
    pages = landed(responses, ["bulk_page"], columns=[
        "seq", "source_name", "http_status", "transport_error", "body", "fetched_at"], dedupe=dedupe)
    parsed = pages.withColumn(
        "_results",
        F.when(bulk_page_usable(F.col("body")),
               F.from_json("body", BULK_PAGE_SCHEMA)["results"]))
    reason = (F.when(F.col("transport_error").isNotNull() | ~ok_status(), F.lit("request"))
              .when(~is_object(F.col("body")), F.lit("decode"))
              .when(has_key(F.col("body"), "error"), F.lit("api"))
              .when(F.col("_results").isNull(), F.lit("no_results")))
    staged = parsed.withColumn("_reason", reason)
    decks = (staged.filter(F.col("_reason").isNull())
             .select("seq", "source_name", "fetched_at", F.posexplode("_results").alias("idx", "deck_json"))
             .select("seq", F.col("idx").cast("int").alias("idx"), "deck_json", "fetched_at", "source_name"))
    unused = staged.filter(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    return decks, unused


def classify_responses(responses: DataFrame,
                       kinds: tuple[str, ...] = ("deck_json", "bulk_page"),
                       source_name: str | None = None) -> DataFrame:
    """Success or failure of every landed deck response, one row per ``seq``.

    ``error_kind`` is ``request`` for a transport error or a status other than
    200, ``decode`` when the body is not a JSON object and ``api`` when it has
    an ``error`` key (a null value included).  ``deck_data`` is the body on
    success.
    """
    rows = landed(responses, kinds, source_name, columns=[
        "seq", "source_name", "kind", "deck_id", "http_status", "transport_error",
        "body", "fetched_at"])
    body = F.col("body")
    kind = (F.when(F.col("transport_error").isNotNull() | ~ok_status(), F.lit("request"))
            .when(~is_object(body), F.lit("decode"))
            .when(has_key(body, "error"), F.lit("api")))
    return (rows.withColumn("error_kind", kind)
            .withColumn("success", F.col("error_kind").isNull())
            .withColumn("deck_data", F.when(F.col("success"), body)))
