"""Flatten both sites' deck documents into one canonical deck record.

Canonical record (one row per parsed deck version)::

    source_name, seq, idx, source_deck_id, title, author, url, format,
    cards ARRAY<STRUCT<name, qty, zone, oracle_id>>, commander_count, extra,
    reject_reason, fetched_at

A null JSON value counts as absent, so defaults apply to it.  A document that
is not a JSON object, or has a field of the wrong type, is rejected with the
reason ``malformed`` instead of being silently dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckframe.functions.jsonx import has_key, is_nonempty_object, is_object, wrong_text
from deckframe.functions.once import evaluated_once
from deckframe.operators.extract import embedded_deck
from deckframe.sources.responses import ok_status

ARCHIDEKT_URL = "https://decks-a.example/decks/{id}/"
MOXFIELD_URL = "https://www.decks-b.example/decks/{id}"

CARD_TYPE = "struct<name:string,qty:int,zone:string,oracle_id:string>"
CARDS_TYPE = f"array<{CARD_TYPE}>"

# Text fields are read as variants, because a number in their place would be turned into text.
ARCHIDEKT_SCHEMA = (
    "id BIGINT, name VARIANT, owner STRUCT<username: VARIANT>, featured BOOLEAN, private BOOLEAN, "
    "viewCount BIGINT, createdAt VARIANT, updatedAt VARIANT, "
    "cards ARRAY<STRUCT<quantity: INT, categories: ARRAY<VARIANT>, "
    "card: STRUCT<name: VARIANT, oracleId: VARIANT>>>, _corrupt_record STRING")

_BOARD = "MAP<STRING, STRUCT<quantity: INT, card: STRUCT<name: VARIANT, oracleId: VARIANT>>>"
MOXFIELD_SCHEMA = (
    "name VARIANT, format VARIANT, description VARIANT, visibility VARIANT, "
    "createdByUser STRUCT<userName: VARIANT>, likeCount BIGINT, viewCount BIGINT, "
    f"createdAtUtc VARIANT, lastUpdatedAtUtc VARIANT, commanders {_BOARD}, mainboard {_BOARD}, "
    "_corrupt_record STRING")

_JSON_OPTS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}
_KEEP_NULLS = {"ignoreNullFields": "false"}

CANONICAL_COLUMNS = ["source_name", "seq", "idx", "source_deck_id", "title", "author", "url",
                     "format", "cards", "commander_count", "extra", "reject_reason", "fetched_at"]


def _url(template: str, deck_id: Column) -> Column:
    return F.replace(F.lit(template), F.lit("{id}"), deck_id)


def _any_wrong_text(*values: Column) -> Column:
    return reduce(lambda a, b: a | b, map(wrong_text, values))


def _wrong_card(card: Column) -> Column:
    return _any_wrong_text(card["card"]["name"], card["card"]["oracleId"])


def _holds(items: Column, test) -> Column:
    return F.coalesce(F.exists(items, test), F.lit(False))


def _when_ok(ok: Column, value: Column) -> Column:
    return F.when(ok, value)


def parse_archidekt(docs: DataFrame, url_template: str = ARCHIDEKT_URL,
                    keep: list[str] | None = None) -> DataFrame:
    """First-site deck documents (``seq, idx, deck_json, fetched_at``) to canonical decks.

    Cards keep list order; a card is in the command zone when its categories
    hold exactly ``Commander`` or ``commander``.  Without a ``cards`` key the
    card list is null, which leaves stored cards alone.  ``keep`` names input
    columns carried through unchanged.
    """
    d = F.col("_d")
    parsed = evaluated_once(docs, "_d", F.when(is_object(F.col("deck_json")),
                                            F.from_json("deck_json", ARCHIDEKT_SCHEMA, _JSON_OPTS)))
    wrong = (_any_wrong_text(d["name"], d["owner"]["username"], d["createdAt"], d["updatedAt"])
             | _holds(d["cards"], lambda c: _wrong_card(c) | _holds(c["categories"], wrong_text)))
    reason = (F.when(d.isNull() | d["_corrupt_record"].isNotNull() | wrong, F.lit("malformed"))
              .when(d["id"].isNull(), F.lit("missing_id")))
    ok = reason.isNull()
    deck_id = d["id"].cast("string")
    cards = F.transform(
        F.filter(d["cards"], lambda c: c.isNotNull()),
        lambda c: F.struct(
            F.coalesce(_text(c["card"]["name"]), F.lit("")).alias("name"),
            F.coalesce(c["quantity"], F.lit(1)).alias("qty"),
            F.when(_holds(c["categories"], lambda x: _text(x).isin("Commander", "commander")),
                   F.lit("command")).otherwise(F.lit("main")).alias("zone"),
            F.nullif(_text(c["card"]["oracleId"]), F.lit("")).alias("oracle_id"),
        )).cast(CARDS_TYPE)
    extra = F.to_json(F.struct(
        d["id"].alias("archidekt_id"),
        F.coalesce(d["featured"], F.lit(False)).alias("featured"),
        F.coalesce(d["private"], F.lit(True)).alias("private"),
        F.coalesce(d["viewCount"], F.lit(0)).alias("views"),
        _text(d["createdAt"]).alias("created_at"),
        _text(d["updatedAt"]).alias("updated_at"),
    ), _KEEP_NULLS)
    out = parsed.withColumn("_reason", reason).withColumn("_ok", ok).select(
        F.lit("archidekt").alias("source_name"), "seq", F.col("idx").cast("int").alias("idx"),
        _when_ok(F.col("_ok"), deck_id).alias("source_deck_id"),
        _when_ok(F.col("_ok"), F.coalesce(_text(d["name"]), F.lit(""))).alias("title"),
        _when_ok(F.col("_ok"), F.coalesce(_text(d["owner"]["username"]), F.lit(""))).alias("author"),
        _when_ok(F.col("_ok"), _url(url_template, deck_id)).alias("url"),
        _when_ok(F.col("_ok"), F.lit("Commander")).alias("format"),
        _when_ok(F.col("_ok"), cards).alias("cards"),
        _when_ok(F.col("_ok"), F.size(F.filter(F.coalesce(cards, F.array().cast(CARDS_TYPE)),
                                               lambda c: c["zone"] == "command"))).alias("commander_count"),
        _when_ok(F.col("_ok"), extra).alias("extra"),
        F.col("_reason").alias("reject_reason"),
        "fetched_at",
        # the raw id, used to attribute a rejected version to its deck
        F.coalesce(deck_id, F.get_json_object("deck_json", "$.id")).alias("raw_deck_id"),
        *(keep or []),
    )
    return out


def parse_moxfield(docs: DataFrame, url_template: str = MOXFIELD_URL) -> DataFrame:
    """Second-site deck documents (``seq, deck_id, deck_json, fetched_at``) to canonical decks.

    Boards are maps keyed by card name and keep document order: the mainboard
    values, then every commander with quantity 1.  Other boards are ignored.
    ``source_deck_id`` is the requested id.
    """
    d = F.col("_d")
    parsed = evaluated_once(docs, "_d", F.when(is_object(F.col("deck_json")),
                                            F.from_json("deck_json", MOXFIELD_SCHEMA, _JSON_OPTS)))
    reason = F.when(d.isNull() | d["_corrupt_record"].isNotNull()
                    | ~is_nonempty_object(F.col("deck_json"))
                    | _any_wrong_text(*(d[f] for f in ("name", "format", "description", "visibility", "createdAtUtc",
                                                       "lastUpdatedAtUtc")), d["createdByUser"]["userName"])
                    | _holds(F.map_values(d["mainboard"]), _wrong_card)
                    | _holds(F.map_values(d["commanders"]), _wrong_card), F.lit("malformed"))
    deck_id = F.col("deck_id")

    def board(name: str, qty, zone: str) -> Column:
        entries = F.filter(F.map_values(d[name]), lambda v: v.isNotNull())
        return F.coalesce(F.transform(entries, lambda v: F.struct(
            F.coalesce(_text(v["card"]["name"]), F.lit("")).alias("name"),
            qty(v).alias("qty"), F.lit(zone).alias("zone"),
            _text(v["card"]["oracleId"]).alias("oracle_id"))).cast(CARDS_TYPE), F.array().cast(CARDS_TYPE))

    main = board("mainboard", lambda v: F.coalesce(v["quantity"], F.lit(1)), "main")
    command = board("commanders", lambda v: F.lit(1), "command")
    cards = F.concat(main, command)
    extra = F.to_json(F.struct(
        deck_id.alias("moxfield_id"),
        F.coalesce(_text(d["description"]), F.lit("")).alias("description"),
        F.coalesce(_text(d["visibility"]), F.lit("public")).alias("visibility"),
        F.coalesce(d["likeCount"], F.lit(0)).alias("likes"),
        F.coalesce(d["viewCount"], F.lit(0)).alias("views"),
        _text(d["createdAtUtc"]).alias("created_at"),
        _text(d["lastUpdatedAtUtc"]).alias("updated_at"),
    ), _KEEP_NULLS)
    ok = F.col("_reason").isNull()
    return parsed.withColumn("_reason", reason).select(
        F.lit("moxfield").alias("source_name"), "seq", F.lit(0).alias("idx"),
        _when_ok(ok, deck_id).alias("source_deck_id"),
        _when_ok(ok, F.coalesce(_text(d["name"]), F.lit(""))).alias("title"),
        _when_ok(ok, F.coalesce(_text(d["createdByUser"]["userName"]), F.lit(""))).alias("author"),
        _when_ok(ok, _url(url_template, deck_id)).alias("url"),
        _when_ok(ok, F.coalesce(_text(d["format"]), F.lit("commander"))).alias("format"),
        _when_ok(ok, cards).alias("cards"),
        _when_ok(ok, F.size(command)).alias("commander_count"),
        _when_ok(ok, extra).alias("extra"),
        F.col("_reason").alias("reject_reason"),
        "fetched_at",
        deck_id.alias("raw_deck_id"),
    )


GENERIC_KEYS = ["title", "author", "url", "format", "cards", "commanders"]


def _text(v: Column) -> Column:
    """A JSON value as text: strings as they are, other values as JSON; null for JSON null."""
    return F.try_variant_get(v, "$", "string")


def _generic_card(v: Column, zone: str) -> Column:
    """One card element of any shape: a bare name, or an object with name/quantity/oracle fields."""
    return F.struct(
        F.coalesce(F.try_variant_get(v, "$.name", "string"), F.try_variant_get(v, "$.card.name", "string"),
                   F.when(F.schema_of_variant(v) == "STRING", _text(v)), F.lit("")).alias("name"),
        (F.lit(1) if zone == "command" else
         F.coalesce(F.try_variant_get(v, "$.quantity", "int"), F.try_variant_get(v, "$.qty", "int"),
                    F.lit(1))).alias("qty"),
        F.lit(zone).alias("zone"),
        F.nullif(F.coalesce(F.try_variant_get(v, "$.oracle_id", "string"),
                            F.try_variant_get(v, "$.oracleId", "string"),
                            F.try_variant_get(v, "$.card.oracleId", "string")), F.lit("")).alias("oracle_id"))


def parse_generic(docs: DataFrame, url_template: str | None = None) -> DataFrame:
    """Deck documents of a site without a dedicated parser to canonical decks.

    ``docs`` has ``source_name, seq, idx, deck_id, deck_json, fetched_at``.
    Field fallbacks: ``title`` else ``name``; ``author`` else ``user`` (an
    object is kept as its JSON text); ``url`` else the template or empty;
    ``format`` else ``Commander``.  ``cards`` elements become main-zone cards
    and ``commanders`` elements command-zone cards with quantity 1; an element
    is a bare name or an object with ``name``/``card.name``, ``quantity``/``qty``
    and ``oracle_id``/``oracleId``/``card.oracleId``.  Every other top-level
    key is kept in ``extra`` as a JSON object.  The site deck id is the
    requested ``deck_id``, else the document's ``id``.
    """
    m = F.col("_m")
    parsed = evaluated_once(docs, "_m", F.when(is_object(F.col("deck_json")),
                                            F.from_json("deck_json", "map<string,variant>")))

    def field(key: str) -> Column:
        return _text(m[key])

    def elements(key: str) -> Column:
        return F.coalesce(F.try_variant_get(m[key], "$", "array<variant>"), F.array().cast("array<variant>"))

    deck_id = F.coalesce(F.col("deck_id"), field("id"))
    url = field("url")
    if url_template is not None:
        url = F.coalesce(url, _url(url_template, deck_id))
    main = F.transform(F.filter(elements("cards"), lambda v: ~F.is_variant_null(v)),
                       lambda v: _generic_card(v, "main"))
    command = F.transform(F.filter(elements("commanders"), lambda v: ~F.is_variant_null(v)),
                          lambda v: _generic_card(v, "command"))
    ok = m.isNotNull()
    return parsed.select(
        "source_name", "seq", F.col("idx").cast("int").alias("idx"),
        _when_ok(ok, deck_id).alias("source_deck_id"),
        _when_ok(ok, F.coalesce(field("title"), field("name"), F.lit(""))).alias("title"),
        _when_ok(ok, F.coalesce(field("author"), field("user"), F.lit(""))).alias("author"),
        _when_ok(ok, F.coalesce(url, F.lit(""))).alias("url"),
        _when_ok(ok, F.coalesce(field("format"), F.lit("Commander"))).alias("format"),
        _when_ok(ok, F.concat(main, command).cast(CARDS_TYPE)).alias("cards"),
        _when_ok(ok, F.size(command)).alias("commander_count"),
        _when_ok(ok, F.to_json(F.map_filter(m, lambda k, v: ~k.isin(*GENERIC_KEYS)))).alias("extra"),
        F.when(~ok, F.lit("malformed")).alias("reject_reason"),
        "fetched_at",
    )


def moxfield_payloads(responses: DataFrame, require_nonempty: bool = False,
                      dedupe: bool = True) -> DataFrame:
    """Usable second-site payloads: API bodies and embedded page states.

    Columns ``seq, deck_id, deck_json, fetched_at, origin`` (``api`` or ``html``).
    An API body counts when the request succeeded (no transport error, status
    200, a JSON object without an ``error`` key); a page counts when its
    status is 200 and it embeds a deck state.  Both kinds come from one scan,
    and copies of a landing are dropped after the payload is extracted; with
    ``dedupe=False`` they are kept for the caller to drop from its parsed,
    smaller rows, so payload bodies never cross a shuffle for it.
    """
    rows = responses.filter((F.col("source_name") == "moxfield")
                            & F.col("kind").isin("deck_json", "deck_html"))
    body = F.col("body")
    api_ok = (F.col("transport_error").isNull() & ok_status() & is_object(body)
              & ~has_key(body, "error"))
    if require_nonempty:
        api_ok = api_ok & is_nonempty_object(body)
    is_api = F.col("kind") == "deck_json"
    doc = F.when(is_api, F.when(api_ok, body)).otherwise(F.when(ok_status(), embedded_deck(body)))
    out = (rows.select("seq", "deck_id", doc.alias("deck_json"), "fetched_at",
                       F.when(is_api, F.lit("api")).otherwise(F.lit("html")).alias("origin"))
           .filter(F.col("deck_json").isNotNull()))
    return out.dropDuplicates(["seq"]) if dedupe else out


def prefer_api_results(payloads: DataFrame) -> DataFrame:
    """Per requested deck, the chosen payload: API whenever any API payload is usable.

    Among payloads of one origin the latest ``fetched_at`` wins, then the
    higher ``seq``.  Returns ``deck_id, seq, origin``.
    """
    rank = F.struct((F.col("origin") == "api").alias("api"), F.col("fetched_at"), F.col("seq"))
    return (payloads.groupBy("deck_id")
            .agg(F.max_by(F.struct("seq", "origin"), rank).alias("_c"))
            .select("deck_id", "_c.seq", "_c.origin"))


def validate_decks(parsed: DataFrame) -> DataFrame:
    """Flag accepted decks with a card total outside 80..120 or no commander.

    The first site counts every zone and needs a command card; the second
    counts only the main zone and is never flagged for its commander.
    """
    acc = parsed.filter(F.col("reject_reason").isNull())
    is_a = F.col("source_name") == "archidekt"
    cards = F.coalesce(F.col("cards"), F.array().cast(CARDS_TYPE))
    counted = F.when(is_a, cards).otherwise(F.filter(cards, lambda c: c["zone"] == "main"))
    total = F.aggregate(counted, F.lit(0).cast("bigint"), lambda acc_, c: acc_ + F.coalesce(c["qty"], F.lit(0)))
    no_cmd = F.when(is_a, F.size(F.filter(cards, lambda c: c["zone"] == "command")) == 0).otherwise(F.lit(False))
    return (acc.select("source_name", "seq", "idx", "source_deck_id", total.alias("total_qty"),
                       no_cmd.alias("no_commander"))
            .withColumn("bad_size", (F.col("total_qty") < 80) | (F.col("total_qty") > 120))
            .select("source_name", "seq", "idx", "source_deck_id", "total_qty", "bad_size", "no_commander"))


def commander_problems(cards: Column) -> Column:
    """Reasons a deck's command cards cannot be stored as commander rows."""
    cmd = F.filter(F.coalesce(cards, F.array().cast(CARDS_TYPE)), lambda c: c["zone"] == "command")
    ids = F.transform(cmd, lambda c: c["oracle_id"])
    null_id = F.exists(cmd, lambda c: c["oracle_id"].isNull())
    nonnull = F.filter(ids, lambda i: i.isNotNull())
    repeated = F.size(nonnull) > F.size(F.array_distinct(nonnull))
    return F.array_compact(F.array(F.when(null_id, F.lit("null_commander_id")),
                                   F.when(repeated, F.lit("repeated_commander_id"))))


def find_constraint_violations(parsed: DataFrame) -> DataFrame:
    """Accepted decks that would break a not-null or key rule, one row per deck."""
    acc = parsed.filter(F.col("reject_reason").isNull())
    cards = F.coalesce(F.col("cards"), F.array().cast(CARDS_TYPE))
    reasons = F.concat(
        F.array_compact(F.array(
            F.when(F.col("format").isNull(), F.lit("null_format")),
            F.when(F.exists(cards, lambda c: c["name"].isNull()), F.lit("null_card_name")),
            F.when(F.exists(cards, lambda c: c["qty"].isNull()), F.lit("null_card_qty")))),
        commander_problems(F.col("cards")))
    keyed = acc.select("source_name", "seq", "idx", "source_deck_id", "cards", "format")
    return (evaluated_once(keyed, "reasons", F.array_sort(F.array_distinct(reasons)))
            .filter(F.size("reasons") > 0)
            .select("source_name", "seq", "idx", "source_deck_id", "reasons"))
