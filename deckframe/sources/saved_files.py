"""Files written by the crawl, consolidate and fetch scripts, stored as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.functions.jsonx import is_object
from deckframe.functions.once import evaluated_once
from deckframe.functions.text import strip

LINE_BREAK = r"\r\n|\r|\n"


def _under(saved: DataFrame, folder: str, suffix: str | None = None) -> DataFrame:
    cond = F.col("path").startswith(folder)
    if suffix:
        cond = cond & F.col("path").endswith(suffix)
    return saved.filter(cond)


def file_name(path: str = "path"):
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def read_seed_list(saved: DataFrame, folder: str = "lists/") -> DataFrame:
    """Commander names from list files: one per line, stripped.

    Blank lines and lines starting with ``#`` are dropped; a later ``#`` stays
    in the name.  Order and repeats are kept (``path, line_no, name``).
    """
    lines = (_under(saved, folder, ".txt")
             .select("path", F.posexplode(F.split("content", LINE_BREAK)).alias("i", "line")))
    return (lines.select("path", (F.col("i") + 1).cast("int").alias("line_no"),
                         strip("line").alias("name"))
            .filter((F.col("name") != "") & ~F.col("name").startswith("#")))


DISCOVERY_SCHEMA = "commander STRING, deck_ids ARRAY<STRING>, total_decks INT, error STRING"


def read_discovery_files(saved: DataFrame, folder: str = "discovery/") -> tuple[DataFrame, DataFrame]:
    """One record per readable discovery file, with defaults for missing fields.

    Names starting with ``_`` are read too.  A file that is not a JSON object
    is skipped and returned in the second frame with its path.
    """
    files = _under(saved, folder, ".json").select("path", "content")
    readable = is_object(F.col("content"))
    parsed = files.filter(readable).withColumn("_d", F.from_json("content", DISCOVERY_SCHEMA))
    records = parsed.select(
        "path",
        file_name().alias("source_file"),
        F.coalesce(F.col("_d.commander"), F.lit("Unknown")).alias("commander"),
        F.coalesce(F.col("_d.deck_ids"), F.array().cast("array<string>")).alias("deck_ids"),
        F.col("_d.error").alias("error"),
    ).withColumn("deck_count", F.size("deck_ids"))
    skipped = files.filter(~readable).select("path", F.lit("unreadable").alias("reason"))
    return records, skipped


MANIFEST_SCHEMA = "unique_deck_ids ARRAY<STRING>, first_position BIGINT"


def read_id_manifest(saved: DataFrame, folder: str = "manifests/",
                     path: str | None = None) -> DataFrame:
    """Ordered deck ids of saved manifests (``path, pos, deck_id``), either layout.

    The parts of a large manifest lie below its path and say at which position they begin.
    """
    files = _under(saved, folder)
    if path is not None:
        files = files.filter((F.col("path") == path) | F.startswith("path", F.lit(f"{path}/")))
    parsed = files.filter(is_object(F.col("content"))).select(
        "path", F.from_json("content", MANIFEST_SCHEMA).alias("_m"))
    first = F.coalesce("_m.first_position", F.lit(0)).cast("bigint")
    return (parsed.select("path", first.alias("first"), F.posexplode("_m.unique_deck_ids").alias("pos", "deck_id"))
            .select("path", (F.col("first") + F.col("pos")).alias("pos"), "deck_id"))


ENVELOPE_SCHEMA = "deck_id STRING, success BOOLEAN, deck_data STRING, error STRING, fetch_timestamp STRING"


def read_envelopes(saved: DataFrame, folder: str = "fetched/") -> DataFrame:
    """Saved fetch envelopes, one row per file.

    ``path_deck_id`` is the id named by ``fetched/deck_<id>.json``; ``readable``
    is false when the content is not a JSON object.
    """
    files = _under(saved, folder).select("path", "content", "written_at",
                                         is_object(F.col("content")).alias("readable"))
    # parsed once: later filters on these fields must not copy the parse
    files = evaluated_once(files, "_env", F.when(F.col("readable"), F.from_json("content", ENVELOPE_SCHEMA)))
    env = F.col("_env")
    return files.select(
        "path", "written_at",
        F.regexp_extract(F.col("path"), r"deck_(.*)\.json$", 1).alias("path_deck_id"),
        "readable",
        env["deck_id"].alias("deck_id"),
        env["success"].alias("success"),
        env["deck_data"].alias("deck_data"),
        env["error"].alias("error"),
    )
