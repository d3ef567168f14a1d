"""Discovery and fetch-frontier planning over landed search pages and saved files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir
from deckframe.functions.ids import numeric_sort_key, sort_ids_numerically
from deckframe.functions.jsonx import has_key, is_object, json_text
from deckframe.functions.once import evaluated_once
from deckframe.functions.ordering import with_global_position
from deckframe.operators.extract import SEARCH_JSON_SCHEMA, anchor_deck_ids, browse_tokens
from deckframe.sources.responses import BULK_PAGE_SCHEMA, landed, ok_status


def _search_rows(responses: DataFrame, kinds: list[str], source: str | None = None) -> DataFrame:
    cond = F.col("kind").isin(kinds)
    if source is not None:
        cond = cond & (F.col("source_name") == source)
    return responses.filter(cond).select(
        "seq", "source_name", "kind", "search_term", "search_pos", "page", "http_status", "body",
        "fetched_at")


def page_outcomes(responses: DataFrame, source: str | None = None,
                  kinds: tuple[str, ...] = ("search_html", "search_json")) -> DataFrame:
    """The latest response per search page with its ids and an ``empty`` flag.

    A page is empty when its status is not 200, its body does not parse, or
    it yields no ids: anchor ids for HTML pages, the raw ``data`` array (before
    the visibility filter) for JSON pages.  Ids are computed before the
    per-page choice, so page bodies never cross a shuffle; repeated landings
    of one ``seq`` fold into the same choice.
    """
    html = F.col("kind") == "search_html"
    data = F.from_json("body", SEARCH_JSON_SCHEMA)["data"]
    rows = evaluated_once(_search_rows(responses, list(kinds), source), "_ids",
                          F.when(html, anchor_deck_ids(F.col("body"))))
    ids = F.col("_ids")
    n = F.when(html, F.size(ids)).otherwise(F.when(is_object(F.col("body")), F.coalesce(F.size(data), F.lit(0))))
    empty = ~ok_status() | F.coalesce(n == 0, F.lit(True)) | (n < 0)
    slim = rows.select("source_name", "search_term", "search_pos", "page", "seq", "fetched_at", "kind",
                       ids.alias("ids"), empty.alias("empty"))
    latest = slim.groupBy("source_name", "search_term", "page").agg(
        F.max_by(F.struct("seq", "kind", "search_pos", "ids", "empty"), F.struct("fetched_at", "seq")).alias("_l"))
    return latest.select("source_name", "search_term", "page", "_l.seq", "_l.kind", "_l.search_pos",
                         "_l.ids", "_l.empty")


def take_pages_until_empty(outcomes: DataFrame, max_pages: int = 5) -> DataFrame:
    """Per search term, the pages before the first empty page, up to ``max_pages``."""
    first_empty = (outcomes.filter("empty").groupBy("source_name", "search_term")
                   .agg(F.min("page").alias("_stop")))
    return (outcomes.join(first_empty, ["source_name", "search_term"], "left")
            .filter((F.col("page") <= max_pages)
                    & (F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))))
            .drop("_stop"))


def ids_by_commander(responses: DataFrame, max_pages: int = 5, source: str = "archidekt") -> DataFrame:
    """Distinct anchor ids of each search term's kept pages, sorted as numbers.

    Every term with search pages is listed, with an empty list when none of
    its pages was kept.
    """
    outcomes = page_outcomes(responses, source, ("search_html",))
    kept = take_pages_until_empty(outcomes, max_pages)
    ids = kept.select("search_term", F.explode("ids").alias("deck_id")).distinct()
    lists = ids.groupBy("search_term").agg(sort_ids_numerically(F.collect_list("deck_id")).alias("deck_ids"))
    terms = outcomes.select("search_term").distinct()
    return (terms.join(lists, "search_term", "left")
            .select("search_term",
                    F.coalesce("deck_ids", F.array().cast("array<string>")).alias("deck_ids"))
            .withColumn("total_decks", F.size("deck_ids").cast("int")))


def crawl_commanders(seeds: DataFrame, responses: DataFrame, max_pages: int = 2,
                     source: str = "archidekt") -> DataFrame:
    """One discovery record per distinct listed commander.

    Search pages 1..``max_pages`` of the commander are taken in page order up
    to the first failed or id-less page; ``deck_ids`` is the sorted distinct
    list of their anchor ids and ``error`` is ``no_results`` when it is empty.
    """
    names = seeds.select(F.col("name").alias("search_term")).distinct()
    kept = take_pages_until_empty(page_outcomes(responses, source, ("search_html",)), max_pages)
    ids = (kept.join(names, "search_term", "left_semi")
           .select("search_term", F.explode("ids").alias("deck_id")).distinct())
    lists = ids.groupBy("search_term").agg(sort_ids_numerically(F.collect_list("deck_id")).alias("deck_ids"))
    out = names.join(lists, "search_term", "left").select(
        F.col("search_term").alias("commander"),
        F.coalesce("deck_ids", F.array().cast("array<string>")).alias("deck_ids"))
    return out.select(
        "commander", "deck_ids", F.size("deck_ids").cast("int").alias("total_decks"),
        F.lit(max_pages).cast("int").alias("max_pages_searched"),
        F.when(F.size("deck_ids") == 0, F.lit("no_results")).alias("error"))


def consolidate_ids(records: DataFrame) -> DataFrame:
    """All discovered ids as one set, numbered in numeric order (``pos, deck_id``).

    All-digit ids come first by value, then other ids by text.  Positions are
    assigned by a distributed sort, never in one task.
    """
    ids = records.select(F.explode("deck_ids").alias("deck_id")).filter(F.col("deck_id").isNotNull()).distinct()
    return with_global_position(ids, [numeric_sort_key("deck_id")], "pos").select("pos", "deck_id")


def consolidation_summary(records: DataFrame) -> DataFrame:
    """Per-file rows (``level = 'file'``) and one ``total`` row of distinct ids and files read."""
    files = records.select(F.lit("file").alias("level"), "source_file", "commander",
                           F.col("deck_count").cast("bigint").alias("deck_count"),
                           F.lit(None).cast("bigint").alias("files_read"),
                           F.lit(None).cast("bigint").alias("commanders_processed"))
    unique = (records.select(F.explode("deck_ids").alias("deck_id")).filter(F.col("deck_id").isNotNull())
              .distinct().agg(F.count(F.lit(1)).alias("deck_count")))
    nfiles = records.agg(F.count(F.lit(1)).alias("files_read"))
    total = (unique.withColumn("_one", F.lit(1)).join(F.broadcast(nfiles.withColumn("_one", F.lit(1))), "_one")
             .select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("source_file"),
                     F.lit(None).cast("string").alias("commander"), "deck_count", "files_read",
                     F.col("files_read").alias("commanders_processed")))
    return files.unionByName(total)


def slice_frontier(manifest: DataFrame, start_from: int = 0, max_decks: int | None = None) -> DataFrame:
    """Manifest ids at positions ``start_from <= pos < start_from + max_decks`` (0 or None: all)."""
    cond = F.col("pos") >= start_from
    if max_decks:
        cond = cond & (F.col("pos") < start_from + max_decks)
    return manifest.filter(cond).select("pos", "deck_id")


def envelope_status(envelopes: DataFrame) -> DataFrame:
    """Per deck id named by envelope paths: whether every envelope failed."""
    return envelopes.groupBy(F.col("path_deck_id").alias("deck_id")).agg(
        F.bool_and(F.coalesce(F.col("success") == F.lit(False), F.lit(False))).alias("all_failed"))


def skip_fetched(frontier: DataFrame, envelopes: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Frontier rows without a saved result; with ``retry_failed``, also ids that only failed."""
    status = envelope_status(envelopes)
    if retry_failed:
        status = status.filter(~F.col("all_failed"))
    return frontier.join(status.select("deck_id"), "deck_id", "left_anti").select("pos", "deck_id")


def fetch_summary(frontier: DataFrame, envelopes: DataFrame, run_start) -> DataFrame:
    """Processed, successful, failed, skipped and missing ids of one fetch run.

    Every row of the slice is processed, so an id that it holds twice counts
    twice.  Skipped ids had an envelope before ``run_start``; the others count by
    the envelopes written since (an unparsable one counts as failed).
    """
    start = F.lit(run_start).cast("timestamp")
    env = envelopes.select(F.col("path_deck_id").alias("deck_id"), "written_at",
                           F.coalesce(F.col("success"), F.lit(False)).alias("ok"))
    per_id = env.groupBy("deck_id").agg(
        F.count_if(F.col("written_at") < start).alias("before"),
        F.count_if((F.col("written_at") >= start) & F.col("ok")).alias("ok_after"),
        F.count_if(F.col("written_at") >= start).alias("after"))
    ids = frontier.select("deck_id").join(per_id, "deck_id", "left")
    state = (F.when(F.col("before") > 0, F.lit("skipped"))
             .when(F.col("ok_after") > 0, F.lit("successful"))
             .when(F.col("after") > 0, F.lit("failed")).otherwise(F.lit("missing")))
    s = ids.withColumn("state", state)
    return s.agg(
        F.count("*").alias("processed"),
        F.count_if(F.col("state") == "successful").alias("successful"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "skipped").alias("skipped"),
        F.count_if(F.col("state") == "missing").alias("missing"))


BULK_QUERY = "pageSize={size}&formats={fmt}&orderBy=-createdAt&owner__isnull=false&public=true"


def plan_page_requests(responses: DataFrame, page_size: int = 100, max_pages: int = 10,
                       fmt: str = "Commander") -> DataFrame:
    """Bulk page requests from the latest usable page's reported deck count, capped."""
    pages = (responses.filter(F.col("kind") == "bulk_page")
             .select("seq", "http_status", "transport_error", "body", "fetched_at"))
    usable = (pages.filter(F.col("transport_error").isNull() & ok_status() & is_object(F.col("body"))
                           & ~has_key(F.col("body"), "error"))
              .select("seq", "fetched_at", F.from_json("body", BULK_PAGE_SCHEMA)["count"].alias("count")))
    latest = usable.agg(F.max_by("count", F.struct("fetched_at", "seq")).alias("count"))
    n = F.least(F.ceil(F.coalesce(F.col("count"), F.lit(0)) / F.lit(page_size)), F.lit(max_pages))
    planned = latest.select(n.cast("int").alias("n")).filter(F.col("n") > 0)
    suffix = BULK_QUERY.format(size=page_size, fmt=fmt)
    return (planned.select(F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page"))
            .select(F.col("page").cast("int").alias("page"),
                    F.concat(F.lit("page="), F.col("page").cast("string"), F.lit("&" + suffix)).alias("query")))


def _term_budget(term_counts: DataFrame, max_terms: int, budget: int) -> DataFrame:
    """Terms taken in ``search_pos`` order until the raw id count reaches ``budget``.

    ``term_counts`` has ``search_term, search_pos, raw``; the table holds one
    row per search term (the seed list), which is small.
    """
    w = Window.orderBy("search_pos", "search_term")
    before = F.coalesce(F.sum("raw").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (term_counts.withColumn("_k", F.row_number().over(w)).withColumn("_before", before)
            .filter((F.col("_k") <= max_terms) & (F.col("_before") < budget))
            .select("search_term", "search_pos"))


def budgeted_discovery(responses: DataFrame, max_terms: int = 3, budget: int = 100,
                       source: str = "moxfield") -> DataFrame:
    """Distinct public ids of the first search terms, stopping once ``budget`` raw ids are seen."""
    ensure_checkpoint_dir(responses.sparkSession)
    api = (search_page_facts(responses, source).filter(F.col("kind") == "search_json")
           .checkpoint(eager=True))
    outcomes = _api_page_outcomes(api, source)
    kept = take_pages_until_empty(outcomes)
    ids = (api.join(kept.select("seq"), "seq", "left_semi")
           .select("search_term", F.explode("public_ids").alias("deck_id")))
    terms = outcomes.groupBy("search_term").agg(F.min("search_pos").alias("search_pos"))
    raw = ids.groupBy("search_term").agg(F.count(F.lit(1)).alias("raw"))
    counts = terms.join(raw, "search_term", "left").select("search_term", "search_pos",
                                                           F.coalesce("raw", F.lit(0)).alias("raw"))
    taken = _term_budget(counts, max_terms, budget)
    return ids.join(taken.select("search_term"), "search_term", "left_semi").select("deck_id").distinct()


def _api_page_outcomes(api: DataFrame, source: str) -> DataFrame:
    """The latest landing of each JSON search page (by ``fetched_at``, then ``seq``) with its flag."""
    latest = api.groupBy("search_term", "page").agg(
        F.max_by(F.struct("seq", "search_pos", "empty"), F.struct("fetched_at", "seq")).alias("_l"))
    return latest.select(F.lit(source).alias("source_name"), "search_term", "page", "_l.seq",
                         "_l.search_pos", "_l.empty")


def search_page_facts(responses: DataFrame, source: str, first: int = 20,
                      min_length: int = 6) -> DataFrame:
    """One compact row per landed JSON search page or browse page of ``source``.

    Columns ``seq, kind, search_term, search_pos, page, fetched_at, failed,
    empty, public_ids, browse_ids``.  Bodies are reduced to these facts in the
    scanning task, and copies of one ``seq`` are dropped after that, so only
    small rows cross the shuffle.  Every branch of a plan that reads these
    facts shares the one scan through the reused exchange.

    ``failed`` is a status other than 200 or a body that is not a JSON object;
    ``empty`` also covers an empty ``data`` array (visibility not applied);
    ``public_ids`` are the non-empty ``publicId`` values of public entries, in
    page order, and ``browse_ids`` the first ``first`` deck-link tokens of at
    least ``min_length`` characters of an OK browse page.
    """
    rows = responses.filter(F.col("kind").isin("search_json", "browse_html") & (F.col("source_name") == source))
    body = F.col("body")
    is_json = F.col("kind") == "search_json"
    data = F.when(is_json & ok_status(), F.from_json(body, SEARCH_JSON_SCHEMA)["data"])
    n = F.when(is_object(body), F.coalesce(F.size(data), F.lit(0)))
    public = F.transform(F.filter(data, lambda d: (json_text(d["publicId"]) != "") & (d["visibility"] == "public")),
                         lambda d: json_text(d["publicId"]))
    browse = F.when(~is_json & ok_status(),
                    F.filter(browse_tokens(body, first), lambda t: F.length(t) >= min_length))
    facts = rows.select(
        "seq", "kind", "search_term", "search_pos", "page", "fetched_at",
        F.when(is_json, ~ok_status() | ~is_object(body)).alias("failed"),
        F.when(is_json, ~ok_status() | F.coalesce(n == 0, F.lit(True)) | (n < 0)).alias("empty"),
        F.when(is_json, F.coalesce(public, F.array().cast("array<string>"))).alias("public_ids"),
        F.coalesce(browse, F.array().cast("array<string>")).alias("browse_ids"))
    return facts.dropDuplicates(["seq"])


def moxfield_discovery(responses: DataFrame, max_terms: int = 3, budget: int = 100,
                       source: str = "moxfield") -> DataFrame:
    """Deduplicated public ids per discovery run with the first search position that found each.

    API pages are used up to the first failed or empty page; a term whose API
    failed and gave no ids falls back to its browse pages.  The compact page
    facts are checkpointed once, so the landing table is scanned once however
    many branches read them (column pruning would otherwise give each branch
    its own scan).
    """
    ensure_checkpoint_dir(responses.sparkSession)
    facts = search_page_facts(responses, source).checkpoint(eager=True)
    api = facts.filter(F.col("kind") == "search_json")
    kept = take_pages_until_empty(_api_page_outcomes(api, source))
    api_ids = (api.join(kept.select("seq"), "seq", "left_semi")
               .select("search_term", F.explode("public_ids").alias("deck_id")))
    # of a page asked for again, the latest answer counts
    latest = facts.groupBy("search_term", "kind", "page").agg(
        F.min("search_pos").alias("search_pos"),
        F.max_by("failed", F.struct("fetched_at", "seq")).alias("failed"))
    terms = latest.groupBy("search_term").agg(
        F.min("search_pos").alias("search_pos"),
        F.coalesce(F.max("failed"), F.lit(True)).alias("api_failed"))
    browse = (facts.filter(F.col("kind") == "browse_html")
              .select("search_term", F.explode("browse_ids").alias("deck_id")))
    api_raw = api_ids.groupBy("search_term").agg(F.count(F.lit(1)).alias("api_raw"))
    fallback = (terms.join(api_raw, "search_term", "left")
                .filter(F.col("api_failed") & F.col("api_raw").isNull()).select("search_term"))
    found = (api_ids.join(fallback, "search_term", "left_anti")
             .unionByName(browse.join(fallback, "search_term", "left_semi")))
    raw = found.groupBy("search_term").agg(F.count(F.lit(1)).alias("raw"))
    counts = (terms.select("search_term", "search_pos").join(raw, "search_term", "left")
              .select("search_term", "search_pos", F.coalesce("raw", F.lit(0)).alias("raw")))
    taken = _term_budget(counts, max_terms, budget)
    return (found.join(taken, "search_term").groupBy("deck_id")
            .agg(F.min("search_pos").cast("int").alias("first_search_pos")))


def discovery_backlog(records: DataFrame, decks: DataFrame, source_id: int = 1) -> DataFrame:
    """Discovered first-site ids not yet stored, with the commanders that found them."""
    listed = records.select("source_file", "commander", F.explode("deck_ids").alias("deck_id")) \
        .filter(F.col("deck_id").isNotNull())
    stored = decks.filter(F.col("source_id") == source_id).select(F.col("source_deck_id").alias("deck_id"))
    missing = listed.join(stored, "deck_id", "left_anti")
    return missing.groupBy("deck_id").agg(
        F.array_sort(F.collect_set("commander")).alias("commanders"),
        F.countDistinct("source_file").alias("files"))


def throttled_searches(responses: DataFrame) -> DataFrame:
    """One row: how many search requests to the second site it refused as too frequent."""
    return (responses.where((F.col("source_name") == "moxfield") & (F.col("http_status") == 429)
                            & F.col("kind").isin("search_json", "browse_html"))
            .agg(F.count_distinct("seq").alias("http_429_count")))
