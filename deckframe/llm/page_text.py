"""Main text of web pages: markup decides where it can, neighbouring pages where it cannot.

Pages of a host are sorted by URL path and each is aligned with the nearest one.
Text lines that both share are the site's template.  Inside an article element
that holds for links only, since articles may quote each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckframe.config import ensure_checkpoint_dir

SAMPLES_PER_RANGE = 30

_TOKEN = re.compile(
    r"(?is)<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|title|textarea|select)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>")
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span "
                    "strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
_CHROME = frozenset("nav header footer aside form button dialog menu iframe".split())
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that mark parts around the main text.
_CHROME_WORDS = (r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav\w*|newsletter|notices?|"
                 r"popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|complementary|contentinfo")


def _named(words: str) -> re.Pattern:
    """Attributes of which one whole word is among ``words``: ``no-sidebar`` is no sidebar."""
    return re.compile(rf"(?i)(?<![\w-])(?:class|id|role)\s*=\s*(?:\"(?:[^\"]*\s)?(?:{words})(?=[\s\"])"
                      rf"|'(?:[^']*\s)?(?:{words})(?=[\s'])|(?:{words})(?=\s|/?$))")


_CHROME_IN_ARTICLE = _named(_CHROME_WORDS)
_CHROME_NAME = _named(_CHROME_WORDS + "|header")
# Their classes describe the page, and they hold the main text whatever these say.
_HOLDERS = frozenset("html body main article".split())


def lines_of(html: str | None) -> list[tuple[str, bool, bool]]:
    """The visible blocks outside menus and the like.

    Each comes with whether an article holds it, and whether it consists of links and is no heading.
    """
    lines: list[tuple[str, bool, bool]] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, around the main text, in an article
    parts: list[str] = []
    in_link = unlinked = False

    def read(part: str) -> None:
        nonlocal unlinked
        parts.append(part)
        unlinked = unlinked or not in_link and bool(part.strip())

    def flush() -> None:
        nonlocal unlinked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text and not (open_tags and open_tags[-1][1]):
            lines.append((text, bool(open_tags) and open_tags[-1][2],
                          not unlinked and not (open_tags and open_tags[-1][0] in _HEADINGS)))
        unlinked = False

    html, at = html or "", 0
    for token in _TOKEN.finditer(html):
        read(html[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2] and "href" in token[4].lower()
        if name == "br":
            parts.append(" ")
            continue
        around, inside = open_tags[-1][1:] if open_tags else (False, False)
        # The heading of an article may sit in a header.
        named = name not in _HOLDERS and bool((_CHROME_IN_ARTICLE if inside else _CHROME_NAME).search(token[4] or ""))
        # Inline elements only count where one is, or is within, a part around the text.
        if not name or name in _INLINE and not named and not around:
            continue
        if token[2]:
            place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if place is not None:
                flush()
                del open_tags[place:]
            elif name not in _INLINE:
                flush()
            continue
        flush()
        if name not in _VOID and not token[4].endswith("/"):
            chrome = name in _CHROME and not (name == "header" and inside)
            open_tags.append((name, around or chrome or named, inside or name in _ARTICLE))
    read(html[at:])
    flush()
    return lines


def shared_lines(one: list[str], two: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``two``."""
    common = set(one) & set(two)
    a = [i for i, line in enumerate(one) if line in common]
    b = [line for line in two if line in common]
    # Copies are equal from the start, which needs no table.
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if one[x] != y), min(len(a), len(b)))
    found = set(a[:start])
    a, b = a[start:], b[start:]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = (best[i + 1][j + 1] + 1 if one[a[i]] == b[j]
                          else max(best[i + 1][j], best[i][j + 1]))
    i = j = 0
    while i < len(a) and j < len(b):
        if one[a[i]] == b[j]:
            found.add(a[i])
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return found


def main_text(lines: list[tuple[str, bool, bool]], neighbour: list[tuple[str, bool, bool]]) -> str:
    """The lines that are not the template, which ``neighbour`` shares; a full copy stays whole.

    If the page has an article, only its lines count, and only links among them can be template:
    those to the printed or the next page, say.  If the neighbour has most of its sentences too, it
    is the same article and tells nothing.
    """
    article = any(inside for _, inside, _ in lines)
    lines = [line for line in lines if line[1] == article]
    template = shared_lines([line[0] for line in lines], [line[0] for line in neighbour if line[1] == article])
    same = len(template) == len(lines)
    if article:
        sentences = {i for i, (_, _, link) in enumerate(lines) if not link}
        same = same or 2 * len(template & sentences) > len(sentences)
        template -= sentences
    return "\n\n".join(line[0] for i, line in enumerate(lines) if same or i not in template)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by host and path; each waits for the one after it.

    The last column tells which rows are only here as neighbours.
    """
    before = waiting = None
    done: list[tuple] = []

    def finish(after) -> None:
        if waiting[5]:
            return
        near = [p for p in (before, after) if p and p[0] == waiting[0]]
        nearest = max(near, key=lambda p: len(commonprefix((p[1], waiting[1]))), default=None)
        done.append((*waiting[2:4], main_text(waiting[4], nearest[4] if nearest else [])))

    def batch_of() -> pa.RecordBatch:
        columns = [pa.array(c) for c in zip(*done)]
        done.clear()
        return pa.RecordBatch.from_arrays(
            [columns[0].cast(ids), columns[1].cast(pa.string()), columns[2]], names=["id", "url", "text"])

    ids = None
    for batch in batches:
        ids = batch.schema.field("id").type
        for host, path, page, url, html, lent in zip(*(column.to_pylist() for column in batch.columns)):
            row = (host, path, page, url, lines_of(html), lent)
            if waiting:
                finish(row)
            before, waiting = waiting, row
        if done:
            yield batch_of()
    if waiting:
        finish(None)
        if done:
            yield batch_of()


def _in_ranges(pages: DataFrame, width: int) -> DataFrame:
    """``pages`` in at most ``width`` partitions by ranges of ``key``, each with the pages next to it as ``lent``.

    Ranges start at keys of a sample, so the first page of each is known, and the
    last ones are found from the keys alone.
    """
    keys = pages.select("key")
    every = max(1, keys.count() // (width * SAMPLES_PER_RANGE))
    # The smallest key starts no range, so that none is empty.
    sample = F.array_sort(F.array_except(
        F.collect_set(F.when(F.expr(f"pmod(xxhash64(key), {every}) = 0"), F.col("key"))), F.array(F.min("key"))))
    starts = (keys.agg(sample.alias("sample"))
              .select(F.expr(f"""array_distinct(transform(
                  filter(sequence(1, {width} - 1), i -> {width} > 1 and size(sample) > 0),
                  i -> sample[cast(cast(i as bigint) * size(sample) div {width} as int)]))""").alias("starts")).checkpoint())
    # Binary search: the number of starts up to the key.
    steps = ", ".join(str(1 << bit) for bit in reversed(range(width.bit_length())))
    place = F.expr(f"""aggregate(array({steps}), 0, (at, step) ->
        if(at + step <= size(starts) and starts[least(at + step, size(starts)) - 1] <= key, at + step, at))""")
    lasts = (keys.crossJoin(F.broadcast(starts)).groupBy(place.alias("range")).agg(F.max("key").alias("last"))
             .agg(F.expr("transform(array_sort(collect_list(struct(range, last))), x -> x.last)").alias("lasts")))
    # An aggregate, so that Spark knows there is one row.
    edges = starts.crossJoin(lasts).checkpoint().agg(F.first("starts").alias("starts"), F.first("lasts").alias("lasts"))
    ranges = F.expr("""filter(array(
        struct(range, false as lent),
        if(range > 0 and starts[greatest(range, 1) - 1] = key, struct(range - 1 as range, true as lent), null),
        if(range < size(starts) and lasts[range] = key, struct(range + 1 as range, true as lent), null)),
        x -> x is not null)""")
    return (pages.crossJoin(F.broadcast(edges)).withColumn("range", place)
            .select(*pages.columns, F.inline(ranges)).repartitionById(width, F.col("range").cast("int")))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``<id_col>, url, text, n_chars`` for every page, from its whole markup.

    Blocks are joined by an empty line, with character references decoded and
    white space and line breaks inside a block made single spaces.  Null and empty pages have an empty text;
    pages without a URL share one nameless host.  Other columns are ignored.
    The texts do not depend on how the pages are partitioned.
    """
    url = F.col(url_col).cast("string")
    part = lambda name: F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#]*)([^?#]*)", name), F.lit(""))
    key = F.struct(part(1).alias("host"), part(2).alias("path"), F.col(id_col).alias("id"))
    rows = pages.select(key.alias("key"), url.alias("url"), F.col(html_col).cast("string").alias("html"))
    ensure_checkpoint_dir(pages.sparkSession)
    width = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_in_ranges(rows, width).sortWithinPartitions("range", "key")
            .select("key.host", "key.path", "key.id", "url", "html", "lent")
            .mapInArrow(_extract, T.StructType([T.StructField("id", pages.schema[id_col].dataType),
                                                T.StructField("url", T.StringType()),
                                                T.StructField("text", T.StringType())]))
            .select(F.col("id").alias(id_col), "url", "text",
                    F.length("text").cast("long").alias("n_chars")))
