"""Judges web addresses by site rules and by the words in them.

An automaton finds all terms of a weighted vocabulary in one pass over an
address.  One strict term rejects it, and so do several different soft ones,
which are harmless alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words that hardly occur in the addresses of useful pages.
STRICT_TERMS = """
bukkake camgirl camgirls camsex casino casinos cialis creampie cumshot deepthroat escorts gangbang gambling
hardcore hentai hookers incest jackpot milf milfs onlyfans orgy payday-loan porn porno pornos pornstar pornhub
redtube replica-watches roulette sexcam sexcams sexshop sextube slots sportsbet sportsbetting torrents viagra
warez xhamster xnxx xvideos xxx youporn
""".split()
# Words that useful pages have too, but seldom two of them.
SOFT_TERMS = """
18+ ads adserver adult adults amateur babe babes bet bets betting bingo bonus cam cams cheap click clicks crack
cracked dating erotic escort farm fetish free gamble girls hot keygen lingerie loan loans lottery naked nude nudes
odds pills poker sex sexy singles slot spam teen teens torrent track tracker tracking webcam win winner x
""".split()
# A soft term's weight; an address is rejected at a total of 1.
SOFT_WEIGHT = 0.5

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def default_vocabulary() -> dict[str, float]:
    return dict.fromkeys(SOFT_TERMS, SOFT_WEIGHT) | dict.fromkeys(STRICT_TERMS, 1.0)


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, with A-Z in lower case, and the path as written; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_UPPER_TO_LOWER), found[2]) if found else ("", "")


class SiteRules:
    """Verdicts for hosts with their subdomains, and for paths below them."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._by_host: dict[str, dict[str, str]] = {}
        for host, path, verdict in rules:
            self._by_host.setdefault(host, {})[path] = verdict

    def of(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, as text, and its verdict."""
        fitting = []
        while True:
            for start, verdict in self._by_host.get(host, {}).items():
                if path.startswith(start):
                    fitting.append((len(host) + len(start), len(host), host + start, verdict))
            _, dot, host = host.partition(".")
            if not dot:
                return max(fitting)[2:] if fitting else None


class TermFinder:
    """Finds the terms of a vocabulary that stand as whole words."""

    def __init__(self, weights: Mapping[str, float]):
        import ahocorasick
        self._weights = dict(weights)
        self._terms = ahocorasick.Automaton()
        for term in self._weights:
            self._terms.add_word(term, term)
        self._terms.make_automaton()

    def found(self, text: str) -> list[str]:
        """The different terms in ``text``, sorted; a letter or digit next to one makes it part of another word."""
        if not self._weights:
            return []
        bounded = set()
        for last, term in self._terms.iter(text):
            first = last + 1 - len(term)
            if not (text[first - 1:first].isalnum() or text[last + 1:last + 2].isalnum()):
                bounded.add(term)
        return sorted(bounded)

    def rejects(self, terms: Iterable[str]) -> bool:
        return sum(self._weights[t] for t in terms) >= 1


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Iterable[tuple[str, str, str]] = (),
               vocabulary: Mapping[str, float] | None = None) -> DataFrame:
    """``<id_col>, host, path, rule, verdict, terms`` for every row of ``pages``.

    ``rules`` are triples of host, path and verdict (``block`` or ``allow``).  A
    rule fits its host and all subdomains where the path starts with the rule's,
    and the longest one decides (at equal length that with the longer host).
    Without a fitting rule ``rule`` is null and the vocabulary decides: an
    address is blocked when the weights of its different ``terms`` reach 1.
    Terms are looked for in host and path, in lower case and with ``%`` codes
    resolved; queries often hold words that say nothing about the page.

    An address that is null or has no ``://`` has neither host nor path and is
    allowed.  Repeated rows get a row each; other columns are ignored.
    """
    rules = list(rules)
    weights = default_vocabulary() if vocabulary is None else dict(vocabulary)

    @F.pandas_udf(T.StructType([T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")]
                               + [T.StructField("terms", T.ArrayType(T.StringType()))]))
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sites, finder = SiteRules(rules), TermFinder(weights)
        for urls in batches:
            rows = []
            for url in urls:
                host, path = host_and_path(url)
                terms = finder.found(unquote(host + path).lower())
                rule, verdict = sites.of(host, path) or (None, "block" if finder.rejects(terms) else "allow")
                rows.append((host, path, rule, verdict, terms))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "terms"])

    return (pages.select(F.col(id_col), judged(F.col(url_col).cast("string")).alias("judged"))
            .select(id_col, "judged.*"))
