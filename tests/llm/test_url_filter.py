"""Verdicts on made-up addresses."""

from deckframe.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]


def judged(spark, urls, **params):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return [tuple(r)[1:] for r in url_filter.judge_urls(rows, **params).orderBy("page_id").collect()]


def test_rules_come_before_the_vocabulary(spark):
    got = judged(spark, ["http://A.Example.NET/en/Poker?x#y", "https://example.net/de/", "http://example.net",
                         "http://badnet/x", "http://xxx.org/fr/1", "http://xxx.org/FR/1", None, "porn", ""], rules=RULES)
    assert [r[:4] for r in got] == [
        ("a.example.net", "/en/Poker", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("example.net", "", None, "allow"), ("badnet", "/x", None, "allow"), ("xxx.org", "/fr/1", "org/fr/", "allow"),
        ("xxx.org", "/FR/1", None, "block"), *[("", "", None, "allow")] * 3]


def test_one_strict_or_two_soft_terms(spark):
    got = judged(spark, ["http://a.com/casino", "http://a.com/casinova", "http://sussex.uk/adult-education",
                         "http://a.com/free/free", "http://free-bets.com", "http://a.com/%70orn/", "http://a.com/?q=porn",
                         "http://a.com/" + "long/" * 50_000 + "sex-cam"])
    assert [r[3] for r in got] == ["block", "allow", "allow", "allow", "block", "block", "allow", "block"]
    assert got[4][4] == ["bets", "free"] and got[2][4] == ["adult"]


def test_terms_equal_a_plain_search():
    finder = url_filter.TermFinder(url_filter.default_vocabulary())
    terms = [*url_filter.SOFT_TERMS, *url_filter.STRICT_TERMS]
    assert len(set(terms)) == len(terms)
    for a, b in zip(terms, terms[7:] + terms[:7]):
        text = f"{a}-{b}x.{b}/é{a}"
        expected = sorted(t for t in set(terms) if any(
            text.startswith(t, i) and not text[:i][-1:].isalnum() and not text[i + len(t):][:1].isalnum()
            for i in range(len(text))))
        assert finder.found(text) == expected


def test_empty_tables_and_vocabularies(spark):
    assert judged(spark, []) == []
    assert judged(spark, ["http://porn.com/"], vocabulary={})[0][3] == "allow"
