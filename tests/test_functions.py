"""Column expressions: name keys, slugs, LIKE, series keys, numeric id order, positions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from deckframe.functions.ids import numeric_sort_key, sort_ids_numerically
from deckframe.functions.ordering import with_global_position, with_group_position
from deckframe.functions.series import series_key
from deckframe.functions.text import contains_like, name_key, slug, strip


def test_name_key_folds_case_space_and_accents(spark):
    df = spark.createDataFrame([("  ÆTHER   gear ",), ("Café’s Ruin",), ("Señor",), ("“Q”",)], "n string")
    got = [r[0] for r in df.select(name_key("n")).collect()]
    assert got == ["aether gear", "cafe's ruin", "señor", '"q"']


def test_slug_keeps_letters_digits_dash_underscore(spark):
    df = spark.createDataFrame([("Señor O'Neil, Ex-Mage",), ("A b  ",)], "n string")
    assert [r[0] for r in df.select(slug("n")).collect()] == ["señor_oneil_ex-mage", "a_b"]


def test_strip_unicode_space(spark):
    df = spark.createDataFrame([("　 Ann \t",)], "n string")
    assert df.select(strip("n")).first()[0] == "Ann"


def test_like_folds_ascii_only_and_keeps_wildcards(spark):
    df = spark.createDataFrame([("ann",), ("ñ",), ("a\\b",), (None,)], "a string")
    def hits(p):
        return sorted(r[0] for r in df.filter(contains_like("a", p)).collect())
    assert hits("ANN") == ["ann"]
    assert hits("a_n") == ["ann"]
    assert hits("Ñ") == []
    assert hits("\\") == ["a\\b"]


def test_series_key_sorts_tags(spark):
    df = spark.createDataFrame([("m", {"b": "2", "a": "1"}), ("m", None), ("m", {})],
                               "name string, tags map<string,string>")
    assert [r[0] for r in df.select(series_key("name", "tags")).collect()] == ["m[a=1,b=2]", "m", "m"]


def test_numeric_id_order(spark):
    df = spark.createDataFrame([(["10", "9", "100", "07", "7", "x1", "99999999999999999999999"],)], "ids array<string>")
    got = df.select(sort_ids_numerically(F.col("ids"))).first()[0]
    assert got == ["07", "7", "9", "10", "100", "99999999999999999999999", "x1"]


def test_global_position_matches_sort(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(7)
    got = with_global_position(df, ["k", "i"]).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(len(rows)))
    assert [(r["k"], r["i"]) for r in got] == sorted(rows)


def test_group_position_with_one_hot_group(spark):
    rows = [("hot", v) for v in range(3000)] + [("cold", v) for v in range(5)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    got = with_group_position(df, ["g"], ["v"], "p").collect()
    assert all(r["p"] == r["v"] for r in got)
    assert numeric_sort_key("g") is not None
