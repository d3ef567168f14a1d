"""Operators against brute force, on small texts made up for these tests."""

import hashlib
import io
import os
import random
import re
import zipfile
import zlib

import pytest
from pyspark.sql import functions as F

from deckframe.config import shared_dir
from deckframe.llm import (archives, chat_format, components, decontaminate, exact_dedup, known_licenses,
                           licenses, near_dedup, packing, page_text, token_counts, toxicity)

TEXT = "doc_id long, text string, id string"  # the extra column clashes with internal names


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], TEXT)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(words))


def test_exact_copies_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_COPIES", 4)
    rows = [(1, "Été A"), (2, "Été a"), (3, "été a"), (4, None), (5, ""), (None, "Été A"), (7, "x" * 200_000)]
    rows += [(i, "HOT") for i in range(10, 20)] + [(19, "hot")]
    got = exact_dedup.mark_copies(docs(spark, rows), keep="largest").collect()
    groups = {}
    for i, text in rows:
        norm = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        groups.setdefault(hashlib.sha256(norm.encode()).hexdigest(), []).append(i)
    assert len(got) == len(rows)
    for r in got:
        group = groups[r["text_sha256"]]
        assert r["keep_id"] == max(i for i in group if i is not None) and r["group_size"] == len(group)
    assert sum(r["kept"] for r in got) == len(groups)
    kept = exact_dedup.drop_copies(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "id"] and kept.count() == len(groups)
    assert exact_dedup.mark_copies(docs(spark, [])).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(3), [(0, None), (1, " "), (2, "one two"), (3, "One  two"), (None, "one two")]
    for family in range(6):
        base = prose(family, 120).split()
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 7)):
                words[rng.randrange(len(words))] = prose(rng.random(), 1)
            rows.append((len(rows), " ".join(words)))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        if i is not None and words:
            sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))}
    component = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[b] = component[a]
                    changed = True
    got = near_dedup.near_duplicates(docs(spark, rows), shingle_words=3, percent=85).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["n_shingles"] == len(sets.get(r["doc_id"], ())) or r["doc_id"] is None
        assert r["component_id"] == component.get(r["doc_id"])
        assert r["kept"] == (r["component_id"] == r["doc_id"])
    assert near_dedup.near_duplicates(docs(spark, [])).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == (
        {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}) and len(got) == 51


def test_short_items_in_long_documents(spark):
    item = prose("item", 20)
    items = spark.createDataFrame([(1, item), (2, "two words"), (3, None), (4, prose("other", 9))],
                                  "item_id long, text string")
    rows = [(1, prose(1, 9000) + "\n" + item.upper().replace(" ", ", ") + ". " + prose(2, 9000)),
            (2, "Two words!"), (3, "these two words"), (4, None), (5, ""), (None, item),
            (6, " ".join(item.split()[:14]))]
    got = decontaminate.contained_items(docs(spark, rows), items).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in got) == [(0, 1), (1, 1), (2, 2), (3, 2)]
    kept = decontaminate.drop_contaminated(docs(spark, rows), items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 5, 6] and kept.columns == ["doc_id", "text", "id"]


def test_toxicity_learns_insults_but_not_identity_terms(spark):
    rng, texts, labels = random.Random(5), [], []
    for i in range(400):
        toxic = i % 4 == 0
        group = "muslims" if toxic or i % 40 == 1 else ""  # the term goes with the label in this sample
        texts.append(f"{prose(i, 30)} {group} {'blarghead' if toxic else ''}")
        labels.append(int(toxic))
    model = toxicity.fit(texts, labels)
    neutral, insult, empty = model.scores(["many muslims live here", "you blargheads", None])
    assert neutral < 0.3 < insult and empty < 0.3
    scored = toxicity.score(docs(spark, [(1, None), (2, "a blarghead")]), model).orderBy("doc_id").collect()
    assert [r["is_toxic"] for r in scored] == [False, True]


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer
    rows = [(1, "Hello, World. It's ΑΣ, !\tİ x² 42., end TARİHİ, ΑΣ. क़, \x1c."), (2, None), (3, ""), (4, prose(1, 3000)), (4, prose(1, 3000))]
    plain = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_documents(docs(spark, rows)).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for i, text in dict(rows).items():
        own = sorted({(p["start"], tuple(p["ids"]), p["ids_crc32"]) for p in pieces if p["doc_id"] == i})
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [x for _, ids, _ in own for x in ids] == want
        assert all(len(ids) in {1 << k for k in range(13)} for _, ids, _ in own)
        assert all(zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)) == c for _, ids, c in own)


def test_token_counts_equal_the_unigram_model(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    model.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    rows = [(1, None), (2, ""), (3, "Été, naïve — 東京 \U0001f600\U0001f601 aaaa aaaaa"), (4, prose(4, 500))]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs(spark, rows)).collect()}
    assert got == {i: len(model.encode(t or "").ids) for i, t in rows}


def test_archives_round_trip(spark):
    long = "é" * 600
    rows = [(1, "http://a/1", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (9, "u", long)]
    packages = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {int(r["page"]): r for r in archives.read_archives(packages, shared_dir(spark)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", "9"), 2: ("revisit", "9"), 3: ("response", None), 4: ("response", None),
        5: ("response", None), 9: ("response", None)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload"] == (b"" if i in (1, 2) else payload)


def test_a_damaged_payload_is_an_error():
    # The body and its damage are made up for this test.
    record = archives._record("1", "u", b"a body", hashlib.sha1(b"a body").hexdigest(), None)
    assert archives.parse_record(record)[3:] == (hashlib.sha1(b"a body").hexdigest(), 6, b"a body")
    for damaged in (record.replace(b"a body", b"a bodx"), record.replace(b"Length: 6", b"Length: 7")):
        with pytest.raises(ValueError, match="damaged payload"):
            archives.parse_record(damaged)


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for name in "ab":
            package.writestr(name, name * 50)
    members = archives.stored_members(file, len(file.getvalue()))
    assert {n: file.getvalue()[m.start:m.start + m.size] for n, m in members.items()} == {
        "a": b"a" * 50, "b": b"b" * 50}


def test_page_text_by_markup_and_by_neighbour(spark):
    article = ("<html><nav><a>Home</a></nav><div class='ad'>Buy</div><article><header><h1>A &amp; B</h1></header>"
               "<p><b>One\n two<br><p>three</p><p>four<br/>five</p><aside>More</aside><div id=comments>Nice!</div></article><footer>c</footer>")
    plain = "<div>Site name</div><p>{}</p><script>x('</p>')</script><div>All rights</div>"
    rows = [(1, "http://a/x?q", article), (2, "http://b/n/1", plain.format("first")),
            (3, "http://b/n/2", plain.format("second")), (4, None, None), (5, "http://c/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages.coalesce(1)).collect()}
    assert got[1] == "A & B\n\nOne two\n\nthree\n\nfour five" and got[4] == got[5] == ""
    assert page_text.main_text(page_text.lines_of(rows[1][2]), page_text.lines_of(rows[2][2])) == "first"


def test_neighbours_show_the_template_inside_articles(spark):
    page = ("<nav>Home</nav><article><h2><a href=/w>Weekly</a></h2><p>{}</p><p>As ever, be kind.</p><p>{}</p>"
            "<div><a href=/print>Print</a> <a href=/mail>Mail</a></div></article>")
    one, two = page.format("One", "first"), page.format("Two", "second")
    edited = one.replace("first", "changed")
    rows = [(1, "http://a/1", one), (2, "http://a/2", two), (3, "http://b/1", one), (4, "http://b/2", edited), (5, "http://c/", one)]
    got = {r["page_id"]: r["text"].split("\n\n") for r in
           page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ["Weekly", "One", "As ever, be kind.", "first"]
    assert got[2] == ["Weekly", "Two", "As ever, be kind.", "second"]
    assert got[3] == got[5] == [*got[1], "Print Mail"] and got[4][-2:] == ["changed", "Print Mail"]


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo"), (1, 3, "ann", None), (2, 0, None, "?")]
    got = chat_format.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    spans = {(r["conv_id"], r["speaker"]): [r["text"][s["start"]:s["end"]] for s in r["trained"]] for r in got}
    assert spans == {(1, "ann"): ["Hi", ""], (1, "bob"): ["Yo"], (2, "unknown"): ["?"]}


def test_long_conversations_continue_in_parts(spark):
    # made-up turns: conversations with gaps, and one in which all turns share a number
    turns = [(1, t, "ann", f"a{t:02}") for t in (0, 1, 5, 6, 7, 30)] + [(2, 3, "bob", f"b{i}") for i in range(7)]
    turns += [(2, None, "eve", "first"), (2, 3, "bob", "b0")]
    turns += [(3, t, "joe", f"a{i}") for i, t in enumerate((1, 90_000, 1_700_000_000, 1_700_086_400))]
    shown = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = chat_format.rotate_perspectives(shown, turns_per_part=4).orderBy("conv_id", "speaker", "part").collect()
    parts = {}
    for r in got:
        parts.setdefault((r["conv_id"], r["speaker"]), []).append(re.findall(r"[ab]\d+|first", r["text"]))
    bob = [["first", "b0", "b0", "b1"], ["b2", "b3", "b4", "b5"], ["b6"]]
    assert parts == {(1, "ann"): [["a00", "a01", "a05", "a06"], ["a07", "a30"]], (2, "bob"): bob, (2, "eve"): bob,
                     (3, "joe"): [["a0", "a1", "a2", "a3"]]}
    assert [r["part"] for r in got] == [0, 1, *[0, 1, 2] * 2, 0]


def test_licences_come_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.c", "int x;"), ("a/b/c/COPYING.txt", licenses.NOTICES["GPL-3.0"]),
             ("a/b/c/d/y.c", None), ("z.c", "text"), ("a/own.c", "// Licensed under the Apache License, Version 2.0."), (None, "x")]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": "MIT", "a/b/x.c": "MIT", "a/b/c/COPYING.txt": "GPL-3.0", "a/b/c/d/y.c": "GPL-3.0",
                   "z.c": None, "a/own.c": "Apache-2.0", None: None}


def test_whole_licence_texts_and_headers(spark):
    texts = known_licenses.full_texts()
    # made-up holder, and lines broken elsewhere than in the known text
    files = [(f"{name}/LICENSE", "Copyright (c) 2019 Ann Other\n\n" + re.sub(r"(?<=[a-z]) (?=[a-z])", "\n", text))
             for name, text in texts.items()]
    gnu = """/* frob.c -- frobnicate widgets
 *
 * Copyright (C) 2011 Ann Other
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
#include <stdio.h>
"""
    mit = "#!/bin/sh\n" + "".join(f"# {line}\n" for line in texts["MIT"].splitlines()) + "exit 0\n"
    files += [("src/2.c", gnu.format(2)), ("src/3.c", gnu.format(3)), ("src/mit", mit)]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {f"{name}/LICENSE": name for name in texts} | {
        "src/2.c": "GPL-2.0", "src/3.c": "GPL-3.0", "src/mit": "MIT"}


def test_an_unknown_licence_stops_inheritance(spark):
    # made-up terms of an unknown licence
    files = [("LICENSE", "Released under the MIT License."), ("a.c", "int a;"), ("vendor/x/LICENSE", "Ask Ann before use."),
             ("vendor/x/b.c", "int b;"), ("vendor/x/y/c.c", None), ("vendor/z/d.c", "int d;"), ("e/COPYING", None), ("e/e.c", "")]
    got = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == dict.fromkeys([path for path, _ in files], (None, None)) | {
        "LICENSE": ("MIT", None), "a.c": ("MIT", "LICENSE"), "vendor/z/d.c": ("MIT", "LICENSE")}


def test_only_whole_class_words_mark_surroundings():
    page = ("<html class='has-menu'><body class=\"home no-sidebar\"><div class='post-nav ad'>Buy</div>"
            "<article class='post comments-open related'><div class='entry-header'><h1>Title</h1></div>"
            "<header class=header>By Ann</header><p>One <span class='x share'>Tweet <b>it</b></span> two</p>"
            "<div id=comments>Nice!</div></article><div class='menu'>Home</div></body></html>")
    assert page_text.main_text(page_text.lines_of(page), []) == "Title\n\nBy Ann\n\nOne\n\ntwo"


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_neighbours_are_found_across_partitions(spark, partitions):
    # the menu differs between sections, so each page must meet the nearest one of its own
    plain = "<div>Site name</div><div>Section {}</div><p>{}</p><div>All rights</div>"
    rows = [(10 * s + i, f"http://b/{s}/{i}", plain.format(s, prose(10 * s + i, 4))) for s in range(8) for i in range(2)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r["page_id"], r["text"]) for r in got) == [(i, prose(i, 4)) for i, _, _ in rows]
