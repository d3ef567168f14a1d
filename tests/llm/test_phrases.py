"""Spelling variants and collocations against brute force, on made-up words."""

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

from deckframe.llm import collocations, spelling
from deckframe.llm.saved import saved


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed, count):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdéè") for _ in range(rng.randint(6, 9))) for _ in range(count)]
    for word in list(words):
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + rng.choice("abcé") + word[at:], word[:at] + "d" + word[at + 1:]]
    return sorted(set(words))


def test_one_edit_leaves_a_common_signature():
    words = made_up_words(1, 60)
    signed = {w: set(spelling.signatures(w)) for w in words}
    pairs = [(a, b) for a in words for b in words if one_edit(a, b)]
    assert len(pairs) > 300 and all(signed[a] & signed[b] for a, b in pairs)
    assert sum(bool(signed[a] & signed[b]) for a in words for b in words) < len(words)**2 / 4


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    counts = {w: rng.choice([5, 6, 9, 30, 150, 800]) for w in made_up_words(3, 50)}
    expected = {}
    for word, n in counts.items():
        near = [(-counts[w], w) for w in counts if one_edit(word, w)]
        best = min(near, default=None)
        form = best[1] if best and -best[0] >= 5 * n else None
        expected[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in expected.items():
        row[1] = word
        while expected[row[1]][0]:
            row[1] = expected[row[1]][0]
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: list(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert max(len([1 for w in expected if expected[w][1] == r]) for r in expected) > 3


def test_words_are_counted_with_their_typos(spark):
    texts = ["Éclair éclair ECLAIRS, eclairs7eclairs short", None, "", "x" * 100_000] * 12
    rows = [(i if i % 5 else None, t, "w") for i, t in enumerate(texts)]
    expected = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = crc32(f"{'' if i is None else i}:{run}".encode())
            if check % 3 == 0:
                at = check % len(run)
                run = run[:at] + run[at + 1:]
            expected[run] += 1
    table = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r["word"]: r["n"] for r in spelling.count_words(table, typo_every=3, min_count=2).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 2}
    assert spelling.group_variants(spelling.count_words(table.limit(0))).count() == 0


def brute_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = {}
    for lang, f in counts.items():
        scored = []
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                   if j - i < len(p) and f[p[i:j]] <= a}
        for p, a in frequent.items():
            cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-cut[0], -a, " ".join(p).encode(), f[p[:cut[1]]], f[p[cut[1]:]]))
        result[lang] = [(lang, i, phrase.decode(), -a, l, r, totals[lang], -score)
                        for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(row for rows in result.values() for row in rows)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "été", "Été", "a b", "x", "|", "\U0001f600"]
    rows = [(None, "en"), ("", None), (".,;", "de"), ("the " * 500, "de"), ("york", "en")]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"])
                       for _ in range(rng.randint(1, 60)))
        rows.append((text + "new york city " * (i % 3), rng.choice(["en", "en", "fr", None])))
    table = spark.createDataFrame([(t, l, 1) for t, l in rows], "text string, lang string, n long").repartition(7)
    got = collocations.mine_collocations(table, min_count=6, top=150)
    assert sorted(tuple(r) for r in got.collect()) == brute_collocations(rows, 6, 150)
    assert collocations.mine_collocations(table.limit(0)).count() == 0


def test_shards_reach_python_one_at_a_time(spark, monkeypatch):
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(setting)

    def noted(rows, name):
        seen.append((name, spark.conf.get(setting)))
        return saved(rows, name)

    monkeypatch.setattr(collocations, "saved", noted)
    docs = spark.createDataFrame([("en", "red fox. red fox")], "lang string, text string")
    phrases, _ = collocations.count_phrases(docs, min_count=2)
    assert {(r["phrase"], r["n"]) for r in phrases.collect()} == {("red", 2), ("fox", 2), ("red fox", 2)}
    assert seen == [("phrase_shards", "1000"), *[("frequent_phrases", "1")] * 3, ("phrases", "1")]
    assert spark.conf.get(setting) == before
