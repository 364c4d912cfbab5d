"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.llm import benchmark, identifiers, language, licenses, mixing, neighbours, repeats, sharding, similar, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("the of an rolling stone gathers no moss while river runs deep".split()) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, nulls, empty and repeated rows."""
    rng = random.Random(3)
    base, passage = prose(rng, 120), prose(rng, 50)
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [base] * 5 + [base.replace("the", "THE", 3), base + " tail", base.replace("moss", "most", 1)]
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(6)]
    texts += [None, "", " \n", "one", "one two", "Été à la plage", "abc " * 150]
    made = [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 7 else None, None, "x") for i, t in enumerate(texts)]
    return made + [(None, base, "en", None, 1, None), (None, None, None, None, None, None), made[3], made[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(docs, none, rows, width, percent):
    sets = [shingles(r[1], width) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    wanted = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, similar.group_similar(docs, width, percent).collect())) == wanted
    assert similar.group_similar(none, width, percent).count() == 0


def test_passages_of_one_length_leave_nothing_twice(docs, none, rows):
    length = 60
    texts = [(r[1] or "").encode() for r in rows]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    wanted = Counter()
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = True
        if gone.any():
            wanted[(int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone]))] += 1
    keyed = repeats.keyed(docs)
    changed = keyed.select("doc").join(repeats.without_repeats(keyed, length), "doc").collect()
    assert Counter((r["n_removed"], bytes(r["kept"])) for r in changed) == wanted
    assert repeats.without_repeats(repeats.keyed(none), length).count() == 0


def test_shards_are_even_and_gapless(docs, none, rows):
    placed = sharding.shard_documents(docs, 4).collect()
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(4)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r["doc_id"] for r in placed) == Counter(r[0] for r in rows)
    assert sharding.shard_documents(none, 4).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 17, 1000, 5003])
def test_permutation_hits_every_number_once(spark, size):
    moved = spark.range(size).select(sharding.permuted(F.col("id"), size, 4))
    assert sorted(r[0] for r in moved.collect()) == list(range(size))


def test_mix_takes_near_its_targets(docs, none, rows):
    taken = mixing.mix(docs).collect()
    assert len(taken) == len(rows)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in taken)
    total, longest = sum(r["size"] for r in taken), max(r["size"] for r in taken)
    assert total * 1.5 - longest <= sum(r["taken"] for r in taken) <= total * 1.5
    assert Counter(taken) == Counter(mixing.mix(docs).collect())
    assert mixing.mix(none).count() == 0


def test_benchmark_items_are_found_whole_or_nearly(spark, docs, none, rows):
    item = " ".join(rows[0][1].split()[2:40]) if len(rows[0][1].split()) > 45 else " ".join(rows[46][1].split()[5:40])
    items = spark.createDataFrame([(1, item.upper()), (2, "nowhere to be seen in any of these"), (3, None), (4, "")], "item_id long, text string")
    wanted = {r[0] for r in rows if r[1] and len(shingles(item, 5) & shingles(r[1], 5)) >= 0.8 * len(shingles(item, 5))}
    found = benchmark.contained_items(docs, items).collect()
    assert {r["doc_id"] for r in found} == wanted and {r["item_id"] for r in found} == {1}
    assert benchmark.contained_items(none, items).count() == 0


def test_short_and_unspaced_items_are_found_inside_documents(spark):
    items = [(1, "Who wrote Faust?"), (2, "有朋自远方来不亦乐乎"), (3, "Faust"), (4, "who wrote")]
    texts = [(1, "A quiz asks: who wrote Faust? Few know."), (2, "子曰学而时习之有朋自远方来不亦乐乎人不知"), (3, "Nobody wrote who Faustus was, they say.")]
    found = benchmark.contained_items(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (1, 3), (1, 4), (2, 2)}


def test_identifiers_keep_their_places(spark):
    # Made-up identifiers.
    text = "é mail a.b@c.example.org, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111 phone +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["begin"] : s["end"]]) for s in r["found"]] for r in identifiers.find_identifiers(docs).collect()}
    assert found[1] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[2] == found[3] == []


def test_labelled_identifiers_without_a_form_are_found(spark):
    # Made-up identifiers.
    texts = [f"Reach {name} by contact {name}@example.org {word} today." for name, word in zip("abcdefgh", "and or but so yet then while until".split())]
    texts += [f"It took {n} km to get there." for n in range(20, 40)]
    texts += ["Her contact X1234567 works on weekdays.", "Write to contact Y7654321", "They had contact 12 km away."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(texts[r["doc_id"]][s["begin"] : s["end"]]) for r in identifiers.find_identifiers(docs).collect() for s in r["found"] if s["kind"] == "context"}
    assert found == {"X1234567", "Y7654321"}


def test_labelled_secrets_are_found(spark):
    # Made-up keys; the last two texts hold such strings without a label.
    rng = random.Random(12)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(14)]
    texts = [f'Text {n} goes on.\ntoken = "{key}" {word} more.' for n, (key, word) in enumerate(zip(keys[:12], "so it is and was that when the of by in on".split()))]
    texts += ['token = "ab12"', f"Version {keys[12]} works", f"It is {keys[13]}"]
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["doc_id"]: [texts[r["doc_id"]][x["begin"] : x["end"]] for x in r["found"]] for r in found}
    assert [spans[i] for i in range(15)] == [[k] for k in keys[:12]] + [["ab12"], [], []]


def test_longest_url_rule_decides(spark):
    pages = [("http://A.example.org/es/1",), ("https://example.org/en/17",), ("x://example.org/fr?q",), ("http://norg/",), ("no url",), (None,)]
    judged = urls.judge_urls(spark.createDataFrame(pages, "url string")).collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judged] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/17", "example.org/en/1", "block"),
        ("example.org", "/fr", "org/", "allow"),
        ("norg", "/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_url_rules_stay_inside_the_host(spark):
    pages = [("http://mirror.net/www.example.org/es/1",), ("http://www.example.org/es/1",)]
    judged = urls.judge_urls(spark.createDataFrame(pages, "url string")).collect()
    assert [(r["rule"], r["verdict"]) for r in judged] == [(None, "allow"), ("example.org/es/", "block")]


def test_unwanted_urls_are_blocked_where_no_rule_fits(spark):
    wanted = {
        "http://m.casino-win.example.com/en/1": "block",
        "http://FREE-Bets.example.com/en/1": "block",
        "http://shop.example.com/Online_Casino/1": "block",
        "http://casino-win.example.com/": "block",
        "http://casino-win.example.org/fr/1": "allow",  # a rule allows it
        "http://adult-education.example.com/en/1": "allow",
        "http://news.example.com/en/casino-law": "allow",
        "http://mycasinos1.example.com/en/1": "allow",
    }
    judged = urls.judge_urls(spark.createDataFrame([(u,) for u in wanted], "url string")).collect()
    assert {r["url"]: r["verdict"] for r in judged} == wanted


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16))
    vectors[40:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.expr("vec_id % 50 = 0"))
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 300, 50):
        score = np.round(units @ units[q], 9)
        score[q] = -2
        assert [got[q, k + 1] for k in range(5)] == np.lexsort((np.arange(300), -score))[:5].tolist()


def test_license_notices(spark, none):
    texts = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "A driving licence is needed here."), (3, None)]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], r["words_changed"]) for r in found] == [(1, "MIT", 0)]
    assert licenses.find_licenses(none).count() == 0


def test_license_notices_run_over_lines():
    apache = """# Copyright 2020 Someone
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright notice"""
    found = licenses.Notices().find(f"{apache}\n\n{mit}\n\n{bsd}")
    assert [(f[2], f[4]) for f in found] == [("Apache-2.0", 0), ("MIT", 0), ("BSD", 0)]
    text = f"{apache}\n\n{mit}\n\n{bsd}"
    assert text[found[0][0] : found[0][1]].endswith("compliance with the License.")
    assert text[found[2][0] : found[2][1]].endswith("are met:")


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Copyright 2020 Someone. All rights reserved.", ["all-rights-reserved"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 7.", []),
        ("// SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
        ("Released under the MIT Licence", ["MIT"]),
        ("Released under the Foo License", []),
        ("She released the dogs; no seat was reserved.", []),
    ],
)
def test_licenses_are_told_apart(text, wanted):
    assert [f[2] for f in licenses.Notices().find(text)] == wanted


def test_every_known_notice_is_found():
    notices = licenses.Notices()
    for name, text in licenses.TEMPLATES:
        assert [(f[2], f[4]) for f in notices.find(f"Some words. {text} More words.")] == [(name, 0)], text


def test_languages_are_told_apart(spark, none):
    rng = random.Random(1)
    speak = {"en": "the and of that with from".split(), "de": "der und von dass mit für".split()}
    rows = [(" ".join(rng.choice(speak[k]) for _ in range(30)), k) for k in speak for _ in range(60)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    asked = [("the of that and from", "en"), ("dass der mit für und", "de"), (None, "und"), ("12 !", "und")]
    # No language, but letters: it gets the likeliest one.
    asked += [("Q7#", None), ("%% xq ## zzk == " * 9, None)]
    found = language.identify(spark.createDataFrame(asked, "text string, wanted string"), labelled)
    got = found.collect()
    assert all(r["lang_pred"] == r["wanted"] if r["wanted"] else r["lang_pred"] in speak for r in got)
    assert [r["foreign"] for r in got if r["wanted"]] == [False, False, True, True]
    assert language.identify(none, labelled).count() == 0
    assert {r["lang_pred"] for r in language.identify(labelled, none).collect()} == {"und"}
