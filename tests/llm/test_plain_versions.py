"""Identifiers, source targets, URL rules and notices against plain versions on random input."""

from __future__ import annotations

import random
import re

import pytest

from tenure.llm import identifiers, licenses, mixing, urls

PLAIN_FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plausible(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(11)
    # Random characters, made up so that forms start, break off and touch each other.
    texts = ["".join(rng.choice("01234567899 .-@+()aé\n") for _ in range(rng.randrange(120))) for _ in range(400)]
    texts += ["4111 1111 1111 1111", "1.2.3.4.5.6.7.8", "a@b.c@d.e", "+1 (555) 010-9999 +", "", None, "😀 a@b.co"]
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    kinds = list(PLAIN_FORMS)
    for row in found:
        wanted = sorted(
            (m.start(), kinds.index(kind), m.end())
            for kind, form in PLAIN_FORMS.items()
            for m in re.finditer(form, texts[row["doc_id"]] or "")
            if plausible(kind, m[0])
        )
        assert [(s["begin"], s["rank"], s["end"]) for s in row["found"] if s["rank"] < len(kinds)] == wanted


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_step_by_step_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 1, 30, 1000, 50000]) + rng.randrange(9) for name in ("a", "B", "é", "z", "", None)}
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, wanted = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > 2 * sizes[s]}
        wanted |= {s: 2 * sizes[s] if full else weight[s] * unit for s in full or free}
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()} == pytest.approx(wanted)


def test_url_rules_equal_a_look_at_every_rule(spark):
    rng = random.Random(4)
    hosts = ["example.org", "a.EXAMPLE.org", "notexample.org", "org", "x.com", "com", "com.net", "b.org.com", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/es/", "/fr/a", "/de/", "/DE/", "#/de/", "?q=http://x.org/"]
    made = [rng.choice(["http://", "https://", "//", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(300)] + [None]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    for row in urls.judge_urls(pages, signs=()).collect():
        rest = re.split("[?#]", (row["url"] or "").partition("://")[2])[0]
        host, slash, path = rest.partition("/")
        best = None
        for rule in urls.RULES:
            name, _, start = rule.pattern.partition("/")
            if f".{host.lower()}".endswith(f".{name}") and (slash + path).startswith("/" + start):
                best = max(best or rule, rule, key=lambda r: len(r.pattern))
        assert (row["host"], row["path"], row["rule"]) == (host.lower(), slash + path, best and best.pattern), row
        assert row["verdict"] == (best.verdict if best else "allow")


def test_an_exact_notice_goes_before_a_longer_one_that_differs():
    # A made-up text whose words before the notice resemble the start of another notice.
    text = "the end is.\nLicensed under the Apache License, Version 2.0."
    (begin, end, name, _, changed), = licenses.Notices().find(text)
    assert (text[begin:end], name, changed) == ("Licensed under the Apache License, Version 2.0.", "Apache-2.0", 0)
