"""Toxicity scores on made-up texts whose label hangs on a pair of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tenure.llm import toxicity

SCHEMA = "doc_id long, text string, score string, predicted int, toxic string"
WORDS = [f"w{i}" for i in range(300)]


def made_text(rng: random.Random, insult: bool, group: bool) -> str:
    """Invented: 'blorp' stands for an insult, 'zorbians' for a group of people."""
    words = rng.choices(WORDS, k=rng.randrange(5, 60))
    words += ["Blorp!"] * insult + ["ZORBIANS,"] * group
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    kinds = [(i % 4 in (0, 1), i % 4 in (0, 2)) for i in range(2400)]
    return [(i, made_text(rng, *kind), "x", 7, "y") for i, kind in enumerate(kinds)], [int(all(k)) for k in kinds]


def test_pairs_of_terms_are_learned(spark, rows):
    texts, labels = rows
    odd = [(5000, None, None, None, None), (5001, "", None, None, None), (None, "blorp zorbians", None, None, None)]
    odd += [texts[1], texts[1], (5002, "w1 " * 50_000 + "blorp zorbians", None, None, None)]
    docs = spark.createDataFrame(texts + odd, SCHEMA)
    known = [(i, x, "z") for i, x in enumerate(labels) if i % 3] + [(1, None, "z"), (None, 1, "z"), (2, 5, "z"), (9999, 1, "z")]
    found = toxicity.score_toxicity(docs, spark.createDataFrame(known, "doc_id long, toxic int, text string"))
    assert found.columns == ["doc_id", "text", "toxic", "score", "predicted"]
    got = found.collect()
    assert len(got) == len(texts) + len(odd)
    held_out = [(labels[r["doc_id"]], r["predicted"]) for r in got if r["doc_id"] is not None and r["doc_id"] < 2400 and r["doc_id"] % 3 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.99
    others = {r["doc_id"]: r["predicted"] for r in got if r["doc_id"] is None or r["doc_id"] >= 5000}
    assert others == {5000: 0, 5001: 0, None: 1, 5002: 1}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_margin_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    hashes, _ = toxicity.document_terms(["a b c d e"])
    machine = toxicity.FactorizationMachine(np.sort(hashes), 0.3, rng.normal(size=5), rng.normal(size=(5, 2)))
    place, doc = machine.known(*toxicity.document_terms(["b, a; B x", None, "e"]))
    used = [np.searchsorted(machine.terms, h) for h in toxicity.document_terms(["a b"])[0]]
    a, b = used
    both = 0.3 + machine.weights[a] + machine.weights[b] + machine.factors[a] @ machine.factors[b]
    assert np.allclose(machine.margins(place, doc, 3)[0][:2], [both, 0.3])


def test_one_label_or_none(spark, rows):
    docs = spark.createDataFrame(rows[0][:5], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(3)], "doc_id long, toxic int")
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, labels).collect()} == {1}
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
