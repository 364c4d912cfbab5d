"""The stages of the corpus pipeline on small made-up documents with odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {"en": "the and of that with from this have which".split(), "de": "der und von dass mit für nicht eine wird".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(f"{rng.choice(WORDS[lang])} {rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('klmnrst')}" for _ in range(words // 2))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: 60 of their own, copies, a benchmark passage, and rows with nulls."""
    rng = random.Random(5)
    rows = [(i, prose(rng, "en" if i % 2 else "de", 80), "en" if i % 2 else "de", f"s{i % 2}", i) for i in range(60)]
    passage = prose(rng, "en", 40)
    rows += [(100 + i, rows[1][1], "en", "s1", 1) for i in range(5)]
    rows += [(200, rows[3][1] + " tail", None, None, None), (300, f"{rows[5][1]} {passage} {rows[7][1]}", "en", "s0", 1)]
    rows += [(400, None, "en", "s0", 0), (401, "", None, "s0", 0), (402, "12 34 !", "en", None, None), (None, None, None, None, None)]
    rows += [rows[9], rows[9]]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.kept(stage(spark, docs, folder), name)
        ids[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        if name != "sharding":
            assert docs.columns == list(corpus_pipeline.COLUMNS)
    own = set(range(60)) - {1, 3}
    assert set(ids["language"]) == set(range(60)) | set(range(100, 105)) | {200, 300}
    assert own | {300} <= set(ids["near_copies"]) and len(ids["near_copies"]) == 61
    assert set(ids["benchmark"]) == set(ids["near_copies"]) - {300}
    assert set(ids["mixing"]) <= set(ids["benchmark"]) and max(map(ids["mixing"].count, ids["mixing"])) <= 2
    assert sorted(ids["sharding"]) == sorted(ids["mixing"])
    slots = docs.groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert all(r["max(slot)"] == r["count(1)"] - 1 for r in slots)


def test_texts_in_no_learned_language_are_dropped(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, lang, 60), lang, "s", 1) for i, lang in enumerate(["en", "de"] * 400)]
    # Made-up noise, and the first lines of the Polish and Russian classics.
    rows += [
        (1000, "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=600)), "en", "s", 1),
        (1001, "## 12 %% ** a 77 $$ == ++ 99 ;; b // 00 || ~~ 12 14 ^^ " * 5, "en", "s", 1),
        (1002, "Litwo, Ojczyzno moja! ty jesteś jak zdrowie; ile cię trzeba cenić, ten tylko się dowie, kto cię stracił.", None, "s", 1),
        (1003, "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему.", None, "s", 1),
    ]
    stays = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r["doc_id"] for r in stays.collect()) == list(range(800))


def test_empty_tables_pass_through(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
