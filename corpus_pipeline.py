"""From raw documents to shuffled shards of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a table; ``run`` writes it to
the shared folder and gives what it reads back to the next stage. Rows are
matched by a key made of all their columns, so null or repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.benchmark import contained_items
from tenure.llm.language import held_out, identify
from tenure.llm.mixing import mix
from tenure.llm.sharding import shard_documents
from tenure.llm.similar import group_similar
from tenure.llm.tables import kept, read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``, which only equal rows share."""
    nulls = [F.col(c).isNull() for c in COLUMNS]
    return docs.select(*COLUMNS, F.xxhash64(*COLUMNS, *nulls).alias("key"))


def as_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with the key in place of the id."""
    return docs.drop("doc_id").withColumnRenamed("key", "doc_id")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in none of the languages that the labelled ones are in, noise among them."""
    found = identify(docs, docs.where(~held_out()))
    return found.where("not foreign").select(*COLUMNS)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its 5-word shingles."""
    docs = keyed(docs)
    groups = group_similar(as_ids(docs), width=5, percent=80)
    stays = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return docs.join(stays, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    docs = keyed(docs)
    leaks = contained_items(as_ids(docs), read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("key")), "key", "left_anti").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    docs = keyed(docs)
    taken = mix(as_ids(docs)).groupBy(F.col("doc_id").alias("key")).agg(
        F.sum(F.col("taken") / F.nullif("size", F.lit(0))).cast("int").alias("times")
    )
    chosen = docs.join(taken.where("times > 0"), "key").dropDuplicates(["key"])
    return chosen.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS)


def shuffled_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return shard_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", near_copies),
    ("benchmark", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", shuffled_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name)
    return docs
