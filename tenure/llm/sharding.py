"""Reproducible shuffle of a corpus into shards of equal row count.

Rows get global numbers 0..n-1; a keyed Feistel permutation sends each number
to its shuffled position, from which shard and slot follow by arithmetic. No
row has to be sorted by its new position, and any reader who knows the seed
and n can compute where a row went.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.ordering import bucket_count, units, with_sum_before
from tenure.llm.tables import read_table

ROUNDS = 6
MAX_WALK = 64


def permuted(number: Column, rows: int, seed: int) -> Column:
    """A permutation of 0..rows-1 as a column expression.

    The Feistel network works on pairs (left, right) from a grid of a x b cells,
    a and b about sqrt(rows), so at most 2 * sqrt(rows) + 1 cells lie outside
    the range. Numbers that land there walk on along their cycle until they are
    back inside. Up to 1,000 rows the bound on steps covers every cycle; beyond,
    the chance that a walk needs more is below 1e-60, and it would stop the job
    rather than give a wrong position.
    """
    a = max(1, math.isqrt(rows - 1) + 1) if rows else 1
    b = max(1, -(-rows // a))

    def once(x: Column) -> Column:
        pair = F.struct(F.floor(x / b).cast("long").alias("l"), F.pmod(x, F.lit(b)).cast("long").alias("r"))
        # One lambda per round keeps the expression linear in the rounds.
        keys = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(k % 2 == 0).alias("left")) for k in range(ROUNDS)])

        def turn(p: Column, k: Column) -> Column:
            left = F.pmod(p["l"] + F.pmod(F.xxhash64(F.lit(seed), k["k"], p["r"]), F.lit(a)), F.lit(a))
            right = F.pmod(p["r"] + F.pmod(F.xxhash64(F.lit(seed), k["k"], p["l"]), F.lit(b)), F.lit(b))
            return F.struct(
                F.when(k["left"], left).otherwise(p["l"]).cast("long").alias("l"),
                F.when(k["left"], p["r"]).otherwise(right).cast("long").alias("r"),
            )

        return F.aggregate(keys, pair, turn, lambda p: p["l"] * b + p["r"])

    steps = F.sequence(F.lit(1), F.lit(MAX_WALK))
    walked = F.aggregate(steps, once(number), lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("permutation walked too far")).cast("long"))


def shard_rows(df: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` (0..shards-1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. The result depends on the values of
    the rows and the seed only. Equal rows are interchangeable and get slots of
    their own; nulls are values like any other; an empty table stays empty.
    Columns named shard or slot are replaced.
    """
    df = df.drop("shard", "slot")
    rows = df.count()
    numbered = with_sum_before(
        units(df, seed), F.col("_n"), [], bucket_count(rows), ["_hash", *df.columns, "_unit"]
    )
    number = numbered.select(*df.columns, F.explode(F.expr("sequence(_before, _before + _n - 1)")).alias("_number"))
    placed = number.withColumn("_place", permuted(F.col("_number"), rows, seed))
    return placed.select(
        *df.columns,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )


def document_keys(docs: DataFrame) -> DataFrame:
    """What identifies a document for sharding: id, size in bytes plus one, checksum of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document. Texts are read once for size and checksum and never shuffled."""
    placed = shard_rows(document_keys(docs), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffles the table of documents into 16 shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
