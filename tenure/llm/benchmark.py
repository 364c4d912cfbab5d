"""Finds benchmark items inside documents.

Items are short, documents long, so similarity of whole texts says little; what
counts is the share of an item's word shingles that a document contains.
Items are partitioned by size. Each keeps the smallest of its hashed shingles,
more of them in partitions of larger items: so many that a document which
contains enough of the item must contain one of these. Such documents are then
compared with the whole item. An item of fewer words than a shingle has is one
shingle of all its words; documents then get shingles of that length as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.tables import kept, read_table

WIDTH = 5
PERCENT = 80
MOST_BROADCAST = 1_000_000
# Scripts without spaces between words; each character counts as one.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
WORD = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]++|[\p{{L}}\p{{N}}&&[{UNSPACED}]]\p{{M}}*+"


def words(text: str) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def shingles(text: str, widths: Sequence[int] = (WIDTH,)) -> Column:
    """Distinct hashes of so many words in a row, for each of ``widths``; of all words where there are fewer; none for null.

    The outer transform names the array of words, so that it is made once and not
    once for each shingle.
    """

    def hashed(w: Column) -> Column:
        def of_width(width: int) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.size(w) - width + 1, F.lit(1)))
            return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, width)))

        return F.concat(*map(of_width, widths)) if len(widths) > 1 else of_width(widths[0])

    every = F.get(F.transform(F.array(words(text)), hashed), F.lit(0))
    return F.when(F.length(text) > 0, F.array_distinct(every)).otherwise(F.array().cast("array<long>"))


def described(items: DataFrame) -> DataFrame:
    """(item_id, shingles, probes, width) of all items that have words; ``width`` is the length of the shingles."""
    empty = F.xxhash64(F.array().cast("array<string>"))
    width = F.least(F.size(words("text")), F.lit(WIDTH)).alias("width")
    sets = items.select("item_id", shingles("text").alias("shingles"), width)
    sets = sets.select("item_id", F.array_remove("shingles", empty).alias("shingles"), "width").where("size(shingles) > 0")
    # Upper end of the item's size partition, a power of two.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1)
    probes = F.floor(largest * (100 - PERCENT) / 100).cast("int") + 1
    return sets.select("item_id", "shingles", F.slice(F.array_sort("shingles"), F.lit(1), probes).alias("probes"), "width")


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared): items of which a document holds 80% or more.

    One row for each pair; repeated rows of either table give one. Null and
    empty texts contain nothing and are contained in nothing; a null id stays
    null. Other columns are ignored. Documents are read once to find
    candidates; only candidates are compared in full.
    """
    items = kept(described(items), "benchmark")
    short = [r["width"] for r in items.where(F.col("width") < WIDTH).select("width").distinct().collect()]
    widths = (WIDTH, *sorted(short))
    probes = items.select(F.explode("probes").alias("shingle"), "item_id").distinct()
    if probes.count() <= MOST_BROADCAST:
        probes = F.broadcast(probes)
    docs = docs.select("doc_id", "text").withColumn("doc", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))
    hits = docs.select("doc", F.explode(shingles("text", widths)).alias("shingle")).join(probes, "shingle")
    pairs = kept(hits.select("doc", "item_id").distinct(), "benchmark")
    suspects = docs.join(pairs.select("doc").distinct(), "doc").dropDuplicates(["doc"])
    suspects = kept(suspects.select("doc", "doc_id", shingles("text", widths).alias("has")), "benchmark")
    wanted = items.select(F.col("item_id").alias("_item"), "shingles")
    both = pairs.join(wanted, F.col("item_id").eqNullSafe(F.col("_item"))).join(suspects, "doc")
    shared = both.select(
        "doc_id",
        "item_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.size(F.array_intersect("shingles", "has")).cast("long").alias("n_shared"),
    )
    return shared.where(F.col("n_shared") * 100 >= F.col("n_shingles") * PERCENT).distinct()


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside the table of documents."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
