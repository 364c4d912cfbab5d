"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a reproducible random order, again and
again if its target exceeds its size. A document's virtual finish time is the
number of words its source has queued up to and with it, divided by the
source's target. Taking documents by finish time until the budget is spent
serves all sources evenly: each one is near its target when the queue stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.ordering import bucket_count, units, with_sum_before
from tenure.llm.tables import kept, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources by code point, null last, take the weights in turn and divide
    ``share`` times all words. No target exceeds ``MAX_PASSES`` times its
    source; what such a cap leaves over goes to the others by weight. The caps
    are met in the order of cap / weight, so one sort finds them all. The
    table has one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    caps = (
        sizes.withColumn("w", F.get(cycle, turn))
        .withColumn("cap", F.col("source_size") * float(MAX_PASSES))
        .withColumn("level", F.col("cap") / F.col("w"))
        .withColumn("budget", F.sum("source_size").over(Window.partitionBy()) * share)
    )
    up_to = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    filled = (
        caps.withColumn("capped", F.sum("cap").over(up_to))
        .withColumn("others", F.sum("w").over(everything) - F.sum("w").over(up_to))
        .withColumn("full", F.col("capped") + F.col("level") * F.col("others") <= F.col("budget"))
    )
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("w"))).over(everything)
    return filled.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(F.col("w") * rest / open_weight).alias("target"),
    )


def mix(docs: DataFrame, seed: int = 29) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size, source_size, target and taken, one row per input row.
    A null text has no words; a null source is a source of its own; equal rows
    queue as separate documents. An empty table gives an empty result.
    """
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = kept(sized, "mixing")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumnRenamed("source", "_source")
    waiting = with_sum_before(
        units(sized, seed),
        F.col("_n") * F.col("size"),
        ["source"],
        bucket_count(sized.count()),
        ["_hash", "doc_id", "size", "_unit"],
    )
    queue = kept(
        waiting.select("*", F.explode(F.expr("sequence(1L, _n)")).alias("_copy"))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            ((F.col("_before") + F.col("_copy") * F.col("size")) / F.nullif("target", F.lit(0.0))).alias("finish"),
            (F.col("source_size") / F.nullif("target", F.lit(0.0))).alias("turn"),
            F.xxhash64("_hash", "_copy").alias("tie"),
        ),
        "mixing",
    )
    last = last_served(queue)
    served = sum(
        (
            F.when(place(turn) <= F.struct(F.lit(last[0]).alias("at"), F.lit(last[1]).alias("tie")), 1).otherwise(0)
            for turn in range(MAX_PASSES)
        ),
        F.lit(0),
    )
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * served).cast("long").alias("taken"))


def place(turn: int):
    """Place in the queue of a document's copy in pass ``turn``, counted from 0."""
    return F.struct((F.col("finish") + turn * F.col("turn")).alias("at"), F.col("tie").alias("tie"))


def last_served(queue: DataFrame) -> tuple[float, int]:
    """Place of the last document that fits the budget, the sum of all targets.

    The queue is cut into slices of finish time. Their sums say in which slice
    the budget runs out; only that slice is sorted.
    """
    slices = bucket_count(queue.count())
    copies = queue.select(
        "size", F.explode(F.array(*[place(turn) for turn in range(MAX_PASSES)])).alias("place")
    ).where("size > 0 AND place.at IS NOT NULL")
    copies = copies.withColumn("slice", F.floor(F.col("place.at") * slices))
    budget = (queue.agg(F.sum("size")).first()[0] or 0) * SHARE
    before = F.sum("words").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    sums = copies.groupBy("slice").agg(F.sum("size").alias("words")).withColumn("before", before)
    cut = sums.where(F.col("before") <= budget).orderBy(F.desc("slice")).first()
    if cut is None:
        return -1.0, 0
    running = F.sum("size").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)) + cut["before"]
    fits = copies.where(F.col("slice") == cut["slice"]).withColumn("total", running).where(F.col("total") <= budget)
    last = fits.agg(F.max("place").alias("place")).first()["place"]
    # Nothing of this slice fits: all earlier slices do.
    return (last["at"], last["tie"]) if last else (cut["slice"] / slices, -(2**63))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes the sources of the table of documents."""
    return mix(read_table(spark, data_dir, "documents"))
