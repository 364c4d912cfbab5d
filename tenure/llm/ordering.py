"""Global orders and running sums over tables that no single task could sort.

Rows are dealt to about sqrt(n) buckets by a hash. A small table holds the sum
of each bucket; windows run inside buckets only. Both the small table and the
largest bucket grow with the square root of the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_UNIT = 4096


def units(df: DataFrame, seed: int) -> DataFrame:
    """Distinct rows of ``df`` with ``_n`` copies each, in a reproducible random order.

    Equal rows are interchangeable, so they are counted instead of sorted. More
    than ``COPIES_PER_UNIT`` copies become several units with hashes of their
    own: a row that fills a third of the table still spreads over all buckets.
    ``_hash`` depends on the values and the seed alone, not on files or tasks.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_all"))
    split = counted.withColumn("_unit", F.explode(F.expr(f"sequence(0L, (_all - 1) div {COPIES_PER_UNIT})")))
    left = F.col("_all") - F.col("_unit") * COPIES_PER_UNIT
    # Null and the empty string hash alike, so the nulls are marked in the key.
    marks = [F.col(c).isNull() for c in df.columns]
    return split.select(
        *df.columns,
        "_unit",
        F.least(left, F.lit(COPIES_PER_UNIT)).alias("_n"),
        F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], *marks, F.col("_unit")).alias("_hash"),
    )


def bucket_count(rows: int) -> int:
    return max(1, math.isqrt(rows))


def with_sum_before(df: DataFrame, weight: Column, groups: list[str], buckets: int, order: list[str]) -> DataFrame:
    """Adds ``_before``: the sum of ``weight`` over earlier rows of the same group.

    The order is the bucket of ``_hash``, then ``order``. ``df`` is planned
    twice, so it has to be deterministic.
    """
    rows = df.withColumn("_weight", weight).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    sums = rows.groupBy(*groups, "_bucket").agg(F.sum("_weight").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups],
        F.col("_bucket").alias("_of_bucket"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
    )
    same = F.col("_bucket") == F.col("_of_bucket")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
        .join(starts, same)
        .withColumn("_before", F.col("_start") + F.col("_inside"))
        .drop("_weight", "_bucket", "_inside", "_start", "_of_bucket", *[f"_of_{g}" for g in groups])
    )
