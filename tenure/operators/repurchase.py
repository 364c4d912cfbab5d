"""How long buyers take to order again, open waits included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.operators.churn import dated_orders


def repurchase_curve(purchases: DataFrame) -> DataFrame:
    """``days, waiting, reordered, share_waiting``: the share of buyers who have not ordered again after so many days.

    Each order date of a customer starts a wait for their next one. A wait without a
    next order is open and counts up to the latest order date of all, so buyers
    who may still come back do not count as lost. share_waiting multiplies, over
    the days so far, the part of the waits that went on. Every number of days up
    to the longest wait has a row; without any wait of a day there is none.
    """
    dates = dated_orders(purchases).select("customer_id", "order_date").distinct()
    latest = dates.agg(F.max("order_date")).scalar()
    # A customer has at most one row per calendar day, so nobody fills a window.
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = dates.select("order_date", following.alias("next"))
    lengths = (
        waits.select(F.datediff(F.coalesce("next", latest), "order_date").alias("days"), F.col("next").isNotNull().alias("back"))
        .where("days > 0")
        .groupBy("days")
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if("back").alias("reordered"))
    )
    # From here on there is one row per number of days: the date range bounds it.
    grid = lengths.agg(F.max("days").alias("longest")).where("longest is not null")
    grid = grid.select(F.explode(F.expr("sequence(1, longest)")).alias("days"))
    filled = grid.join(lengths, "days", "left").fillna(0, ["ended", "reordered"])
    onward = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = filled.select("days", F.sum("ended").over(onward).alias("waiting"), "reordered")
    return counted.withColumn("share_waiting", F.product(1 - F.col("reordered") / F.col("waiting")).over(so_far))
