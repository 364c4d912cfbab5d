"""Which session channels lead to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.schema import SESSION_LOOKBACK_DAYS


def session_attribution(purchases: DataFrame, web_sessions: DataFrame, days: int = SESSION_LOOKBACK_DAYS) -> DataFrame:
    """``channel, orders, gmv``: every order credited to the channels of the buyer's last visit day.

    The visit day is the latest day with sessions on or before the order date and
    at most ``days`` days before it. Its different channels share the order equally.
    Orders without one, or without a customer or date, go to channel NULL, so the
    columns add up to all orders and their GMV.

    Sessions are gathered once, per customer and span of ``days`` + 1 days, and stay
    where they are: orders, reduced to one row per customer and day, look into
    their own span and the one before. A span holds each day and channel once,
    however many sessions an account has.
    """
    length = F.lit(days + 1)
    sessions = web_sessions.where("customer_id is not null and session_date is not null and channel is not null")
    visits = sessions.groupBy("customer_id", F.floor(F.unix_date("session_date") / length).alias("span")).agg(
        F.collect_set(F.struct(F.col("session_date").alias("day"), "channel")).alias("visits")
    )
    orders = purchases.groupBy("customer_id", F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv")
    )
    span = F.floor(F.unix_date("day") / length)
    near = orders.withColumn("span", F.explode(F.array(span, span - 1))).join(visits, ["customer_id", "span"], "left")
    recent = F.filter("visits", lambda v: v["day"].between(F.date_sub("day", days), F.col("day")))
    near = near.withColumn("visits", recent).withColumn("visit_day", F.array_max("visits.day"))
    on_day = F.filter("visits", lambda v: v["day"] == F.col("visit_day"))["channel"]
    credited = near.groupBy("customer_id", "day").agg(
        F.first("orders").alias("orders"), F.first("gmv").alias("gmv"), F.max_by(on_day, "visit_day").alias("channels")
    )
    # Exact sums per channel and number of shares come first, so the result does not depend on the order of rows.
    shares = credited.select(
        F.explode_outer("channels").alias("channel"), F.greatest(F.size("channels"), F.lit(1)).alias("parts"), "orders", "gmv"
    )
    sums = shares.groupBy("channel", "parts").agg(F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv"))
    part = [F.coalesce(F.sum(F.col(c).cast("double") / F.col("parts")), F.lit(0.0)).alias(c) for c in ("orders", "gmv")]
    return sums.groupBy("channel").agg(*part)
