"""Buyers won, regained and lost by month, and how churn differs between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.functions.dates import month_number, month_start
from tenure.operators.churn import dated_orders
from tenure.schema import CHURN_DAYS


def order_months(purchases: DataFrame) -> DataFrame:
    """``month_end`` and running ``month`` number of every calendar month in the order date range."""
    span = purchases.agg(month_start(F.min("order_date")).alias("low"), month_start(F.max("order_date")).alias("high"))
    months = span.where("low is not null").select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("day"))
    return months.select(F.last_day("day").alias("month_end"), month_number("day").alias("month"))


def active_months(orders: DataFrame, days: int) -> DataFrame:
    """Distinct ``customer_id, month``: months at whose end the latest order is at most ``days`` old.

    An order reaches only the few month ends that follow it within ``days``.
    """
    month = F.explode(F.expr(f"sequence(trunc(order_date, 'month'), trunc(date_add(order_date, {days}), 'month'), interval 1 month)"))
    reached = orders.select("customer_id", "order_date", month.alias("day"))
    reached = reached.where(F.datediff(F.last_day("day"), "order_date") <= days)
    return reached.select("customer_id", month_number("day").alias("month")).distinct()


def churn_movement(purchases: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """``month_end, active, first_time, returned, churned``: distinct buyers per calendar month.

    A buyer is active at a month end when the latest order is at most ``days`` old.
    Each buyer's active months make runs. A run starts with a first or a returning
    order, and the buyer is lost in the month after it ends, so the active count
    is always the previous one plus both kinds of starts minus the lost.
    ``days`` has to be 30 or more: an order then counts at its own month's end.
    """
    if days < 30:
        raise ValueError("days has to be 30 or more")
    orders = dated_orders(purchases)
    months = order_months(orders)
    # At most one row per buyer and month, so no buyer fills a window.
    own = Window.partitionBy("customer_id").orderBy("month")
    runs = active_months(orders, days).select(
        "month",
        F.lag("month").over(own).alias("before"),
        F.lead("month").over(own).alias("after"),
    )
    starts = F.coalesce(F.col("before") < F.col("month") - 1, F.lit(True))
    ends = F.coalesce(F.col("after") > F.col("month") + 1, F.lit(True))
    events = runs.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("before").isNull()).alias("first_time"),
        F.count_if(starts & F.col("before").isNotNull()).alias("returned"),
        F.count_if(ends).alias("last_seen"),
    )
    lost = events.select((F.col("month") + 1).alias("month"), F.col("last_seen").alias("churned"))
    joined = months.join(events, "month", "left").join(lost, "month", "left")
    columns = ("active", "first_time", "returned", "churned")
    return joined.select("month_end", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def churn_by_segment(customers: DataFrame, purchases: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """``month_end, city_tier, acq_channel, customers, churned, churn_rate`` from orders alone.

    A customer id counts in a segment from the month of its earliest signup there
    on, in each segment that its rows name, NULL being a value. It is churned
    without an order in the last ``days`` days. Signups and retained customers are
    counted per segment and month first; running sums go over these few rows.
    """
    orders = dated_orders(purchases)
    span = purchases.agg(month_number(F.min("order_date")).alias("first"), month_number(F.max("order_date")).alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    segment = ["city_tier", "acq_channel"]
    members = customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
    members = members.groupBy("customer_id", *segment).agg(month_number(F.min("signup_date")).alias("since"))
    members = members.withColumn("since", F.greatest("since", first)).where(F.col("since") <= last)

    joined = members.groupBy(*segment, F.col("since").alias("month")).agg(F.count(F.lit(1)).alias("joined"))
    active = active_months(orders, days).join(members, "customer_id").where((F.col("month") >= F.col("since")) & (F.col("month") <= last))
    active = active.groupBy(*segment, "month").agg(F.count(F.lit(1)).alias("retained"))
    every = joined.groupBy(*segment).agg(F.min("month").alias("since")).select(*segment, F.explode(F.sequence("since", last)).alias("month"))
    cells = every.unionByName(joined, allowMissingColumns=True).unionByName(active, allowMissingColumns=True)
    cells = cells.groupBy(*segment, "month").agg(
        F.coalesce(F.sum("joined"), F.lit(0)).alias("joined"), F.coalesce(F.sum("retained"), F.lit(0)).alias("retained")
    )
    so_far = Window.partitionBy(*segment).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    customers_so_far = F.sum("joined").over(so_far).alias("customers")
    month = F.col("month") - 1
    month_end = F.last_day(F.make_date((month / 12).cast("int"), month % 12 + 1, F.lit(1))).alias("month_end")
    counted = cells.select(month_end, *segment, customers_so_far, "retained")
    churned = F.col("customers") - F.col("retained")
    rate = churned.cast("double") / F.col("customers")
    return counted.select("month_end", *segment, "customers", churned.alias("churned"), rate.alias("churn_rate"))
