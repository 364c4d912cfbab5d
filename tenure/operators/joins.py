"""Joins between orders and customers used by the dashboard cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.functions.dates import month_start

CUSTOMER_ATTRIBUTES = ("signup_date", "city_tier", "acq_channel")


def orders_with_customer(
    orders: DataFrame, customers: DataFrame, attributes: Sequence[str] = CUSTOMER_ATTRIBUTES
) -> DataFrame:
    """Orders with their customer's attributes; orphan and NULL-id orders drop out.

    An inner equi-join, one row per matching customers row, so a repeated
    customer id repeats its orders.
    """
    attrs = customers.select("customer_id", *attributes).where(F.col("customer_id").isNotNull())
    return orders.select("order_id", "customer_id", "order_date", "gmv").join(attrs, "customer_id").select(
        "order_id", "customer_id", "order_date", "gmv", *attributes
    )


def spread(per_customer: DataFrame) -> DataFrame:
    """``per_customer`` dealt out evenly, for a join with many rows per customer.

    Spark splits a heavy customer's rows in a join only if the other side is
    shuffled for that join. An aggregate by customer already lies in place and
    is not, unless its rows are dealt out first.
    """
    return per_customer.hint("rebalance")


def attach_first_order(orders: DataFrame) -> DataFrame:
    """Every order with its customer's first order date and month.

    The first date comes from a per-customer minimum joined back, not from a
    window over each customer's orders: the minimum is reduced map-side, and
    a customer with a huge share of the orders is split across tasks by
    adaptive skew handling (see :func:`spread`) instead of landing in one
    window partition.
    """
    first = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    return orders.select("order_id", "customer_id", "order_date").join(spread(first), "customer_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "first_order_date",
        month_start("first_order_date").alias("first_order_month"),
    )
