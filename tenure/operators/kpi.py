"""Headline KPIs of a scope: customers, active buyers, GMV and churn rate."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.churn import days_since, is_churned
from tenure.operators.scope import Scoped, filter_segments, filter_window
from tenure.schema import CHURN_DAYS


def total_customers(customers: DataFrame, tiers: Sequence[str] = (), channels: Sequence[str] = ()) -> DataFrame:
    """One row: distinct non-null customer ids in the selected segment."""
    return filter_segments(customers, tiers, channels).agg(
        F.count_distinct("customer_id").alias("total_customers")
    )


def active_customers(scoped: Scoped) -> DataFrame:
    """One row: distinct customers with a scoped order (one rollup row each)."""
    return scoped.last_orders().agg(F.count(F.lit(1)).alias("active_customers"))


def approx_active_customers(scoped: Scoped, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct buyers in scope.

    The sketch merges across tasks, so no shuffle by customer id is needed
    beyond the scope's own semi join.
    """
    return scoped.orders.agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est")
    )


def gmv_total(scoped: Scoped) -> DataFrame:
    """One row: GMV of the scoped orders, repeats included; 0 when none."""
    return scoped.per_customer_orders(F.sum("gmv").alias("gmv")).agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(22,2)").alias("gmv_total")
    )


def churn_rate(labelled: DataFrame) -> DataFrame:
    """One row: 100 times the mean label over all rows, repeats counted; 0 when empty."""
    return labelled.agg(_churn_pct().alias("churn_rate_pct"))


def _churn_pct():
    return F.coalesce(F.avg("churn_label") * 100.0, F.lit(0.0))


def kpi_summary(scoped: Scoped, days: int = CHURN_DAYS) -> DataFrame:
    """One row: total_customers, active_customers, gmv_total, churn_rate_pct.

    One pass: orders are rolled up per customer (last date, GMV) and joined
    to the selected customers counted per id, both one row per id and both
    partitioned by it. Repeated customer rows weigh the churn rate by their
    count, as a mean over rows would. Only the as-of date is a scalar
    subquery, over the same rollup.
    """
    rollup = scoped.per_customer_orders(
        F.max("order_date").alias("last_order_date"), F.sum("gmv").alias("gmv")
    )
    end = F.lit(scoped.end)
    as_of = F.coalesce(F.least(end, rollup.agg(F.max("last_order_date")).scalar()), end)
    per_id = scoped.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_id.join(rollup, "customer_id", "left").withColumn(
        "churn_label", is_churned(days_since(as_of, F.col("last_order_date")), days)
    )
    churned_rows = F.sum(F.col("rows") * F.col("churn_label"))
    return joined.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count("last_order_date").alias("active_customers"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(22,2)").alias("gmv_total"),
        F.coalesce(churned_rows / F.sum("rows") * 100.0, F.lit(0.0)).alias("churn_rate_pct"),
    )


def _same_segment(left: str, right: str):
    """Equal tier and channel, NULL matching NULL: a segment is its stored values."""
    return F.col(f"{left}.city_tier").eqNullSafe(F.col(f"{right}.city_tier")) & F.col(
        f"{left}.acq_channel"
    ).eqNullSafe(F.col(f"{right}.acq_channel"))


def kpi_by_segment(
    customers: DataFrame,
    purchases: DataFrame,
    start: _dt.date,
    end: _dt.date,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """:func:`kpi_summary` for every (city_tier, acq_channel) pair at once.

    Each pair, NULLs and stored variants included, is its own segment with
    its own as-of date. Orders are rolled up per customer once. Customer
    rows then only ever meet per-customer tables on ``customer_id``; the
    per-segment joins are between small tables: the segment totals and, for
    the churn rate, each segment's count of rows per last-order date, which
    is bounded by segments times calendar days. A segment holding most of
    the customers is therefore never gathered into one task.
    """
    seg = ["city_tier", "acq_channel"]
    members = customers.where(F.col("customer_id").isNotNull()).select("customer_id", *seg)
    rollup = (
        filter_window(purchases, "order_date", start, end)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"), F.sum("gmv").alias("gmv"))
    )
    buyers = members.select(*seg, "customer_id").distinct().join(rollup, "customer_id")
    per_segment = buyers.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("gmv").alias("gmv_total"),
        F.least(F.lit(end), F.max("last_order_date")).alias("as_of"),
    )
    by_last = (
        members.join(rollup.select("customer_id", "last_order_date"), "customer_id", "left")
        .groupBy(*seg, "last_order_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    churn = (
        by_last.alias("b")
        .join(per_segment.alias("s"), _same_segment("b", "s"), "left")
        .select(
            F.col("b.city_tier").alias("city_tier"),
            F.col("b.acq_channel").alias("acq_channel"),
            F.col("b.rows").alias("rows"),
            is_churned(
                days_since(F.coalesce(F.col("s.as_of"), F.lit(end)), F.col("b.last_order_date")), days
            ).alias("churn_label"),
        )
        .groupBy(*seg)
        .agg((F.sum(F.col("rows") * F.col("churn_label")) / F.sum("rows") * 100.0).alias("churn_rate_pct"))
    )
    totals = members.groupBy(*seg).agg(F.count_distinct("customer_id").alias("total_customers"))
    joined = (
        totals.alias("t")
        .join(churn.alias("c"), _same_segment("t", "c"))
        .join(per_segment.alias("s"), _same_segment("t", "s"), "left")
    )
    return joined.select(
        F.col("t.city_tier").alias("city_tier"),
        F.col("t.acq_channel").alias("acq_channel"),
        F.col("t.total_customers").alias("total_customers"),
        F.coalesce(F.col("s.active_customers"), F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce(F.col("s.gmv_total"), F.lit(0)).cast("decimal(22,2)").alias("gmv_total"),
        F.coalesce(F.col("c.churn_rate_pct"), F.lit(0.0)).alias("churn_rate_pct"),
    )
