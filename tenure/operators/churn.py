"""Churn labels: per-scope labels, batch snapshots, warehouse backfills and trends.

A customer is churned when the latest order is more than ``days`` (60)
before the as-of date, or when there is no order at all (9999 days).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenure.functions.dates import month_start
from tenure.operators.scope import Scoped, filter_optional
from tenure.schema import CHURN_DAYS, CUSTOMERS, DERIVED_COLUMNS, NEVER_ORDERED_DAYS


def days_since(as_of: Column, last_order: Column) -> Column:
    """Days from ``last_order`` to ``as_of``; 9999 when there is no last order."""
    return F.coalesce(F.datediff(as_of, last_order), F.lit(NEVER_ORDERED_DAYS)).cast("int")


def is_churned(days: Column, threshold: int = CHURN_DAYS) -> Column:
    """1 when ``days`` exceeds the threshold (day 60 is 0, day 61 is 1), else 0."""
    return F.when(days > threshold, 1).otherwise(0).cast("int")


def attach_last_order(scoped: Scoped) -> DataFrame:
    """Every scoped customer row with the date of its latest scoped order (NULL if none).

    Stored derived columns are dropped first, so a recomputed value never
    collides with a stale one.
    """
    customers = scoped.customers.drop(*DERIVED_COLUMNS)
    return customers.join(scoped.last_orders(), "customer_id", "left")


def label_customers(scoped: Scoped, days: int = CHURN_DAYS) -> DataFrame:
    """Scoped customer rows with ``last_order_date``, ``days_since_last`` and ``churn_label``.

    The as-of date is a scalar subquery over the same per-customer rollup
    the join reads, so Spark plans one aggregation of the orders.
    """
    since = days_since(scoped.as_of(), F.col("last_order_date"))
    return (
        attach_last_order(scoped)
        .withColumn("days_since_last", since)
        .withColumn("churn_label", is_churned(F.col("days_since_last"), days))
    )


def days_since_last(scoped: Scoped) -> DataFrame:
    """``customer_id, days_since_last`` for every scoped customer row."""
    return label_customers(scoped).select("customer_id", "days_since_last")


def churn_label(scoped: Scoped, days: int = CHURN_DAYS) -> DataFrame:
    """``customer_id, days_since_last, churn_label`` for every scoped customer row."""
    return label_customers(scoped, days).select("customer_id", "days_since_last", "churn_label")


def dated_orders(purchases: DataFrame) -> DataFrame:
    """Orders with a customer id and a date."""
    return purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def latest_order_per_customer(purchases: DataFrame) -> DataFrame:
    """``customer_id, last_order_date`` over all dated orders with a customer id."""
    return dated_orders(purchases).groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))


def churn_snapshot(customers: DataFrame, purchases: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Label every customers row as of the latest order overall.

    Stored derived columns are dropped and recomputed; NULL-id and repeated
    rows pass through. The as-of date is a one-value scalar subquery, not a
    window over all rows. Running it on its own output gives the same rows.
    """
    as_of = purchases.agg(F.max("order_date")).scalar()
    base = customers.drop(*DERIVED_COLUMNS)
    labelled = (
        base.join(latest_order_per_customer(purchases), "customer_id", "left")
        .withColumn("days_since_last_order", days_since(as_of, F.col("last_order_date")))
        .withColumn("churn_label", is_churned(F.col("days_since_last_order"), days))
        .withColumn("reference_date", as_of)
    )
    return labelled.select(*CUSTOMERS.fieldNames())


def backfill_churn_rebuild(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """The rebuild path of the warehouse backfill: all four derived columns recomputed."""
    return churn_snapshot(customers, purchases)


def backfill_churn_update(customers: DataFrame, purchases: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """The update path of the warehouse backfill, as a new version of customers.

    ``last_order_date`` is refreshed for customers with a dated order and kept
    otherwise. Where it is known, days and label are recomputed against the
    row's stored ``reference_date``, or the latest order overall when that is
    NULL; elsewhere the stored days and label stay. ``reference_date`` is kept.
    """
    latest_overall = purchases.agg(F.max("order_date")).scalar()
    last = F.coalesce(F.col("new_last_order_date"), F.col("last_order_date"))
    as_of = F.coalesce(F.col("reference_date"), latest_overall)
    recomputed_days = F.datediff(as_of, F.col("last_order_date"))
    refreshed = (
        customers.join(
            latest_order_per_customer(purchases).withColumnRenamed("last_order_date", "new_last_order_date"),
            "customer_id",
            "left",
        )
        .withColumn("last_order_date", last)
        .withColumn(
            "days_since_last_order",
            F.when(F.col("last_order_date").isNotNull(), recomputed_days)
            .otherwise(F.col("days_since_last_order"))
            .cast("int"),
        )
        .withColumn(
            "churn_label",
            F.when(F.col("last_order_date").isNotNull(), is_churned(recomputed_days, days))
            .otherwise(F.col("churn_label"))
            .cast("int"),
        )
    )
    return refreshed.select(*CUSTOMERS.fieldNames())


def monthly_churn_rate(customers: DataFrame) -> DataFrame:
    """Share of rows labelled 1 per month of the stored ``reference_date``.

    Nothing is recomputed; a NULL or other label counts as not churned and a
    NULL reference date forms its own group.
    """
    return customers.groupBy(month_start("reference_date").alias("month")).agg(
        F.avg(F.when(F.col("churn_label") == 1, 1.0).otherwise(0.0)).alias("churn_rate")
    )


def monthly_churn_rate_filtered(
    customers: DataFrame, city_tier: str | None = None, acq_channel: str | None = None
) -> DataFrame:
    """:func:`monthly_churn_rate` over the rows matching the optional filters."""
    return monthly_churn_rate(filter_optional(customers, city_tier, acq_channel))


def monthly_churn_backtest(customers: DataFrame, purchases: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Churn recomputed as of every month end of the order date range.

    A customer id counts at month end M once its earliest signup date is on
    or before M; it is retained at M when it has an order in ``[M - days, M]``.
    Each order can keep its customer retained for at most three month ends,
    so orders expand to at most three (customer, month end) pairs, which are
    deduplicated map-side before they shuffle. Nothing grows with customers
    times months, and a heavy buyer reduces to one row per month end.
    """
    month_ends = (
        purchases.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(
            F.explode(
                F.sequence(month_start("lo"), month_start("hi"), F.expr("INTERVAL 1 MONTH"))
            ).alias("m")
        )
        .select(F.last_day("m").alias("month_end"))
    )
    first_month_end = month_ends.agg(F.min("month_end")).scalar()

    # Month end from which each customer id counts, clamped to the first one.
    eligible = (
        customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
        .select(
            "customer_id",
            F.greatest(F.last_day("signup_date"), first_month_end).alias("eligible_from"),
        )
    )

    # Month ends covered by each order: M with order_date <= M <= order_date + days.
    covered = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select(
            "customer_id",
            F.explode(
                F.sequence(
                    month_start("order_date"),
                    month_start(F.date_add("order_date", days)),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ).alias("m"),
            "order_date",
        )
        .select("customer_id", F.last_day("m").alias("month_end"), "order_date")
        .where(F.col("month_end") <= F.date_add("order_date", days))
        .select("customer_id", "month_end")
        .distinct()
    )
    retained = (
        covered.join(eligible, "customer_id")
        .where(F.col("month_end") >= F.col("eligible_from"))
        .groupBy("month_end")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    new_customers = eligible.groupBy(F.col("eligible_from").alias("month_end")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    # The month table is bounded by the calendar span, not by the data, so a
    # running sum over it in one task is cheap.
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        month_ends.join(new_customers, "month_end", "left")
        .join(retained, "month_end", "left")
        .select(
            "month_end",
            F.sum(F.coalesce(F.col("new_customers"), F.lit(0))).over(running).cast("bigint").alias("customers"),
            F.coalesce(F.col("retained"), F.lit(0)).alias("retained"),
        )
    )
    return counted.select(
        "month_end",
        "customers",
        (F.col("customers") - F.col("retained")).cast("bigint").alias("churned"),
        F.try_divide(F.col("customers") - F.col("retained"), F.col("customers").cast("double")).alias(
            "churn_rate"
        ),
    )
