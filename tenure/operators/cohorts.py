"""Cohort retention, in the three definitions the dashboards use.

* Signup cohorts (the dashboard grid): rows are signup months after the
  signup backfill, columns are calendar months since the customer's first
  scoped order, cells are retention rates.
* First-order cohorts (the cohort card): rows are first-order months, columns
  months since the first order, cells distinct buyers, from orders alone.
* Signup by order month (the pivot card): distinct buyers per signup month
  and calendar order month.

Cells only need distinct buyers, so orders are first reduced to distinct
(customer, month) pairs. That reduction runs map-side, so a customer with a
huge number of orders becomes at most one row per month before any shuffle
or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.functions.dates import calendar_months_between, month_start, year_month
from tenure.operators.joins import spread
from tenure.operators.scope import Scoped, filter_optional, keep_selected

DEFAULT_GRID_INDICES = tuple(range(24))


def _dated_scoped_orders(scoped: Scoped) -> DataFrame:
    return scoped.orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _dated_window_orders(scoped: Scoped) -> DataFrame:
    """Dated window orders with a customer id; the scope's customers are applied by a later join."""
    return scoped.window_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


# The signup backfill fills a missing signup date from the customer's first
# scoped order. Every customer with a tagged (scoped) order therefore has a
# signup date after the backfill, so the signup cohort of a tagged row is
# its stored signup date or, when that is NULL, its first scoped order; the
# rule "use the first order when no tagged row has a signup date" can never
# apply once the backfill has run.


def tag_orders(scoped: Scoped, by: str = "signup") -> DataFrame:
    """Tagged orders: ``customer_id, order_month, cohort_month, first_order_date``.

    One row per scoped dated order and scoped customer row of its id, so a
    repeated customer row repeats its orders. ``by="signup"`` takes the
    cohort from the backfilled signup date; ``by="first_order"`` from the
    first scoped order. The first order is a per-customer minimum. It is
    joined to the selected customers, which applies the scope, and the orders
    are then joined once, a heavy customer's in several tasks.
    """
    orders = _dated_window_orders(scoped).select("customer_id", "order_date")
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    customers = scoped.customers.select("customer_id", "signup_date")
    tagged = orders.join(spread(customers.join(first, "customer_id")), "customer_id")
    if by == "first_order":
        cohort = year_month("first_order_date")
    elif by == "signup":
        cohort = year_month(F.coalesce(F.col("signup_date"), F.col("first_order_date")))
    else:
        raise ValueError(f"unknown cohort definition: {by!r}")
    return tagged.select(
        "customer_id",
        year_month("order_date").alias("order_month"),
        cohort.alias("cohort_month"),
        "first_order_date",
    )


def cohort_by_signup(scoped: Scoped) -> DataFrame:
    """``customer_id, order_month, cohort_month`` with signup cohorts."""
    return tag_orders(scoped, "signup").drop("first_order_date")


def cohort_by_first_order(scoped: Scoped) -> DataFrame:
    """``customer_id, order_month, cohort_month`` with first-order cohorts."""
    return tag_orders(scoped, "first_order").drop("first_order_date")


def cohort_index(scoped: Scoped) -> DataFrame:
    """Signup-tagged orders plus ``cohort_idx``: calendar months since the first order."""
    tagged = tag_orders(scoped, "signup")
    return tagged.select(
        "customer_id",
        "order_month",
        "cohort_month",
        calendar_months_between(F.to_date("order_month", "yyyy-MM"), "first_order_date")
        .cast("int")
        .alias("cohort_idx"),
    )


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct ``customer_id, order_month`` with the customer's ``first_month``.

    The pairs are deduplicated map-side first, so each customer has at most
    one row per month before the window by customer; no customer can fill
    a window partition, however many orders it has.
    """
    pairs = orders.select("customer_id", month_start("order_date").alias("order_month")).distinct()
    return pairs.withColumn(
        "first_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )


def signup_cohort_members(scoped: Scoped) -> DataFrame:
    """Distinct ``customer_id, cohort_month, cohort_idx`` of the signup grid.

    Distinct (customer, order month) pairs are joined to distinct
    (customer, signup month) pairs of the selected customers, so each output
    row is unique and a cell count is a plain count.
    """
    months = customer_months(_dated_window_orders(scoped))
    signups = scoped.customers.select(
        "customer_id", month_start("signup_date").alias("signup_month")
    ).distinct()
    return months.join(signups, "customer_id").select(
        "customer_id",
        year_month(F.coalesce(F.col("signup_month"), F.col("first_month"))).alias("cohort_month"),
        calendar_months_between("order_month", "first_month").cast("int").alias("cohort_idx"),
    ).distinct()


def cohort_active_users(scoped: Scoped) -> DataFrame:
    """``cohort_month, cohort_idx, active_users``: distinct buyers per signup cell."""
    return (
        signup_cohort_members(scoped)
        .groupBy("cohort_month", "cohort_idx")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def cohort_size(scoped: Scoped) -> DataFrame:
    """``cohort_month, cohort_size``: distinct buyers per signup cohort (index 0)."""
    return (
        signup_cohort_members(scoped)
        .where(F.col("cohort_idx") == 0)
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )


def cohort_retention(scoped: Scoped) -> DataFrame:
    """Signup cells with ``cohort_size`` and ``retention_rate`` = active over size.

    Every buyer has an index-0 cell, so the size is the index-0 count and a
    window over the small cell table replaces a second pass over the members.
    """
    cells = cohort_active_users(scoped)
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("cohort_idx") == 0, F.col("active_users"))).over(by_cohort)
    return cells.select(
        "cohort_month",
        "cohort_idx",
        "active_users",
        size.cast("bigint").alias("cohort_size"),
    ).withColumn(
        "retention_rate", F.try_divide(F.col("active_users").cast("double"), F.col("cohort_size"))
    )


def retention_matrix(retention: DataFrame, indices: Sequence[int] = DEFAULT_GRID_INDICES) -> DataFrame:
    """Wide grid: one row per cohort, columns ``m<k>`` for the listed indices.

    Rates are rounded half to even at three decimals; absent cells are 0.
    The index list is explicit, so the pivot needs no pass to discover it.
    """
    rounded = retention.select(
        "cohort_month",
        "cohort_idx",
        (F.rint(F.col("retention_rate") * 1000.0) / 1000.0).alias("rate"),
    )
    wide = (
        rounded.groupBy("cohort_month")
        .pivot("cohort_idx", list(indices))
        .agg(F.first("rate"))
    )
    return wide.select(
        "cohort_month",
        *[F.coalesce(F.col(str(k)), F.lit(0.0)).alias(f"m{k}") for k in indices],
    )


def cohort_diagnostics(scoped: Scoped, retention: DataFrame) -> DataFrame:
    """One row: order rows used, customers, cohort count and highest index."""
    order_rows = _dated_scoped_orders(scoped).agg(F.count(F.lit(1))).scalar()
    customers = scoped.customers.agg(F.count_distinct("customer_id")).scalar()
    cohorts = retention.select("cohort_month").distinct().agg(F.count(F.lit(1))).scalar()
    return retention.agg(
        order_rows.cast("bigint").alias("order_rows"),
        customers.cast("bigint").alias("customers"),
        cohorts.cast("bigint").alias("cohort_months"),
        F.max("cohort_idx").cast("int").alias("max_index"),
    )


def first_order_cells(orders: DataFrame) -> DataFrame:
    """Distinct ``customer_id, cohort_month, cohort_idx`` from orders alone.

    The cohort is the month of the customer's earliest dated order; an order
    without a date gives a NULL index (and a NULL cohort when the customer
    has no dated order). NULL customer ids are dropped.
    """
    months = customer_months(orders.where(F.col("customer_id").isNotNull()))
    return months.select(
        "customer_id",
        F.col("first_month").alias("cohort_month"),
        calendar_months_between("order_month", "first_month").cast("int").alias("cohort_idx"),
    )


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """``cohort_month, cohort_idx, active_users`` by first-order month, orphans included."""
    return (
        first_order_cells(orders)
        .groupBy("cohort_month", "cohort_idx")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def first_order_cohorts_filtered(
    orders: DataFrame, customers: DataFrame, city_tier: str | None = None, acq_channel: str | None = None
) -> DataFrame:
    """First-order cohorts over orders of known customers matching the optional filters.

    Whether an order is kept depends only on its customer, so cells are
    built from all orders and the matching customers are applied to the
    distinct cells, after the orders have been reduced.
    """
    cells = first_order_cells(orders)
    kept = keep_selected(cells, filter_optional(customers, city_tier, acq_channel))
    return kept.groupBy("cohort_month", "cohort_idx").agg(F.count(F.lit(1)).alias("active_users"))


def approx_first_order_cohorts(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """First-order cells with HyperLogLog++ buyer estimates.

    Orders are reduced to distinct customer months first, so no customer has
    more rows than months; the buyers of a cell are counted by a mergeable sketch.
    """
    return (
        first_order_cells(orders)
        .groupBy("cohort_month", "cohort_idx")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_users_est"))
    )


def signup_order_month_pivot(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Long form: ``signup_month, order_month, buyers`` over orders of known customers.

    Each customers row of an id joins, so an id with two signup dates counts
    in both rows. Both sides are reduced to distinct (customer, month) pairs
    before the join, which keeps every output count a plain count.
    """
    order_pairs = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("order_date").alias("order_month"))
        .distinct()
    )
    signup_pairs = (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("signup_date").alias("signup_month"))
        .distinct()
    )
    return (
        order_pairs.join(signup_pairs, "customer_id")
        .groupBy("signup_month", "order_month")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )


def signup_order_month_grid(long: DataFrame, months: Sequence) -> DataFrame:
    """The pivot card's wide form: one column per listed order month, no totals."""
    return long.groupBy("signup_month").pivot("order_month", list(months)).agg(F.first("buyers"))
