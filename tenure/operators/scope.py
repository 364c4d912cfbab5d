"""Scoping: the order window, segment filters and the as-of date.

A scope is resolved in a fixed order. The default window is taken from all
orders before any filter; customers are then selected by segment (they are
never date-filtered); orders and sessions are cut to the window and to the
selected customers; the as-of date is the earlier of the window end and the
latest order that survives. The window bounds become literals, so the date
filter reaches the Parquet scan; the as-of date stays a scalar subquery over
the per-customer rollup, so no extra pass over the orders is needed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenure.schema import Scope, Tables


def default_window(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """One row ``start_date, end_date``: the order date range, else signups, else today.

    Taken before any filter. The signup range is a scalar subquery, used only
    when no order is dated.
    """
    s_start = customers.agg(F.min("signup_date")).scalar()
    s_end = customers.agg(F.max("signup_date")).scalar()
    has_orders = F.col("o_start").isNotNull()
    return purchases.agg(
        F.min("order_date").alias("o_start"), F.max("order_date").alias("o_end")
    ).select(
        F.when(has_orders, F.col("o_start"))
        .when(s_start.isNotNull(), s_start)
        .otherwise(F.current_date())
        .alias("start_date"),
        F.when(has_orders, F.col("o_end"))
        .when(s_start.isNotNull(), s_end)
        .otherwise(F.current_date())
        .alias("end_date"),
    )


def resolve_window(tables: Tables, scope: Scope) -> tuple[_dt.date, _dt.date]:
    """Concrete window bounds: the given ones, else those of :func:`default_window`.

    Only a one-row aggregate reaches the driver, and only when a bound is
    missing. The result is used as literals so date filters push down.
    """
    if scope.start is not None and scope.end is not None:
        return scope.start, scope.end
    lo, hi = tables.purchases.agg(F.min("order_date"), F.max("order_date")).first()
    if hi is None and "signup_date" in tables.customers.columns:
        lo, hi = tables.customers.agg(F.min("signup_date"), F.max("signup_date")).first()
    if hi is None:
        lo = hi = _dt.date.today()
    start = scope.start if scope.start is not None else lo
    end = scope.end if scope.end is not None else hi
    return start, end


def segment_values(customers: DataFrame) -> DataFrame:
    """Distinct non-null tiers and channels as ``dimension, value, position``.

    Values are compared exactly as stored; ``position`` ranks them from 1 by
    code point within each dimension.
    """
    values = (
        customers.select(
            F.explode(
                F.array(
                    F.struct(F.lit("city_tier").alias("dimension"), F.col("city_tier").alias("value")),
                    F.struct(F.lit("acq_channel").alias("dimension"), F.col("acq_channel").alias("value")),
                )
            ).alias("dv")
        )
        .select("dv.dimension", "dv.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return dense_positions(values, "dimension", "value")


def dense_positions(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``position``: the rank from 1 of distinct ``value`` within ``group``, by code point.

    An exact rank without a window over a whole group: rows are range
    partitioned by (group, value), ranked inside each range partition, and
    shifted by the number of rows of the same group in earlier partitions.
    The offset table has one row per partition and group, so it is small
    whatever the data, and every task holds one range partition.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(value).cast("binary")
    # Range bounds come from a sample of each input partition; sorting the
    # input first makes the sample, and so every row's partition, the same
    # in both branches that read it.
    ranged = (
        df.sortWithinPartitions(F.col(group), key)
        .repartitionByRange(n, F.col(group), key)
        .withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(key))
    )
    sizes = ranged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        group,
        (F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), ["_part", group])
        .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias("position"))
    )


def segment_filter(tiers: Sequence[str] = (), channels: Sequence[str] = ()) -> Column:
    """Predicate of :func:`filter_segments`; an empty list is no condition."""
    cond = F.lit(True)
    if tiers:
        cond = cond & F.col("city_tier").isin(list(tiers))
    if channels:
        cond = cond & F.col("acq_channel").isin(list(channels))
    return cond


def filter_segments(
    customers: DataFrame, tiers: Sequence[str] = (), channels: Sequence[str] = ()
) -> DataFrame:
    """Customers whose tier and channel are in the lists; NULL never matches a list."""
    if not tiers and not channels:
        return customers
    return customers.where(segment_filter(tiers, channels))


def filter_optional(
    customers: DataFrame, city_tier: str | None = None, acq_channel: str | None = None
) -> DataFrame:
    """Single-value equality filters, each skipped when ``None``."""
    out = customers
    if city_tier is not None:
        out = out.where(F.col("city_tier") == F.lit(city_tier))
    if acq_channel is not None:
        out = out.where(F.col("acq_channel") == F.lit(acq_channel))
    return out


def filter_window(facts: DataFrame, date_col: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows dated within ``[start, end]``; NULL dates drop out."""
    return facts.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def align_to_customers(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts whose customer is among ``customers``; NULL and orphan ids drop out.

    A left semi join, so a fact row appears once however many customer rows
    share its id. Spark picks broadcast or shuffle by the customers' size,
    and adaptive execution splits a hot key.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return facts.join(ids, "customer_id", "left_semi").select(*facts.columns)


def selected_ids(customers: DataFrame) -> DataFrame:
    """Distinct non-null customer ids of ``customers``, one row each."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def keep_selected(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of a per-customer table whose customer is among ``customers``.

    An inner join to the distinct selected ids rather than a semi join: the
    optimizer moves a semi join on the grouping key beneath the aggregate,
    which would shuffle every fact row, a heavy customer's included, before
    it is reduced. Joined this way, the facts are reduced map-side first
    and both join sides hold one row per customer.
    """
    return per_customer.join(selected_ids(customers), "customer_id")


@dataclass(frozen=True)
class Scoped:
    """The tables of one resolved scope.

    ``customers`` are the selected customer rows (non-null ids, repeats kept);
    ``orders`` and ``sessions`` are cut to the window and to those customers.
    ``window_orders`` are the orders in the window before the customer cut,
    for rollups that aggregate per customer before they join.
    """

    customers: DataFrame
    orders: DataFrame
    sessions: DataFrame
    window_orders: DataFrame
    window_sessions: DataFrame
    start: _dt.date
    end: _dt.date

    def per_customer_orders(self, *aggs: Column) -> DataFrame:
        """Per-customer aggregates of the scoped orders, ``customer_id`` first.

        Orders are aggregated per customer before they meet the selected
        customers: a hot customer is reduced map-side and the join sees one
        row per id. The result equals aggregating the scoped orders, since
        the join key is the group key.
        """
        per_customer = self.window_orders.groupBy("customer_id").agg(*aggs)
        return keep_selected(per_customer, self.customers)

    def last_orders(self) -> DataFrame:
        """``customer_id, last_order_date`` per customer with a scoped order."""
        return self.per_customer_orders(F.max("order_date").alias("last_order_date"))

    def as_of(self) -> Column:
        """The as-of date R as a scalar: the earlier of the end and the latest scoped order."""
        latest = self.last_orders().agg(F.max("last_order_date")).scalar()
        return F.coalesce(F.least(F.lit(self.end), latest), F.lit(self.end))


def apply_scope(tables: Tables, scope: Scope | None = None) -> Scoped:
    """Resolve ``scope`` against ``tables``."""
    scope = scope or Scope()
    start, end = resolve_window(tables, scope)
    customers = filter_segments(
        tables.customers.where(F.col("customer_id").isNotNull()), scope.tiers, scope.channels
    )
    window_orders = filter_window(tables.purchases, "order_date", start, end)
    window_sessions = filter_window(tables.web_sessions, "session_date", start, end)
    return Scoped(
        customers=customers,
        orders=align_to_customers(window_orders, customers),
        sessions=align_to_customers(window_sessions, customers),
        window_orders=window_orders,
        window_sessions=window_sessions,
        start=start,
        end=end,
    )


def reference_date(tables: Tables, scope: Scope | None = None) -> DataFrame:
    """One row ``as_of``: the as-of date R of the scope."""
    scoped = apply_scope(tables, scope)
    end = F.lit(scoped.end)
    return scoped.last_orders().agg(
        F.coalesce(F.least(end, F.max("last_order_date")), end).alias("as_of")
    )


def backfill_signup(scoped: Scoped) -> DataFrame:
    """Scoped customer rows with a missing signup date filled from the first scoped order.

    Rows without a signup date or a scoped order stay NULL, except that when
    no scoped row has a signup date and there is no scoped order at all,
    every row gets the as-of date.
    """
    first = scoped.per_customer_orders(F.min("order_date").alias("first_order_date"))
    no_signups = scoped.customers.agg(F.count("signup_date") == 0).scalar()
    no_orders = first.agg(F.count(F.lit(1)) == 0).scalar()
    filled = F.when(no_signups & no_orders, scoped.as_of()).otherwise(
        F.coalesce(F.col("signup_date"), F.col("first_order_date"))
    )
    return (
        scoped.customers.join(first, "customer_id", "left")
        .withColumn("signup_date", filled)
        .drop("first_order_date")
    )
