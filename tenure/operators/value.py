"""Customer value and engagement: RFM, recent sessions, frequency and lifetime value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.functions.dates import calendar_months_between, month_start
from tenure.operators.churn import dated_orders
from tenure.operators.scope import Scoped, filter_optional, keep_selected
from tenure.schema import SESSION_LOOKBACK_DAYS
from tenure.sources.workspace import cut_lineage


def rfm_features(scoped: Scoped) -> DataFrame:
    """Per buyer in scope: ``recency, frequency, monetary, avg_discount``, raw values.

    recency is days from the latest scoped order to the as-of date; frequency
    counts scoped order rows, repeats included; monetary sums non-null GMV
    (0 when none); avg_discount averages non-null discounts (NULL when none).
    Where the orders have no such column at all, their number takes its place.
    Orders are aggregated per customer before the semi join to the scope.
    """
    present, orders = scoped.window_orders.columns, F.count(F.lit(1))
    rollup = scoped.per_customer_orders(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        (F.sum("gmv") if "gmv" in present else orders).alias("monetary"),
        (F.avg("discount_pct") if "discount_pct" in present else orders).alias("avg_discount"),
    )
    return rollup.select(
        "customer_id",
        F.datediff(scoped.as_of(), F.col("last_order_date")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("decimal(22,2)").alias("monetary"),
        F.col("avg_discount").cast("double").alias("avg_discount"),
    )


def session_features(
    scoped: Scoped, days: int = SESSION_LOOKBACK_DAYS, recent_minutes_only: bool = False
) -> DataFrame:
    """Per customer with scoped sessions: ``sessions_30, minutes_30``.

    sessions_30 counts sessions dated on or after the as-of date minus
    ``days``, later dates in the window included. minutes_30 sums minutes
    over all scoped sessions, not only the recent ones, unless
    ``recent_minutes_only`` restricts it to the same recent sessions; without a
    column of minutes it equals sessions_30. Sessions are
    aggregated per customer before they meet the selected customers, so the
    heavy test account is reduced map-side.
    """
    since = F.date_sub(scoped.as_of(), days)
    recent = F.col("session_date") >= since
    if "minutes" not in scoped.window_sessions.columns:
        minutes = recent.cast("int")
    else:
        minutes = F.when(recent, F.col("minutes")) if recent_minutes_only else F.col("minutes")
    rollup = scoped.window_sessions.groupBy("customer_id").agg(
        F.count_if(recent).alias("sessions_30"),
        F.sum(minutes).alias("minutes_30"),
    )
    return keep_selected(rollup, scoped.customers).select(
        "customer_id",
        F.col("sessions_30").cast("bigint").alias("sessions_30"),
        F.coalesce(F.col("minutes_30"), F.lit(0)).cast("decimal(18,2)").alias("minutes_30"),
    )


def frequency_monetary(purchases: DataFrame) -> DataFrame:
    """Per customer id over all orders: ``frequency`` (orders) and ``monetary`` (GMV sum).

    Orphans count and NULL ids form one group; monetary is NULL when every
    GMV of the group is NULL.
    """
    return purchases.groupBy("customer_id").agg(
        F.count("order_id").alias("frequency"),
        F.sum("gmv").cast("decimal(22,2)").alias("monetary"),
    )


def _per_buyer(gmv_sum, buyers):
    return F.try_divide(gmv_sum.cast("double"), buyers.cast("double"))


def avg_ltv(purchases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """GMV per distinct non-null buyer over all orders, optionally grouped.

    Historical value, not a forecast; NULL when there is no buyer.
    """
    grouped = purchases.groupBy(*by) if by else purchases
    return grouped.agg(
        _per_buyer(F.sum("gmv"), F.count_distinct("customer_id")).alias("avg_ltv")
    )


def _orders_per_customer_row(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """GMV per customer id, joined once per customers row of that id.

    Orders are summed per customer before the join, so a heavy buyer is one
    row and the join is between two tables of at most one row per customer
    row.
    """
    per_customer = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("gmv").alias("gmv")
    )
    return customers.select("customer_id", "city_tier", "acq_channel").join(per_customer, "customer_id")


def ltv_by_channel(purchases: DataFrame, customers: DataFrame, city_tier: str | None = None) -> DataFrame:
    """``acq_channel, avg_ltv``: GMV per distinct buyer per channel of the joined rows.

    A customer id held by several customers rows joins once per row, so its
    GMV counts once per row while it counts once as a buyer.
    """
    joined = _orders_per_customer_row(purchases, filter_optional(customers, city_tier))
    return joined.groupBy("acq_channel").agg(
        _per_buyer(F.sum("gmv"), F.count_distinct("customer_id")).alias("avg_ltv")
    )


def ltv_by_channel_filtered(purchases: DataFrame, customers: DataFrame, city_tier: str | None = None) -> DataFrame:
    """:func:`ltv_by_channel` for an optional tier, highest value first, NULL first."""
    return ltv_by_channel(purchases, customers, city_tier).orderBy(F.col("avg_ltv").desc_nulls_first())


def approx_ltv_by_channel(purchases: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``acq_channel, avg_ltv_est``: exact GMV over an estimated buyer count."""
    joined = _orders_per_customer_row(purchases, customers)
    return joined.groupBy("acq_channel").agg(
        _per_buyer(F.sum("gmv"), F.approx_count_distinct("customer_id", rsd)).alias("avg_ltv_est")
    )


def values_at_ranks(values: DataFrame, ranks: list[int]) -> dict[str, list]:
    """The exact values at ``ranks``, from 1 in ascending order, of each ``metric`` (metric, value).

    Equal values are counted first. The distinct ones are dealt to tasks by range;
    each range has a running sum of its own, on top of the sums of the ranges
    before it. No task sees all values, and one value per rank reaches the driver.
    """
    counted = values.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("n"))
    tasks = max(2, int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = counted.repartitionByRange(tasks, "metric", "value").withColumn("part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    earlier = Window.partitionBy("metric").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("metric", "part").agg(F.sum("n").alias("rows"))
    starts = starts.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows")
    inside = Window.partitionBy("metric", "part").orderBy("value")
    ranked = ranged.join(F.broadcast(starts), ["metric", "part"])  # one row per task and metric
    ranked = ranked.withColumn("last", F.col("start") + F.sum("n").over(inside))
    wanted = F.filter(F.array(*map(F.lit, ranks)), lambda r: (r <= F.col("last")) & (r > F.col("last") - F.col("n")))
    rows = ranked.select("metric", "value", F.explode(wanted).alias("rank")).collect()
    found = {(r["metric"], r["rank"]): r["value"] for r in rows}
    return {m: [found[m, r] for r in ranks] for m in {metric for metric, _ in found}}


def rfm_scores(scoped: Scoped, groups: int = 5) -> DataFrame:
    """``customer_id, r_score, f_score, m_score`` from 1 (worst) to ``groups`` against all buyers in scope.

    A score is 1 plus the whole part of ``groups`` times the share of buyers with a
    strictly worse value, so equal values share a score. It passes k when the buyer
    beats the one at rank k/``groups`` from the worst, so ``groups - 1`` exact ranks
    per metric are all that is needed.
    """
    rfm = cut_lineage(rfm_features(scoped).select("customer_id", "recency", "frequency", "monetary"))
    better = {"r_score": -F.col("recency"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    better = {name: value.cast("decimal(22,2)") for name, value in better.items()}
    ranks = [math.ceil(k * rfm.count() / groups) for k in range(1, groups)]
    long = rfm.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), v.alias("value")) for n, v in better.items()])).alias("x"))
    bounds = values_at_ranks(long.select("x.*"), ranks)

    def score(name: str):
        passed = [(better[name] > F.lit(b).cast("decimal(22,2)")).cast("int") for b in bounds.get(name, [])]
        return sum(passed, F.lit(1)).cast("int").alias(name)

    return rfm.select("customer_id", *[score(name) for name in better])


def cohort_ltv_curve(purchases: DataFrame) -> DataFrame:
    """``cohort_month, cohort_idx, cohort_size, gmv_to_date, ltv_to_date`` per first-order cohort.

    GMV is accumulated from the month of the first order to that of the latest
    order overall, months without orders included; orphans and repeated rows
    count. Orders are reduced to one row per customer and month before a window
    by customer finds the first month, so no customer fills a window.
    """
    orders = dated_orders(purchases)
    monthly = orders.groupBy("customer_id", month_start("order_date").alias("month")).agg(F.sum("gmv").alias("gmv"))
    tagged = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = tagged.groupBy("cohort_month", calendar_months_between("month", "cohort_month").alias("cohort_idx")).agg(
        F.sum("gmv").alias("gmv"), F.count(F.lit(1)).alias("buyers")
    )
    last = orders.agg(month_start(F.max("order_date"))).scalar()
    grid = cells.where("cohort_idx = 0").select(
        "cohort_month",
        F.col("buyers").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), calendar_months_between(last, "cohort_month"))).alias("cohort_idx"),
    )
    so_far = Window.partitionBy("cohort_month").orderBy("cohort_idx").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum("gmv").over(so_far), F.lit(0)).cast("decimal(22,2)")
    curve = grid.join(cells.drop("buyers"), ["cohort_month", "cohort_idx"], "left").withColumn("gmv_to_date", total)
    ltv = (F.col("gmv_to_date").cast("double") / F.col("cohort_size")).alias("ltv_to_date")
    return curve.select("cohort_month", F.col("cohort_idx").cast("int").alias("cohort_idx"), "cohort_size", "gmv_to_date", ltv)


def ltv_by_channel_scoped(scoped: Scoped) -> DataFrame:
    """``acq_channel, avg_ltv``: GMV per distinct buyer of the scope; repeated customer rows count each time.

    Orders are summed per customer before they meet the customer rows.
    """
    spent = scoped.per_customer_orders(F.sum("gmv").alias("gmv"))
    per_id = scoped.customers.groupBy("acq_channel", "customer_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_id.join(spent, "customer_id")
    return joined.groupBy("acq_channel").agg(
        _per_buyer(F.sum(F.col("gmv") * F.col("rows")), F.count(F.lit(1))).alias("avg_ltv")
    )


def session_engagement(web_sessions: DataFrame) -> DataFrame:
    """``month, channel, sessions, minutes`` over all session rows, channels exactly as stored."""
    return web_sessions.groupBy(month_start("session_date").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("decimal(18,2)").alias("minutes"),
    )
