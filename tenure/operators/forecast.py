"""Churn forecast: behaviour up to a day against what buyers did after it.

Features are taken as of a cut-off day and see nothing later. A model trained
as of an earlier day, whose outcome is known, scores everyone as of the latest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.operators.churn import dated_orders
from tenure.operators.features import fit_scaler
from tenure.operators.model import fit_churn_model
from tenure.schema import CHURN_DAYS, MIN_TRAIN_ROWS, SESSION_LOOKBACK_DAYS
from tenure.sources.workspace import cut_lineage

FORECAST_FEATURES = ("recency", "frequency", "monetary", "avg_discount", "sessions_30")
HORIZON_DAYS = CHURN_DAYS + 1


def behaviour(purchases: DataFrame, web_sessions: DataFrame, days: dict[str, _dt.date]) -> DataFrame:
    """One row per buyer, with a struct of features for each of ``days`` under its name.

    A struct is NULL when the buyer had no order up to that day. recency is days
    since the latest order, frequency and monetary count orders and sum GMV,
    avg_discount is 0 without a known discount, sessions_30 counts sessions of
    the last 30 days. All days are served by one aggregation of the orders and one
    of the sessions, which are reduced per customer before they meet.
    """
    orders, visits = [], []
    for name, day in days.items():
        so_far = F.col("order_date") <= F.lit(day)
        orders += [
            F.max(F.when(so_far, F.col("order_date"))).alias(f"{name}_last"),
            F.count_if(so_far).alias(f"{name}_frequency"),
            F.sum(F.when(so_far, F.col("gmv"))).alias(f"{name}_monetary"),
            F.avg(F.when(so_far, F.col("discount_pct"))).alias(f"{name}_discount"),
        ]
        recent = F.col("session_date").between(F.date_sub(F.lit(day), SESSION_LOOKBACK_DAYS), F.lit(day))
        visits.append(F.count_if(recent).alias(f"{name}_sessions"))
    first_day = min(days.values()) - _dt.timedelta(SESSION_LOOKBACK_DAYS)
    sessions = web_sessions.where(F.col("session_date").between(F.lit(first_day), F.lit(max(days.values()))))
    buyers = dated_orders(purchases).groupBy("customer_id").agg(*orders)
    joined = buyers.join(sessions.groupBy("customer_id").agg(*visits), "customer_id", "left")

    def features(name: str, day: _dt.date) -> Column:
        known = F.struct(
            F.datediff(F.lit(day), F.col(f"{name}_last")).cast("int").alias("recency"),
            F.col(f"{name}_frequency").cast("bigint").alias("frequency"),
            F.coalesce(F.col(f"{name}_monetary"), F.lit(0)).cast("decimal(22,2)").alias("monetary"),
            F.coalesce(F.col(f"{name}_discount"), F.lit(0.0)).cast("double").alias("avg_discount"),
            F.coalesce(F.col(f"{name}_sessions"), F.lit(0)).cast("bigint").alias("sessions_30"),
        )
        return F.when(F.col(f"{name}_last").isNotNull(), known).alias(name)

    return joined.select("customer_id", *[features(n, d) for n, d in days.items()])


def training_rows(purchases: DataFrame, web_sessions: DataFrame, cutoff: _dt.date, until: _dt.date) -> DataFrame:
    """Features of every buyer as of ``cutoff``, and ``churn_label``: 1 without an order after it, up to ``until``."""
    later = F.col("order_date").between(F.date_add(F.lit(cutoff), 1), F.lit(until))
    returned = dated_orders(purchases).where(later).select("customer_id").distinct().withColumn("_back", F.lit(True))
    rows = behaviour(purchases, web_sessions, {"before": cutoff}).where("before is not null")
    label = F.when(F.col("_back").isNull(), 1).otherwise(0).alias("churn_label")
    return rows.join(returned, "customer_id", "left").select("customer_id", "before.*", label)


def churn_forecast(
    purchases: DataFrame,
    web_sessions: DataFrame,
    as_of: _dt.date | None = None,
    horizon: int = HORIZON_DAYS,
    min_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Chance of no order in the ``horizon`` days after ``as_of``, for every buyer known then.

    ``as_of`` defaults to the latest order date; rows dated later are not read. The
    model is trained on features as of ``horizon`` days before, with what the
    buyers did since as the label. Returns customer_id, the features and
    churn_score; no rows when fewer than ``min_rows`` buyers or only one outcome
    are there to learn from.
    """
    as_of = as_of or dated_orders(purchases).agg(F.max("order_date")).first()[0] or _dt.date.today()
    known = purchases.where(F.col("order_date") <= F.lit(as_of))
    train = cut_lineage(training_rows(known, web_sessions, as_of - _dt.timedelta(horizon), as_of))
    now = behaviour(known, web_sessions, {"now": as_of}).select("customer_id", "now.*")
    counts = train.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("churn_label").alias("classes")).first()
    if counts["rows"] < min_rows or counts["classes"] < 2:
        return now.withColumn("churn_score", F.lit(0.0)).limit(0)

    scaler = fit_scaler(train, FORECAST_FEATURES)
    scaled = {f"z_{c}": (F.col(c).cast("double") - m) / F.lit(d) if d > 0 else F.lit(0.0) for c, (m, d) in scaler.items()}
    model = fit_churn_model(train.withColumns(scaled), list(scaled))
    return now.withColumns(scaled).withColumn("churn_score", model.probability()).drop(*scaled)
