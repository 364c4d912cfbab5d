"""The churn forecast tested on the past, for every month end at once.

One table holds what was known of each buyer on each day that matters, and whether
an order followed in time. All models are fitted together: a step of Newton's
method needs a few dozen sums per model, which one aggregation gives for all.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.operators.churn import dated_orders
from tenure.operators.forecast import FORECAST_FEATURES, HORIZON_DAYS
from tenure.schema import MIN_TRAIN_ROWS, SESSION_LOOKBACK_DAYS
from tenure.sources.workspace import cut_lineage

RESULT = "test_day date, customers bigint, churned bigint, expected_churned double, roc_auc double"
MOST_STEPS = 100
SMALLEST_STEP = 1e-7
SCORE_DIGITS = 6


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Last days of calendar months from ``first`` to ``last``, both included."""
    days = [first + _dt.timedelta(n) for n in range((last - first).days + 1)]
    return [d for d in days if (d + _dt.timedelta(1)).day == 1]


def snapshots(purchases: DataFrame, web_sessions: DataFrame, days: list[_dt.date], horizon: int) -> DataFrame:
    """``customer_id, day``, the forecast features and ``churned``, for every buyer with an order up to each of ``days``.

    churned is 1 when no order follows in the ``horizon`` days after ``day``. Orders are
    summed between neighbouring days first; running totals then go over at most one
    row per customer and day.
    """
    every = F.array(*[F.lit(d) for d in sorted(days)])
    # Orders after the last of the days only tell who came back.
    reached = F.coalesce(F.get(F.filter(every, lambda d: d >= F.col("order_date")), F.lit(0)), F.lit(_dt.date.max))
    sums = dated_orders(purchases).groupBy("customer_id", reached.alias("since")).agg(
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("gmv").alias("gmv"),
        F.sum("discount_pct").alias("discounts"),
        F.count("discount_pct").alias("discounted"),
    )
    own = Window.partitionBy("customer_id").orderBy("since")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(c).over(so_far).alias(c) for c in ("orders", "gmv", "discounts", "discounted")]
    states = sums.select("customer_id", "since", "last", *totals, F.lead("since").over(own).alias("until"), F.lead("first").over(own).alias("next"))
    holds = F.filter(every, lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    known = states.select("*", F.explode(holds).alias("day"))

    # A small calendar tells for which of the days a session is recent.
    recent = [(d - _dt.timedelta(n), d) for d in days for n in range(SESSION_LOOKBACK_DAYS + 1)]
    recent = F.broadcast(web_sessions.sparkSession.createDataFrame(recent, "session_date date, day date"))
    visits = web_sessions.join(recent, "session_date").groupBy("customer_id", "day").count()
    back = F.coalesce(F.col("next") <= F.date_add("day", horizon), F.lit(False))
    return known.join(visits, ["customer_id", "day"], "left").select(
        "customer_id",
        "day",
        F.datediff("day", "last").cast("double").alias("recency"),
        F.col("orders").cast("double").alias("frequency"),
        F.coalesce(F.col("gmv").cast("double"), F.lit(0.0)).alias("monetary"),
        F.coalesce(F.try_divide("discounts", "discounted").cast("double"), F.lit(0.0)).alias("avg_discount"),
        F.coalesce(F.col("count").cast("double"), F.lit(0.0)).alias("sessions_30"),
        F.when(back, 0).otherwise(1).alias("churned"),
    )


def with_score(rows: DataFrame, weights: dict[_dt.date, np.ndarray]) -> DataFrame:
    """Adds ``odds`` (their logarithm) and ``score``, by the weights of each row's ``test_day``: one per feature, then the intercept."""
    spark = rows.sparkSession
    table = spark.createDataFrame([(d, [float(v) for v in w]) for d, w in weights.items()], "test_day date, weights array<double>")
    terms = [F.col(c) * F.col("weights")[i] for i, c in enumerate(FORECAST_FEATURES)]
    odds = sum(terms, F.col("weights")[len(terms)])
    scored = rows.join(F.broadcast(table), "test_day").withColumn("odds", odds)
    return scored.withColumn("score", 1 / (1 + F.exp(-F.col("odds")))).drop("weights")


def fit_all(train: DataFrame, days: list[_dt.date]) -> dict[_dt.date, np.ndarray]:
    """Weights for each test day that minimize half their squares plus the summed log-loss, intercept free.

    ``train`` has test_day, churned and standardized features. A step that makes a
    model worse is halved, so every model reaches its only minimum.
    """
    size = len(FORECAST_FEATURES) + 1
    x = [*[F.col(c) for c in FORECAST_FEATURES], F.lit(1.0)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    spread = F.col("score") * (1 - F.col("score"))
    # The log-loss from the odds: a score rounds to 0 or 1 for accounts far from all others, and its logarithm would jump.
    wrong = F.when(F.col("churned") == 1, -F.col("odds")).otherwise(F.col("odds"))
    sums = [
        F.sum(F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))),
        *[F.sum((F.col("score") - F.col("churned")) * v) for v in x],
        *[F.sum(spread * x[i] * x[j]) for i, j in pairs],
    ]
    penalty = np.append(np.ones(size - 1), 0.0)
    best = {d: (np.inf, np.zeros(size)) for d in days}
    step = {d: np.zeros(size) for d in days}
    for _ in range(MOST_STEPS):
        trial = {d: best[d][1] + step[d] for d in step}
        for day, values in with_score(train, trial).groupBy("test_day").agg(F.array(*sums)).collect():
            w, values = trial[day], np.array(values)
            loss = values[0] + (penalty * w * w).sum() / 2
            if loss > best[day][0]:
                step[day] = step[day] / 2
            else:
                best[day] = loss, w
                curve = np.diag(penalty)
                for (i, j), v in zip(pairs, values[1 + size :]):
                    curve[i, j] += v
                    curve[j, i] = curve[i, j]
                step[day] = -np.linalg.lstsq(curve, values[1 : 1 + size] + penalty * w, rcond=None)[0]
            if np.abs(step[day]).max() < SMALLEST_STEP:
                del step[day]
        if not step:
            break
    return {d: w for d, (_, w) in best.items()}


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row per test day: customers, churned, expected_churned and roc_auc.

    Scores that agree in six decimals tie. So a day has at most a million different
    ones, and that is all a window over the day holds.
    """
    counted = scored.groupBy("test_day", F.round("score", SCORE_DIGITS).alias("level")).agg(
        F.sum("churned").alias("lost"), F.sum(1 - F.col("churned")).alias("stayed"), F.sum("score").alias("expected")
    )
    up_to = Window.partitionBy("test_day").orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.sum("stayed").over(up_to) - F.col("stayed") / 2
    days = counted.withColumn("won", F.col("lost") * below).groupBy("test_day").agg(
        F.sum("lost").alias("churned"), F.sum("stayed").alias("stayed"), F.sum("expected").alias("expected_churned"), F.sum("won").alias("won")
    )
    auc = F.try_divide("won", F.col("churned").cast("double") * F.col("stayed")).alias("roc_auc")
    return days.select("test_day", (F.col("churned") + F.col("stayed")).alias("customers"), "churned", "expected_churned", auc)


def churn_forecast_backtest(
    purchases: DataFrame, web_sessions: DataFrame, horizon: int = HORIZON_DAYS, min_rows: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """``test_day, customers, churned, expected_churned, roc_auc`` for each month end whose outcome is known.

    For each one a model learns from what was known ``horizon`` days earlier and from
    what buyers did up to the test day, then scores everyone as of the test day. No
    later row plays a part in a score. Month ends with fewer than ``min_rows`` buyers
    or only one outcome to learn from are left out.
    """
    spark, ahead = purchases.sparkSession, _dt.timedelta(horizon)
    first, last = dated_orders(purchases).agg(F.min("order_date"), F.max("order_date")).first()
    tests = month_ends(first, last - ahead) if first else []
    if not tests:
        return spark.createDataFrame([], RESULT)
    rows = cut_lineage(snapshots(purchases, web_sessions, sorted({*tests, *[d - ahead for d in tests]}), horizon))

    train = rows.withColumn("test_day", F.date_add("day", horizon)).where(F.col("test_day").isin(tests))
    facts = [F.count(F.lit(1)), F.count_distinct("churned"), *[f(c) for f in (F.avg, F.stddev_pop) for c in FORECAST_FEATURES]]
    scales = {}
    for day, count, classes, *values in train.groupBy("test_day").agg(*facts).collect():
        if count >= min_rows and classes == 2:
            mean, deviation = np.array(values, float).reshape(2, -1)
            scales[day] = mean, np.where(deviation > 0, deviation, np.inf)
    if not scales:
        return spark.createDataFrame([], RESULT)
    table = [(d, m.tolist(), (1 / s).tolist()) for d, (m, s) in scales.items()]
    table = F.broadcast(spark.createDataFrame(table, "test_day date, mean array<double>, factor array<double>"))
    scaled = [((F.col(c) - F.col("mean")[i]) * F.col("factor")[i]).alias(c) for i, c in enumerate(FORECAST_FEATURES)]
    fitted = fit_all(cut_lineage(train.join(table, "test_day").select("test_day", "churned", *scaled)), list(scales))

    # The same models for features as they are.
    weights = {}
    for day, (mean, deviation) in scales.items():
        slope = fitted[day][:-1] / deviation
        weights[day] = np.append(slope, fitted[day][-1] - slope @ mean)
    return ranking_quality(with_score(rows.withColumnRenamed("day", "test_day"), weights))
