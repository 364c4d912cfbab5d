"""Scores, value curves, churn movement and the forecast against SQL and plain versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.operators import forecast, movement
from tenure.operators.scope import apply_scope
from tenure.operators.value import cohort_ltv_curve, rfm_scores, values_at_ranks
from tenure.plans import churn, value
from tenure.schema import CUSTOMERS, PURCHASES, WEB_SESSIONS, Tables
from tests.compare import assert_same_rows
from tests.fixtures import duck_over

CASES = [
    (value.rfm_scores, value.RFM_SCORES_SQL),
    (value.cohort_ltv_curve, value.COHORT_LTV_CURVE_SQL),
    (value.ltv_by_channel_scoped, value.LTV_BY_CHANNEL_SCOPED_SQL),
    (value.session_engagement_by_channel, value.SESSION_ENGAGEMENT_SQL),
    (churn.churn_movement_by_month, churn.CHURN_MOVEMENT_SQL),
    (churn.churn_by_segment_trend, churn.CHURN_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duck_over(small_dir), sql)


def made_orders(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    return [(i, c, d and dt.date.fromisoformat(d), Decimal("10.00"), 0, "COD") for i, (c, d) in enumerate(rows)]


def test_movement_balances_over_gaps(spark):
    # One buyer comes back after a gap without any order, one orders on the 60th day before a month end.
    rows = [(1, "2023-01-31"), (1, "2023-01-31"), (2, "2023-03-01"), (1, "2023-09-15"), (3, "2023-08-01"), (None, "2024-01-01"), (4, None)]
    found = movement.churn_movement(spark.createDataFrame(made_orders(rows), PURCHASES)).orderBy("month_end").collect()
    assert [r["month_end"].month for r in found] == list(range(1, 10))
    assert [r["active"] for r in found] == [1, 1, 2, 1, 0, 0, 0, 1, 2]
    before = 0
    for r in found:
        before += r["first_time"] + r["returned"] - r["churned"]
        assert r["active"] == before
    assert found[-1]["returned"] == 1 and sum(r["first_time"] for r in found) == 3
    assert movement.churn_movement(spark.createDataFrame([], PURCHASES)).count() == 0


def test_curve_fills_months_and_adds_up(spark):
    rows = [(1, "2023-01-05"), (1, "2023-04-05"), (2, "2023-01-09"), (3, "2023-04-01"), (3, "2023-04-01")]
    found = cohort_ltv_curve(spark.createDataFrame(made_orders(rows), PURCHASES)).orderBy("cohort_month", "cohort_idx").collect()
    assert [(r["cohort_idx"], int(r["gmv_to_date"]), r["ltv_to_date"]) for r in found] == [
        (0, 20, 10.0), (1, 20, 10.0), (2, 20, 10.0), (3, 30, 15.0), (0, 20, 20.0),
    ]
    assert cohort_ltv_curve(spark.createDataFrame([], PURCHASES)).count() == 0


def test_scores_need_no_window_over_all_buyers(spark, small_dir):
    plan = value.rfm_scores(spark, small_dir)._jdf.queryExecution().toString()
    assert "Window" not in plan
    empty = Tables(*[spark.createDataFrame([], s) for s in (CUSTOMERS, PURCHASES, WEB_SESSIONS)])
    assert rfm_scores(apply_scope(empty)).count() == 0


def test_ranks_are_exact_with_ties(spark):
    rng = random.Random(7)
    data = {"a": [rng.randrange(9) for _ in range(500)], "b": [rng.randrange(10**6) for _ in range(500)]}
    df = spark.createDataFrame([(m, v) for m, x in data.items() for v in x], "metric string, value long")
    ranks = [1, 2, 100, 250, 499, 500]
    assert values_at_ranks(df, ranks) == {m: [sorted(x)[r - 1] for r in ranks] for m, x in data.items()}


def exact_scores(train: list, now: list) -> dict:
    """The minimum of half the squared weights plus the summed log-loss, by Newton's method."""
    x, y = np.array([[float(v) for v in r[1:6]] for r in train]), np.array([r[6] for r in train], float)
    mean, dev = x.mean(axis=0), x.std(axis=0)
    scaled = lambda v: np.append(np.where(dev > 0, (v - mean) / np.where(dev > 0, dev, 1), 0), np.ones((len(v), 1)), axis=1)
    x, w = scaled(x), np.zeros(6)
    penalty = np.diag([1.0] * 5 + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    p = 1 / (1 + np.exp(-scaled(np.array([[float(v) for v in r[1:6]] for r in now])) @ w))
    return {r[0]: s for r, s in zip(now, p)}


def test_forecast_equals_an_exact_solver(spark, small_dir):
    con = duck_over(small_dir)
    latest = con.execute("SELECT max(order_date) FROM purchases WHERE customer_id IS NOT NULL").fetchone()[0]
    features = """
        SELECT customer_id, CAST($1 AS DATE) - max(order_date), count(*), coalesce(sum(gmv), 0), coalesce(avg(discount_pct), 0),
               (SELECT count(*) FROM web_sessions s WHERE s.customer_id = p.customer_id AND session_date BETWEEN CAST($1 AS DATE) - 30 AND $1),
               CAST(customer_id NOT IN (SELECT customer_id FROM purchases WHERE order_date > $1 AND customer_id IS NOT NULL) AS INTEGER)
        FROM purchases p WHERE customer_id IS NOT NULL AND order_date <= $1 GROUP BY customer_id"""
    train, now = (con.execute(features, [d]).fetchall() for d in (latest - dt.timedelta(61), latest))
    wanted = exact_scores(train, now)
    found = churn.churn_forecast(spark, small_dir).collect()
    assert {r["customer_id"] for r in found} == wanted.keys()
    assert all(abs(r["churn_score"] - wanted[r["customer_id"]]) <= 0.01 * wanted[r["customer_id"]] for r in found)
    facts = {r[0]: tuple(map(float, r[1:6])) for r in now}
    assert all(np.allclose([float(v) for v in r[1:6]], facts[r["customer_id"]]) for r in found)


def test_later_rows_cannot_change_training_features(spark, small_dir):
    orders, sessions = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("purchases", "web_sessions"))
    cutoff, until = dt.date(2024, 10, 1), dt.date(2024, 12, 1)
    first = forecast.training_rows(orders, sessions, cutoff, until)
    later = orders.withColumns({"order_date": F.date_add(F.lit(until), 1), "gmv": F.lit(9).cast("decimal(12,2)")})
    later_sessions = sessions.withColumn("session_date", F.date_add(F.lit(cutoff), 1))
    again = forecast.training_rows(orders.union(later), sessions.union(later_sessions), cutoff, until)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_forecast_without_enough_to_learn_from(spark):
    few = spark.createDataFrame(made_orders([(1, "2024-01-01"), (2, "2024-05-01")]), PURCHASES)
    none = spark.createDataFrame([], WEB_SESSIONS)
    assert forecast.churn_forecast(few, none).count() == 0
    assert forecast.churn_forecast(few.limit(0), none).count() == 0
