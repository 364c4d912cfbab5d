"""The backtest of the churn forecast against single forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tenure.operators import backtest, forecast
from tenure.plans import churn
from tenure.schema import PURCHASES, WEB_SESSIONS
from tenure.sources.parquet import read_tables
from tests.fixtures import duck_over


def test_equals_forecasts_made_one_by_one(spark, small_dir):
    con = duck_over(small_dir)
    found = {r["test_day"]: r for r in churn.churn_forecast_backtest(spark, small_dir).collect()}
    latest = con.execute("SELECT max(order_date) FROM purchases WHERE customer_id IS NOT NULL").fetchone()[0]
    assert max(found) <= latest - dt.timedelta(61) and all((d + dt.timedelta(1)).day == 1 for d in found)
    tables = read_tables(spark, small_dir)
    days = sorted(found)
    for day in (days[0], days[len(days) // 2], days[-1]):
        scores = {r["customer_id"]: r["churn_score"] for r in forecast.churn_forecast(tables.purchases, tables.web_sessions, day).collect()}
        back = {r[0] for r in con.execute("SELECT customer_id FROM purchases WHERE order_date > $1 AND order_date <= $1 + 61", [day]).fetchall()}
        lost, stayed = [s for c, s in scores.items() if c not in back], [s for c, s in scores.items() if c in back]
        wins = sum((a > b) + (a == b) / 2 for a in lost for b in stayed)
        row = found[day]
        assert (row["customers"], row["churned"]) == (len(scores), len(lost))
        assert row["expected_churned"] == pytest.approx(sum(scores.values()), rel=1e-3)
        assert row["roc_auc"] == pytest.approx(wins / len(lost) / len(stayed), rel=1e-3)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], WEB_SESSIONS)
    few = [(i, i, dt.date(2024, 1 + i % 12, 1), None, None, None) for i in range(20)]
    assert backtest.churn_forecast_backtest(spark.createDataFrame(few, PURCHASES), none).count() == 0
    assert backtest.churn_forecast_backtest(spark.createDataFrame([], PURCHASES), none).count() == 0


def test_an_account_far_from_all_others_does_not_stop_the_fit(spark):
    # Made-up buyers: 1,000 ordinary ones, and one so far out that its score rounds to 1 although it stayed.
    points = [(1.0, 1)] * 450 + [(1.0, 0)] * 50 + [(-1.0, 0)] * 450 + [(-1.0, 1)] * 50 + [(60.0, 0)]
    day, names = dt.date(2024, 1, 31), forecast.FORECAST_FEATURES
    rows = [(day, churned, x, *[0.0] * (len(names) - 1)) for x, churned in points]
    train = spark.createDataFrame(rows, f"test_day date, churned int, {', '.join(f'{c} double' for c in names)}")
    slope, *others, intercept = backtest.fit_all(train, [day])[day]
    x, churned = np.array(points).T
    off = 1 / (1 + np.exp(-(slope * x + intercept))) - churned
    assert (off @ x + slope, off.sum(), *others) == pytest.approx([0] * (len(names) + 1), abs=1e-3)
