"""Waits, attribution, constraints and merged exports against SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from tenure.operators.attribution import session_attribution
from tenure.operators.repurchase import repurchase_curve
from tenure.plans import quality, value
from tenure.schema import CUSTOMERS, PURCHASES, WEB_SESSIONS, Tables
from tenure.sources.parquet import read_tables
from tenure.sources.workspace import new_run_dir
from tests.compare import spark_rows


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def orders(spark, rows):
    return spark.createDataFrame([(i, c, d, g, 0, "COD") for i, (c, d, g) in enumerate(rows)], PURCHASES)


def test_open_waits_are_not_lost_buyers(spark):
    ten = Decimal("10.00")
    rows = [(1, day(0), ten), (1, day(0), ten), (1, day(2), ten), (2, day(0), ten), (3, day(4), ten), (None, day(9), ten), (4, None, ten)]
    found = [tuple(r) for r in repurchase_curve(orders(spark, rows)).orderBy("days").collect()]
    assert found == [(1, 3, 0, 1.0), (2, 3, 1, pytest.approx(2 / 3)), (3, 1, 0, pytest.approx(2 / 3)), (4, 1, 0, pytest.approx(2 / 3))]
    assert repurchase_curve(orders(spark, rows[:1])).count() == 0
    assert repurchase_curve(orders(spark, [])).count() == 0


def test_every_order_is_credited_once(spark):
    nine = Decimal("9.00")
    rows = [(1, day(5), nine), (1, day(5), nine), (1, day(40), nine), (1, day(3), None), (2, day(5), nine), (None, day(5), nine), (1, None, nine)]
    visits = [(1, day(5), "App"), (1, day(5), "App"), (1, day(5), "Web"), (1, day(5), None), (1, day(3), "app "), (2, day(6), "App"), (None, day(5), "Web")]
    sessions = spark.createDataFrame([(c, d, None, s) for c, d, s in visits], WEB_SESSIONS)
    found = {r["channel"]: (r["orders"], r["gmv"]) for r in session_attribution(orders(spark, rows), sessions).collect()}
    assert found == {"App": (1.0, 9.0), "Web": (1.0, 9.0), "app ": (1.0, 0.0), None: (4.0, 36.0)}
    assert session_attribution(orders(spark, []), sessions).count() == 0


def test_a_visit_counts_for_thirty_days_wherever_they_start(spark):
    one = Decimal("1.00")
    for start in (0, 7, 16, 25, 30, -20000):
        rows = [(1, day(start + n), one) for n in (0, 1, 30, 31)] + [(2, day(start + 30), one)]
        visits = [(1, day(start), "App"), (2, day(start + 1), "Web"), (2, day(start), "App")]
        sessions = spark.createDataFrame([(c, d, None, s) for c, d, s in visits], WEB_SESSIONS)
        found = {r["channel"]: r["orders"] for r in session_attribution(orders(spark, rows), sessions).collect()}
        assert found == {"App": 3.0, "Web": 1.0, None: 1.0}


def test_constraints_hold_and_keep_their_own_results(spark, small_dir):
    tables, folder = read_tables(spark, small_dir), new_run_dir(spark, "constraints_test")
    good = quality.settle_constraints(spark, tables, f"{folder}/1")
    again = quality.settle_constraints(spark, good, f"{folder}/2")
    for name in ("customers", "purchases", "web_sessions"):
        assert spark_rows(getattr(again, name)) == spark_rows(getattr(good, name))
        written = spark.read.parquet(f"{folder}/1/{name}")
        assert written.where("not accepted").count() > 0
        stored = getattr(tables, name)
        assert written.count() == (stored if name == "web_sessions" else stored.distinct()).count()
    empty = Tables(*[spark.createDataFrame([], s) for s in (CUSTOMERS, PURCHASES, WEB_SESSIONS)])
    assert quality.settle_constraints(spark, empty, f"{folder}/3").purchases.count() == 0
