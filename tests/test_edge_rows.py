"""Hand-sized tables with worked-out answers: day 60 and 61, a NULL signup, a
customer without orders, a NULL discount, an orphan order and a session
after the window. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tenure.functions.dates import iso_date
from tenure.operators import cohorts, features, kpi, value
from tenure.operators.scope import apply_scope
from tenure.schema import CUSTOMERS, PURCHASES, WEB_SESSIONS, Scope, Tables

D = dt.date.fromisoformat

CUSTOMER_ROWS = [
    (1, D("2024-01-05"), "Tier-1", "Organic", "F", 25),
    (2, D("2024-01-20"), "Tier-2", "Ads", "M", 31),
    (3, D("2024-02-10"), "Tier-1", "Ads", "F", 40),
    (4, None, "Tier-3", "Referral", "M", 22),
    (5, D("2024-03-01"), "Tier-2", "Social", "F", 28),
    (6, D("2024-01-09"), None, "Organic", "M", 35),
]

ORDER_ROWS = [
    (101, 1, "2024-01-10", "100.00", 0, "COD"),
    (102, 1, "2024-01-25", "50.00", 10, "COD"),
    (103, 1, "2024-06-30", "150.00", 20, "Prepaid"),
    (104, 2, "2024-02-29", "200.00", 5, "COD"),
    (105, 2, "2024-05-01", "100.00", None, "Prepaid"),
    (106, 3, "2024-04-30", "80.00", 15, "COD"),
    (107, 4, "2024-03-31", "40.00", 0, "COD"),
    (108, 4, "2024-04-01", "60.00", 30, "Prepaid"),
    (109, 6, "2024-06-01", "20.00", 0, "COD"),
    (110, 99, "2024-03-15", "999.00", 0, "COD"),
]

SESSION_ROWS = [
    (1, "2024-05-30", "7.00", "App"),
    (1, "2024-05-31", "5.00", "App"),
    (1, "2024-06-30", "3.00", "Web"),
    (2, "2024-07-01", "9.00", "App"),
    (5, "2024-06-15", "2.50", "App"),
]

WINDOW = Scope(D("2024-01-10"), D("2024-06-30"))


@pytest.fixture(scope="module")
def tables(spark):
    from decimal import Decimal

    customers = spark.createDataFrame(
        [r + (None, None, None, None) for r in CUSTOMER_ROWS], CUSTOMERS
    )
    orders = spark.createDataFrame(
        [(o, c, D(d), Decimal(g), p, m) for o, c, d, g, p, m in ORDER_ROWS], PURCHASES
    )
    sessions = spark.createDataFrame(
        [(c, D(d), Decimal(m), ch) for c, d, m, ch in SESSION_ROWS], WEB_SESSIONS
    )
    return Tables(customers, orders, sessions)


def test_feature_rows(tables):
    rows = {r.customer_id: r for r in features.feature_table(apply_scope(tables, WINDOW)).collect()}
    expected = {
        1: (0, 0, 3, 300, 10.0, 2, 15.0),
        2: (60, 0, 2, 300, 5.0, 0, 0.0),
        3: (61, 1, 1, 80, 15.0, 0, 0.0),
        4: (90, 1, 2, 100, 15.0, 0, 0.0),
        5: (9999, 1, 0, 0, 0.0, 1, 2.5),
        6: (29, 0, 1, 20, 0.0, 0, 0.0),
    }
    for cid, (rec, label, freq, mon, disc, s30, m30) in expected.items():
        r = rows[cid]
        assert (r.recency, r.churn_label, r.frequency) == (rec, label, freq)
        assert (float(r.monetary), r.avg_discount, r.sessions_30, float(r.minutes_30)) == (mon, disc, s30, m30)


def test_retention_grid(tables):
    grid = cohorts.retention_matrix(cohorts.cohort_retention(apply_scope(tables, WINDOW)), range(6))
    got = {r.cohort_month: [r[f"m{k}"] for k in range(6)] for r in grid.collect()}
    assert got == {
        "2024-01": [1.0, 0.0, 0.0, 0.333, 0.0, 0.333],
        "2024-02": [1.0, 0.0, 0.0, 0.0, 0.0, 0.0],
        "2024-03": [1.0, 1.0, 0.0, 0.0, 0.0, 0.0],
    }


def test_kpis_with_and_without_segment_lists(tables):
    r = kpi.kpi_summary(apply_scope(tables, WINDOW)).first()
    assert (r.total_customers, r.active_customers, float(r.gmv_total), r.churn_rate_pct) == (6, 5, 800.0, 50.0)
    listed = Scope(WINDOW.start, WINDOW.end, tiers=("Tier-1", "Tier-2", "Tier-3"))
    r = kpi.kpi_summary(apply_scope(tables, listed)).first()
    assert (r.total_customers, r.active_customers, float(r.gmv_total), r.churn_rate_pct) == (5, 4, 780.0, 60.0)


def test_ltv_by_channel(tables):
    got = {r.acq_channel: r.avg_ltv for r in value.ltv_by_channel(tables.purchases, tables.customers).collect()}
    assert got == {"Ads": 190.0, "Organic": 160.0, "Referral": 100.0}


def test_orphan_order_in_first_order_cohorts(tables):
    all_orders = {(str(r[0]), r[1]): r[2] for r in cohorts.first_order_cohorts(tables.purchases).collect()}
    known = {
        (str(r[0]), r[1]): r[2]
        for r in cohorts.first_order_cohorts_filtered(tables.purchases, tables.customers).collect()
    }
    assert all_orders[("2024-03-01", 0)] == 2
    assert known[("2024-03-01", 0)] == 1


def test_too_few_rows_to_train(tables):
    scoped = apply_scope(tables, WINDOW)
    guard = features.training_guard(features.feature_table(scoped), scoped).first()
    assert (guard.n_rows, guard.n_classes, guard.has_orders, guard.trainable) == (6, 2, True, False)


def test_window_without_orders(tables):
    empty = Scope(D("2023-01-01"), D("2023-12-31"))
    scoped = apply_scope(tables, empty)
    r = kpi.kpi_summary(scoped).first()
    assert (r.total_customers, r.active_customers, float(r.gmv_total), r.churn_rate_pct) == (6, 0, 0.0, 100.0)
    assert cohorts.cohort_retention(scoped).count() == 0
    guard = features.training_guard(features.feature_table(scoped), scoped).first()
    assert (guard.has_orders, guard.trainable) == (False, False)
    rows = features.feature_table(scoped).collect()
    assert {(r.recency, r.churn_label, r.frequency) for r in rows} == {(9999, 1, 0)}


def test_missing_parquet_column_reads_as_null(spark, tmp_path):
    from tenure.sources.parquet import read_table

    spark.createDataFrame([(1, 2)], "order_id bigint, customer_id bigint").write.parquet(
        str(tmp_path / "purchases.parquet")
    )
    row = read_table(spark, str(tmp_path), "purchases").first()
    assert (row.order_id, row.customer_id, row.gmv, row.order_date) == (1, 2, None, None)


def test_recent_minutes_only(tables):
    scoped = apply_scope(tables, WINDOW)
    whole = {r.customer_id: float(r.minutes_30) for r in value.session_features(scoped).collect()}
    recent = {r.customer_id: float(r.minutes_30) for r in value.session_features(scoped, recent_minutes_only=True).collect()}
    assert whole[1] == 15.0 and recent[1] == 8.0


def test_signup_by_order_month_grid(tables):
    long = cohorts.signup_order_month_pivot(tables.purchases, tables.customers)
    months = [D("2024-01-01"), D("2024-02-01"), D("2024-03-01")]
    grid = {r.signup_month: [r[str(m)] for m in months] for r in cohorts.signup_order_month_grid(long, months).collect()}
    # Customers 1, 2 and 6 signed up in January; 1 ordered in January, 2 in February.
    assert grid[D("2024-01-01")] == [1, 1, None]
    # Customer 4 has no signup date and ordered in March and April.
    assert grid[None] == [None, None, 1]


def test_times_of_day_must_exist(spark):
    given = ["2024-01-05 23:59:59.5", "2024-01-05 7:05", "2024-01-05 24:00", "2024-01-05 99:99", "2024-01-05 10:00:60"]
    rows = spark.createDataFrame([(s,) for s in given], "s string").select(iso_date("s").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False]
