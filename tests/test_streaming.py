"""Streaming jobs on made-up order files that arrive in two sittings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tenure.schema import PURCHASES
from tenure.sources.workspace import new_run_dir
from tenure.streaming import jobs

D = dt.date.fromisoformat

# Made-up orders; the second batch holds a late order for customer 1 dated
# before its first one, a repeated row and a row without a customer.
FIRST = [
    (1, 1, D("2024-03-10"), Decimal("10.00"), 0, "COD"),
    (2, 2, D("2024-03-20"), Decimal("20.00"), 5, "COD"),
    (3, 1, D("2024-05-02"), Decimal("30.00"), 0, "Prepaid"),
]
SECOND = [
    (4, 1, D("2024-01-15"), Decimal("5.00"), 0, "COD"),
    (4, 1, D("2024-01-15"), Decimal("5.00"), 0, "COD"),
    (5, None, D("2024-06-01"), Decimal("7.00"), None, None),
    (6, 3, D("2024-06-30"), None, 10, "COD"),
]


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, PURCHASES).coalesce(1).write.mode("append").parquet(folder)


def test_order_kpis_resume_without_double_counting(spark):
    run = new_run_dir(spark, "stream_test_kpis")
    _arrive(spark, f"{run}/source", FIRST)
    first = jobs.stream_order_kpis(spark, f"{run}/source", f"{run}/work").first()
    assert (first.orders, first.active_customers, float(first.gmv_total)) == (3, 2, 60.0)
    again = jobs.stream_order_kpis(spark, f"{run}/source", f"{run}/work").first()
    assert again == first
    _arrive(spark, f"{run}/source", SECOND)
    final = jobs.stream_order_kpis(spark, f"{run}/source", f"{run}/work").first()
    assert (final.orders, final.active_customers, float(final.gmv_total)) == (7, 3, 77.0)


def test_late_order_moves_first_order_cohort(spark):
    run = new_run_dir(spark, "stream_test_cohorts")
    _arrive(spark, f"{run}/source", FIRST)
    cells = {(str(r[0]), r[1]): r[2] for r in jobs.stream_first_order_cohorts(spark, f"{run}/source", f"{run}/work").collect()}
    assert cells == {("2024-03-01", 0): 2, ("2024-03-01", 2): 1}
    _arrive(spark, f"{run}/source", SECOND)
    cells = {(str(r[0]), r[1]): r[2] for r in jobs.stream_first_order_cohorts(spark, f"{run}/source", f"{run}/work").collect()}
    assert cells == {
        ("2024-01-01", 0): 1,
        ("2024-01-01", 2): 1,
        ("2024-01-01", 4): 1,
        ("2024-03-01", 0): 1,
        ("2024-06-01", 0): 1,
    }


def test_churn_labels_follow_the_latest_order(spark):
    run = new_run_dir(spark, "stream_test_labels")
    _arrive(spark, f"{run}/source", FIRST + SECOND)
    rows = {r.customer_id: r for r in jobs.stream_churn_labels(spark, f"{run}/source", f"{run}/work").collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].last_order_date == D("2024-05-02") and rows[1].as_of == D("2024-06-30")
    assert (rows[1].days_since_last_order, rows[1].churn_label) == (59, 0)
    assert (rows[2].days_since_last_order, rows[2].churn_label) == (102, 1)


def test_state_snapshots_keep_the_answer(spark):
    from tenure.streaming.state import current_state

    run = new_run_dir(spark, "stream_test_snapshots")
    for i, rows in enumerate([FIRST[:1], FIRST[1:], SECOND[:2], SECOND[2:]]):
        _arrive(spark, f"{run}/source", rows)
        jobs.stream_order_kpis(spark, f"{run}/source", f"{run}/work", max_files_per_trigger=1)
    plain = current_state(spark, f"{run}/work/state", ["customer_id"], jobs.ORDER_TOTALS, snapshot_every=10**6)
    snapped = current_state(spark, f"{run}/work/state", ["customer_id"], jobs.ORDER_TOTALS, snapshot_every=2)
    again = current_state(spark, f"{run}/work/state", ["customer_id"], jobs.ORDER_TOTALS, snapshot_every=2)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(plain) == rows(snapped) == rows(again)
    _arrive(spark, f"{run}/source", [(9, 2, D("2024-07-01"), Decimal("1.00"), 0, "COD")])
    final = jobs.stream_order_kpis(spark, f"{run}/source", f"{run}/work").first()
    assert (final.orders, final.active_customers, float(final.gmv_total)) == (8, 3, 78.0)
