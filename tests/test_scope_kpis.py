"""Scope, churn-label and KPI jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tenure.plans import kpis, scoping
from tests.compare import assert_same_rows

CASES = [
    (scoping.default_window, scoping.DEFAULT_WINDOW_SQL),
    (scoping.segment_values, scoping.SEGMENT_VALUES_SQL),
    (scoping.filter_segments, scoping.FILTER_SEGMENTS_SQL),
    (scoping.filter_window, scoping.FILTER_WINDOW_SQL),
    (scoping.filter_optional, scoping.FILTER_OPTIONAL_SQL),
    (scoping.align_to_customers, scoping.ALIGN_TO_CUSTOMERS_SQL),
    (scoping.reference_date, scoping.REFERENCE_DATE_SQL),
    (scoping.attach_last_order, scoping.ATTACH_LAST_ORDER_SQL),
    (scoping.days_since_last, scoping.DAYS_SINCE_LAST_SQL),
    (scoping.churn_label, scoping.CHURN_LABEL_SQL),
    (scoping.backfill_signup, scoping.BACKFILL_SIGNUP_SQL),
    (kpis.kpi_summary, kpis.KPI_SUMMARY_SQL),
    (kpis.total_customers, kpis.TOTAL_CUSTOMERS_SQL),
    (kpis.active_customers, kpis.ACTIVE_CUSTOMERS_SQL),
    (kpis.gmv_total, kpis.GMV_TOTAL_SQL),
    (kpis.churn_rate, kpis.CHURN_RATE_SQL),
    (kpis.kpi_by_segment, kpis.KPI_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
