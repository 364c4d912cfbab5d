"""Cohort and value jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tenure.plans import cohorts, value
from tests.compare import assert_same_rows

CASES = [
    (cohorts.cohort_by_signup, cohorts.COHORT_BY_SIGNUP_SQL),
    (cohorts.cohort_by_first_order, cohorts.COHORT_BY_FIRST_ORDER_SQL),
    (cohorts.cohort_index, cohorts.COHORT_INDEX_SQL),
    (cohorts.cohort_active_users, cohorts.COHORT_ACTIVE_USERS_SQL),
    (cohorts.cohort_size, cohorts.COHORT_SIZE_SQL),
    (cohorts.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    (cohorts.retention_matrix, cohorts.RETENTION_MATRIX_SQL),
    (cohorts.cohort_diagnostics, cohorts.COHORT_DIAGNOSTICS_SQL),
    (cohorts.first_order_cohorts, cohorts.FIRST_ORDER_COHORTS_SQL),
    (cohorts.first_order_cohorts_filtered, cohorts.FIRST_ORDER_COHORTS_FILTERED_SQL),
    (cohorts.signup_order_month_pivot, cohorts.SIGNUP_ORDER_MONTH_PIVOT_SQL),
    (value.rfm_features, value.RFM_FEATURES_SQL),
    (value.session_features, value.SESSION_FEATURES_SQL),
    (value.frequency_monetary, value.FREQUENCY_MONETARY_SQL),
    (value.avg_ltv, value.AVG_LTV_SQL),
    (value.ltv_by_channel, value.LTV_BY_CHANNEL_SQL),
    (value.ltv_by_channel_filtered, value.LTV_BY_CHANNEL_FILTERED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_first_order_cohort_estimates_are_close(spark, sf_dir, duck):
    est = {(r[0], r[1]): r[2] for r in cohorts.approx_first_order_cohorts(spark, sf_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck.execute(cohorts.FIRST_ORDER_COHORTS_SQL).fetchall()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_ltv_estimates_are_close(spark, sf_dir, duck):
    est = {r[0]: r[1] for r in value.approx_ltv_by_channel(spark, sf_dir).collect()}
    exact = {r[0]: r[1] for r in duck.execute(value.LTV_BY_CHANNEL_SQL).fetchall()}
    assert est.keys() == exact.keys()
    for key, v in exact.items():
        assert (est[key] is None) == (v is None)
        if v is not None:
            assert abs(est[key] - v) <= 0.03 * abs(v)
