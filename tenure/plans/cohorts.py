"""Cohort jobs: signup cohorts of the dashboard grid and the cohort cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import cohorts as ops
from tenure.operators.scope import apply_scope
from tenure.plans.scoping import SCOPE_CTES, SIGNUP_CTES
from tenure.sources.parquet import read_tables

# Tagged orders of the default scope, with the customer's first scoped order.
_TAGGED = (
    "WITH "
    + SCOPE_CTES
    + SIGNUP_CTES
    + """,
tg AS (
  SELECT so.customer_id, so.order_date, bs.signup_date
  FROM so JOIN bs USING (customer_id)
  WHERE so.customer_id IS NOT NULL AND so.order_date IS NOT NULL
),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM tg GROUP BY customer_id),
ci AS (
  SELECT tg.customer_id,
         strftime(tg.order_date, '%Y-%m') AS order_month,
         CASE WHEN (SELECT count(signup_date) FROM tg) > 0 THEN strftime(tg.signup_date, '%Y-%m')
              ELSE strftime(f.first_order_date, '%Y-%m') END AS cohort_month,
         strftime(f.first_order_date, '%Y-%m') AS first_month,
         CAST((year(tg.order_date) * 12 + month(tg.order_date))
              - (year(f.first_order_date) * 12 + month(f.first_order_date)) AS INTEGER) AS cohort_idx
  FROM tg JOIN f USING (customer_id)
),
cau AS (
  SELECT cohort_month, cohort_idx, count(DISTINCT customer_id) AS active_users
  FROM ci GROUP BY cohort_month, cohort_idx
),
csz AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM ci GROUP BY cohort_month),
ret AS (
  SELECT cau.cohort_month, cau.cohort_idx, cau.active_users, csz.cohort_size,
         CAST(cau.active_users AS DOUBLE) / nullif(csz.cohort_size, 0) AS retention_rate
  FROM cau JOIN csz ON cau.cohort_month IS NOT DISTINCT FROM csz.cohort_month
)
"""
)

COHORT_BY_SIGNUP_SQL = _TAGGED + "SELECT customer_id, order_month, cohort_month FROM ci"

COHORT_BY_FIRST_ORDER_SQL = _TAGGED + "SELECT customer_id, order_month, first_month AS cohort_month FROM ci"

COHORT_INDEX_SQL = _TAGGED + "SELECT customer_id, order_month, cohort_month, cohort_idx FROM ci"

COHORT_ACTIVE_USERS_SQL = _TAGGED + "SELECT * FROM cau"

COHORT_SIZE_SQL = _TAGGED + "SELECT * FROM csz"

COHORT_RETENTION_SQL = _TAGGED + "SELECT * FROM ret"

RETENTION_MATRIX_SQL = (
    _TAGGED
    + "SELECT cohort_month, "
    + ", ".join(
        f"coalesce(max(CASE WHEN cohort_idx = {k} THEN round_even(retention_rate * 1000, 0) / 1000 END), 0.0) AS m{k}"
        for k in ops.DEFAULT_GRID_INDICES
    )
    + " FROM ret GROUP BY cohort_month"
)

COHORT_DIAGNOSTICS_SQL = (
    _TAGGED
    + """
SELECT (SELECT count(*) FROM so WHERE customer_id IS NOT NULL AND order_date IS NOT NULL) AS order_rows,
       (SELECT count(DISTINCT customer_id) FROM sc) AS customers,
       (SELECT count(*) FROM (SELECT DISTINCT cohort_month FROM ret)) AS cohort_months,
       (SELECT max(cohort_idx) FROM ret) AS max_index
"""
)

# First-order cells from orders alone: o holds the orders to use.
_FIRST_ORDER_CELLS = """
om AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM o
       WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(order_month) AS cohort_month FROM om GROUP BY customer_id)
SELECT f.cohort_month,
       CAST((year(om.order_month) * 12 + month(om.order_month))
            - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS cohort_idx,
       count(DISTINCT om.customer_id) AS active_users
FROM om JOIN f USING (customer_id)
GROUP BY 1, 2
"""

FIRST_ORDER_COHORTS_SQL = "WITH o AS (SELECT * FROM purchases)," + _FIRST_ORDER_CELLS

FIRST_ORDER_COHORTS_FILTERED_SQL = (
    "WITH o AS (SELECT * FROM purchases WHERE customer_id IN (SELECT customer_id FROM customers)),"
    + _FIRST_ORDER_CELLS
)

SIGNUP_ORDER_MONTH_PIVOT_SQL = """
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month,
       CAST(date_trunc('month', p.order_date) AS DATE) AS order_month,
       count(DISTINCT p.customer_id) AS buyers
FROM purchases p JOIN customers c ON c.customer_id = p.customer_id
GROUP BY 1, 2
"""


def _scoped(spark: SparkSession, data_dir: str):
    return apply_scope(read_tables(spark, data_dir))


def cohort_by_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped orders tagged with order month and backfilled signup month."""
    return ops.cohort_by_signup(_scoped(spark, data_dir))


def cohort_by_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped orders tagged with order month and first scoped order month."""
    return ops.cohort_by_first_order(_scoped(spark, data_dir))


def cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup-tagged orders with calendar months since the first scoped order."""
    return ops.cohort_index(_scoped(spark, data_dir))


def cohort_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per signup cohort and month index."""
    return ops.cohort_active_users(_scoped(spark, data_dir))


def cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per signup cohort."""
    return ops.cohort_size(_scoped(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention rate per signup cohort and month index."""
    return ops.cohort_retention(_scoped(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide retention grid, months 0 to 23."""
    return ops.retention_matrix(ops.cohort_retention(_scoped(spark, data_dir)))


def cohort_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the cohort grid."""
    scoped = _scoped(spark, data_dir)
    return ops.cohort_diagnostics(scoped, ops.cohort_retention(scoped))


def first_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers by first-order month and index, from all purchases."""
    return ops.first_order_cohorts(read_tables(spark, data_dir).purchases)


def first_order_cohorts_filtered(
    spark: SparkSession, data_dir: str, city_tier: str | None = None, acq_channel: str | None = None
) -> DataFrame:
    """First-order cohorts over orders of known customers matching the filters."""
    t = read_tables(spark, data_dir)
    return ops.first_order_cohorts_filtered(t.purchases, t.customers, city_tier, acq_channel)


def approx_first_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order cells with estimated buyer counts."""
    return ops.approx_first_order_cohorts(read_tables(spark, data_dir).purchases)


def signup_order_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers by signup month and calendar order month, long form."""
    t = read_tables(spark, data_dir)
    return ops.signup_order_month_pivot(t.purchases, t.customers)
