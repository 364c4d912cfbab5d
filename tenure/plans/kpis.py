"""KPI jobs: headline numbers of the default scope, per segment and estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import kpi as ops
from tenure.operators.churn import label_customers
from tenure.operators.scope import apply_scope, resolve_window
from tenure.plans.scoping import SCOPE_CTES
from tenure.schema import Scope
from tenure.sources.parquet import read_tables

KPI_SUMMARY_SQL = (
    "WITH "
    + SCOPE_CTES
    + """
SELECT (SELECT count(DISTINCT customer_id) FROM sc) AS total_customers,
       (SELECT count(DISTINCT customer_id) FROM so) AS active_customers,
       CAST(coalesce((SELECT sum(gmv) FROM so), 0) AS DECIMAL(22,2)) AS gmv_total,
       coalesce((SELECT avg(churn_label) * 100.0 FROM lab), 0.0) AS churn_rate_pct
"""
)

TOTAL_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_id) AS total_customers FROM customers"

ACTIVE_CUSTOMERS_SQL = (
    "WITH " + SCOPE_CTES + "SELECT count(DISTINCT customer_id) AS active_customers FROM so"
)

GMV_TOTAL_SQL = (
    "WITH " + SCOPE_CTES + "SELECT CAST(coalesce(sum(gmv), 0) AS DECIMAL(22,2)) AS gmv_total FROM so"
)

CHURN_RATE_SQL = (
    "WITH " + SCOPE_CTES + "SELECT coalesce(avg(churn_label) * 100.0, 0.0) AS churn_rate_pct FROM lab"
)

KPI_BY_SEGMENT_SQL = (
    "WITH "
    + SCOPE_CTES
    + """,
wo AS (SELECT p.* FROM purchases p, w WHERE p.order_date BETWEEN w.s AND w.e),
seg AS (SELECT DISTINCT city_tier, acq_channel FROM sc),
member AS (SELECT DISTINCT city_tier, acq_channel, customer_id FROM sc),
roll AS (SELECT customer_id, max(order_date) AS last_order_date, sum(gmv) AS gmv FROM wo GROUP BY customer_id),
so_seg AS (
  SELECT m.city_tier, m.acq_channel, count(*) AS active_customers, sum(roll.gmv) AS gmv_total,
         least((SELECT e FROM w), max(roll.last_order_date)) AS as_of
  FROM member m JOIN roll USING (customer_id)
  GROUP BY m.city_tier, m.acq_channel
),
lab_seg AS (
  SELECT sc.city_tier, sc.acq_channel, sc.customer_id,
         CASE WHEN coalesce(coalesce(s.as_of, (SELECT e FROM w)) - roll.last_order_date, 9999) > 60
              THEN 1 ELSE 0 END AS churn_label
  FROM sc LEFT JOIN roll USING (customer_id)
  LEFT JOIN so_seg s ON s.city_tier IS NOT DISTINCT FROM sc.city_tier
                    AND s.acq_channel IS NOT DISTINCT FROM sc.acq_channel
)
SELECT l.city_tier, l.acq_channel,
       count(DISTINCT l.customer_id) AS total_customers,
       CAST(coalesce(max(s.active_customers), 0) AS BIGINT) AS active_customers,
       CAST(coalesce(max(s.gmv_total), 0) AS DECIMAL(22,2)) AS gmv_total,
       coalesce(avg(l.churn_label) * 100.0, 0.0) AS churn_rate_pct
FROM lab_seg l
LEFT JOIN so_seg s ON s.city_tier IS NOT DISTINCT FROM l.city_tier
                  AND s.acq_channel IS NOT DISTINCT FROM l.acq_channel
GROUP BY l.city_tier, l.acq_channel
"""
)


def kpi_summary(spark: SparkSession, data_dir: str, scope: Scope | None = None) -> DataFrame:
    """Headline KPIs of a scope; the default is the whole order range, all segments."""
    return ops.kpi_summary(apply_scope(read_tables(spark, data_dir), scope))


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of all segments."""
    return ops.total_customers(read_tables(spark, data_dir).customers)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers in the default scope."""
    return ops.active_customers(apply_scope(read_tables(spark, data_dir)))


def gmv_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV of the orders in the default scope."""
    return ops.gmv_total(apply_scope(read_tables(spark, data_dir)))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of scoped customer rows labelled churned."""
    return ops.churn_rate(label_customers(apply_scope(read_tables(spark, data_dir))))


def kpi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of every (city_tier, acq_channel) pair over the default window."""
    t = read_tables(spark, data_dir)
    start, end = resolve_window(t, Scope())
    return ops.kpi_by_segment(t.customers, t.purchases, start, end)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers in the default scope."""
    return ops.approx_active_customers(apply_scope(read_tables(spark, data_dir)))
