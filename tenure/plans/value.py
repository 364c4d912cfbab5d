"""Value jobs: RFM and session features, frequency and lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import attribution
from tenure.operators import value as ops
from tenure.operators.scope import apply_scope
from tenure.plans.scoping import SCOPE_CTES
from tenure.schema import Scope
from tenure.sources.parquet import read_tables

RFM_FEATURES_SQL = (
    "WITH "
    + SCOPE_CTES
    + """
SELECT customer_id,
       CAST((SELECT as_of FROM r) - max(order_date) AS INTEGER) AS recency,
       count(*) AS frequency,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(22,2)) AS monetary,
       avg(discount_pct) AS avg_discount
FROM so GROUP BY customer_id
"""
)

SESSION_FEATURES_SQL = (
    "WITH "
    + SCOPE_CTES
    + """
SELECT customer_id,
       count(*) FILTER (WHERE session_date >= (SELECT as_of FROM r) - 30) AS sessions_30,
       CAST(coalesce(sum(minutes), 0) AS DECIMAL(18,2)) AS minutes_30
FROM ss GROUP BY customer_id
"""
)

FREQUENCY_MONETARY_SQL = """
SELECT customer_id, count(order_id) AS frequency, CAST(sum(gmv) AS DECIMAL(22,2)) AS monetary
FROM purchases GROUP BY customer_id
"""

AVG_LTV_SQL = """
SELECT CAST(sum(gmv) AS DOUBLE) / nullif(CAST(count(DISTINCT customer_id) AS DOUBLE), 0) AS avg_ltv
FROM purchases
"""

LTV_BY_CHANNEL_SQL = """
SELECT c.acq_channel,
       CAST(sum(o.gmv) AS DOUBLE) / nullif(CAST(count(DISTINCT o.customer_id) AS DOUBLE), 0) AS avg_ltv
FROM purchases o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.acq_channel
"""

LTV_BY_CHANNEL_FILTERED_SQL = LTV_BY_CHANNEL_SQL + "ORDER BY avg_ltv DESC NULLS FIRST"

RFM_SCORES_SQL = (
    "WITH "
    + SCOPE_CTES
    + """,
rfm AS (
  SELECT customer_id, max(order_date) AS last_order, count(*) AS frequency, coalesce(sum(gmv), 0) AS monetary
  FROM so GROUP BY customer_id
),
worse AS (
  SELECT customer_id, count(*) OVER () AS n, rank() OVER (ORDER BY last_order) - 1 AS r,
         rank() OVER (ORDER BY frequency) - 1 AS f, rank() OVER (ORDER BY monetary) - 1 AS m
  FROM rfm
)
SELECT customer_id, CAST(1 + 5 * r // n AS INTEGER) AS r_score, CAST(1 + 5 * f // n AS INTEGER) AS f_score,
       CAST(1 + 5 * m // n AS INTEGER) AS m_score
FROM worse
"""
)

COHORT_LTV_CURVE_SQL = """
WITH o AS (SELECT *, date_trunc('month', order_date) AS m FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (
  SELECT *, unnest(range(CAST(date_diff('month', cohort_month, (SELECT max(m) FROM o)) AS BIGINT) + 1)) AS cohort_idx FROM s
)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, CAST(cohort_idx AS INTEGER) AS cohort_idx, cohort_size,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(22,2)) AS gmv_to_date, CAST(coalesce(sum(gmv), 0) AS DOUBLE) / cohort_size AS ltv_to_date
FROM g LEFT JOIN (SELECT * FROM o JOIN f USING (customer_id)) x
  ON x.cohort_month = g.cohort_month AND date_diff('month', g.cohort_month, x.m) <= cohort_idx
GROUP BY g.cohort_month, cohort_idx, cohort_size
"""

LTV_BY_CHANNEL_SCOPED_SQL = (
    "WITH "
    + SCOPE_CTES
    + """
SELECT sc.acq_channel, CAST(sum(so.gmv) AS DOUBLE) / count(DISTINCT sc.customer_id) AS avg_ltv
FROM so JOIN sc USING (customer_id) GROUP BY sc.acq_channel
"""
)

SESSION_ENGAGEMENT_SQL = """
SELECT CAST(date_trunc('month', session_date) AS DATE) AS month, channel, count(*) AS sessions,
       CAST(coalesce(sum(minutes), 0) AS DECIMAL(18,2)) AS minutes
FROM web_sessions GROUP BY 1, 2
"""

SESSION_ATTRIBUTION_SQL = """
WITH o AS (SELECT row_number() OVER () AS i, customer_id, order_date, gmv FROM purchases),
s AS (SELECT DISTINCT customer_id, session_date, channel FROM web_sessions WHERE channel IS NOT NULL),
d AS (
  SELECT i, max(session_date) AS day FROM o JOIN s USING (customer_id)
  WHERE session_date BETWEEN order_date - 30 AND order_date GROUP BY i
),
c AS (SELECT o.*, s.channel FROM o LEFT JOIN d USING (i) LEFT JOIN s ON s.customer_id = o.customer_id AND s.session_date = d.day),
p AS (SELECT *, count(*) OVER (PARTITION BY i) AS parts FROM c)
SELECT channel, sum(1 / parts) AS orders, coalesce(sum(CAST(gmv AS DOUBLE) / parts), 0) AS gmv FROM p GROUP BY channel
"""


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary and average discount per buyer in scope."""
    return ops.rfm_features(apply_scope(read_tables(spark, data_dir)))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent sessions and window minutes per customer in scope."""
    return ops.session_features(apply_scope(read_tables(spark, data_dir)))


def frequency_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and GMV per customer id over all orders."""
    return ops.frequency_monetary(read_tables(spark, data_dir).purchases)


def avg_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV per distinct buyer over all orders."""
    return ops.avg_ltv(read_tables(spark, data_dir).purchases)


def ltv_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV per distinct buyer by acquisition channel."""
    t = read_tables(spark, data_dir)
    return ops.ltv_by_channel(t.purchases, t.customers)


def ltv_by_channel_filtered(spark: SparkSession, data_dir: str, city_tier: str | None = None) -> DataFrame:
    """GMV per distinct buyer by channel for an optional tier, highest first."""
    t = read_tables(spark, data_dir)
    return ops.ltv_by_channel_filtered(t.purchases, t.customers, city_tier)


def approx_ltv_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV per estimated distinct buyer by acquisition channel."""
    t = read_tables(spark, data_dir)
    return ops.approx_ltv_by_channel(t.purchases, t.customers)


def rfm_scores(spark: SparkSession, data_dir: str, scope: Scope | None = None) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and monetary value against all buyers in scope."""
    return ops.rfm_scores(apply_scope(read_tables(spark, data_dir), scope))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV per buyer accumulated by month since the first order, per first-order cohort."""
    return ops.cohort_ltv_curve(read_tables(spark, data_dir).purchases)


def ltv_by_channel_scoped(spark: SparkSession, data_dir: str, scope: Scope | None = None) -> DataFrame:
    """GMV per distinct buyer by acquisition channel within a dashboard scope."""
    return ops.ltv_by_channel_scoped(apply_scope(read_tables(spark, data_dir), scope))


def session_engagement_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and minutes per session channel and month."""
    return ops.session_engagement(read_tables(spark, data_dir).web_sessions)


def session_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and GMV credited to the session channels that led to them."""
    t = read_tables(spark, data_dir)
    return attribution.session_attribution(t.purchases, t.web_sessions)
