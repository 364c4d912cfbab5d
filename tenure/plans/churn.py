"""Churn jobs: the batch labeller, the two warehouse backfills and churn trends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import churn as ops
from tenure.operators import backtest, forecast, movement, repurchase
from tenure.schema import Tables
from tenure.sources import catalog
from tenure.sources.csv_files import read_csv_dir, write_csv_tables
from tenure.sources.parquet import read_tables
from tenure.sources.workspace import new_run_dir

CHURN_SNAPSHOT_SQL = """
WITH g AS (SELECT max(order_date) AS as_of FROM purchases),
l AS (
  SELECT customer_id, max(order_date) AS last_order_date FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.signup_date, c.city_tier, c.acq_channel, c.gender, c.age,
       l.last_order_date,
       CAST(coalesce(g.as_of - l.last_order_date, 9999) AS INTEGER) AS days_since_last_order,
       CASE WHEN coalesce(g.as_of - l.last_order_date, 9999) > 60 THEN 1 ELSE 0 END AS churn_label,
       g.as_of AS reference_date
FROM customers c LEFT JOIN l ON l.customer_id = c.customer_id, g
"""

WAREHOUSE_REBUILD_BACKFILL_SQL = CHURN_SNAPSHOT_SQL

WAREHOUSE_UPDATE_BACKFILL_SQL = """
WITH g AS (SELECT max(order_date) AS latest FROM purchases),
l AS (
  SELECT customer_id, max(order_date) AS new_last FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
),
u AS (
  SELECT c.*, coalesce(l.new_last, c.last_order_date) AS last2,
         coalesce(c.reference_date, g.latest) AS d
  FROM customers c LEFT JOIN l ON l.customer_id = c.customer_id, g
)
SELECT customer_id, signup_date, city_tier, acq_channel, gender, age,
       last2 AS last_order_date,
       CAST(CASE WHEN last2 IS NOT NULL THEN d - last2 ELSE days_since_last_order END AS INTEGER)
         AS days_since_last_order,
       CAST(CASE WHEN last2 IS NOT NULL THEN (CASE WHEN d - last2 > 60 THEN 1 ELSE 0 END)
                 ELSE churn_label END AS INTEGER) AS churn_label,
       reference_date
FROM u
"""

MONTHLY_CHURN_RATE_SQL = """
SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month,
       avg(CASE WHEN churn_label = 1 THEN 1.0 ELSE 0.0 END) AS churn_rate
FROM customers GROUP BY 1
"""

MONTHLY_CHURN_RATE_FILTERED_SQL = MONTHLY_CHURN_RATE_SQL

MONTHLY_CHURN_BACKTEST_SQL = """
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM purchases),
m AS (
  SELECT CAST(last_day(CAST(g AS DATE)) AS DATE) AS month_end
  FROM b, generate_series(CAST(date_trunc('month', b.lo) AS TIMESTAMP),
                          CAST(date_trunc('month', b.hi) AS TIMESTAMP), INTERVAL 1 MONTH) t(g)
  WHERE b.lo IS NOT NULL
),
c AS (
  SELECT customer_id, min(signup_date) AS signup_date FROM customers
  WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY customer_id
),
per AS (
  SELECT m.month_end, c.customer_id,
         (SELECT max(p.order_date) FROM purchases p
          WHERE p.customer_id = c.customer_id AND p.order_date <= m.month_end) AS last_order
  FROM m JOIN c ON c.signup_date <= m.month_end
)
SELECT m.month_end,
       count(per.customer_id) AS customers,
       count(per.customer_id) FILTER (WHERE per.last_order IS NULL OR per.month_end - per.last_order > 60)
         AS churned,
       CAST(count(per.customer_id) FILTER (WHERE per.last_order IS NULL OR per.month_end - per.last_order > 60)
            AS DOUBLE) / nullif(count(per.customer_id), 0) AS churn_rate
FROM m LEFT JOIN per ON per.month_end = m.month_end
GROUP BY m.month_end
"""

CHURN_MOVEMENT_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
m AS (
  SELECT last_day(CAST(g AS DATE)) AS month_end, last_day(CAST(g - INTERVAL 1 MONTH AS DATE)) AS before
  FROM (SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS g FROM o)
),
b AS (
  SELECT month_end, customer_id,
         coalesce(bool_or(order_date <= month_end AND month_end - order_date <= 60), false) AS now_active,
         coalesce(bool_or(order_date <= before AND before - order_date <= 60), false) AS was_active,
         bool_or(order_date > before AND order_date <= month_end) AS ordered, min(order_date) > before AS is_new
  FROM m, o GROUP BY month_end, before, customer_id
)
SELECT month_end, count(*) FILTER (WHERE now_active) AS active, count(*) FILTER (WHERE ordered AND is_new) AS first_time,
       count(*) FILTER (WHERE ordered AND NOT is_new AND NOT was_active) AS returned,
       count(*) FILTER (WHERE was_active AND NOT now_active) AS churned
FROM b GROUP BY month_end
"""

CHURN_BY_SEGMENT_SQL = """
WITH m AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS DATE))
    AS month_end FROM purchases
),
c AS (
  SELECT DISTINCT month_end, city_tier, acq_channel, customer_id FROM m, customers
  WHERE customer_id IS NOT NULL AND signup_date <= month_end
),
a AS (SELECT DISTINCT month_end, customer_id FROM m, purchases WHERE order_date <= month_end AND month_end - order_date <= 60)
SELECT month_end, city_tier, acq_channel, count(*) AS customers, count(*) FILTER (WHERE a.customer_id IS NULL) AS churned,
       count(*) FILTER (WHERE a.customer_id IS NULL) / CAST(count(*) AS DOUBLE) AS churn_rate
FROM c LEFT JOIN a USING (month_end, customer_id) GROUP BY month_end, city_tier, acq_channel
"""

REPURCHASE_CURVE_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS following FROM o),
w AS (SELECT coalesce(following, (SELECT max(order_date) FROM o)) - order_date AS length, following IS NOT NULL AS back FROM n),
c AS (
  SELECT d.days, count(*) AS waiting, count(*) FILTER (WHERE length = d.days AND back) AS reordered
  FROM (SELECT unnest(range(1, (SELECT max(length) FROM w) + 1)) AS days) d JOIN w ON length >= d.days GROUP BY 1
)
SELECT CAST(days AS INTEGER) AS days, waiting, reordered, product(1 - reordered / waiting) OVER (ORDER BY days) AS share_waiting FROM c
"""


def label_and_export(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """The batch labeller: label every customer, then write the three tables as CSV.

    Returns the labelled customers as read back from the written files.
    """
    labelled = ops.churn_snapshot(tables.customers, tables.purchases)
    write_csv_tables(spark, Tables(labelled, tables.purchases, tables.web_sessions), folder)
    return read_csv_dir(spark, folder).customers


def churn_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every customer as of the latest order and hand the tables off as CSV."""
    return label_and_export(spark, read_tables(spark, data_dir), new_run_dir(spark, "churn_snapshot"))


def _bootstrap_database(spark: SparkSession, job: str) -> str:
    database = f"tenure_{job}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{new_run_dir(spark, job)}'")
    return database


def warehouse_update(spark: SparkSession, tables: Tables, database: str) -> DataFrame:
    """Bootstrap on the update path: typed tables if absent, load the empty ones, refresh customers.

    The refreshed customers are written as a new version of the table.
    """
    catalog.create_tables(spark, database)
    catalog.load_tables(tables, database, only_empty=True)
    current = catalog.read_warehouse(spark, None, database)
    refreshed = ops.backfill_churn_update(current.customers, current.purchases)
    catalog.replace_table(refreshed, database, "customers")
    return spark.table(f"`{database}`.`customers`")


def warehouse_rebuild(spark: SparkSession, tables: Tables, database: str) -> DataFrame:
    """Bootstrap on the rebuild path: replace the typed tables, load, rebuild customers."""
    catalog.create_tables(spark, database, replace=True)
    catalog.load_tables(tables, database)
    current = catalog.read_warehouse(spark, None, database)
    rebuilt = ops.backfill_churn_rebuild(current.customers, current.purchases)
    catalog.replace_table(rebuilt, database, "customers")
    return spark.table(f"`{database}`.`customers`")


def warehouse_update_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update-path bootstrap into a fresh database."""
    db = _bootstrap_database(spark, "warehouse_update")
    return warehouse_update(spark, read_tables(spark, data_dir), db)


def warehouse_rebuild_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebuild-path bootstrap into a fresh database."""
    db = _bootstrap_database(spark, "warehouse_rebuild")
    return warehouse_rebuild(spark, read_tables(spark, data_dir), db)


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn share by month of the stored reference date."""
    return ops.monthly_churn_rate(read_tables(spark, data_dir).customers)


def monthly_churn_rate_filtered(
    spark: SparkSession, data_dir: str, city_tier: str | None = None, acq_channel: str | None = None
) -> DataFrame:
    """Monthly churn share for an optional tier and channel."""
    return ops.monthly_churn_rate_filtered(read_tables(spark, data_dir).customers, city_tier, acq_channel)


def monthly_churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn recomputed as of every month end from orders alone."""
    t = read_tables(spark, data_dir)
    return ops.monthly_churn_backtest(t.customers, t.purchases)


def churn_by_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn recomputed as of every month end, per city tier and acquisition channel."""
    t = read_tables(spark, data_dir)
    return movement.churn_by_segment(t.customers, t.purchases)


def churn_movement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers won, regained and lost in each month."""
    return movement.churn_movement(read_tables(spark, data_dir).purchases)


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a buyer places no order in the coming two months."""
    t = read_tables(spark, data_dir)
    return forecast.churn_forecast(t.purchases, t.web_sessions)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers who have not ordered again, by days since an order."""
    return repurchase.repurchase_curve(read_tables(spark, data_dir).purchases)


def churn_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn forecast as of each past month end against what buyers did next."""
    t = read_tables(spark, data_dir)
    return backtest.churn_forecast_backtest(t.purchases, t.web_sessions)
