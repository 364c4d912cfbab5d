"""Scope jobs: the default window, segment lists, filters and the as-of date.

Each job reads the tables of ``data_dir`` and runs with the default scope:
the whole order date range and no segment filter. The ``*_SQL`` constants
state the same results in plain SQL over tables named customers, purchases
and web_sessions; the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import scope as ops
from tenure.operators.churn import attach_last_order as _attach_last_order
from tenure.operators.churn import churn_label as _churn_label
from tenure.operators.churn import days_since_last as _days_since_last
from tenure.schema import Scope
from tenure.sources.parquet import read_tables

# The default window and scope, as SQL common table expressions.
SCOPE_CTES = """
w AS (
  SELECT CASE WHEN (SELECT max(order_date) FROM purchases) IS NOT NULL
              THEN (SELECT min(order_date) FROM purchases)
              WHEN (SELECT max(signup_date) FROM customers) IS NOT NULL
              THEN (SELECT min(signup_date) FROM customers)
              ELSE current_date END AS s,
         CASE WHEN (SELECT max(order_date) FROM purchases) IS NOT NULL
              THEN (SELECT max(order_date) FROM purchases)
              WHEN (SELECT max(signup_date) FROM customers) IS NOT NULL
              THEN (SELECT max(signup_date) FROM customers)
              ELSE current_date END AS e
),
sc AS (SELECT * FROM customers WHERE customer_id IS NOT NULL),
so AS (
  SELECT p.* FROM purchases p, w
  WHERE p.order_date BETWEEN w.s AND w.e
    AND p.customer_id IN (SELECT customer_id FROM sc)
),
ss AS (
  SELECT t.* FROM web_sessions t, w
  WHERE t.session_date BETWEEN w.s AND w.e
    AND t.customer_id IN (SELECT customer_id FROM sc)
),
r AS (SELECT coalesce(least(w.e, (SELECT max(order_date) FROM so)), w.e) AS as_of FROM w),
lo AS (SELECT customer_id, max(order_date) AS last_order_date FROM so GROUP BY customer_id),
lab AS (
  SELECT sc.customer_id, lo.last_order_date,
         CAST(coalesce(r.as_of - lo.last_order_date, 9999) AS INTEGER) AS days_since_last,
         CASE WHEN coalesce(r.as_of - lo.last_order_date, 9999) > 60 THEN 1 ELSE 0 END AS churn_label
  FROM sc LEFT JOIN lo USING (customer_id), r
)
"""

DEFAULT_WINDOW_SQL = "WITH " + SCOPE_CTES + "SELECT s AS start_date, e AS end_date FROM w"

SEGMENT_VALUES_SQL = """
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY encode(value)) AS INTEGER) AS position
FROM (
  SELECT DISTINCT 'city_tier' AS dimension, city_tier AS value FROM customers WHERE city_tier IS NOT NULL
  UNION
  SELECT DISTINCT 'acq_channel', acq_channel FROM customers WHERE acq_channel IS NOT NULL
)
"""

FILTER_SEGMENTS_SQL = "SELECT * FROM customers"

FILTER_WINDOW_SQL = (
    "WITH " + SCOPE_CTES + "SELECT p.* FROM purchases p, w WHERE p.order_date BETWEEN w.s AND w.e"
)

FILTER_OPTIONAL_SQL = "SELECT * FROM customers"

ALIGN_TO_CUSTOMERS_SQL = (
    "SELECT * FROM purchases WHERE customer_id IN "
    "(SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)"
)

REFERENCE_DATE_SQL = "WITH " + SCOPE_CTES + "SELECT as_of FROM r"

ATTACH_LAST_ORDER_SQL = "WITH " + SCOPE_CTES + "SELECT customer_id, last_order_date FROM lab"

DAYS_SINCE_LAST_SQL = "WITH " + SCOPE_CTES + "SELECT customer_id, days_since_last FROM lab"

CHURN_LABEL_SQL = "WITH " + SCOPE_CTES + "SELECT customer_id, days_since_last, churn_label FROM lab"

# Scoped customer rows after the signup backfill, as further expressions.
SIGNUP_CTES = """,
fo AS (SELECT customer_id, min(order_date) AS first_order_date FROM so GROUP BY customer_id),
bs AS (
  SELECT sc.customer_id,
         CASE WHEN (SELECT count(signup_date) FROM sc) = 0 AND (SELECT count(*) FROM so) = 0
              THEN (SELECT as_of FROM r)
              ELSE coalesce(sc.signup_date, fo.first_order_date) END AS signup_date
  FROM sc LEFT JOIN fo USING (customer_id)
)
"""

BACKFILL_SIGNUP_SQL = "WITH " + SCOPE_CTES + SIGNUP_CTES + "SELECT customer_id, signup_date FROM bs"


def _scoped(spark: SparkSession, data_dir: str, scope: Scope | None = None) -> ops.Scoped:
    return ops.apply_scope(read_tables(spark, data_dir), scope)


def default_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order date, else first and last signup, else today."""
    t = read_tables(spark, data_dir)
    return ops.default_window(t.purchases, t.customers)


def segment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable tiers and channels, exactly as stored, ranked by code point."""
    return ops.segment_values(read_tables(spark, data_dir).customers)


def filter_segments(
    spark: SparkSession, data_dir: str, tiers: Sequence[str] = (), channels: Sequence[str] = ()
) -> DataFrame:
    """Customers rows in the selected tier and channel lists (empty: all rows)."""
    return ops.filter_segments(read_tables(spark, data_dir).customers, tiers, channels)


def filter_window(
    spark: SparkSession, data_dir: str, start: _dt.date | None = None, end: _dt.date | None = None
) -> DataFrame:
    """Purchases in the order window; :func:`window_facts` cuts web_sessions the same way."""
    return window_facts(spark, data_dir, start, end)[0]


def window_facts(
    spark: SparkSession, data_dir: str, start: _dt.date | None = None, end: _dt.date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Purchases and web_sessions cut to the window, default the order date range."""
    t = read_tables(spark, data_dir)
    lo, hi = ops.resolve_window(t, Scope(start, end))
    return (
        ops.filter_window(t.purchases, "order_date", lo, hi),
        ops.filter_window(t.web_sessions, "session_date", lo, hi),
    )


def filter_optional(
    spark: SparkSession, data_dir: str, city_tier: str | None = None, acq_channel: str | None = None
) -> DataFrame:
    """Customers rows matching the optional tier and channel values."""
    return ops.filter_optional(read_tables(spark, data_dir).customers, city_tier, acq_channel)


def align_to_customers(
    spark: SparkSession, data_dir: str, tiers: Sequence[str] = (), channels: Sequence[str] = ()
) -> DataFrame:
    """Purchases of the selected customers; :func:`aligned_facts` also gives sessions."""
    return aligned_facts(spark, data_dir, tiers, channels)[0]


def aligned_facts(
    spark: SparkSession, data_dir: str, tiers: Sequence[str] = (), channels: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Purchases and web_sessions of the selected customers, orphans dropped."""
    t = read_tables(spark, data_dir)
    selected = ops.filter_segments(t.customers, tiers, channels)
    return (
        ops.align_to_customers(t.purchases, selected),
        ops.align_to_customers(t.web_sessions, selected),
    )


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-of date of the default scope."""
    return ops.reference_date(read_tables(spark, data_dir))


def attach_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoped customer row with its latest in-scope order date."""
    return _attach_last_order(_scoped(spark, data_dir)).select("customer_id", "last_order_date")


def days_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each scoped customer's latest order to the as-of date, 9999 if none."""
    return _days_since_last(_scoped(spark, data_dir))


def churn_label(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Churn label of each scoped customer row."""
    return _churn_label(_scoped(spark, data_dir), days)


def backfill_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped customer rows with missing signup dates filled from the first order."""
    return ops.backfill_signup(_scoped(spark, data_dir)).select("customer_id", "signup_date")

