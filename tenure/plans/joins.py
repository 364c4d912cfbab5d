"""Join jobs: orders with customer attributes, and orders with their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import joins as ops
from tenure.sources.parquet import read_tables

ORDERS_WITH_CUSTOMER_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.gmv, c.signup_date, c.city_tier, c.acq_channel
FROM purchases o JOIN customers c ON c.customer_id = o.customer_id
"""

ATTACH_FIRST_ORDER_SQL = """
WITH f AS (
  SELECT customer_id, min(order_date) AS first_order_date FROM purchases
  WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT o.order_id, o.customer_id, o.order_date, f.first_order_date,
       CAST(date_trunc('month', f.first_order_date) AS DATE) AS first_order_month
FROM purchases o LEFT JOIN f ON f.customer_id = o.customer_id
"""


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of known customers with signup date, tier and channel."""
    t = read_tables(spark, data_dir)
    return ops.orders_with_customer(t.purchases, t.customers)


def attach_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order tagged with its customer's first order date and month."""
    return ops.attach_first_order(read_tables(spark, data_dir).purchases)
