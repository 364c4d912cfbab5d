"""Warehouse runs: the first load from CSV files and the daily refresh from text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import churn, quality
from tenure.operators import feeds as feed_ops
from tenure.plans import feeds
from tenure.schema import CUSTOMER_FEED, TABLE_SCHEMAS
from tenure.sources import catalog
from tenure.sources.loading import load_csv_by_position

# What the first load gives for customers: stored attributes, and churn as of the latest order.
CSV_BOOTSTRAP_SQL = """
WITH g AS (SELECT max(order_date) AS latest FROM purchases),
l AS (SELECT customer_id, max(order_date) AS last_order_date FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.signup_date, c.city_tier, c.acq_channel, c.gender, c.age, l.last_order_date,
       CAST(g.latest - l.last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN l.last_order_date IS NULL THEN NULL WHEN g.latest - l.last_order_date > 60 THEN 1 ELSE 0 END AS churn_label,
       CAST(NULL AS DATE) AS reference_date
FROM customers c LEFT JOIN l USING (customer_id), g
"""

# The labels after a refresh; ``new_customers`` and ``new_orders`` are what the validation accepts.
DAILY_REFRESH_SQL = """
WITH all_customers AS (
  SELECT customer_id, signup_date, city_tier, acq_channel, gender, age FROM customers
  UNION ALL SELECT customer_id, signup_date, city_tier, acq_channel, gender, age FROM ({new_customers})
),
all_orders AS (
  SELECT customer_id, order_date FROM purchases UNION ALL SELECT customer_id, order_date FROM ({new_orders})
),
g AS (SELECT max(order_date) AS latest FROM all_orders),
l AS (SELECT customer_id, max(order_date) AS last_order_date FROM all_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.*, l.last_order_date,
       CAST(coalesce(g.latest - l.last_order_date, 9999) AS INTEGER) AS days_since_last_order,
       CASE WHEN coalesce(g.latest - l.last_order_date, 9999) > 60 THEN 1 ELSE 0 END AS churn_label,
       g.latest AS reference_date
FROM all_customers c LEFT JOIN l USING (customer_id), g
""".format(new_customers=feeds.VALIDATE_CUSTOMER_FEED_SQL, new_orders=feeds.VALIDATE_PURCHASE_FEED_SQL)


def bootstrap_from_csv(
    spark: SparkSession, folder: str, database: str, report_dir: str, line_breaks: bool = True
) -> DataFrame:
    """First load of an empty warehouse from ``<folder>/<table>.csv``; returns customers.

    Creates the three typed tables, fills them by column position (customers with
    its six stored attributes) and derives the churn columns. A field that does
    not convert stops the load. Constraints that the loaded rows break (required
    NULLs, repeated keys, repeated rows, orphans) are counted in a report under
    ``report_dir`` and stop nothing. A database whose tables hold rows is an error.
    """
    catalog.create_tables(spark, database)
    filled = [name for name in TABLE_SCHEMAS if not spark.table(f"`{database}`.`{name}`").isEmpty()]
    if filled:
        raise ValueError(f"{database} holds rows already: {', '.join(filled)}")
    for name in TABLE_SCHEMAS:
        columns = CUSTOMER_FEED.fieldNames() if name == "customers" else None
        load_csv_by_position(spark, f"{folder}/{name}.csv", database, name, columns, line_breaks)
    loaded = catalog.read_warehouse(spark, None, database)
    quality.data_quality_report(loaded).write.mode("errorifexists").parquet(report_dir)
    catalog.replace_table(churn.backfill_churn_update(loaded.customers, loaded.purchases), database, "customers")
    return spark.table(f"`{database}`.`customers`")


def refresh_from_feeds(
    spark: SparkSession, customer_feed: DataFrame, purchase_feed: DataFrame, database: str, run_dir: str
) -> DataFrame:
    """Daily run: take in both text exports and label every customer anew; returns customers.

    Accepted orders are appended to purchases. Accepted customers and all stored
    ones are labelled together as of the latest order, and this complete new
    version then replaces the table. Quarantined rows stay under ``run_dir`` with a
    reason. Nothing is accepted twice: a run that was stopped half-way, or is
    started again on the same exports, ends with the same tables.
    """
    feeds.load_purchase_feed(spark, purchase_feed, database, f"{run_dir}/purchases")
    stored = catalog.read_warehouse(spark, None, database)
    new = feeds.settle_customers(customer_feed, stored.customers, f"{run_dir}/customers")
    everyone = stored.customers.select(*feed_ops.CUSTOMER_FEED_COLUMNS).unionByName(new)
    catalog.replace_table(churn.churn_snapshot(everyone, stored.purchases), database, "customers")
    return spark.table(f"`{database}`.`customers`")
