"""Quality jobs: required NULLs, repeated keys, orphans and the combined report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.operators import constraints
from tenure.operators import quality as ops
from tenure.schema import TABLE_SCHEMAS, Tables
from tenure.sources.parquet import read_tables
from tenure.sources.workspace import new_run_dir

CHECK_NOT_NULL_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
UNION ALL SELECT 'customers', 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM customers
UNION ALL SELECT 'purchases', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM purchases
UNION ALL SELECT 'purchases', 'gmv', count(*) FILTER (WHERE gmv IS NULL) FROM purchases
UNION ALL SELECT 'web_sessions', 'session_date', count(*) FILTER (WHERE session_date IS NULL) FROM web_sessions
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS n FROM customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'purchases', order_id, count(*) FROM purchases
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'purchases' AS table_name, customer_id, count(*) AS n FROM purchases
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'web_sessions', customer_id, count(*) FROM web_sessions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

DATA_QUALITY_REPORT_SQL = """
WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
c AS (SELECT count(*) AS n FROM customers),
p AS (SELECT count(*) AS n FROM purchases),
s AS (SELECT count(*) AS n FROM web_sessions)
SELECT 'customers' AS table_name, 'null:customer_id' AS "check",
       (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS violations, (SELECT n FROM c) AS "rows"
UNION ALL SELECT 'customers', 'null:signup_date', (SELECT count(*) FROM customers WHERE signup_date IS NULL), (SELECT n FROM c)
UNION ALL SELECT 'customers', 'duplicate_key',
       (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM customers WHERE customer_id IS NOT NULL
                                         GROUP BY customer_id HAVING count(*) > 1)), (SELECT n FROM c)
UNION ALL SELECT 'customers', 'repeated_row',
       (SELECT n FROM c) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)), (SELECT n FROM c)
UNION ALL SELECT 'purchases', 'null:order_id', (SELECT count(*) FROM purchases WHERE order_id IS NULL), (SELECT n FROM p)
UNION ALL SELECT 'purchases', 'null:order_date', (SELECT count(*) FROM purchases WHERE order_date IS NULL), (SELECT n FROM p)
UNION ALL SELECT 'purchases', 'null:gmv', (SELECT count(*) FROM purchases WHERE gmv IS NULL), (SELECT n FROM p)
UNION ALL SELECT 'purchases', 'duplicate_key',
       (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM purchases WHERE order_id IS NOT NULL
                                         GROUP BY order_id HAVING count(*) > 1)), (SELECT n FROM p)
UNION ALL SELECT 'purchases', 'repeated_row',
       (SELECT n FROM p) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)), (SELECT n FROM p)
UNION ALL SELECT 'purchases', 'orphan',
       (SELECT count(*) FROM purchases WHERE customer_id IS NOT NULL
          AND customer_id NOT IN (SELECT customer_id FROM known)), (SELECT n FROM p)
UNION ALL SELECT 'web_sessions', 'null:session_date', (SELECT count(*) FROM web_sessions WHERE session_date IS NULL), (SELECT n FROM s)
UNION ALL SELECT 'web_sessions', 'repeated_row',
       (SELECT n FROM s) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_sessions)), (SELECT n FROM s)
UNION ALL SELECT 'web_sessions', 'orphan',
       (SELECT count(*) FROM web_sessions WHERE customer_id IS NOT NULL
          AND customer_id NOT IN (SELECT customer_id FROM known)), (SELECT n FROM s)
"""

ENFORCE_CONSTRAINTS_SQL = """
WITH first AS (SELECT customer_id AS id, min(order_date) AS day FROM purchases GROUP BY 1),
c AS (SELECT DISTINCT customers.* REPLACE (coalesce(signup_date, day) AS signup_date) FROM customers LEFT JOIN first ON customer_id = id),
known AS (SELECT customer_id FROM c WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1 AND count(signup_date) = 1),
p AS (SELECT DISTINCT * FROM purchases)
SELECT * FROM p
WHERE order_date IS NOT NULL AND gmv IS NOT NULL
  AND order_id IN (SELECT order_id FROM p GROUP BY 1 HAVING count(*) = 1)
  AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM known))
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns."""
    return ops.check_not_null(read_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and order ids held by more than one row."""
    return ops.check_primary_keys(read_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sessions pointing to unknown customers."""
    return ops.check_foreign_keys(read_tables(spark, data_dir))


def write_quality_report(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Compute the quality report, write it as a Parquet table at ``path`` and read it back."""
    ops.data_quality_report(read_tables(spark, data_dir)).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report over the three tables, written to a fresh shared folder."""
    return write_quality_report(spark, data_dir, new_run_dir(spark, "data_quality_report"))


def settle_constraints(spark: SparkSession, tables: Tables, folder: str) -> Tables:
    """Write the rows that satisfy the warehouse constraints, and quarantine the others.

    Each table goes to ``<folder>/<table>`` in one pass, split by ``accepted``;
    quarantined rows have a ``reason``. Facts are checked against the written
    customers. Returns the accepted rows; run again on them, the job keeps them all.
    """
    def settle(name: str, flagged: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        flagged.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(path)
        written = spark.read.schema(T.StructType([*flagged.schema, T.StructField("accepted", T.BooleanType())])).parquet(path)
        return written.where("accepted").select(*TABLE_SCHEMAS[name].fieldNames())

    customers = settle("customers", constraints.flag_customers(tables))
    facts = constraints.flag_facts(tables, customers.select("customer_id"))
    return Tables(customers, *[settle(name, facts[name]) for name in ("purchases", "web_sessions")])


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that a database with enforced constraints would take; all three tables go to a fresh shared folder."""
    return settle_constraints(spark, read_tables(spark, data_dir), new_run_dir(spark, "enforce_constraints")).purchases
