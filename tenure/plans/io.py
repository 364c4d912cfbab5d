"""Hand-off and layout jobs: CSV exports and the month-partitioned fact tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenure.sources import catalog
from tenure.sources.csv_files import write_csv_tables as _write_csv_tables
from tenure.sources.parquet import read_tables
from tenure.sources.workspace import new_run_dir

WRITE_CSV_TABLES_SQL = """
SELECT 'customers' AS table_name, count(*) AS rows_written FROM customers
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'web_sessions', count(*) FROM web_sessions
"""

WRITE_CLUSTERED_SQL = """
SELECT 'purchases' AS table_name, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS row_count
FROM purchases GROUP BY 2
UNION ALL
SELECT 'web_sessions', CAST(date_trunc('month', session_date) AS DATE), count(*)
FROM web_sessions GROUP BY 2
"""


def write_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three tables as headed CSV folders into a fresh shared folder."""
    return _write_csv_tables(spark, read_tables(spark, data_dir), new_run_dir(spark, "write_csv_tables"))


def write_clustered(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """Lay purchases and sessions out by month and customer in a fresh database."""
    database = f"tenure_clustered_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{new_run_dir(spark, 'write_clustered')}'")
    return catalog.write_clustered(read_tables(spark, data_dir), database, buckets)
