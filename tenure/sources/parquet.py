"""Parquet tables: one file or folder per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.schema import CUSTOMER_FEED, PURCHASE_FEED, TABLE_SCHEMAS, Tables

FEED_SCHEMAS = {"customer_feed": CUSTOMER_FEED, "purchase_feed": PURCHASE_FEED}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table and project it onto its declared schema.

    Columns are selected by name and cast to the declared types; a cast that
    matches the stored type is free, and column pruning still reaches the
    scan. A declared column the file does not have is NULL.
    """
    schema: T.StructType = {**TABLE_SCHEMAS, **FEED_SCHEMAS}[name]
    df = spark.read.parquet(table_path(data_dir, name))
    present = set(df.columns)
    return df.select(
        [
            (df[f.name].cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The customers, purchases and web_sessions tables of ``data_dir``."""
    return Tables(
        customers=read_table(spark, data_dir, "customers"),
        purchases=read_table(spark, data_dir, "purchases"),
        web_sessions=read_table(spark, data_dir, "web_sessions"),
    )
