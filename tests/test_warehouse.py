"""First load, daily refresh and the order stream on warehouse tables."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from tenure.plans import warehouse
from tenure.schema import CUSTOMER_FEED
from tenure.sources import csv_files
from tenure.sources.parquet import read_table
from tenure.sources.workspace import new_run_dir
from tests.compare import assert_same_rows


def new_database(spark) -> str:
    return f"warehouse_test_{uuid.uuid4().hex[:8]}"


def write_text(spark, text: str) -> str:
    path = f"{new_run_dir(spark, 'csv_test')}/input.csv"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(path)
    return path


@pytest.fixture
def csv_folder(spark, sf_dir):
    folder = new_run_dir(spark, "bootstrap_test")
    for name in ("customers", "purchases", "web_sessions"):
        df = read_table(spark, sf_dir, name)
        df = df.select(*CUSTOMER_FEED.fieldNames()) if name == "customers" else df
        # Header names play no part.
        csv_files.write_csv(df.toDF(*[f"c{i}" for i in range(len(df.columns))]), f"{folder}/{name}.csv")
    return folder


def test_first_load_equals_the_stored_tables(spark, sf_dir, duck, csv_folder):
    database = new_database(spark)
    assert_same_rows(warehouse.bootstrap_from_csv(spark, csv_folder, database, f"{csv_folder}/report"), duck, warehouse.CSV_BOOTSTRAP_SQL)
    for name in ("purchases", "web_sessions"):
        assert_same_rows(spark.table(f"{database}.{name}"), duck, f"SELECT * FROM {name}")
    broken = {(r["table_name"], r["check"]): r["violations"] for r in spark.read.parquet(f"{csv_folder}/report").collect()}
    assert broken["purchases", "orphan"] > 0 and broken["customers", "duplicate_key"] > 0
    with pytest.raises(ValueError, match="holds rows already"):
        warehouse.bootstrap_from_csv(spark, csv_folder, database, f"{csv_folder}/again")
