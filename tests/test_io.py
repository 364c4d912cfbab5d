"""Writers: CSV hand-off round trips and the month-partitioned, customer-bucketed layout."""

from __future__ import annotations

import datetime as dt

from tenure.plans import io
from tenure.sources.csv_files import read_csv_dir
from tenure.sources.parquet import read_tables
from tenure.sources.workspace import new_run_dir
from tenure.sources import csv_files
from tests.compare import spark_rows


def test_csv_round_trip_gives_stored_rows(spark, sf_dir):
    tables = read_tables(spark, sf_dir)
    folder = new_run_dir(spark, "csv_round_trip")
    written = {r.table_name: r.rows_written for r in csv_files.write_csv_tables(spark, tables, folder).collect()}
    back = read_csv_dir(spark, folder)
    for name in ("customers", "purchases", "web_sessions"):
        assert written[name] == getattr(tables, name).count()
        assert spark_rows(getattr(back, name)) == spark_rows(getattr(tables, name))


def test_missing_csv_gives_empty_typed_table(spark):
    folder = new_run_dir(spark, "csv_missing")
    back = read_csv_dir(spark, folder)
    assert back.purchases.count() == 0
    assert dict(back.purchases.dtypes)["gmv"] == "decimal(12,2)"


def test_month_filter_prunes_partitions(spark, sf_dir):
    counts = {(r.table_name, r.month): r.row_count for r in io.write_clustered(spark, sf_dir).collect()}
    database = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("tenure_clustered_")][-1]
    month = dt.date(2024, 6, 1)
    table = spark.table(f"`{database}`.`purchases_by_month`").where(f"month = DATE'{month}'")
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-06-01" in plan
    assert table.count() == counts[("purchases", month)]


def test_read_csv_files_needs_every_input(spark, sf_dir):
    import pytest
    from pyspark.errors import AnalysisException

    folder = new_run_dir(spark, "csv_inputs")
    csv_files.write_csv_tables(spark, read_tables(spark, sf_dir), folder)
    with pytest.raises(AnalysisException):
        csv_files.read_csv_files(
            spark, f"{folder}/customers.csv", f"{folder}/purchases.csv", f"{folder}/no_sessions_here.csv"
        )
    with pytest.raises(ValueError):
        csv_files.read_csv_files(spark, f"{folder}/customers.csv", "", f"{folder}/web_sessions.csv")
