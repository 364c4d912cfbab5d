"""Heavy customers, line breaks in CSV files, and loads that run twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tenure.operators.joins import attach_first_order
from tenure.plans import churn
from tenure.plans.dashboard import CSV_DATE_FORMATS
from tenure.schema import CUSTOMERS
from tenure.sources.csv_files import read_csv_dir, read_csv_table, write_csv
from tenure.sources.parquet import read_tables
from tenure.sources.workspace import new_run_dir


def test_a_heavy_customer_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        customer = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
        day = F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 300).cast("int"))
        orders = spark.range(0, 200_000, 1, 8).select(F.col("id").alias("order_id"), customer.alias("customer_id"), day.alias("order_date"))
        tagged = attach_first_order(orders)
        assert len(tagged.collect()) == 200_000
        assert "skew=true" in tagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_text_survives_a_csv_round_trip(spark):
    odd = ["a\nb", "a\rb", "a\r\nb", 'say "x", y', "back\\slash", 'end\\"', "", None, " padded "]
    rows = [(i, None, v, v, "F", 30, None, None, None, None) for i, v in enumerate(odd)]
    path = f"{new_run_dir(spark, 'csv_round_trip')}/customers.csv"
    write_csv(spark.createDataFrame(rows, CUSTOMERS), path)
    assert sorted(map(tuple, read_csv_table(spark, path, CUSTOMERS).collect())) == rows


def test_dashboard_input_may_have_slashed_dates_and_padded_ids(spark):
    folder = new_run_dir(spark, "slashed")
    made = spark.createDataFrame([(" 1 ", "01/31/2024"), ("2", "2024/01/31"), ("3", "2024-01-31"), ("4", "junk")], "customer_id string, signup_date string")
    write_csv(made, f"{folder}/customers.csv")
    day = dt.date(2024, 1, 31)
    got = read_csv_dir(spark, folder, CSV_DATE_FORMATS).customers.select("customer_id", "signup_date").collect()
    assert sorted(map(tuple, got))[:3] == [(1, day), (2, day), (3, day)] and len(got) == 4


def test_updating_the_warehouse_twice_changes_nothing(spark, sf_dir):
    database = churn._bootstrap_database(spark, "update_twice")
    tables = read_tables(spark, sf_dir)
    first = churn.warehouse_update(spark, tables, database).count()
    assert churn.warehouse_update(spark, tables, database).count() == first == tables.customers.count()
    assert spark.table(f"`{database}`.purchases").count() == tables.purchases.count()
