"""The dashboard run agrees with the jobs it is made of."""

from __future__ import annotations

from tenure.plans import dashboard, kpis
from tenure.sources.csv_files import read_csv_text, write_csv
from tenure.sources.parquet import read_table
from tenure.sources.workspace import new_run_dir
from tests.compare import assert_same_rows, spark_rows


def test_dashboard_summary(spark, sf_dir):
    row = dashboard.lifecycle_dashboard_run(spark, sf_dir).first()
    k = kpis.kpi_summary(spark, sf_dir).first()
    assert (row.total_customers, row.active_customers, row.gmv_total) == (
        k.total_customers,
        k.active_customers,
        k.gmv_total,
    )
    assert 0 <= row.accuracy <= 1 and 0 <= row.roc_auc <= 1
    assert row.scores_exported == spark.read.parquet(f"{sf_dir}/customers.parquet").where("customer_id IS NOT NULL").count()
    assert 0 <= row.at_risk <= 200


def test_dashboard_from_csv_files(spark, sf_dir):
    from tenure.sources.csv_files import write_csv_tables
    from tenure.sources.parquet import read_tables
    from tenure.sources.workspace import new_run_dir

    folder = new_run_dir(spark, "dashboard_csv")
    write_csv_tables(spark, read_tables(spark, sf_dir), folder)
    from_csv = dashboard.run_dashboard(spark, folder, source="csv").kpis.first()
    from_parquet = kpis.kpi_summary(spark, sf_dir).first()
    assert from_csv == from_parquet


def test_report_from_text_exports(spark, sf_dir, duck):
    report = dashboard.export_dashboard_report(spark, sf_dir)
    assert_same_rows(report, duck, dashboard.EXPORT_REPORT_SQL)
    folder = new_run_dir(spark, "report_csv")
    names = ("customer_feed", "purchase_feed")
    for name in names:
        write_csv(read_table(spark, sf_dir, name), f"{folder}/{name}")
    from_csv = dashboard.export_report(*[read_csv_text(spark, f"{folder}/{name}") for name in names])
    assert spark_rows(from_csv) == spark_rows(report)
