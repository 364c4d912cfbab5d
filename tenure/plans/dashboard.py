"""The dashboard run: every section of the lifecycle dashboard for one scope.

One call loads the tables, resolves the scope, and computes the headline
KPIs, the retention grid and its diagnostics, the churn model with its
holdout metrics and top weights, the at-risk list, and the score export.
Each section is a Spark job over the whole tables; only the small section
results (one KPI row, the grid, twelve weights, at most 200 at-risk rows)
are meant for display.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.functions.text import strip_ws
from tenure.operators import cohorts, feeds, kpi
from tenure.operators import model as model_ops
from tenure.operators.scope import apply_scope
from tenure.plans import model as model_plan
from tenure.plans.feeds import iso_date_sql, stripped_sql
from tenure.schema import Scope, Tables
from tenure.sources.csv_files import read_csv_dir
from tenure.sources.parquet import read_table
from tenure.sources.workspace import new_run_dir

# Ways besides ISO in which exported CSV files write dates.
CSV_DATE_FORMATS = ("MM/dd/yyyy", "yyyy/MM/dd")


@dataclass(frozen=True)
class DashboardRun:
    """The sections of one dashboard run; model sections are None when untrainable."""

    kpis: DataFrame
    retention: DataFrame
    retention_matrix: DataFrame
    diagnostics: DataFrame
    accuracy: DataFrame | None
    roc_auc: float | None
    top_coefficients: DataFrame | None
    at_risk: DataFrame | None
    scores: DataFrame | None


def run_dashboard(
    spark: SparkSession,
    data_dir: str | None = None,
    scope: Scope | None = None,
    export_dir: str | None = None,
    source: str = "parquet",
    tables: Tables | None = None,
) -> DashboardRun:
    """Compute every dashboard section for ``scope`` (default: everything).

    ``source`` is ``"parquet"`` for ``<data_dir>/<table>.parquet`` or
    ``"csv"`` for headed CSV files ``<data_dir>/<table>.csv``, read by
    column name; a missing CSV file is an empty table, and dates may have
    slashes. ``tables`` takes their place, such as those that a warehouse or
    database reader returns. The grid shows every observed month.
    """
    if tables is None and source == "csv":
        tables = read_csv_dir(spark, data_dir, CSV_DATE_FORMATS)
    elif source not in ("csv", "parquet"):
        raise ValueError(f"unknown source: {source!r}")
    prepared = model_plan.prepare(spark, data_dir, scope, tables=tables)
    scoped = prepared.scoped
    retention = cohorts.cohort_retention(scoped)
    last_month = retention.agg(F.max("cohort_idx")).first()[0]
    months = range(1 + (last_month or 0))
    sections = dict(
        kpis=kpi.kpi_summary(scoped),
        retention=retention,
        retention_matrix=cohorts.retention_matrix(retention, months),
        diagnostics=cohorts.cohort_diagnostics(scoped, retention),
    )
    if not prepared.trainable:
        return DashboardRun(**sections, accuracy=None, roc_auc=None, top_coefficients=None, at_risk=None, scores=None)
    fitted = model_plan.fit_model(prepared)
    holdout = model_plan.holdout_predictions(prepared, fitted)
    export_dir = export_dir or new_run_dir(spark, "lifecycle_dashboard_run")
    return DashboardRun(
        **sections,
        accuracy=model_ops.accuracy(holdout),
        roc_auc=model_ops.roc_auc(holdout),
        top_coefficients=model_ops.top_coefficients(fitted, spark),
        at_risk=model_ops.at_risk_customers(model_plan.scored_rows(prepared, fitted)),
        scores=model_plan.export_scores(prepared, fitted, f"{export_dir}/churn_scores.csv"),
    )



def _date_sql(column: str) -> str:
    text = stripped_sql(column)
    return f"CAST(coalesce({iso_date_sql(column)}, try_strptime({text}, '%m/%d/%Y'), try_strptime({text}, '%Y/%m/%d')) AS DATE)"


# Headline KPIs and retention cells of cleaned text exports, everything in scope.
EXPORT_REPORT_SQL = f"""
WITH c AS (
  SELECT {stripped_sql("customer_id")} AS id, {_date_sql("signup_date")} AS signup_date
  FROM customer_feed WHERE customer_id IS NOT NULL
),
p AS (
  SELECT {stripped_sql("customer_id")} AS id, {_date_sql("order_date")} AS order_date, {stripped_sql("gmv")} AS amount
  FROM purchase_feed
),
o AS (
  SELECT id, order_date, CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(amount AS DECIMAL(28,6)) END AS gmv
  FROM p WHERE order_date IS NOT NULL AND id IN (SELECT id FROM c)
),
l AS (SELECT id, max(order_date) AS last_order, min(order_date) AS first_order FROM o GROUP BY 1),
label AS (SELECT last_order IS NULL OR (SELECT max(last_order) FROM l) - last_order > 60 AS churned FROM c LEFT JOIN l USING (id)),
cells AS (
  SELECT DISTINCT o.id, strftime(coalesce(c.signup_date, l.first_order), '%Y-%m') AS cohort_month,
         CAST(date_diff('month', date_trunc('month', l.first_order), date_trunc('month', o.order_date)) AS INTEGER) AS cohort_idx
  FROM o JOIN l USING (id) JOIN c USING (id)
),
active AS (SELECT cohort_month, cohort_idx, count(*) AS n FROM cells GROUP BY 1, 2)
SELECT 'total_customers' AS section, CAST(NULL AS VARCHAR) AS cohort_month, CAST(NULL AS INTEGER) AS cohort_idx,
       CAST(count(DISTINCT id) AS DOUBLE) AS value FROM c
UNION ALL SELECT 'active_customers', NULL, NULL, count(*) FROM l
UNION ALL SELECT 'gmv_total', NULL, NULL, CAST(coalesce(sum(gmv), 0) AS DECIMAL(22,2)) FROM o
UNION ALL SELECT 'churn_rate_pct', NULL, NULL, 100 * avg(CAST(churned AS INTEGER)) FROM label
UNION ALL SELECT 'retention_rate', a.cohort_month, a.cohort_idx, a.n / CAST(s.n AS DOUBLE)
FROM active a JOIN active s ON s.cohort_month = a.cohort_month AND s.cohort_idx = 0
"""


def export_report(customers: DataFrame, purchases: DataFrame, scope: Scope | None = None) -> DataFrame:
    """``section, cohort_month, cohort_idx, value``: headline KPIs and every retention cell of text exports.

    All columns arrive as text, from CSV files, catalog or database tables alike. Ids
    are stripped and compared as text, dates parsed in the known layouts, and a
    GMV that is no plain number counts for nothing. No row is dropped.
    """
    customers = feeds.parse_dates(feeds.normalize_ids(customers), "signup_date", CSV_DATE_FORMATS)
    orders = feeds.parse_dates(feeds.normalize_ids(purchases), "order_date", CSV_DATE_FORMATS)
    amount = strip_ws("gmv")
    number = F.when(amount.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), amount.try_cast("decimal(28,6)"))
    orders = orders.withColumn("gmv", number)
    no_sessions = customers.sparkSession.createDataFrame([], "customer_id string, session_date date, minutes decimal(8,2)")
    scoped = apply_scope(Tables(customers, orders, no_sessions), scope)

    names = ("total_customers", "active_customers", "gmv_total", "churn_rate_pct")
    figures = F.explode(F.array(*[F.struct(F.lit(n).alias("section"), F.col(n).cast("double").alias("value")) for n in names]))
    headline = kpi.kpi_summary(scoped).select(figures.alias("x")).select("x.*")
    cells = cohorts.cohort_retention(scoped).select(
        F.lit("retention_rate").alias("section"), "cohort_month", "cohort_idx", F.col("retention_rate").alias("value")
    )
    every = cells.unionByName(headline, allowMissingColumns=True)
    return every.select("section", "cohort_month", "cohort_idx", "value")


def export_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's figures straight from the customer and order exports."""
    return export_report(read_table(spark, data_dir, "customer_feed"), read_table(spark, data_dir, "purchase_feed"))


def lifecycle_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row of a full dashboard run over the default scope.

    Columns: the four KPIs, cohort count and highest index of the grid,
    holdout accuracy and ROC AUC, the largest weight's feature, the number
    of at-risk customers listed and of scores exported.
    """
    run = run_dashboard(spark, data_dir)
    k = run.kpis.first()
    d = run.diagnostics.first()
    acc = run.accuracy.first() if run.accuracy is not None else None
    top = run.top_coefficients.first() if run.top_coefficients is not None else None
    row = (
        k["total_customers"],
        k["active_customers"],
        k["gmv_total"],
        k["churn_rate_pct"],
        d["cohort_months"],
        d["max_index"],
        acc["accuracy"] if acc else None,
        run.roc_auc,
        top["feature"] if top else None,
        run.at_risk.count() if run.at_risk is not None else None,
        run.scores.count() if run.scores is not None else None,
    )
    return spark.createDataFrame(
        [row],
        "total_customers bigint, active_customers bigint, gmv_total decimal(22,2), churn_rate_pct double, "
        "cohort_months bigint, max_index int, accuracy double, roc_auc double, top_feature string, "
        "at_risk bigint, scores_exported bigint",
    )
