"""Physical plans: no Python in the data path, no window over a whole table, filters at the scan."""

from __future__ import annotations

import re

import pytest

from tenure.operators.quality import count_distinct_rows
from tenure.plans import cohorts, joins, kpis, model, quality, scoping, value
from tenure.sources.parquet import read_table

JOBS = [
    kpis.kpi_summary,
    kpis.kpi_by_segment,
    scoping.segment_values,
    scoping.churn_label,
    scoping.backfill_signup,
    joins.attach_first_order,
    cohorts.cohort_retention,
    cohorts.retention_matrix,
    cohorts.first_order_cohorts,
    cohorts.signup_order_month_pivot,
    value.rfm_features,
    value.session_features,
    value.ltv_by_channel,
    quality.check_foreign_keys,
    model.feature_table,
    model.stratified_split,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    """Every node of a physical plan, looking through adaptive-execution wrappers."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        node = node.executedPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def unpartitioned_windows(df) -> int:
    """Window operators of the plan that have no partition columns."""
    plan = df._jdf.queryExecution().executedPlan()
    return sum(
        1
        for node in _nodes(plan)
        if node.getClass().getSimpleName() == "WindowExec" and node.partitionSpec().isEmpty()
    )


@pytest.fixture(scope="module")
def large_tables_session(spark):
    """Plan as for tables too big to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(large_tables_session, sf_dir, job):
    plan = _plan(job(large_tables_session, sf_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert unpartitioned_windows(job(large_tables_session, sf_dir)) == 0, f"window over a whole table in {job.__name__}"


def test_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranked = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(ranked) == 1
    grouped = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(grouped) == 0


def test_window_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(value.rfm_features(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", plan)
    assert "ReadSchema: struct<customer_id:bigint,order_date:date,gmv:decimal(12,2),discount_pct:int>" in plan


def test_different_rows_are_not_held_where_they_are_read(spark, sf_dir):
    rows = read_table(spark, sf_dir, "web_sessions")
    above, below = _plan(count_distinct_rows(rows)).split("REPARTITION_BY_COL")
    assert "Aggregate" in above and "Aggregate" not in below
    assert count_distinct_rows(rows.unionAll(rows)).first()[0] == len(set(rows.collect()))


def test_visits_are_not_shuffled_again_for_a_window(large_tables_session, sf_dir):
    assert "Window" not in _plan(value.session_channel_attribution(large_tables_session, sf_dir))
