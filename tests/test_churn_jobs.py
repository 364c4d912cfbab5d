"""Churn labeller, backfills and trends against their SQL statements."""

from __future__ import annotations

import pytest

from tenure.operators import churn as ops
from tenure.plans import churn
from tenure.sources.parquet import read_tables
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (churn.churn_snapshot, churn.CHURN_SNAPSHOT_SQL),
    (churn.warehouse_rebuild_backfill, churn.WAREHOUSE_REBUILD_BACKFILL_SQL),
    (churn.warehouse_update_backfill, churn.WAREHOUSE_UPDATE_BACKFILL_SQL),
    (churn.monthly_churn_rate, churn.MONTHLY_CHURN_RATE_SQL),
    (churn.monthly_churn_rate_filtered, churn.MONTHLY_CHURN_RATE_FILTERED_SQL),
    (churn.monthly_churn_backtest, churn.MONTHLY_CHURN_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_backfills_are_idempotent(spark, sf_dir):
    t = read_tables(spark, sf_dir)
    once = ops.backfill_churn_update(t.customers, t.purchases)
    twice = ops.backfill_churn_update(once, t.purchases)
    assert spark_rows(once) == spark_rows(twice)
    rebuilt = ops.backfill_churn_rebuild(t.customers, t.purchases)
    assert spark_rows(ops.backfill_churn_rebuild(rebuilt, t.purchases)) == spark_rows(rebuilt)


def test_filtered_churn_matches_by_hand(spark, sf_dir, duck):
    got = churn.monthly_churn_rate_filtered(spark, sf_dir, "Tier-1", "Ads")
    sql = churn.MONTHLY_CHURN_RATE_SQL.replace(
        "FROM customers", "FROM customers WHERE city_tier = 'Tier-1' AND acq_channel = 'Ads'"
    )
    assert_same_rows(got, duck, sql)
