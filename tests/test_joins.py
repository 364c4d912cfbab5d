"""Join jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tenure.plans import joins
from tests.compare import assert_same_rows

CASES = [
    (joins.orders_with_customer, joins.ORDERS_WITH_CUSTOMER_SQL),
    (joins.attach_first_order, joins.ATTACH_FIRST_ORDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
