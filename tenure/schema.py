"""Declared table schemas, the scope of an analysis and the model defaults.

The three warehouse tables are one dimension (customers) and two facts
(purchases, web_sessions) linked by ``customer_id``. Two text exports
(customer_feed, purchase_feed) arrive as all-string columns and are typed by
the validation operators.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("city_tier", T.StringType()),
        T.StructField("acq_channel", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("last_order_date", T.DateType()),
        T.StructField("days_since_last_order", T.IntegerType()),
        T.StructField("churn_label", T.IntegerType()),
        T.StructField("reference_date", T.DateType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("gmv", T.DecimalType(12, 2)),
        T.StructField("discount_pct", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

WEB_SESSIONS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("minutes", T.DecimalType(8, 2)),
        T.StructField("channel", T.StringType()),
    ]
)

CUSTOMER_FEED = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in CUSTOMERS.fields[:6]]
)

PURCHASE_FEED = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in PURCHASES.fields]
)

TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "web_sessions": WEB_SESSIONS,
}

# Columns of customers that a backfill derives from purchases.
DERIVED_COLUMNS = ("last_order_date", "days_since_last_order", "churn_label", "reference_date")

# Analysis defaults.
CHURN_DAYS = 60  # churned when the last order is more than this many days old
NEVER_ORDERED_DAYS = 9999  # days-since-last-order of a customer without orders
SESSION_LOOKBACK_DAYS = 30  # recent-session window before the as-of date
MIN_TRAIN_ROWS = 50  # fewest feature rows the churn model trains on
TEST_SHARE = 0.25  # held-out share of feature rows
SPLIT_SEED = 42
MAX_ITER = 1000  # solver iteration budget
CLASS_THRESHOLD = 0.5  # probability at or above which the class is 1
TOP_WEIGHTS = 12  # weights listed by magnitude
AT_RISK_SCORE = 0.70  # churn score at or above which a customer is at risk
AT_RISK_LIMIT = 200  # length of the at-risk list


@dataclass(frozen=True)
class Tables:
    """The three warehouse tables of one analysis."""

    customers: DataFrame
    purchases: DataFrame
    web_sessions: DataFrame


@dataclass(frozen=True)
class Scope:
    """What a dashboard run looks at.

    ``start`` and ``end`` bound the order window, both inclusive; a missing
    end defaults to the earliest or latest order date. ``tiers`` and
    ``channels`` select customer segments by exact value; an empty list means
    no filter. Narrowing the window moves each customer's first and last
    order and the as-of date with it.
    """

    start: _dt.date | None = None
    end: _dt.date | None = None
    tiers: tuple[str, ...] = field(default_factory=tuple)
    channels: tuple[str, ...] = field(default_factory=tuple)
