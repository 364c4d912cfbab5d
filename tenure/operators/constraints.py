"""Splits the three tables into rows that satisfy the warehouse constraints and rows that do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.churn import dated_orders
from tenure.operators.quality import PRIMARY_KEYS, REQUIRED_COLUMNS
from tenure.schema import Tables


def fill_signup(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """``customers`` with missing signup dates taken from the customer's earliest order."""
    first = dated_orders(purchases).groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    filled = customers.join(first, "customer_id", "left")
    return filled.withColumn("signup_date", F.coalesce("signup_date", "_first")).select(*customers.columns)


def flag_missing(df: DataFrame, table: str) -> DataFrame:
    """Adds ``reason``: the first required column that is NULL, else NULL."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for name, c in REQUIRED_COLUMNS if name == table]
    return df.withColumn("reason", F.coalesce(*missing, F.lit(None).cast("string")))


def flag_conflicts(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``df``; where different ones share a key, all of them get a reason.

    Only keys held by several rows are joined back. They are few in a table with
    a working key, and a key that many rows share is one row on that side.
    """
    key = dict(PRIMARY_KEYS)[table]
    rows = df.distinct()
    shared = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col(key).isNotNull() & (F.col("_rows") > 1))
    flagged = rows.join(shared, key, "left")
    conflict = F.when(F.col("_rows").isNotNull(), F.lit(f"conflicting rows for {key}"))
    return flagged.withColumn("reason", F.coalesce("reason", conflict)).select(*df.columns)


def flag_orphans(df: DataFrame, known: DataFrame) -> DataFrame:
    """Gives a reason to rows whose customer is not in ``known`` (distinct ids); NULL refers to nobody."""
    known = known.select("customer_id", F.lit(True).alias("_known"))
    orphan = F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown customer_id"))
    return df.join(known, "customer_id", "left").withColumn("reason", F.coalesce("reason", orphan)).select(*df.columns)


def flag_customers(t: Tables) -> DataFrame:
    """Distinct customers, signup dates filled, each with a ``reason`` when a constraint is broken."""
    return flag_conflicts(flag_missing(fill_signup(t.customers, t.purchases), "customers"), "customers")


def flag_facts(t: Tables, known: DataFrame) -> dict[str, DataFrame]:
    """Distinct purchases and all web_sessions, each with a ``reason``; ``known`` holds the ids of good customers."""
    purchases = flag_conflicts(flag_missing(t.purchases, "purchases"), "purchases")
    sessions = flag_missing(t.web_sessions, "web_sessions")
    return {"purchases": flag_orphans(purchases, known), "web_sessions": flag_orphans(sessions, known)}
