"""Data checks that stand in for the warehouse constraints.

NOT NULL, PRIMARY KEY and REFERENCES become counts and listings, so dirty
rows are reported instead of rejected at write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.scope import selected_ids
from tenure.schema import Tables

# Columns the warehouse schema declares NOT NULL, by table.
REQUIRED_COLUMNS = (
    ("customers", "customer_id"),
    ("customers", "signup_date"),
    ("purchases", "order_id"),
    ("purchases", "order_date"),
    ("purchases", "gmv"),
    ("web_sessions", "session_date"),
)

# Primary keys, by table.
PRIMARY_KEYS = (("customers", "customer_id"), ("purchases", "order_id"))

# Fact tables whose customer_id refers to customers.
REFERRING_TABLES = ("purchases", "web_sessions")


def _long(per_table: list[DataFrame]) -> DataFrame:
    out = per_table[0]
    for df in per_table[1:]:
        out = out.unionByName(df)
    return out


def check_not_null(t: Tables) -> DataFrame:
    """``table_name, column_name, violations``: NULL counts of the required columns.

    One aggregate per table, so each table is read once; always six rows.
    """
    parts = []
    for table in dict.fromkeys(name for name, _ in REQUIRED_COLUMNS):
        cols = [c for name, c in REQUIRED_COLUMNS if name == table]
        counts = getattr(t, table).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in cols])
                ).alias("v")
            ).select(
                F.lit(table).alias("table_name"),
                F.col("v.column_name").alias("column_name"),
                F.col("v.violations").cast("bigint").alias("violations"),
            )
        )
    return _long(parts)


def check_primary_keys(t: Tables) -> DataFrame:
    """``table_name, key_value, n``: non-null keys held by two or more rows."""
    parts = [
        getattr(t, table)
        .where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "n")
        for table, key in PRIMARY_KEYS
    ]
    return _long(parts)


def orphan_counts(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id, n`` of fact rows whose non-null customer id no customer holds.

    Facts are counted per customer before they meet the customers side, so
    a heavy customer is one row by then. The match is a left join to the
    distinct known ids and a NULL test, which the optimizer keeps above the
    aggregate (an anti join on the grouping key would be moved beneath it).
    """
    per_customer = (
        facts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = selected_ids(customers).withColumn("_known", F.lit(True))
    return (
        per_customer.join(known, "customer_id", "left")
        .where(F.col("_known").isNull())
        .select("customer_id", "n")
    )


def check_foreign_keys(t: Tables) -> DataFrame:
    """``table_name, customer_id, n``: orphan customer ids of purchases and sessions."""
    parts = [
        orphan_counts(getattr(t, table), t.customers).select(
            F.lit(table).alias("table_name"), "customer_id", "n"
        )
        for table in REFERRING_TABLES
    ]
    return _long(parts)


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """One value: how many different rows ``df`` has.

    Few rows repeat, so a task that looked for repeats among the rows it reads
    would hold nearly all of them in memory. They are dealt out by their values
    first, and each share is then counted by itself.
    """
    return df.repartition(*df.columns).distinct().agg(F.count(F.lit(1)).alias("rows"))


def data_quality_report(t: Tables) -> DataFrame:
    """``table_name, check, violations, rows`` over the three tables.

    Checks: ``null:<column>`` for each required column; ``duplicate_key``
    (rows whose key occurs more than once); ``repeated_row`` (rows minus
    distinct rows); ``orphan`` (rows with an unknown customer). Per table,
    the row count and every NULL count come from one aggregate; the key,
    repeat and orphan counts are one grouped pass each.
    """
    parts = []
    for table in ("customers", "purchases", "web_sessions"):
        df = getattr(t, table)
        nullable = [c for name, c in REQUIRED_COLUMNS if name == table]
        checks = [(f"null:{c}", F.col(f"null:{c}")) for c in nullable]
        for name, key in PRIMARY_KEYS:
            if name == table:
                dupes = (
                    df.where(F.col(key).isNotNull())
                    .groupBy(key)
                    .agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1)
                    .agg(F.sum("n"))
                    .scalar()
                )
                checks.append(("duplicate_key", dupes))
        checks.append(("repeated_row", F.col("rows") - count_distinct_rows(df).scalar()))
        if table in REFERRING_TABLES:
            checks.append(("orphan", orphan_counts(df, t.customers).agg(F.sum("n")).scalar()))
        counted = df.agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in nullable]
        )
        parts.append(
            counted.select(
                F.col("rows"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(check).alias("check"), F.coalesce(v, F.lit(0)).cast("bigint").alias("violations"))
                            for check, v in checks
                        ]
                    )
                ).alias("c"),
            ).select(
                F.lit(table).alias("table_name"),
                F.col("c.check").alias("check"),
                F.col("c.violations").alias("violations"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return _long(parts)
