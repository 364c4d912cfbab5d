"""Streaming jobs over arriving purchases, sessions and order-export files.

Each job reads a folder that files keep arriving in, keeps its state through
Structured Streaming, and returns its current result as a batch DataFrame.
All folders live under one ``work_dir``: ``checkpoint`` (stream progress),
``state`` (published state) and, for the export load, ``landed`` and
``quarantine``. Calling a job again with the same folders resumes where it
stopped.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.dates import month_start
from tenure.operators import feeds
from tenure.operators.churn import days_since, is_churned
from tenure.operators.cohorts import first_order_cohorts
from tenure.schema import PURCHASE_FEED, PURCHASES, WEB_SESSIONS
from tenure.sources.catalog import append_rows, replace_table
from tenure.streaming.state import current_state, read_stream, run_keyed_rollup

ORDER_TOTALS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("gmv", T.DecimalType(22, 2)),
    ]
)

LAST_ORDERS = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("last_order_date", T.DateType())]
)

SESSION_TOTALS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("minutes_total", T.DecimalType(18, 2)),
        T.StructField("last_session_date", T.DateType()),
    ]
)

CUSTOMER_MONTHS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_month", T.DateType()),
        T.StructField("n", T.LongType()),
    ]
)


def _dirs(work_dir: str) -> tuple[str, str]:
    return f"{work_dir}/state", f"{work_dir}/checkpoint"


def stream_order_kpis(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running order count, distinct buyers and GMV over arriving purchases.

    State is one row per customer id (orders, GMV); late rows count whatever
    their date. The result row sums the state.
    """
    state, checkpoint = _dirs(work_dir)
    run_keyed_rollup(
        read_stream(spark, source_dir, PURCHASES, max_files_per_trigger),
        ["customer_id"],
        [F.count(F.lit(1)).alias("orders"), F.sum("gmv").cast("decimal(22,2)").alias("gmv")],
        state,
        checkpoint,
    )
    totals = current_state(spark, state, ["customer_id"], ORDER_TOTALS)
    return totals.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.count("customer_id").cast("bigint").alias("active_customers"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(22,2)").alias("gmv_total"),
    )


def stream_churn_labels(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest order per customer kept current; labels against the latest order overall."""
    state, checkpoint = _dirs(work_dir)
    dated = read_stream(spark, source_dir, PURCHASES, max_files_per_trigger).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    run_keyed_rollup(dated, ["customer_id"], [F.max("order_date").alias("last_order_date")], state, checkpoint)
    last = current_state(spark, state, ["customer_id"], LAST_ORDERS)
    as_of = last.agg(F.max("last_order_date")).scalar()
    return last.select(
        "customer_id",
        "last_order_date",
        as_of.alias("as_of"),
        days_since(as_of, F.col("last_order_date")).alias("days_since_last_order"),
    ).withColumn("churn_label", is_churned(F.col("days_since_last_order")))


def stream_session_activity(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-customer session count, minutes and last session date over arriving sessions.

    The streaming aggregation combines each micro-batch map-side before its
    shuffle, so a customer holding a large share of the rows adds one row
    per task, not one per session.
    """
    state, checkpoint = _dirs(work_dir)
    run_keyed_rollup(
        read_stream(spark, source_dir, WEB_SESSIONS, max_files_per_trigger),
        ["customer_id"],
        [
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("minutes"), F.lit(0)).cast("decimal(18,2)").alias("minutes_total"),
            F.max("session_date").alias("last_session_date"),
        ],
        state,
        checkpoint,
    )
    return current_state(spark, state, ["customer_id"], SESSION_TOTALS)


def stream_first_order_cohorts(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """First-order cohort cells kept over arriving purchases.

    State is the set of (customer, order month) pairs seen so far; cells are
    derived from it on read, so a late order dated before a customer's first
    known order moves all of that customer's cells to the earlier cohort.
    """
    state, checkpoint = _dirs(work_dir)
    orders = read_stream(spark, source_dir, PURCHASES, max_files_per_trigger).where(
        F.col("customer_id").isNotNull()
    )
    run_keyed_rollup(
        orders,
        ["customer_id", month_start("order_date").alias("order_month")],
        [F.count(F.lit(1)).alias("n")],
        state,
        checkpoint,
    )
    pairs = current_state(spark, state, ["customer_id", "order_month"], CUSTOMER_MONTHS)
    return first_order_cohorts(pairs.select("customer_id", F.col("order_month").alias("order_date")))


def stream_purchase_feed_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    database: str,
    table: str = "purchases",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load arriving order-export files into a purchases table, validating as they come.

    Each micro-batch is typed and landed, together with the batch's order
    ids already present in the target at that time, under its own folder.
    Whether an order is accepted depends on every row of its id, so the
    decision is taken over all landed rows once the available files are
    processed: the result equals validating the whole export at once, in any
    arrival order. Accepted rows not yet in the target are then appended,
    so a restart never appends a row twice. The ids this load appended are
    logged before the append and never count as already existing, so files
    arriving after an earlier sitting are judged against the target as it
    was before this load. An order appended earlier that a later file
    contradicts is taken out of the target again, once: from then on the load
    does not own that id, and a corrected order that someone adds stays.
    """
    landed_dir = f"{work_dir}/landed"
    existing_dir = f"{work_dir}/existing"
    ledger_dir = f"{work_dir}/ledger"
    target_name = f"`{database}`.`{table}`"

    def own_ids() -> DataFrame:
        """Ids appended by this load and not withdrawn since, with the sum of their ledger entries."""
        try:
            ledger = spark.read.parquet(ledger_dir)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            ledger = spark.createDataFrame([], "order_id bigint, change bigint")
        return ledger.groupBy("order_id").agg(F.sum("change").alias("change")).where("change > 0")

    def land(batch: DataFrame, batch_id: int) -> None:
        typed = feeds.type_purchase_feed(batch)
        typed.write.mode("overwrite").parquet(f"{landed_dir}/batch={batch_id}")
        ids = spark.read.parquet(f"{landed_dir}/batch={batch_id}").select("order_id").where(
            F.col("order_id").isNotNull()
        ).distinct()
        target_ids = spark.table(target_name).select("order_id")
        found = target_ids.join(ids, "order_id", "left_semi").distinct()
        found.join(own_ids(), "order_id", "left_anti").write.mode("overwrite").parquet(
            f"{existing_dir}/batch={batch_id}"
        )

    query = (
        read_stream(spark, source_dir, PURCHASE_FEED, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(land)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

    landed = spark.read.parquet(landed_dir).drop("batch")
    existing = spark.read.parquet(existing_dir).drop("batch")
    checked = feeds.check_feed(landed, "order_id", feeds.PURCHASE_FEED_COLUMNS, existing)
    checked.write.mode("overwrite").parquet(f"{work_dir}/checked")
    fixed = spark.read.parquet(f"{work_dir}/checked")
    feeds.quarantined_rows(fixed).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    feeds.accepted_rows(fixed, feeds.PURCHASE_FEED_COLUMNS).write.mode("overwrite").parquet(f"{work_dir}/accepted")
    settled = spark.read.parquet(f"{work_dir}/accepted")
    run = uuid.uuid4().hex
    withdrawn_dir = f"{work_dir}/withdrawn/{run}"
    own_ids().join(settled.select("order_id"), "order_id", "left_anti").write.parquet(withdrawn_dir)
    withdrawn = spark.read.parquet(withdrawn_dir)
    if not withdrawn.isEmpty():
        if not spark.table(target_name).join(withdrawn, "order_id", "left_semi").isEmpty():
            replace_table(spark.table(target_name).join(withdrawn, "order_id", "left_anti"), database, table)
        withdrawn.select("order_id", (-F.col("change")).alias("change")).write.mode("append").parquet(ledger_dir)
    new_rows_dir = f"{work_dir}/to_append/{run}"
    settled.join(spark.table(target_name).select("order_id"), "order_id", "left_anti").write.parquet(new_rows_dir)
    new_rows = spark.read.parquet(new_rows_dir)
    new_rows.select("order_id", F.lit(1).cast("bigint").alias("change")).write.mode("append").parquet(ledger_dir)
    append_rows(new_rows, database, table)
    return settled
