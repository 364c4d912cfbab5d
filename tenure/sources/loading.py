"""Bulk loads into catalog tables: all-or-nothing appends by position and replacements.

An append by position fills the first columns of the target in order and
leaves the rest NULL, like a database's bulk copy into a column list. The
load is all or nothing: if any row is bad, nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.dates import iso_date
from tenure.functions.text import blank_to_null
from tenure.sources.catalog import append_rows, replace_table
from tenure.sources.csv_files import read_csv_by_position, read_csv_detected

CUSTOMER_LOAD_COLUMNS = ("customer_id", "signup_date", "city_tier", "acq_channel", "gender", "age")


def _integer(text, kind: str):
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(kind))


def append_csv_by_position(
    spark: SparkSession,
    csv_path: str,
    database: str,
    table: str = "customers",
    columns: tuple[str, ...] = CUSTOMER_LOAD_COLUMNS,
    rejects_path: str | None = None,
) -> DataFrame:
    """Append a headed customers CSV by column position, all rows or none.

    Fields are trimmed and an empty field is NULL. ``customer_id`` and
    ``age`` must be plain integers and ``signup_date`` an ISO date (a time of
    day is dropped). A row is bad when a non-empty field does not convert,
    its id is NULL, or its id is already in the table or on another row of
    the file. Returns one row ``status, appended, bad_rows``; with
    ``rejects_path`` the bad rows are also written there, as read, with the
    reason for each.
    """
    text = read_csv_by_position(spark, csv_path, list(columns))
    fields = {c: blank_to_null(c) for c in columns}
    typed = text.select(
        *[fields[c].alias(f"_t_{c}") for c in columns],
        _integer(fields["customer_id"], "bigint").alias("customer_id"),
        iso_date(fields["signup_date"]).alias("signup_date"),
        fields["city_tier"].alias("city_tier"),
        fields["acq_channel"].alias("acq_channel"),
        fields["gender"].alias("gender"),
        _integer(fields["age"], "int").alias("age"),
    )
    ids = typed.select("customer_id").where(F.col("customer_id").isNotNull())
    existing = (
        spark.table(f"`{database}`.`{table}`").select("customer_id").join(ids.distinct(), "customer_id", "left_semi")
        .distinct()
        .withColumn("_exists", F.lit(True))
    )
    repeated = ids.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    checked = typed.join(existing, "customer_id", "left").join(repeated, "customer_id", "left")
    reason = (
        F.when(F.col("_t_customer_id").isNull(), "missing customer_id")
        .when(F.col("customer_id").isNull(), "invalid customer_id")
        .when(F.col("_t_signup_date").isNotNull() & F.col("signup_date").isNull(), "invalid signup_date")
        .when(F.col("_t_age").isNotNull() & F.col("age").isNull(), "invalid age")
        .when(F.col("_exists").isNotNull(), "existing customer_id")
        .when(F.col("_rows").isNotNull(), "repeated customer_id")
    )
    checked = checked.withColumn("reason", reason)
    bad = F.col("reason").isNotNull()
    counts = checked.agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad")).first()
    if rejects_path is not None and counts["bad"] > 0:
        checked.where(bad).select(
            *[F.col(f"_t_{c}").alias(c) for c in columns], "reason"
        ).write.mode("errorifexists").parquet(rejects_path)
    appended = 0
    if counts["bad"] == 0 and counts["rows"] > 0:
        rows = typed.select(*columns)
        target_cols = spark.table(f"`{database}`.`{table}`").schema
        padded = rows.select(
            *[
                (F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target_cols.fields
            ]
        )
        append_rows(padded, database, table)
        appended = counts["rows"]
    status = "loaded" if counts["bad"] == 0 else "failed"
    return spark.createDataFrame(
        [(status, int(appended), int(counts["bad"]))], "status string, appended bigint, bad_rows bigint"
    )


def strict(text: Column, column: T.StructField) -> Column:
    """``text`` as the type of ``column``; a value that does not convert exactly fails the query.

    Whole numbers are plain digits, decimals have no more fraction digits than
    declared, dates are ISO. Nothing is trimmed, rounded or turned into NULL.
    """
    kind = column.dataType
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, (T.LongType, T.IntegerType)):
        form = r"^-?[0-9]+$"
    elif isinstance(kind, T.DecimalType):
        form = rf"^-?[0-9]+(\.[0-9]{{1,{kind.scale}}})?$"
    elif isinstance(kind, T.DateType):
        form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    else:
        raise ValueError(f"no strict conversion to {kind.simpleString()}")
    failed = F.raise_error(F.concat(F.lit(f"{column.name} is no {kind.simpleString()}: "), text)).cast(kind)
    return F.coalesce(F.when(text.rlike(form), text.try_cast(kind)), F.when(text.isNotNull(), failed))


def load_csv_by_position(
    spark: SparkSession,
    csv_path: str,
    database: str,
    table: str,
    columns: list[str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Append a headed CSV to a catalog table, its fields bound to ``columns`` by position.

    ``columns`` are the first ones of the table that the file holds (default:
    all); the others become NULL. Types are those of the table. An unquoted
    empty field is NULL, a quoted one the empty string. The first field that does
    not convert stops the load, and no row is appended. Returns the table.
    """
    schema = spark.table(f"`{database}`.`{table}`").schema
    columns = columns or schema.fieldNames()
    text = read_csv_by_position(spark, csv_path, columns, line_breaks)
    fields = [strict(F.col(f.name), f) if f.name in columns else F.lit(None).cast(f.dataType) for f in schema]
    append_rows(text.select(*[c.alias(f.name) for c, f in zip(fields, schema)]), database, table)
    return spark.table(f"`{database}`.`{table}`")


def replace_from_csv(spark: SparkSession, csv_path: str, database: str, table: str) -> DataFrame:
    """Replace a table by a headed CSV file, with column types detected from the values."""
    replace_table(read_csv_detected(spark, csv_path), database, table)
    return spark.table(f"`{database}`.`{table}`")
