"""CSV hand-off files: read by header name, write with headers, load by position.

CSV columns are read as text and converted by name to the declared types,
so a file whose columns come in another order still lands in the right
columns. An unquoted empty field is NULL and a quoted empty field ("") an
empty string, both when writing and when reading. Values may hold line breaks.
A file is then read by one task, so tables are written in files of bounded length.
With ``line_breaks=False``, for files whose values have none, many tasks share a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.dates import lenient_date
from tenure.functions.text import strip_ws
from tenure.schema import TABLE_SCHEMAS, Tables

# Writing: NULL is an unquoted empty field, an empty string is written quoted.
# Surrounding white space is kept: it is part of the stored values.
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "maxRecordsPerFile": "1000000",
}

# Reading: an unquoted empty field is NULL and a quoted one the empty string;
# a NUL character stands for no null marker, so no text value turns NULL.
NO_NULL_MARKER = "\u0000"


def typed_by_name(
    text: DataFrame, schema: T.StructType, date_formats: Sequence[str] = (), fill_absent: bool = True
) -> DataFrame:
    """Declared columns taken by name from all-text columns and converted.

    A declared column absent from the file is NULL, or left out with
    ``fill_absent=False``; extra columns are dropped; a value that does not
    convert becomes NULL. Ids may be padded with any Unicode white space.
    ``date_formats`` adds Spark datetime patterns for dates that are not ISO.
    """
    present = set(text.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            value = F.col(f"`{f.name}`")
            if not isinstance(f.dataType, T.StringType):
                value = strip_ws(value) if isinstance(f.dataType, T.LongType) else value
                typed = value.try_cast(f.dataType)
                if date_formats and isinstance(f.dataType, T.DateType):
                    typed = F.coalesce(typed, lenient_date(value, date_formats))
                value = typed
            cols.append(value.alias(f.name))
        elif fill_absent:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return text.select(cols)


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """All columns of a headed CSV file, folder or glob, as text."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", NO_NULL_MARKER)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .csv(path)
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: bool = True,
    date_formats: Sequence[str] = (),
    line_breaks: bool = True,
    fill_absent: bool = True,
) -> DataFrame:
    """One table from CSV, typed by column name.

    With ``required=False`` a missing path gives an empty table with the
    declared columns instead of an error.
    """
    try:
        text = read_csv_text(spark, path, line_breaks)
    except AnalysisException as err:
        if required or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return typed_by_name(text, schema, date_formats, fill_absent)


def read_csv_dir(
    spark: SparkSession,
    folder: str,
    date_formats: Sequence[str] = (),
    line_breaks: bool = True,
    fill_absent: bool = True,
) -> Tables:
    """customers, purchases and web_sessions from ``<folder>/<name>.csv``.

    Each name may be a file or a folder of part files. A missing one gives
    an empty table with the declared columns. Columns that a file lacks are
    NULL, or left out with ``fill_absent=False``.
    """
    return Tables(
        **{
            name: read_csv_table(spark, f"{folder.rstrip('/')}/{name}.csv", schema, False, date_formats, line_breaks, fill_absent)
            for name, schema in TABLE_SCHEMAS.items()
        }
    )


def read_csv_files(
    spark: SparkSession, customers: str, purchases: str, web_sessions: str, line_breaks: bool = True
) -> Tables:
    """The three tables from user-given paths or globs; every one must exist."""
    paths = {"customers": customers, "purchases": purchases, "web_sessions": web_sessions}
    missing = [name for name, path in paths.items() if not path]
    if missing:
        raise ValueError(f"missing input for {', '.join(missing)}")
    return Tables(
        **{name: read_csv_table(spark, path, TABLE_SCHEMAS[name], line_breaks=line_breaks) for name, path in paths.items()}
    )


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a folder of headed CSV part files; returns the row count.

    The count is observed while writing, so the data is read once.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(
        **CSV_OPTIONS
    ).csv(path)
    return int(seen.get["rows"])


def write_csv_tables(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Write the three tables to ``<folder>/<name>.csv``; returns ``table_name, rows_written``."""
    written = [
        (name, write_csv(getattr(tables, name), f"{folder.rstrip('/')}/{name}.csv"))
        for name in TABLE_SCHEMAS
    ]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def read_csv_by_position(spark: SparkSession, path: str, columns: list[str], line_breaks: bool = True) -> DataFrame:
    """A headed CSV read as text, its columns taken by position under ``columns``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.option("header", "true")
        .option("enforceSchema", "true")
        .option("nullValue", NO_NULL_MARKER)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .schema(schema)
        .csv(path)
    )


def read_csv_detected(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A headed CSV with column types detected from its values."""
    reader = spark.read.option("header", "true").option("inferSchema", "true")
    return reader.option("multiLine", line_breaks).option("escape", '"').csv(path)
