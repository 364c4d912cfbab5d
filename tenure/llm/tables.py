"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tenure.sources.workspace import new_run_dir


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps restart from these files, so losing an executor costs the
    tasks it was running and nothing before them. Files of the shuffles
    behind ``df`` are of no use then, so Spark removes them at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``kept`` wrote and that nothing will read again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def portions(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, to bound what a task holds in Python objects."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; null is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as zstandard frames. They take less room in shuffles."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in portions(batches):
        packed = pa.array([packer.compress(t) for t in utf8(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc"], packed], names=["doc", "packed"])


def unpacked(batch: pa.RecordBatch, column: str = "packed") -> list[bytes]:
    unpacker = zstandard.ZstdDecompressor()
    return [unpacker.decompress(p) for p in batch[column].to_pylist()]


def last_change(values: np.ndarray) -> int:
    """Where the last run of equal values begins."""
    changes = np.flatnonzero(np.diff(values))
    return int(changes[-1]) + 1 if len(changes) else 0
