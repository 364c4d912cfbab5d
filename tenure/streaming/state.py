"""Keyed running state kept by Structured Streaming and published per micro-batch.

A streaming aggregation in update mode emits, for each micro-batch, the
keys whose aggregates changed, with their totals so far. Each batch's rows
are written to ``<state_dir>/batch=<id>``, replacing whatever a failed
attempt of the same batch left there, so a retried batch is written exactly
once. The current state is the newest version of every key. Progress lives
in the query's checkpoint: a stopped job restarted on the same folders
picks up the files it has not seen, without reading any file twice.

So that reading the state does not slow down as batches pile up, the
state is written out as a snapshot (``<state_dir>_snapshots/upto=<id>``)
once enough batches have accumulated since the last one; a read takes the
newest snapshot and only the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet folder read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def publish_batches(state_dir: str):
    """A ``foreachBatch`` writer putting each micro-batch under its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    return write


def run_keyed_rollup(
    stream: DataFrame,
    keys: Sequence[Column | str],
    aggregates: Sequence[Column],
    state_dir: str,
    checkpoint_dir: str,
) -> None:
    """Aggregate ``stream`` by ``keys`` and publish changed keys per batch.

    Runs until every file available at the start has been processed, then
    stops; running it again later continues from the checkpoint.
    """
    query = (
        stream.groupBy(*keys)
        .agg(*aggregates)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish_batches(state_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _numbered_folders(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the ``<prefix>=<n>`` sub-folders of ``folder`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    numbers = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            numbers.append(int(name.split("=", 1)[1]))
    return sorted(numbers)


def current_state(
    spark: SparkSession,
    state_dir: str,
    keys: Sequence[str],
    schema: T.StructType,
    snapshot_every: int = 50,
) -> DataFrame:
    """The newest published version of every key; empty when nothing was published.

    Reads the newest snapshot and the batches published after it. When
    ``snapshot_every`` or more batches follow the snapshot, the state read
    is written as a new snapshot first. NULL keys form one key, as in the
    streaming aggregation.
    """
    batches = _numbered_folders(spark, state_dir, "batch")
    if not batches:
        return spark.createDataFrame([], schema)
    snapshots_dir = f"{state_dir}_snapshots"
    snapshots = [n for n in _numbered_folders(spark, snapshots_dir, "upto") if n <= batches[-1]]
    upto = snapshots[-1] if snapshots else -1
    with_batch = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    published = spark.read.schema(with_batch).parquet(state_dir).where(F.col("batch") > upto)
    if upto >= 0:
        published = published.unionByName(
            spark.read.schema(with_batch).parquet(f"{snapshots_dir}/upto={upto}")
        )
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = published.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    state = newest.select(*keys, *[F.col(f"v.{c}").cast(schema[c].dataType).alias(c) for c in values])
    if sum(1 for b in batches if b > upto) >= snapshot_every:
        last = batches[-1]
        state.withColumn("batch", F.lit(last).cast("long")).write.mode("overwrite").parquet(
            f"{snapshots_dir}/upto={last}"
        )
        return current_state(spark, state_dir, keys, schema, snapshot_every)
    return state
