"""Shared folders for job outputs and lineage cuts.

Jobs that write files (CSV hand-offs, quarantines, staged tables, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor. When a
session has none, the SQL warehouse folder is used instead. Each run gets a
fresh sub-folder, so runs never overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tenure/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike a cached copy, and lets later stages restart from it. The
    rows are kept in memory or on local disk only while the checkpoint is
    written, so writing it does not compute them a second time.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/tenure/checkpoints")
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
