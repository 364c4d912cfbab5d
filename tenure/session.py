"""A Spark session with the settings the jobs are planned around.

Settings are applied only where the cluster configuration leaves them
unset, so a cluster's own choices always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on at scale.
RECOMMENDED_CONF = {
    # Re-plan at stage boundaries: pick broadcast joins from actual sizes,
    # coalesce small shuffle partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Large scan splits; Parquet row groups are read in parallel within them.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Dates are calendar dates; pin the zone so date casts never shift.
    "spark.sql.session.timeZone": "UTC",
    # Per-customer streaming state lives off-heap in RocksDB, not in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "tenure", **overrides: str) -> SparkSession:
    """Get or create a session, filling in :data:`RECOMMENDED_CONF` where unset.

    ``overrides`` are exact configuration keys, passed as
    ``build_session(**{"spark.sql.shuffle.partitions": "4000"})``, and are
    applied last.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.getOrCreate()
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        if key in overrides or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
