"""Recommended session settings for running the jobs on a cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffle sizes from runtime statistics,
# coalesces small shuffle partitions and splits skewed join partitions (one
# fleet card can carry a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cardlake", master: str | None = None, **extra: str) -> SparkSession:
    """A session with the recommended settings, which override the cluster's defaults; ``extra`` overrides both."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
