"""Size limits for plan selection, read from the Spark config. They never affect query results."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.aislewise.broadcastBytes"
SINGLE_TASK_ROWS = "spark.aislewise.singleTaskRows"
TASK_ROWS = "spark.aislewise.taskRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def single_task_rows(spark: SparkSession) -> int:
    """Return the maximum measured row count for which a single task is faster than a shuffle."""
    return int(spark.conf.get(SINGLE_TASK_ROWS, "250000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task when grouping or sorting a large table."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
