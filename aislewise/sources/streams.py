"""Stream files from landing directories and replay stored tables as streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.storage.scratch import COMPACT_PARQUET_OPTIONS, new_folder

TEXT_SCHEMA = "line string"

# Duplicates can arrive arbitrarily late, so a watermark cannot expire deduplication state. RocksDB
# keeps it on disk instead of on the heap, and changelog checkpointing uploads only each batch's delta.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_session(spark: SparkSession) -> SparkSession:
    """Create a streaming session with the config of ``spark`` plus defaults for large state."""
    defaults = dict(_STATE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in (defaults | spark.conf.getAll).items():
        if inherited.get(key) != value:
            session.conf.set(key, value)
    return session


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that land in ``path``, at most ``files_per_batch`` per micro-batch."""
    reader = stream_session(spark).readStream.format(file_format).schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).load(path)


def replay(
    table: DataFrame, batches: int = 3, file_format: str = "parquet"
) -> DataFrame:
    """Replay all rows of a stored table as a stream of about ``batches`` micro-batches.

    Used to backfill a streaming job from historical data. The rows are copied without a shuffle.
    """
    spark = table.sparkSession
    landing_path = f"{new_folder(spark)}/landing"
    rows_per_file = math.ceil(
        table.count() / (batches * spark.sparkContext.defaultParallelism)
    )
    writer = (
        table.write.options(**COMPACT_PARQUET_OPTIONS)
        if file_format == "parquet"
        else table.write
    )
    writer.format(file_format).option("maxRecordsPerFile", rows_per_file).save(
        landing_path
    )
    num_files = len(
        spark.read.format(file_format)
        .schema(table.schema)
        .load(landing_path)
        .inputFiles()
    )
    files_per_batch = max(1, math.ceil(num_files / batches))
    return read_landing(spark, landing_path, table.schema, files_per_batch, file_format)
