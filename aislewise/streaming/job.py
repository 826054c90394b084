"""Common streaming job logic: checkpointing, deduplication and exactly-once batch processing."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.storage.files import SharedPath
from aislewise.storage.scratch import materialize, scratch_scope
from aislewise.storage.tables import Batch


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    On restart, Spark replays the unfinished batch with the same rows and batch id. Each table
    records its last applied batch, so tables recover independently and never apply a batch twice.
    Batch ids are only meaningful within one checkpoint, so each job class has its own checkpoint,
    and a table rejects batches from any checkpoint other than the one it started with.
    """

    # Deduplication key column, or None to disable deduplication.
    identity: str | None = None

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir
        self.checkpoint = f"{output_dir}/checkpoints/{type(self).__name__}"

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Transform a batch before it is materialized. Put logic that must run only once here."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the job's tables with the rows in ``batch_df``."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        if self.identity:
            stream = _deduplicate_stream(stream, self.identity)
        writer = stream.writeStream.foreachBatch(self._run_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_metadata = json.loads(
            SharedPath(self.spark, f"{self.checkpoint}/metadata").read_text()
        )
        with scratch_scope():
            # Materialize the batch so stateful operators run exactly once, however often it is read.
            # Read it back in the job's own session, where adaptive query execution is available.
            materialized_df = materialize(
                self.prepare(batch_df), session=self.spark, compact=True
            )
            self.apply(
                materialized_df,
                Batch(f"{type(self).__name__} {query_metadata['id']}", batch_id),
            )


def _deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate the stream by ``id_col``, no matter how late a duplicate arrives.

    Unlike a batch aggregation, the stateful operator has no map-side combine. Each task therefore
    drops local duplicates first, so that a heavily duplicated row does not cause partition skew.
    """

    @F.pandas_udf("boolean")
    def is_first_occurrence(ids: pd.Series) -> pd.Series:
        return ~ids.duplicated()

    return stream.where(
        is_first_occurrence.asNondeterministic()(id_col)
    ).dropDuplicates([id_col])
