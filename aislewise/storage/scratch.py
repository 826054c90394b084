"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

A result that is read more than once is written there as Parquet rather than cached. It then
survives the loss of any executor, holds no memory, and later steps read only the columns they need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aislewise.storage.files import SharedPath

# Options that reduce Parquet file size. The v2 writer uses delta encoding for ids.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scope: ContextVar[list[SharedPath] | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislewise-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application or enclosing scope exits."""
    scratch_dir = SharedPath(
        spark, f"{shared_root(spark)}/aislewise-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary_folder()
    if (created_dirs := _scope.get()) is not None:
        created_dirs.append(scratch_dir)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so long-running jobs do not accumulate them."""
    created_dirs: list[SharedPath] = []
    token = _scope.set(created_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir.remove()


def materialize(
    frame: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Eagerly write ``frame`` to scratch storage and read it back, using ``session`` if given.

    ``compact`` trades write time for smaller files, which is worthwhile for a job's largest tables.
    """
    spark = session or frame.sparkSession
    scratch_dir = new_folder(spark)
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer = writer.options(**COMPACT_PARQUET_OPTIONS) if compact else writer
    writer.parquet(scratch_dir, mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(scratch_dir)
