"""Run NumPy code on a DataFrame's Arrow batches, in blocks of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.llm.arrays import iter_blocks
from aislewise.llm.frames import unique_column_name, text_or_empty

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_SLICE_VALUES = 2048
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def sanitized_text() -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(text_or_empty())


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each block of ``input_col``.

    ``compute`` returns a mapping from column name to values. ``input_col`` must be a non-null
    string, binary or array column, and is the only data sent to Python.
    """
    return with_streamed_columns(
        df, input_col, lambda blocks: map(compute, blocks), schema, block_bytes
    )


def with_streamed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[Mapping[str, object]]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``with_computed_columns``, but ``compute`` iterates over all blocks of a task.

    ``compute`` yields results in row order, in chunks of any size, so large outputs are never fully
    held in memory. Any state it keeps between blocks is released when the task ends.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in compute(
            block for batch in batches for block in iter_blocks(batch, block_bytes)
        ):
            columns = [
                _to_arrow_array(result[field.name], field.type) for field in fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)
        release_memory()

    _set_default_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so that a filter on an output column does not evaluate it twice.
    compute_udf = F.arrow_udf(run, return_type).asNondeterministic()
    result_col = unique_column_name(df, "_computed")
    result_df = df.withColumn(result_col, compute_udf(input_col))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to full texts, then release unused memory."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def iter_column_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield the first column of a partition in blocks."""
    for batch in batches:
        yield from iter_blocks(batch.column(0), block_bytes)


def sum_over_partitions(
    df: DataFrame, compute_partial: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``compute_partial`` returns for each partition.

    Vectors are shuffled in slices and summed incrementally. Only the total is collected, so no
    process holds more than one vector, regardless of the number of tasks.
    """
    schema = "start long, values binary"

    def serialize_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([chunk.tobytes() for chunk in slices.values()], pa.binary())
        return pa.record_batch(
            {"start": pa.array(list(slices), pa.int64()), "values": values}
        )

    def deserialize_slices(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        return zip(
            batch["start"].to_pylist(), map(np.frombuffer, batch["values"].to_pylist())
        )

    def compute_slices(batches: Batches) -> Batches:
        vector = compute_partial(batches).astype(np.float64, copy=False)
        slices = {
            start: vector[start : start + _SLICE_VALUES]
            for start in range(0, size, _SLICE_VALUES)
        }
        yield serialize_slices(
            {start: chunk for start, chunk in slices.items() if chunk.any()}
        )

    def sum_slices(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in deserialize_slices(batch):
                sums[start] = sums.get(start, 0) + chunk
        yield serialize_slices(sums)

    summed = (
        map_batches(df, compute_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    total = np.zeros(size)
    for start, chunk in deserialize_slices(summed.toArrow()):
        total[start : start + len(chunk)] = chunk
    return total


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size suited to text, unless the session already configures one.

    Several off-heap copies of each batch are held across the JVM and the Python worker.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def release_memory() -> None:
    """Return freed memory to the OS so that a long-lived process does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates on the C heap. Releasing Arrow's system pool does not trim it, because
    # PyArrow releases the default pool regardless of which pool the method is called on.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
