"""DataFrames with measured size statistics, so broadcast decisions do not rely on estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from aislewise.scaling.limits import broadcast_bytes, single_task_rows, task_rows
from aislewise.storage.scratch import materialize

_WORD_BYTES = 8


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int
    exact: bool = True

    def reduced_to(self, frame: DataFrame) -> SizedFrame:
        """Propagate these bounds to a filter, projection or aggregate of this DataFrame."""
        return replace(self, frame=frame, exact=False)

    def select(self, *expressions: str) -> SizedFrame:
        return self.reduced_to(self.frame.selectExpr(*expressions))

    def where(self, condition: str) -> SizedFrame:
        return self.reduced_to(self.frame.where(condition))

    def distinct(self, *columns: str) -> SizedFrame:
        return self.reduced_to(self.frame.selectExpr(*columns).distinct())

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame fits the broadcast limit; remeasures if bounds are inconclusive."""
        limit = broadcast_bytes(self.frame.sparkSession)
        if self.exact or self.bytes <= limit:
            return self.bytes <= limit
        is_fixed_width = not any(map(_variable_bytes, self.frame.schema))
        if is_fixed_width and self.rows * _fixed_bytes(self.frame) <= limit:
            return True
        return measure_size(self.frame).bytes <= limit

    @property
    def fits_one_task(self) -> bool:
        return self.rows <= single_task_rows(self.frame.sparkSession)

    def gathered(self) -> DataFrame:
        """Return the DataFrame, coalesced to one partition if small so grouping skips a shuffle."""
        return self.frame.coalesce(1) if self.fits_one_task else self.frame

    def spread(self, *keys: str, fan_out: int = 1) -> DataFrame:
        """Return the DataFrame, repartitioned by ``keys`` into bounded-size partitions if large.

        ``fan_out`` is the number of rows that each input row expands to before grouping.
        """
        return spread(self.frame, keys, self.rows * fan_out)


def spread(frame: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by non-skewed ``keys`` into enough partitions for about ``num_rows`` rows.

    Aggregations and windows that include the keys then need no further shuffle. By default, Spark
    sizes partitions by compressed bytes, which can put millions of narrow rows in a single task.
    """
    spark = frame.sparkSession
    num_partitions = math.ceil(num_rows / task_rows(spark))
    if num_partitions <= 1:
        return frame
    return frame.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def measured(frame: DataFrame, compact: bool = False) -> SizedFrame:
    """Materialize ``frame`` and measure its size in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, F.expr("count(*) as rows"), F.expr(total_bytes(frame))
    )
    return SizedFrame(materialize(observed, compact=compact), **observation.get)


def measure_size(frame: DataFrame) -> SizedFrame:
    """Measure the size of a DataFrame that is cheap to rescan, such as a stored table."""
    return SizedFrame(frame, **totals(frame, "count(*) as rows", total_bytes(frame)))


def with_size_bound(
    frame: DataFrame, max_rows: int, variable_bytes: int = 0
) -> SizedFrame:
    """Bound the size of ``frame`` from ``max_rows`` and its string and array bytes per row.

    If the bound fits the broadcast limit, ``frame`` stays lazy; otherwise it is materialized.
    """
    max_bytes = max_rows * (_fixed_bytes(frame) + variable_bytes)
    within_limit = max_bytes <= broadcast_bytes(frame.sparkSession)
    return (
        SizedFrame(frame, max_rows, max_bytes, exact=False)
        if within_limit
        else measured(frame)
    )


def totals(frame: DataFrame, *agg_exprs: str) -> dict:
    """Return global aggregates by alias, using an Observation to avoid a shuffle."""
    observation = Observation()
    frame.observe(observation, *map(F.expr, agg_exprs)).write.format("noop").mode(
        "append"
    ).save()
    return observation.get


def local_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def total_bytes(frame: DataFrame) -> str:
    """Return a SQL aggregate, aliased ``bytes``, for the DataFrame's total uncompressed size."""
    fixed_size = f"{_fixed_bytes(frame)}L"
    variable_sizes = [
        f"coalesce({size}, 0)" for size in map(_variable_bytes, frame.schema) if size
    ]
    return f"coalesce(sum({' + '.join([fixed_size, *variable_sizes])}), 0) as bytes"


def _fixed_bytes(frame: DataFrame) -> int:
    return _WORD_BYTES * (len(frame.schema) + 1)


def _variable_bytes(field: StructField) -> str | None:
    data_type = field.dataType
    column = f"`{field.name}`"
    if isinstance(data_type, StringType | BinaryType):
        return f"octet_length({column})"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_WORD_BYTES}L * array_size({column})"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"octet_length(to_json({column}))"
    return None
