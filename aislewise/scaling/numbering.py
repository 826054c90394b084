"""Consecutive row numbering for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.ranking import Order, with_row_number
from aislewise.functions.sql import aggregate
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.limits import single_task_rows
from aislewise.scaling.sized import measured
from aislewise.storage.scratch import materialize


def number_rows(
    df: DataFrame,
    order: Order,
    output_column: str,
    by: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Add zero-based row numbers within each group, sorted by ``order``, which must have no ties.

    Rows are range-partitioned, so a large group spans many tasks. ``at_most`` is an optional
    measured upper bound on the row count of ``df`` that lets a small table skip the shuffle.
    """
    if at_most is not None and at_most <= single_task_rows(df.sparkSession):
        return with_row_number(df.coalesce(1), by, order, output_column).withColumn(
            output_column, F.expr(f"{output_column} - 1")
        )
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return number_presorted_rows(
        sorted_df.withColumn("_range", F.spark_partition_id()),
        ["_range"],
        output_column,
        by,
    )


def number_presorted_rows(
    df: DataFrame,
    run_columns: Sequence[str],
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based row numbers to presorted rows without shuffling them.

    A run is a contiguous range of rows within one partition, such as a file split. ``run_columns``
    identify and order the runs, and are dropped. Only one row per run is coalesced into one task.
    """
    # Materialize the generated IDs, since recomputing them could produce different values.
    indexed_df = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    keys = [*by, *run_columns]
    run_stats = aggregate(
        indexed_df, keys, "count(*) as _length", "min(_serial) as _first"
    ).coalesce(1)
    run_ends = run_stats.withColumn(
        "_end", F.sum("_length").over(Window.partitionBy(*by).orderBy(*run_columns))
    )
    offsets = measured(run_ends.selectExpr(*keys, "_end - _length - _first as _shift"))
    numbered_df = lookup_join(indexed_df, offsets, keys).withColumn(
        output_column, F.expr("_serial + _shift")
    )
    return numbered_df.drop(*run_columns, "_serial", "_shift")
