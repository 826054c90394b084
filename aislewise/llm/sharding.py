"""Partition documents into size-balanced shards, clustered by metadata with a k-d tree.

Each leaf is a shard. The tree is built level by level, processing all nodes of a level in the same
few Spark jobs, and is represented by just two columns. Each node is sorted across many tasks, so
its weighted median is exact without any task holding the whole node. Ties along an axis are broken
by text hash, so even a source with a third of the corpus can be split. Only DataFrame functions
are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from aislewise.llm.frames import (
    doc_id_sort_key,
    prepare_join_side,
    text_digest,
    text_or_empty,
)
from aislewise.storage.scratch import materialize

# A point is heavy if its size exceeds both this fraction of a shard and this multiple of the mean.
_HEAVY_SHARE = 1 / 256
_HEAVY_POINTS = 4


def document_size() -> Column:
    """Return the text size in UTF-8 bytes, plus one byte for the terminator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard, ordered by ``doc_id``).

    Nodes are split until the leaves reach ``target_bytes``. If ``shards`` is set, the target is the
    total size divided by ``shards``. Each node splits on the dimension with the widest range
    relative to its range in the full table. Numbers, dates and timestamps keep their order, with
    null and non-finite values first; other types are ordered by hash.

    Identical texts are grouped in one shard. A heavy group that straddles a split goes to a side
    with spare capacity, and neighboring light groups are moved to rebalance it; shards are skewed
    only if there are too few light groups. A group larger than the target spans as few shards as
    possible. Duplicate rows each get a slot. ``size`` and ``group`` override ``document_size`` and
    the grouping key, so that a manifest without a text column can be sharded.
    """
    axes = [f"x{i}" for i in range(len(dimensions))]
    rows = docs.select(
        F.struct("*").alias("row"),
        doc_id_sort_key().alias("doc"),
        F.coalesce(document_size() if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(text_digest() if group is None else group).alias("point"),
        *[_coordinate(docs, name).alias(axis) for name, axis in zip(dimensions, axes)],
    )
    points = _build_weighted_points(rows, axes)
    size_aggs = [
        F.coalesce(agg_func("size"), F.lit(0)) for agg_func in (F.sum, F.max, F.avg)
    ]
    total_size, max_size, mean_size, *widths = points.agg(
        *size_aggs, *map(_half_range, axes)
    ).first()
    n_leaves = shards or max(1, math.ceil(total_size / target_bytes))
    heavy_threshold = max(
        _HEAVY_SHARE * total_size / n_leaves, _HEAVY_POINTS * mean_size
    )
    if max_size * n_leaves > total_size:
        rows = _split_large_groups(rows, points, total_size / n_leaves)
        points = _build_weighted_points(rows, axes)

    # A node is identified by its first shard id and its leaf count.
    points = points.withColumn("leaves", F.lit(n_leaves))
    for _ in range((n_leaves - 1).bit_length()):
        sorted_df = _sort_along_widest_axis(
            points, dict(zip(axes, widths)), heavy_threshold
        )
        split_df = (
            _split_around_heavy_points(sorted_df)
            if max_size > heavy_threshold
            else _split_at_median(sorted_df)
        )
        points = materialize(_descend(split_df).select(points.columns))

    sharded = rows.join(prepare_join_side(points.select("point", "shard")), "point")
    sharded = sharded.select("row", "shard", "doc", "point", F.lit(1).alias("size"))
    with_slots = _with_prefix_sums(sharded, ["doc", "point"], before="size")
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("before"))
    )
    return with_slots.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, one slot-sorted Parquet file per shard."""
    sorted_df = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _sort_along_widest_axis(
    points: DataFrame, global_widths: dict[str, float | None], heavy_threshold: float
) -> DataFrame:
    """Sort each node's points on its widest axis. ``quota`` is the left child's target size."""
    relative_widths = [
        F.coalesce(_half_range(axis) / (width or 1), F.lit(0.0))
        for axis, width in global_widths.items()
    ]
    widest_axis = (
        F.array_position(
            F.array(*relative_widths), F.array_max(F.array(*relative_widths))
        )
        - 1
    )
    points = points.withColumn(
        "heavy", F.when(F.col("size") > heavy_threshold, F.col("size")).otherwise(0)
    )
    node_stats = points.groupBy("shard").agg(
        F.sum("size").alias("total"),
        F.sum("heavy").alias("heavy_total"),
        widest_axis.alias("axis"),
    )
    sort_key = F.get(F.array(*global_widths), F.col("axis").cast("int"))
    keyed_df = points.join(prepare_join_side(node_stats), "shard").withColumn(
        "along", sort_key
    )
    sorted_df = _with_prefix_sums(
        keyed_df, ["along", "point"], before="size", heavy_before="heavy"
    )
    return sorted_df.withColumn(
        "quota", F.expr("double(total) * (leaves div 2) / leaves")
    )


def _split_at_median(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.withColumn("goes_right", F.expr("before + size / 2 >= quota"))


def _split_around_heavy_points(sorted_df: DataFrame) -> DataFrame:
    """Assign heavy points to minimize overflow, then split light points at the remaining quota."""
    left_overflow = "greatest(0, heavy_before + heavy - quota)"
    right_overflow = "greatest(0, heavy_total - heavy_before - (total - quota))"
    side_sql = f"if(leaves = 1 or {left_overflow} = {right_overflow}, goes_right, {right_overflow} < {left_overflow})"
    split_df = materialize(
        _split_at_median(sorted_df).withColumn("goes_right", F.expr(side_sql))
    )
    left_heavy_sizes = split_df.groupBy("shard").agg(
        F.expr("sum(if(goes_right, 0, heavy)) as taken")
    )
    side_sql = (
        "if(heavy > 0, goes_right, before - heavy_before + size / 2 >= quota - taken)"
    )
    return split_df.join(prepare_join_side(left_heavy_sizes), "shard").withColumn(
        "goes_right", F.expr(side_sql)
    )


def _descend(split_df: DataFrame) -> DataFrame:
    left_leaves = F.expr("int(leaves div 2)")
    goes_right = F.col("goes_right")
    return split_df.withColumns(
        {
            "shard": F.col("shard") + F.when(goes_right, left_leaves).otherwise(0),
            "leaves": F.when(goes_right, F.col("leaves") - left_leaves).otherwise(
                left_leaves
            ),
        }
    )


def _with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Add exclusive prefix sums within each shard, specified as ``output_name=input_column``.

    Rows are range-partitioned and materialized so that retries see the same partitions. Each
    partition is summed independently, then offset by the total of the preceding partitions.
    """

    def prefix_sums(window: WindowSpec) -> dict[str, Column]:
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            name: F.sum(column).over(window) - F.col(column)
            for name, column in sum_columns.items()
        }

    partitioned = df.repartitionByRange("shard", *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy("shard", "range").agg(
        *[F.sum(x).alias(x) for x in sum_columns.values()]
    )
    offsets = totals.withColumns(
        prefix_sums(Window.partitionBy("shard").orderBy("range"))
    )
    with_offsets = partitioned.join(
        prepare_join_side(offsets.select("shard", "range", *sum_columns)),
        ["shard", "range"],
    )
    local_sums = prefix_sums(Window.partitionBy("shard", "range").orderBy(*order_by))
    return with_offsets.withColumns(
        {name: F.col(name) + local_sums[name] for name in sum_columns}
    )


def _build_weighted_points(rows: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Aggregate each group into a weighted point at its minimum coordinates, in the root node."""
    min_coordinates = [F.min(axis).alias(axis) for axis in axes]
    points = rows.groupBy("point").agg(F.sum("size").alias("size"), *min_coordinates)
    return materialize(points.withColumn("shard", F.lit(0)))


def _split_large_groups(
    rows: DataFrame, points: DataFrame, target_size: float
) -> DataFrame:
    oversized_keys = prepare_join_side(
        points.where(F.col("size") > target_size).select("point")
    )
    oversized_rows = rows.join(oversized_keys, "point", "left_semi").withColumn(
        "shard", F.col("point")
    )
    # Salt only the lowest bits of the key so that a group's shard-sized chunks sort together.
    salted_key = F.col("point").bitwiseXOR(F.floor(F.col("before") / target_size))
    salted_rows = _with_prefix_sums(oversized_rows, ["doc"], before="size").withColumn(
        "point", salted_key
    )
    salted_rows = materialize(salted_rows.select(rows.columns))
    return rows.join(oversized_keys, "point", "left_anti").unionByName(salted_rows)


def _coordinate(docs: DataFrame, name: str) -> Column:
    data_type = docs.select(name).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return F.col(name).cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        value = F.col(name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.xxhash64(name).cast("double")


def _half_range(axis: str) -> Column:
    """Return half the range of ``axis``. Halving before subtracting avoids overflow to infinity."""
    return F.max(axis) / 2 - F.min(axis) / 2
