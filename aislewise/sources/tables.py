"""Read Parquet inputs with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.scaling.bypass import deduplicate_by_id

SCHEMAS = {
    "receipts": (
        "receipt_id long, customer_id long, store_id long, bought_at timestamp_ntz, "
        "posted_at timestamp_ntz, products array<string>"
    ),
    "basket_lines": "line_id long, line string",
    "catalog_lines": "line_id long, line string",
    "catalog_updates": "update_id long, posted_at timestamp_ntz, line string",
    "rec_requests": "request_id long, customer_id long, requested_at timestamp_ntz",
    "target_customers": "target_id long, customer_id long",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long",
    "part": "p_partkey long, p_name string",
}


def read_input(spark: SparkSession, schema_name: str, path: str) -> DataFrame:
    """Read a Parquet file or directory using the named schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def as_lines(table: DataFrame, order: str = "line_id") -> DataFrame:
    """Project a text table to ``(line_no, line)``; ``line_no`` gives the order but has gaps."""
    return table.selectExpr(f"{order} as line_no", "line")


def as_baskets(
    receipts: DataFrame, keep: Sequence[str] = (), drop_repeats: bool = True
) -> DataFrame:
    """Convert receipts to ``(basket_id, customer_id, names, *keep)``, deduplicating by default.

    A redelivered receipt is an exact duplicate row. Deduplication costs a shuffle of the ids and
    a second scan, so callers unaffected by duplicates can skip it with ``drop_repeats=False``.
    """
    baskets = receipts.selectExpr(
        "receipt_id basket_id", "customer_id", "products names", *keep
    )
    return deduplicate_by_id(baskets, "basket_id") if drop_repeats else baskets
