"""Queries on basket sizes, item encoding and unmatched product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.sql import to_sorted_csv
from aislewise.jobs.catalog import publish_name_matches
from aislewise.operators.baskets import (
    category_counts,
    count_items_per_line,
    parse_baskets,
    size_statistics,
    unknown_names,
    with_assigned_customer,
)
from aislewise.queries.inputs import Inputs
from aislewise.scaling.numbering import number_rows
from aislewise.storage.scratch import new_folder

PREVIEW_ROWS = 5


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket and item counts and basket size statistics for the transactions file."""
    return size_statistics(
        count_items_per_line(Inputs(spark, data_dir).table("basket_lines"))
    )


def basket_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five baskets of the transactions file."""
    head = (
        Inputs(spark, data_dir)
        .table("basket_lines")
        .orderBy("line_id")
        .limit(PREVIEW_ROWS)
    )
    lines = number_rows(head, ["line_id"], "line_no", at_most=PREVIEW_ROWS)
    return parse_baskets(lines).selectExpr(
        "basket_id",
        "bigint(size(names)) as basket_size",
        "array_join(names, ', ') as preview",
    )


def assign_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the anonymous baskets to 100 customers, evenly and deterministically."""
    lines = Inputs(spark, data_dir).table("basket_lines").select("line_id")
    return with_assigned_customer(
        number_rows(lines, ["line_id"], "basket_id").drop("line_id")
    )


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt item with its product, subclass and class ids (-1 if unknown)."""
    return (
        Inputs(spark, data_dir)
        .sales()
        .items.selectExpr(
            "basket_id as receipt_id",
            "bigint(pos) as pos",
            "customer_id",
            "product_id",
            "subclass_id",
            "class_id",
        )
    )


def unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item names missing from the catalog, with their item, basket and customer counts."""
    return unknown_names(Inputs(spark, data_dir).sales().items)


def match_unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nearest product within edit distance 2 of each unknown name, for review."""
    inputs = Inputs(spark, data_dir)
    return publish_name_matches(
        inputs.table("receipts"), inputs.taxonomy, new_folder(spark)
    )


def basket_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subclasses and classes of each receipt."""
    baskets = Inputs(spark, data_dir).sales().baskets
    id_sets = baskets.selectExpr("basket_id as receipt_id", "subclass_ids", "class_ids")
    return id_sets.withColumns(
        {col: to_sorted_csv(col) for col in ("subclass_ids", "class_ids")}
    )


def basket_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each receipt's items per class and per subclass."""
    counts = category_counts(Inputs(spark, data_dir).sales().items)
    return counts.withColumnRenamed("basket_id", "receipt_id")
