"""Map warehouse order tables (orders, order lines, parts) to the catalog and sales schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame


def part_entries(parts: DataFrame) -> DataFrame:
    """Convert parts with a non-null name to catalog entries, using the part key as ``line_no``.

    The part key is also the product name. The part name ("small ring") is the subclass,
    and its last word ("ring") is the class.
    """
    return parts.where("p_name is not null").selectExpr(
        "p_partkey as line_no",
        "string(p_partkey) as product",
        "p_name as subclass",
        "substring_index(p_name, ' ', -1) as class_name",
    )


def order_items(order_lines: DataFrame) -> DataFrame:
    """Return one ``(basket_id, product)`` row per order line, ignoring quantity."""
    return order_lines.selectExpr(
        "l_orderkey as basket_id", "string(l_partkey) as product"
    )


def order_buyers(orders: DataFrame) -> DataFrame:
    return orders.selectExpr("o_orderkey as basket_id", "o_custkey as customer_id")
