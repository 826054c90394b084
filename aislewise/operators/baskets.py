"""Convert baskets of product names into items and category sets with taxonomy IDs.

A basket is a row ``(basket_id, names, ...)``; any extra columns are passed through to its items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import aggregate, unpivot_levels
from aislewise.functions.text import trim_elements, split_fields, trim_column_if_padded
from aislewise.operators.best_sellers import find_best_sellers, join_catalog
from aislewise.operators.taxonomy import ITEM_IDS, Taxonomy
from aislewise.scaling.joins import lookup_join
from aislewise.settings import CATEGORY_LEVELS, CLASS, SUBCLASS, UNKNOWN, Assignment

_NAMES = split_fields("line", ",")


def parse_baskets(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` rows of comma-separated names into one basket per line."""
    return lines.selectExpr("line_no as basket_id", f"{trim_elements(_NAMES)} as names")


def count_items_per_line(lines: DataFrame) -> DataFrame:
    """Return the ``basket_size`` of each line without the cost of trimming its names."""
    return lines.selectExpr(f"bigint(size({_NAMES})) as basket_size")


def size_statistics(sizes: DataFrame) -> DataFrame:
    """Return one row with basket and item counts and the min, max and mean basket size."""
    return sizes.selectExpr(
        "count(*) as basket_count",
        "coalesce(sum(basket_size), 0) as item_count",
        "min(basket_size) as min_size",
        "max(basket_size) as max_size",
        "avg(basket_size) as mean_size",
    )


def with_assigned_customer(
    baskets: DataFrame, assignment: Assignment = Assignment()
) -> DataFrame:
    """Assign a ``customer_id`` to anonymous baskets by hashing the seed and basket ID.

    Unlike a random generator, this is deterministic across partitionings and retries.
    """
    digest_expr = f"md5(concat('{int(assignment.seed)}:', basket_id))"
    hash_expr = f"bigint(conv(left({digest_expr}, 8), 16, 10))"
    return baskets.withColumn(
        "customer_id", F.expr(f"{hash_expr} % {int(assignment.customers)}")
    )


def explode_item_names(baskets: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode baskets into one row per item, with its ``pos`` and trimmed name as ``product``.

    With ``keep_empty``, an empty basket produces one row with a null ``pos``.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    items = baskets.selectExpr(
        "* except (names)", f"{explode_fn}(names) as (pos, product)"
    )
    return items.withColumn("product", F.expr(trim_column_if_padded("product")))


def match_products(
    items: DataFrame, taxonomy: Taxonomy, best_sellers: DataFrame | None = None
) -> DataFrame:
    """Add the ``ITEM_IDS`` columns by exact match on ``product``, using -1 for unknown items.

    A catalog too large to broadcast is joined using ``best_sellers``, computed here if not given.
    """
    catalog = taxonomy.ids_by_name
    if catalog.fits_broadcast:
        matched = lookup_join(items, catalog, ["product"], "left")
    else:
        best_sellers = (
            find_best_sellers(items, catalog) if best_sellers is None else best_sellers
        )
        matched = join_catalog(items, catalog, best_sellers)
    return matched.withColumns(
        {name: F.expr(f"coalesce({name}, {UNKNOWN})") for name in ITEM_IDS}
    )


def _aggregate_by_basket(items: DataFrame, /, **agg_exprs: str) -> DataFrame:
    """Aggregate items by their basket-level columns, ignoring empty-basket placeholder values."""
    basket_cols = [
        name for name in items.columns if name not in ("pos", "product", *ITEM_IDS)
    ]
    filter_clause = "filter (where pos is not null)" if "pos" in items.columns else ""
    return aggregate(
        items,
        basket_cols,
        *(f"{expr} {filter_clause} as {name}" for name, expr in agg_exprs.items()),
    )


def member_sets(items: DataFrame) -> DataFrame:
    """Return each basket's sorted, distinct ``class_ids``, ``subclass_ids`` and ``product_ids``.

    Unknown items count as a category but not as a product. Only the sets used downstream are
    computed, and category sets are bounded by the taxonomy size regardless of basket size.
    Duplicates of a basket do not affect the result.
    """
    # Pack the class and subclass IDs into one 64-bit value so only one category set is shuffled.
    grouped = _aggregate_by_basket(
        items,
        _categories="collect_set(shiftleft(bigint(class_id), 32) + int(subclass_id + 1))",
        _products=f"collect_set(nullif(product_id, {UNKNOWN}))",
    )
    unpack_exprs = {
        CLASS: "shiftright(pair, 32)",
        SUBCLASS: f"(pair & {(1 << 32) - 1}) - 1",
    }
    set_exprs = (
        f"sort_array(array_distinct(transform(_categories, pair -> {unpack_exprs[level]}))) {level}_ids"
        for level in CATEGORY_LEVELS
    )
    return grouped.selectExpr(
        "* except (_categories, _products)",
        *set_exprs,
        "sort_array(_products) as product_ids",
    )


def pack_items(items: DataFrame) -> DataFrame:
    """Collect each basket's ``ITEM_IDS`` into one ``items`` array, for whole-basket reads."""
    return _aggregate_by_basket(
        items, items=f"collect_list(struct({', '.join(ITEM_IDS)}))"
    )


def match_baskets(baskets: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Convert baskets of names to packed baskets, with no shuffle if the catalog is broadcast."""
    if taxonomy.ids_by_name.fits_broadcast:
        return taxonomy.name_index.pack(baskets)
    return pack_items(
        match_products(explode_item_names(baskets, keep_empty=True), taxonomy)
    )


def unpack_items(packed_baskets: DataFrame) -> DataFrame:
    """Explode packed baskets into items. Inverts :func:`pack_items`, except for item order."""
    return packed_baskets.selectExpr(
        "* except (items)", "explode(items) as item"
    ).selectExpr("* except (item)", *(f"item.{name}" for name in ITEM_IDS))


def packed_member_sets(packed_baskets: DataFrame) -> DataFrame:
    """Compute :func:`member_sets` from packed baskets without a shuffle."""
    id_exprs = {f"{level}_ids": f"items.{level}_id" for level in CATEGORY_LEVELS}
    id_exprs["product_ids"] = f"array_remove(items.product_id, {UNKNOWN})"
    set_exprs = (
        f"sort_array(array_distinct({expr})) as {name}"
        for name, expr in id_exprs.items()
    )
    return packed_baskets.selectExpr("* except (items)", *set_exprs)


def member_sets_by_level(
    baskets: DataFrame,
    levels: Sequence[str] = CATEGORY_LEVELS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one ``(level, members)`` row per basket and level, as input for rule mining."""
    return baskets.selectExpr(*keep, unpivot_levels(levels, "_ids", "members"))


def category_counts(items: DataFrame) -> DataFrame:
    """Count items per basket and category as ``(basket_id, level, category_id, item_count)``."""
    unpivoted = items.selectExpr(
        "basket_id", unpivot_levels(CATEGORY_LEVELS, "_id", "category_id")
    )
    return aggregate(
        unpivoted, ["basket_id", "level", "category_id"], "count(*) as item_count"
    )


def aggregate_demand(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``item_count`` and ``basket_count`` for items grouped by ``group_cols``."""
    per_basket = aggregate(items, ["basket_id", *group_cols], "count(*) as n")
    return aggregate(
        per_basket, group_cols, "sum(n) as item_count", "count(*) as basket_count"
    )


def product_demand(packed_baskets: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_demand` per ``product_id`` from packed baskets in one shuffle."""
    sorted_ids = packed_baskets.selectExpr("sort_array(items.product_id) as ids")
    items = sorted_ids.selectExpr("ids", "posexplode(ids) as (place, product_id)")
    return aggregate(
        items,
        ["product_id"],
        "count(*) as item_count",
        "count_if(get(ids, place - 1) is distinct from product_id) as basket_count",
    )


def unknown_items(items: DataFrame) -> DataFrame:
    """Return items with a non-null name that matches no product."""
    return items.where(f"product_id = {UNKNOWN} and product is not null")


def unknown_names(items: DataFrame) -> DataFrame:
    """Return each unmatched product name with its item, basket and customer counts."""
    return aggregate(
        aggregate_demand(unknown_items(items), ["product", "customer_id"]),
        ["product"],
        "sum(item_count) as item_count",
        "sum(basket_count) as basket_count",
        "count(customer_id) as customer_count",
    ).withColumnRenamed("product", "name")
