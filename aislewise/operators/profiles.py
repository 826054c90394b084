"""Customer profiles: spending per category, relative to the average customer.

There are no prices, so spending is measured as an item count. Items are first aggregated to one row
per customer and subclass. All per-customer windows run on those rows, so window size is bounded by
the taxonomy, even for a hot key such as a shared store loyalty card.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import aggregate, unpivot_levels
from aislewise.scaling.joins import lookup_join, make_salter
from aislewise.scaling.limits import task_rows
from aislewise.scaling.sized import SizedFrame, measured, spread
from aislewise.scaling.sized import totals as overall
from aislewise.settings import CATEGORY_LEVELS, SUBCLASS, UNKNOWN
from aislewise.storage.scratch import materialize

PROFILE_KEY = ("customer_id", "level", "category_id")


def active_customers(baskets: DataFrame) -> DataFrame:
    """Return the ids of customers who bought at least one item, including unknown items."""
    customer_baskets = baskets.where(
        "customer_id is not null and array_size(names) > 0"
    )
    return customer_baskets.select("customer_id").distinct()


def aggregate_spending(
    items: DataFrame,
    by: Sequence[str] = (),
    extra_aggs: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return ``(customer_id, subclass_id, class_id, item_count)``, excluding anonymous items.

    ``by`` adds grouping columns and ``extra_aggs`` adds aggregates computed in the same pass.

    A customer's items are scattered across a large input, so map-side aggregation would hold nearly
    one row per item. Items are therefore first repartitioned by customer into bounded partitions,
    with hot keys salted by subclass. If rescanning the items to plan this is expensive, pass
    ``sizes``: ``(customer_id, basket_size)`` rows with approximately the same totals.
    """
    keys = [*by, "customer_id", "subclass_id", "class_id"]
    aggs = ["count(*) item_count", *extra_aggs]
    items = items.where("customer_id is not null")
    sizes = (
        items.selectExpr("customer_id", "1 as basket_size") if sizes is None else sizes
    )
    row_count = overall(sizes, "coalesce(sum(basket_size), 0) as rows")["rows"]
    if row_count <= task_rows(items.sparkSession):
        return aggregate(items, keys, *aggs)
    salted = make_salter(sizes, ["customer_id"])(
        items, "if(_ways is null, 0, subclass_id)"
    )
    counts = aggregate(
        spread(salted, ["customer_id", "_salt"], row_count), [*keys, "_salt"], *aggs
    )
    # This sort order compresses much better, both in storage and in shuffles.
    return counts.drop("_salt").sortWithinPartitions("customer_id", "subclass_id", *by)


def spending_by_level(
    spending: DataFrame, levels: Sequence[str] = CATEGORY_LEVELS, by: Sequence[str] = ()
) -> DataFrame:
    """Roll spending up to ``(customer_id, level, category_id, item_count)``."""
    unpivoted = spending.selectExpr(
        *by, "customer_id", "item_count", unpivot_levels(levels, "_id", "category_id")
    )
    return aggregate(unpivoted, [*by, *PROFILE_KEY], "sum(item_count) as item_count")


def spending_totals(spending: DataFrame) -> DataFrame:
    """Return item and category counts as ``(customer_id, level, total, category_count)``."""
    totals = aggregate(
        spending,
        ["customer_id"],
        "sum(item_count) as total",
        "count(*) as subclass_count",
        "count(distinct class_id) as class_count",
    )
    unpivoted = totals.selectExpr(
        "*", unpivot_levels(CATEGORY_LEVELS, "_count", "category_count")
    )
    return unpivoted.selectExpr("customer_id", "level", "total", "category_count")


def _with_total(spending: DataFrame) -> DataFrame:
    return spending.selectExpr(
        "*", "sum(item_count) over (partition by customer_id) as total"
    )


def spending_shares(
    spending: DataFrame, levels: Sequence[str] = CATEGORY_LEVELS
) -> DataFrame:
    """Return :func:`spending_by_level` with each category's ``share`` of the customer's items."""
    by_level = spending_by_level(_with_total(spending), levels, by=["total"])
    return by_level.selectExpr(
        *PROFILE_KEY, "item_count", "item_count / total as share"
    )


def normalization_factors(
    spending: DataFrame, count_buyers: bool = False
) -> SizedFrame:
    """Return ``(level, category_id, [buyer_count,] item_count, share_total, factor)`` per category.

    ``factor`` is the reciprocal of the mean share over all active customers, including non-buyers.
    Each customer's shares sum to 1, so the total at either level equals the customer count.
    """
    unpivot_expr = unpivot_levels(CATEGORY_LEVELS, "_id", "category_id")
    unpivoted = _with_total(spending).selectExpr("*", unpivot_expr)
    totals = aggregate(
        unpivoted,
        ["level", "category_id"],
        *(["count(distinct customer_id) as buyer_count"] if count_buyers else []),
        "sum(item_count) as item_count",
        "sum(item_count / total) as share_total",
    )
    return _with_factor(totals)


def _with_factor(totals: DataFrame) -> SizedFrame:
    """Materialize the totals and add ``factor``. The per-level sum is computed lazily on read."""
    materialized = measured(totals.selectExpr("*", "double(null) as factor"))
    factor = F.expr("rint(sum(share_total) over (partition by level)) / share_total")
    return materialized.reduced_to(materialized.gathered().withColumn("factor", factor))


def normalize(shares: DataFrame, factors: SizedFrame) -> DataFrame:
    """Add ``normalized``, where 1 is average interest. A category without a factor is unscaled."""
    join_keys = ["level", "category_id"]
    joined = lookup_join(
        shares, factors.select(*join_keys, "factor"), join_keys, "left"
    )
    return joined.selectExpr(
        *shares.columns, "share * coalesce(factor, 1) as normalized"
    )


def profiles_from_counts(counts: DataFrame) -> DataFrame:
    """Add ``share`` and ``normalized`` to the :func:`spending_by_level` rows of all customers."""
    share_expr = (
        "item_count / sum(item_count) over (partition by customer_id, level) as share"
    )
    shares = materialize(counts.selectExpr("*", share_expr))
    totals = aggregate(shares, ["level", "category_id"], "sum(share) as share_total")
    return normalize(shares, _with_factor(totals))


def refiled_counts(
    stored_counts: DataFrame,
    items: DataFrame,
    old_catalog: DataFrame,
    new_catalog: DataFrame,
) -> DataFrame:
    """Return the per-level ``stored_counts``, adjusted for recategorized products.

    Both catalogs map each ``product`` to its category ids. ``items`` holds the source items of the
    counts, by product name, and may contain duplicate baskets. Only recategorized items are
    shuffled and counted.
    """

    def unpivot(catalog: DataFrame, output_col: str) -> DataFrame:
        return catalog.selectExpr(
            "product", unpivot_levels(CATEGORY_LEVELS, "_id", output_col)
        )

    changes = unpivot(old_catalog, "source").join(
        unpivot(new_catalog, "goal"), ["product", "level"], "full"
    )
    changes = measured(changes.fillna(UNKNOWN).where("source != goal"))
    changed_items = lookup_join(items, changes, ["product"]).drop("product").distinct()
    deltas = changed_items.selectExpr(
        "customer_id", "level", "stack(2, source, -1L, goal, 1L)"
    )
    counts = stored_counts.select(*PROFILE_KEY, "item_count").union(deltas)
    return aggregate(counts, PROFILE_KEY, "sum(item_count) as item_count").where(
        "item_count > 0"
    )


def compare_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join profiles into ``count_before``, ``count_after`` and new ``normalized``."""
    earlier = before.selectExpr(*PROFILE_KEY, "item_count as count_before")
    later = after.selectExpr(*PROFILE_KEY, "item_count as count_after", "normalized")
    return earlier.join(later, list(PROFILE_KEY), "full").fillna(
        0, ["count_before", "count_after"]
    )


def subclass_interest(spending: DataFrame, factors: SizedFrame) -> DataFrame:
    """Add the subclass-level ``normalized`` value to ``spending``, preserving its columns."""
    shares = _with_total(spending).selectExpr(
        "*",
        f"'{SUBCLASS}' as level",
        "subclass_id as category_id",
        "item_count / total as share",
    )
    return normalize(shares, factors).drop("level", "category_id", "share", "total")


def taste_vectors(spending: DataFrame, factors: SizedFrame) -> DataFrame:
    """Convert ``spending`` to sparse vectors ``(customer_id, dim_id, weight, ...)``.

    The weights are the normalized values times the customer's total. Cosine similarity is
    scale-invariant, and not dividing by the total saves a shuffle.
    """
    scales = factors.where(f"level = '{SUBCLASS}'").select(
        "category_id as subclass_id", "factor"
    )
    return lookup_join(spending, scales, ["subclass_id"], "left").selectExpr(
        "* except (subclass_id, class_id, item_count, factor)",
        "subclass_id as dim_id",
        "item_count * coalesce(factor, 1) as weight",
    )
