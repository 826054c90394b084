"""Evaluation reports for recommendations ``(customer_id, rank, product_id, similarity)``.

Where a hot product or customer key could skew a join, the inputs are unioned and aggregated
instead, so that each task partially aggregates its rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from aislewise.functions.ranking import TIE_DECIMALS
from aislewise.functions.sql import aggregate, union_by_name
from aislewise.storage.scratch import materialize

_RECOMMENDATION_KEY = ("customer_id", "product_id")


def count_recommendations(
    recommendations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ``(customer_id, recommendation_count)`` for all ``customers``, including zeros."""
    combined = union_by_name(
        customers.select("customer_id"), recommendations.select(*_RECOMMENDATION_KEY)
    )
    return aggregate(
        combined, ["customer_id"], "count(product_id) as recommendation_count"
    )


def product_exposure(
    recommendations: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each product's recommendations, rank-1 recommendations and existing buyers."""
    buyers = purchases.select(*_RECOMMENDATION_KEY).distinct()
    combined = union_by_name(
        products.select("product_id"),
        recommendations.select("product_id", "rank", "similarity"),
        buyers.withColumnRenamed("customer_id", "buyer"),
    )
    return aggregate(
        combined,
        ["product_id"],
        "count(rank) as offered_count",
        "count_if(rank = 1) as first_count",
        "count(buyer) as buyer_count",
        "avg(similarity) as mean_similarity",
    )


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the recommendations found in only one of two runs, with status 'dropped' or 'added'."""
    previous = old.selectExpr(
        *_RECOMMENDATION_KEY, "rank as old_rank", "similarity as old_similarity"
    )
    joined = previous.join(
        new.select(*_RECOMMENDATION_KEY, "rank", "similarity"),
        list(_RECOMMENDATION_KEY),
        "full",
    )
    return joined.where("old_rank is null or rank is null").selectExpr(
        *_RECOMMENDATION_KEY,
        "if(rank is null, 'dropped', 'added') as status",
        "coalesce(rank, old_rank) as rank",
        "coalesce(similarity, old_similarity) as similarity",
    )


def compare_recommendation_hits(
    variants: Mapping[str, DataFrame], test_items: DataFrame
) -> DataFrame:
    """Return one row with ``<name>_offers`` and ``<name>_hits`` columns for each named variant.

    A hit is a recommendation that the customer bought at least once in ``test_items``.
    """
    flagged_dfs = [
        df.selectExpr(*_RECOMMENDATION_KEY, f"true as {name}")
        for name, df in variants.items()
    ]
    combined = union_by_name(
        *flagged_dfs, test_items.selectExpr(*_RECOMMENDATION_KEY, "true as bought")
    )
    pairs = aggregate(
        combined,
        _RECOMMENDATION_KEY,
        *(f"max({name}) as {name}" for name in [*variants, "bought"]),
    )
    offer_exprs = [f"count({name}) as {name}_offers" for name in variants]
    hit_exprs = [f"count_if({name} and bought) as {name}_hits" for name in variants]
    return pairs.selectExpr(*offer_exprs, *hit_exprs)


def backtest(
    recommendations: DataFrame,
    known_customers: DataFrame,
    test_items: DataFrame,
    ks: Sequence[int],
) -> DataFrame:
    """Compute precision@k and hit rate, with one row for each cutoff in ``ks``.

    ``known_customers`` holds the customers known when the recommendations were made. Only those who
    also appear in ``test_items`` are evaluated; a hit is a recommended product that they bought in
    that later period.
    """
    combined = union_by_name(
        known_customers.selectExpr("customer_id", "true as served"),
        recommendations.select(*_RECOMMENDATION_KEY, "rank"),
        test_items.selectExpr(*_RECOMMENDATION_KEY, "true as bought"),
    )
    pairs = aggregate(
        combined,
        _RECOMMENDATION_KEY,
        "max(served) served",
        "max(bought) bought",
        "max(rank) rank",
    )
    customer_metrics = aggregate(
        pairs,
        ["customer_id"],
        "max(served) and max(bought) as evaluated",
        *(f"count_if(rank <= {k}) as offers_{k}" for k in ks),
        *(f"count_if(rank <= {k} and bought) as hits_{k}" for k in ks),
    ).where("evaluated")
    cutoff_structs = ", ".join(
        f"struct({k}L as k, count(*) as customer_count, coalesce(sum(offers_{k}), 0) recommended,"
        f" coalesce(sum(hits_{k}), 0) as hits, count_if(hits_{k} > 0) as reached)"
        for k in ks
    )
    totals = customer_metrics.selectExpr(
        f"array({cutoff_structs}) as cutoffs"
    ).selectExpr("inline(cutoffs)")
    return totals.selectExpr(
        "* except (reached)",
        "try_divide(hits, recommended) as precision_at_k",
        "try_divide(reached, customer_count) as hit_rate",
    )


def precision_by_score(
    recommendations: DataFrame, test_items: DataFrame, bands: int
) -> DataFrame:
    """Compute recommendation precision in each of ``bands`` equal-width similarity buckets.

    Only customers who appear in ``test_items`` are evaluated. ``precision_from_here`` is the
    cumulative precision of all recommendations at or above the bucket's ``least_similarity``.
    """
    purchases = materialize(test_items.select(*_RECOMMENDATION_KEY).dropna().distinct())
    test_customers = purchases.select("customer_id").distinct()
    outcomes = recommendations.join(test_customers, "customer_id", "left_semi").join(
        purchases.selectExpr("*", "true as hit"), list(_RECOMMENDATION_KEY), "left"
    )
    bucket_expr = (
        f"least(floor(round(similarity * {bands}, {TIE_DECIMALS})), {bands - 1})"
    )
    counts = aggregate(
        outcomes.selectExpr(f"{bucket_expr} / {bands} as least_similarity", "hit"),
        ["least_similarity"],
        "count(*) as recommended",
        "count(hit) as hits",
    )
    cumulative_window = "over (order by least_similarity desc)"
    return counts.selectExpr(
        "*",
        "hits / recommended as precision",
        f"sum(hits) {cumulative_window} / sum(recommended) {cumulative_window} as precision_from_here",
    )


def novelty_by_class(recommendations: DataFrame, spending: DataFrame) -> DataFrame:
    """Count recommendations by class and by novelty relative to the customer's purchase history.

    ``novelty`` is 'new_class', 'new_subclass' within a previously bought class, or 'new_product'.
    """
    key_cols = ["customer_id", "class_id", "subclass_id"]
    combined = union_by_name(
        recommendations.select(*key_cols, "similarity"),
        spending.selectExpr(*key_cols, "true as bought"),
    )
    labeled = combined.repartition("customer_id").selectExpr(
        "class_id",
        "similarity",
        f"""case when max(bought) over (partition by {", ".join(key_cols)}) then 'new_product'
            when max(bought) over (partition by customer_id, class_id) then 'new_subclass'
            else 'new_class' end as novelty""",
    )
    return aggregate(
        labeled.where("similarity is not null"),
        ["class_id", "novelty"],
        "count(*) as recommendation_count",
        "avg(similarity) as mean_similarity",
    )
