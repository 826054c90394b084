"""Customer segmentation features, segment statistics and segment-based recommendations.

Cluster *assignments* are rows ``(customer_id, features, cluster_id)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from aislewise.functions.dense import matrix_literal
from aislewise.functions.ranking import order_by_score_desc, top_n
from aislewise.functions.sql import aggregate, double_literal
from aislewise.operators import kmeans
from aislewise.operators.matching import rank_recommendations
from aislewise.operators.points import densify
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import SizedFrame, measured, spread


def class_features(
    class_profiles: DataFrame, class_count: int, cap: float
) -> DataFrame:
    """Return ``(customer_id, features)`` with normalized spending per class, in class id order.

    Values are clipped at ``cap`` so that an outlier purchase cannot dominate a profile.
    """
    return densify(
        class_profiles,
        "category_id",
        f"least(normalized, {double_literal(cap)})",
        class_count,
    )


def feature_rows(features: DataFrame) -> DataFrame:
    """Explode ``features`` into one ``(..., class_id, feature)`` row per element."""
    entries = features.selectExpr(
        "* except (features)", "posexplode(features) as (place, feature)"
    )
    return entries.selectExpr(
        "* except (place, feature)", "bigint(place) as class_id", "feature"
    )


def describe_segments(assignments: DataFrame, classes: SizedFrame) -> DataFrame:
    """Return the customer count, buyer count and mean feature value per segment and class."""
    stats = aggregate(
        feature_rows(assignments),
        ["cluster_id", "class_id"],
        "count(*) as customer_count",
        "count_if(feature > 0) as buyer_count",
        "avg(feature) as mean_feature",
    )
    return lookup_join(stats, classes, ["class_id"]).selectExpr(
        "cluster_id",
        "class_id",
        "class_name",
        "customer_count",
        "buyer_count",
        "mean_feature",
    )


def silhouettes(
    assignments: DataFrame, centroids: np.ndarray, sums: kmeans.ClusterSums
) -> DataFrame:
    """Return ``(cluster_id, customer_count, mean_silhouette)`` using squared Euclidean distance.

    A point's mean squared distance to a cluster's members is its squared distance to their mean
    plus their variance, so the exact score takes a single pass and needs no pairwise distances.
    """
    means = kmeans.compute_centroids(sums.vectors, sums.counts, otherwise=centroids)
    squared_shifts = np.square(means - centroids).sum(axis=1)
    variances = np.maximum(sums.costs / np.maximum(sums.counts, 1) - squared_shifts, 0)
    with_cluster_stats = assignments.selectExpr(
        "cluster_id",
        f"{kmeans.squared_distances(means)} as to_means",
        f"{matrix_literal(sums.counts[None])}[0] as sizes",
        f"{matrix_literal(variances[None])}[0] as variances",
    )
    distances = with_cluster_stats.selectExpr(
        "cluster_id",
        "sizes[int(cluster_id)] as size",
        "to_means[int(cluster_id)] + variances[int(cluster_id)] as to_own",
        "array_min(transform(to_means, "
        "(d, i) -> if(i != cluster_id and sizes[i] > 0, d + variances[i], null))) as b",
    ).selectExpr("cluster_id", "try_divide(to_own * size, size - 1) as a", "b")
    return aggregate(
        distances,
        ["cluster_id"],
        "count(*) as customer_count",
        "avg(coalesce(try_divide(b - a, greatest(a, b)), 0)) as mean_silhouette",
    )


def top_products_by_segment(
    assignments: SizedFrame, purchases: DataFrame, n: int
) -> DataFrame:
    """Return each segment's top ``n`` products by distinct buyer count.

    Columns: cluster_id, product_id, rank, buyer_count, buyer_share, subclass_id, class_id.
    """
    product_cols = ["product_id", "subclass_id", "class_id"]
    projected = purchases.select("customer_id", *product_cols)
    joined = lookup_join(
        projected.distinct(), assignments, ["customer_id"], keys_like=projected
    )
    counts = aggregate(joined, ["cluster_id", *product_cols], "count(*) as buyer_count")
    top_products = top_n(
        counts, ["cluster_id"], [counts.buyer_count.desc(), "product_id"], n
    )
    sizes = assignments.reduced_to(
        aggregate(assignments.frame, ["cluster_id"], "count(*) as size")
    )
    return lookup_join(top_products, sizes, ["cluster_id"]).selectExpr(
        "cluster_id",
        "product_id",
        "rank",
        "buyer_count",
        "buyer_count / size as buyer_share",
        "subclass_id",
        "class_id",
    )


def recommend_from_segments(
    scores: DataFrame,
    assignments: SizedFrame,
    top_products: SizedFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Recommend the best unpurchased product per customer and class from the segment's top list."""
    purchased = lookup_join(
        purchases, top_products.select("product_id"), ["product_id"], "left_semi"
    )
    combined = assignments.frame.unionByName(
        purchased.select("customer_id", "product_id"), allowMissingColumns=True
    )
    aggs = [
        "max(cluster_id) as cluster_id",
        "collect_set(product_id) as owned_favourites",
    ]
    customers = measured(aggregate(combined, ["customer_id"], *aggs))
    segment_products = top_products.select(
        "cluster_id", "subclass_id", "class_id", "product_id"
    )
    candidate_subclasses = measured(
        top_products.gathered().select("subclass_id").distinct()
    )
    scores = lookup_join(scores, candidate_subclasses, ["subclass_id"], "left_semi")
    if customers.fits_broadcast:
        joined = lookup_join(scores, customers, ["customer_id"])
    else:
        # Each customer has at most one score per subclass, so the join needs no salting, and both
        # rankings below can reuse its partitioning.
        scores = spread(
            scores, ["customer_id"], customers.rows * candidate_subclasses.rows
        )
        joined = scores.join(customers.frame.hint("merge"), "customer_id")
    candidates = lookup_join(
        joined, segment_products, ["cluster_id", "subclass_id"]
    ).where("not array_contains(owned_favourites, product_id)")
    top_per_class = top_n(
        candidates,
        ["customer_id", "class_id"],
        order_by_score_desc("similarity", "product_id"),
        1,
    )
    return rank_recommendations(top_per_class).selectExpr(
        "customer_id", "cluster_id", "rank", "product_id", "class_id", "similarity"
    )
