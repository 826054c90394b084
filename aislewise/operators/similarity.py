"""Cosine similarity between sparse vectors, stored as rows ``(<key>, dim_id, weight)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aislewise.functions.ranking import order_by_score_desc, top_n
from aislewise.functions.sql import aggregate
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.limits import shuffle_partitions
from aislewise.scaling.sized import SizedFrame, measured, spread


def l2_normalize(vectors: DataFrame, key: str) -> DataFrame:
    """Scale each vector to unit length, so that dot products equal cosine similarities."""
    norm_expr = f"sqrt(sum(weight * weight) over (partition by {key}))"
    return vectors.selectExpr(
        "* except (weight)", f"try_divide(weight, {norm_expr}) as weight"
    )


def cosine_join(
    vectors: DataFrame,
    key: str,
    other_unit_vectors: SizedFrame,
    other_key: str,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Return ``(key, other_key, similarity)`` for pairs with positive cosine similarity.

    Vectors are joined on shared dimensions only. If ``other_unit_vectors`` can be broadcast, the
    norms, dot products and any downstream ranking per ``key`` reuse one partitioning by ``key``.
    ``extra_aggs`` adds aggregates over a pair's shared dimensions, where ``term`` is each
    dimension's contribution to the similarity.
    """
    # The join fans out the rows. An explicit partition count prevents AQE from coalescing
    # partitions based on their pre-join size.
    partitioned = vectors.repartition(shuffle_partitions(vectors.sparkSession), key)
    unit_vectors = l2_normalize(partitioned, key).withColumnRenamed(
        "weight", "own_weight"
    )
    terms = lookup_join(unit_vectors, other_unit_vectors, ["dim_id"]).selectExpr(
        "*", "own_weight * weight as term"
    )
    pairs = aggregate(terms, [key, other_key], "sum(term) as similarity", *extra_aggs)
    return pairs.where("similarity > 0")


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, key: str, n: int
) -> DataFrame:
    """Return each query vector's top ``n`` neighbours as ``(key, neighbour_id, rank, similarity)``.

    Self-matches are excluded. The search is exact, so its cost is the product of the two input
    sizes; it is intended for a small number of queries.
    """
    candidates = vectors.selectExpr(f"{key} as neighbour_id", "dim_id", "weight")
    unit_queries = measured(
        l2_normalize(queries.selectExpr(key, "dim_id", "weight"), key)
    )
    pairs = cosine_join(candidates, "neighbour_id", unit_queries, key).where(
        f"neighbour_id != {key}"
    )
    neighbours = top_n(
        pairs, [key], order_by_score_desc("similarity", "neighbour_id"), n
    )
    return neighbours.selectExpr(key, "neighbour_id", "rank", "similarity")


def profile_movement(
    before: DataFrame, after: DataFrame, row_count: int = 0
) -> DataFrame:
    """Compare profiles across two periods for customers who are active in both.

    Each input has rows ``(customer_id, subclass_id, item_count, normalized)``, and the result is
    ``(customer_id, items_before, items_after, similarity)``. Pass the inputs' combined
    ``row_count`` to bound the partition size.
    """
    keys = ["customer_id", "subclass_id"]
    combined = before.selectExpr(
        *keys, "item_count as n_before", "normalized as x"
    ).unionByName(
        after.selectExpr(*keys, "item_count as n_after", "normalized as y"),
        allowMissingColumns=True,
    )
    combined = spread(combined, ["customer_id"], row_count)
    paired = aggregate(
        combined, keys, *(f"sum({c}) as {c}" for c in combined.columns if c not in keys)
    )
    return aggregate(
        paired,
        ["customer_id"],
        "sum(n_before) as items_before",
        "sum(n_after) as items_after",
        "coalesce(sum(x * y), 0) / sqrt(sum(x * x) * sum(y * y)) as similarity",
    ).where("similarity is not null")
