"""Approximate aggregates from mergeable sketches and samples, for when exact ones are too costly.

Sketches have a fixed size regardless of data volume, and only the sketches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from aislewise.functions.sql import (
    aggregate,
    double_literal,
    long_array_literal,
    unpivot_levels,
)
from aislewise.settings import CATEGORY_LEVELS, UNKNOWN

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
# Counters tracked per potential result; the count error is below 0.35 x the minimum share.
_COUNTERS_PER_RESULT = 10
# Merge per-partition sketches in groups first, so that no single task receives all of them.
_SKETCH_GROUP = "spark_partition_id() % 256 as sketch_group"
_SAMPLE_RESOLUTION = 1 << 40


def category_reach(items: DataFrame) -> DataFrame:
    """Estimate distinct counts as ``(level, category_id, customer_estimate, product_estimate)``.

    Sketches are built once per subclass; a class's sketch is the union of its subclass sketches.
    """
    entities = ("customer", "product")
    sketches = aggregate(
        items.where(f"product_id != {UNKNOWN}").selectExpr("*", _SKETCH_GROUP),
        ["sketch_group", "subclass_id", "class_id"],
        *(
            f"hll_sketch_agg({name}_id, {_HLL_PRECISION}) as {name}s"
            for name in entities
        ),
    )
    return aggregate(
        sketches.selectExpr("*", unpivot_levels(CATEGORY_LEVELS, "_id", "category_id")),
        ["level", "category_id"],
        *(
            f"hll_sketch_estimate(hll_union_agg({name}s)) as {name}_estimate"
            for name in entities
        ),
    )


def quantiles(
    df: DataFrame,
    value_col: str,
    permilles: Sequence[int],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return approximate quantiles per group as ``(permille, value_count, <value_col>)``.

    Each quantile is an observed value, with no interpolation.
    """
    fractions = ", ".join(double_literal(permille / 1000) for permille in permilles)
    summaries = aggregate(
        df,
        by,
        "count(*) as value_count",
        f"percentile_approx({value_col}, array({fractions}), {math.ceil(1 / rank_error)}) as found",
    )
    return summaries.selectExpr(
        "*", f"posexplode(found) as (place, {value_col})"
    ).selectExpr(
        *by,
        f"{long_array_literal(permilles)}[place] as permille",
        "value_count",
        value_col,
    )


def histogram_quantiles(
    df: DataFrame, value_col: str, permilles: Sequence[int]
) -> DataFrame:
    """Return quantiles ``(permille, <value_col>)`` of a low-cardinality column, e.g. basket size.

    Its histogram is smaller than a quantile sketch, merges across many tasks, and is exact.
    """
    cumulative = aggregate(df, [value_col], "count(*) as n").selectExpr(
        value_col,
        f"sum(n) over (order by {value_col}) as up_to",
        "sum(n) over () as total",
    )
    exploded = cumulative.selectExpr(
        "*", f"explode({long_array_literal(permilles)}) as permille"
    )
    candidates = exploded.where("up_to * 1000 >= permille * total")
    return aggregate(
        candidates, ["permille"], f"min({value_col}) as {value_col}"
    ).orderBy("permille")


def frequent_names(items: DataFrame, min_share: float) -> DataFrame:
    """Return ``(name, item_estimate)`` for names estimated to reach ``min_share`` of all items."""
    max_results = math.ceil(1 / min_share)
    num_counters = max_results * _COUNTERS_PER_RESULT
    sketches = aggregate(
        items.where("product is not null").selectExpr("product", _SKETCH_GROUP),
        ["sketch_group"],
        f"approx_top_k(product, {num_counters}, {num_counters}) as tracked",
        "count(*) as items",
    )
    # The row with a null name holds the total item count, so it ranks first.
    tracked = sketches.selectExpr(
        "inline(array_append(tracked, (string(null) item, items count)))"
    )
    estimates = aggregate(tracked, ["item"], "sum(count) as estimate")
    top_estimates = estimates.orderBy("estimate", ascending=False).limit(
        2 * max_results
    )
    shares = top_estimates.selectExpr("*", "estimate / max(estimate) over () as share")
    frequent = shares.where(
        f"item is not null and share >= {double_literal(min_share)}"
    )
    return frequent.selectExpr("item as name", "estimate as item_estimate")


def sample_by_key(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Return the rows of about ``sample_size`` uniformly sampled keys, or of all keys if fewer.

    Sampling is a hash filter, so it runs before any shuffle and keeps or drops duplicates together.
    """
    key_count = df.selectExpr(f"approx_count_distinct({key}) as keys").first().keys
    if key_count <= sample_size:
        return df
    bucket_expr = f"pmod(xxhash64({int(seed)}L, {key}), {_SAMPLE_RESOLUTION})"
    return df.where(f"{bucket_expr} < {_SAMPLE_RESOLUTION * sample_size // key_count}")
