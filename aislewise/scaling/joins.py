"""Skew-aware joins between a large fact table and a dimension table of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.scaling.limits import broadcast_bytes, shuffle_partitions
from aislewise.scaling.sized import SizedFrame, measured, spread

_KEY_SAMPLE_FRACTION = 0.02
# Keep salt buckets much smaller than a partition, since several may hash to the same partition.
_SPLITS_PER_PARTITION = 8
_EXPLODE_SALTS = "explode(sequence(0, coalesce(_ways, 1) - 1))"


def lookup_join(
    facts: DataFrame,
    dimension: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension``; ``how`` is inner, left, left_semi or left_anti.

    Broadcast the dimension if it fits the broadcast limit. Otherwise use a shuffle join, salting
    each hot key (e.g. a staple product or shared store card) in proportion to its frequency.
    Prefer shuffle hash to sort-merge if a single dimension partition fits the limit.

    Hot keys are detected by sampling ``facts``. If computing ``facts`` twice is expensive, pass a
    cheaper DataFrame with a similar key distribution as ``keys_like``.
    """
    if dimension.fits_broadcast:
        return facts.join(F.broadcast(dimension.frame), list(on), how)

    add_salt = make_salter(facts if keys_like is None else keys_like, on)
    # Salting by partition ID distributes even identical rows and is stable across task retries.
    salted_facts = add_salt(facts, "spark_partition_id() % coalesce(_ways, 1)")
    salted_dimension = add_salt(dimension.frame, _EXPLODE_SALTS)
    salted_dimension = hint_shuffle_hash_if_small(
        replace(dimension, frame=salted_dimension)
    )
    return salted_facts.join(salted_dimension, [*on, "_salt"], how).drop("_salt")


def lookup_join_distinct(
    facts: DataFrame, dimension: SizedFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup_join` on deduplicated ``facts``, which must be cheap to rescan.

    Identical rows get the same salt, so deduplication and the join share one shuffle of the facts.
    """
    if dimension.fits_broadcast:
        return lookup_join(facts.distinct(), dimension, on)
    add_salt = make_salter(facts, on)
    join_keys = [*on, "_salt"]
    salted_facts = add_salt(
        facts, f"pmod(xxhash64({', '.join(facts.columns)}), coalesce(_ways, 1))"
    )
    distinct_facts = spread(
        salted_facts.repartition(*join_keys), join_keys, facts.count()
    ).distinct()
    return distinct_facts.join(
        add_salt(dimension.frame, _EXPLODE_SALTS).hint("merge"), join_keys
    ).drop("_salt")


def make_salter(
    keys_like: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that adds a ``_salt`` column to a DataFrame from a SQL expression.

    The expression may reference ``_ways``: the key's salt bucket count, or null if it is not hot.
    """
    hot_keys = F.broadcast(_find_hot_keys(keys_like, on))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.withColumn("_key", F.xxhash64(*on)).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_key", "_ways")

    return add_salt


def hint_shuffle_hash_if_small(build_side: SizedFrame) -> DataFrame:
    """Add a shuffle hash join hint if the average partition fits the broadcast limit."""
    spark = build_side.frame.sparkSession
    within_limit = build_side.bytes <= broadcast_bytes(spark) * shuffle_partitions(
        spark
    )
    return build_side.frame.hint("shuffle_hash") if within_limit else build_side.frame


def prune_dimension(dimension: SizedFrame, keys: DataFrame) -> SizedFrame:
    """Semi-join a large dimension to ``keys`` so that it may become small enough to broadcast."""
    if dimension.fits_broadcast:
        return dimension
    return measured(
        lookup_join(
            dimension.frame, measured(keys.distinct()), keys.columns, "left_semi"
        )
    )


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs more than one bucket.

    There are fewer hot keys than total splits at any data volume, so they can always be broadcast.
    """
    spark = facts.sparkSession
    sample = facts.sample(_KEY_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*on).alias("_key")
    )
    counts = sample.groupBy("_key").count()
    key_fraction = counts["count"] / counts.selectExpr("sum(count)").scalar()
    num_buckets = F.ceil(
        key_fraction * _SPLITS_PER_PARTITION * shuffle_partitions(spark)
    ).alias("_ways")
    return spark.createDataFrame(
        counts.select("_key", num_buckets).where("_ways > 1").toArrow()
    )
