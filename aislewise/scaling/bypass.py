"""Bloom filter pre-filtering that lets unaffected rows bypass a shuffle."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.scaling.limits import broadcast_bytes
from aislewise.scaling.sized import spread

# Each Bloom filter row holds a block ID and this many 64-bit words; a key sets one bit per word.
_WORDS = 8
_ROW_BYTES = 8 * (_WORDS + 2)


def split_by_candidate_keys(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate rows, whose ``key`` may be in ``keys``, and all other rows.

    ``key`` and the single column of ``keys`` must be longs. The keys are broadcast as a blocked
    Bloom filter sized to fit the broadcast limit. At the default limit, the false positive rate is
    1% with 40 million keys and 50% with 130 million. There are no false negatives. Consuming both
    outputs scans ``df`` twice.
    """
    num_blocks = max(1, broadcast_bytes(df.sparkSession) // _ROW_BYTES)

    def build_hash_columns(value: Column) -> list[Column]:
        block = F.pmod(F.xxhash64(value), F.lit(num_blocks))
        return [block.alias("block"), F.xxhash64(value, F.lit(0)).alias("bits")]

    bit_masks = {
        f"word{i}": F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))")
        for i in range(_WORDS)
    }
    bloom_filter = keys.select(build_hash_columns(keys[0])).groupBy("block")
    bloom_filter = bloom_filter.agg(
        *[F.bit_or(mask).alias(word) for word, mask in bit_masks.items()]
    )
    probe = df.select(F.struct("*").alias("row"), *build_hash_columns(key))
    probe = probe.join(F.broadcast(bloom_filter), "block", "left")
    might_contain = reduce(
        and_, [F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()]
    )
    # Cast to int to prevent predicate pushdown into the Bloom filter, so both outputs share one broadcast.
    match_flag = F.coalesce(might_contain.cast("int"), F.lit(0))
    return probe.where(match_flag == 1).select("row.*"), probe.where(
        match_flag == 0
    ).select("row.*")


def deduplicate_by_id(
    df: DataFrame, id_column: str, at_most: int | None = None
) -> DataFrame:
    """Deduplicate ``df``, assuming duplicates are rare and rows with the same ID are identical.

    Only the ID column is aggregated, in bounded-size partitions, and only candidate duplicate rows
    are shuffled. ``at_most`` is an upper bound on the row count; passing it avoids a count scan.
    """
    ids = spread(
        df.select(id_column), [id_column], df.count() if at_most is None else at_most
    )
    duplicate_ids = ids.groupBy(id_column).count().where("count > 1").select(id_column)
    candidate_rows, unique_rows = split_by_candidate_keys(
        df, F.col(id_column), duplicate_ids
    )
    return unique_rows.unionByName(candidate_rows.distinct())
