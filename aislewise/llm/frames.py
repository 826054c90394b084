"""Document key and join helpers built only on native DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.scaling.bypass import split_by_candidate_keys
from aislewise.scaling.joins import hint_shuffle_hash_if_small
from aislewise.scaling.sized import SizedFrame, measured

MAX_DOC_ID = (1 << 63) - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def digest128(value: Column) -> Column:
    """Return a 128-bit hash of a string for use as a grouping key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def text_digest() -> Column:
    return digest128(text_or_empty())


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies and orders documents despite null or duplicate ids.

    Rows with the same id and text share a key and are treated as one document.
    """
    return {"doc": doc_id_sort_key(), "variant": F.xxhash64(text_or_empty())}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join and choose a join strategy from its measured size.

    Uses a broadcast join if it fits the size limit, or a shuffle hash join if each partition does,
    to avoid sorting the wide side. Adaptive query execution splits skewed keys in shuffle joins.
    """
    return _with_join_hint(measured(df))


def left_join_results(
    df: DataFrame,
    results_df: DataFrame,
    join_keys: Mapping[str, Column],
    sparse: bool = False,
) -> DataFrame:
    """Add the other columns of ``results``, which has one row per key, or null where it has none.

    ``key`` maps the key columns of ``results`` to the expressions that give them for ``rows``.
    If the results are ``sparse`` but too large to broadcast, rows without one skip the shuffle.
    """
    value_cols = [name for name in results_df.columns if name not in join_keys]
    temp_names = {
        name: unique_column_name(df, f"_attached_{name}") for name in results_df.columns
    }
    join_side = measured(results_df.toDF(*temp_names.values()))
    join_conditions = [
        expr == F.col(temp_names[name]) for name, expr in join_keys.items()
    ]
    if sparse and not join_side.fits_broadcast:
        key_hashes_df = join_side.frame.select(
            F.xxhash64(*[temp_names[name] for name in join_keys])
        )
        candidates_df, unmatched_df = split_by_candidate_keys(
            df, F.xxhash64(*join_keys.values()), key_hashes_df
        )
        joined_df = candidates_df.join(
            _with_join_hint(join_side), join_conditions, "left"
        )
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    else:
        joined_df = df.join(_with_join_hint(join_side), join_conditions, "left")
    return joined_df.withColumns(
        {name: F.col(temp_names[name]) for name in value_cols}
    ).drop(*temp_names.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, shuffling few non-matching rows."""
    join_side = measured(keys_df)
    key_hash = F.xxhash64(*keys_df.columns)
    if not join_side.fits_broadcast:
        df, _ = split_by_candidate_keys(df, key_hash, join_side.frame.select(key_hash))
    return df.join(_with_join_hint(join_side), keys_df.columns, "left_semi")


def _with_join_hint(join_side: SizedFrame) -> DataFrame:
    return (
        F.broadcast(join_side.frame)
        if join_side.fits_broadcast
        else hint_shuffle_hash_if_small(join_side)
    )
