"""Vectorized catalog lookups: flatten a batch of name lists, map names to ids, and regroup.

A catalog is an index of names as bytes, plus one array per id type. Each array has an extra
trailing entry, used for names that are not in the index.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from aislewise.functions.text import PADDING
from aislewise.settings import CATEGORY_LEVELS, PRODUCT

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def item_lists(
    baskets: pa.Array, names: pd.Index, ids: Mapping[str, np.ndarray]
) -> pa.Array:
    """Map each basket to a list with one struct of ``ids`` per item, preserving item order."""
    basket_indices, name_indices = _lookup_name_indices(baskets, names)
    items = pa.StructArray.from_arrays(
        [column[name_indices] for column in ids.values()], list(ids)
    )
    return _group_by_basket(basket_indices, items, len(baskets))


def id_sets(
    baskets: pa.Array, names: pd.Index, ids: Mapping[str, np.ndarray]
) -> pa.Array:
    """Return each basket's sorted, distinct ``<level>_ids`` for every level.

    Unknown items are excluded at the product level.
    """
    basket_indices, name_indices = _lookup_name_indices(baskets, names)
    indices_by_level = dict.fromkeys(CATEGORY_LEVELS, (basket_indices, name_indices))
    indices_by_level[PRODUCT] = (
        basket_indices[name_indices >= 0],
        name_indices[name_indices >= 0],
    )
    columns = {
        f"{level}_ids": _to_sorted_sets(
            basket_idx, ids[f"{level}_id"][name_idx], len(baskets)
        )
        for level, (basket_idx, name_idx) in indices_by_level.items()
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _lookup_name_indices(
    baskets: pa.Array, names: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's basket index and its trimmed name's index in ``names`` (-1 if missing)."""
    item_names = pc.ascii_trim(baskets.flatten(), PADDING).cast(pa.large_binary())
    encoded = item_names.dictionary_encode(null_encoding="encode")
    unique_names = pd.Index(
        encoded.dictionary.to_numpy(zero_copy_only=False), dtype=object
    )
    basket_indices = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().fill_null(0).to_numpy()
    )
    return basket_indices, names.get_indexer(unique_names)[encoded.indices.to_numpy()]


def _to_sorted_sets(
    basket_indices: np.ndarray, item_ids: np.ndarray, baskets: int
) -> pa.Array:
    unique_ids, codes = np.unique(item_ids, return_inverse=True)
    width = max(1, len(unique_ids))
    packed_keys = np.sort(basket_indices * width + codes)
    basket_indices, codes = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], width
    )
    return _group_by_basket(basket_indices, pa.array(unique_ids[codes]), baskets)


def _group_by_basket(
    basket_indices: np.ndarray, values: pa.Array, baskets: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(basket_indices, np.arange(baskets + 1)), values
    )
