"""Dense vector conversions between Spark columns, Arrow batches and NumPy matrices."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_SLICE = 1 << 21


def matrix_literal(matrix: np.ndarray) -> str:
    """Format a small matrix as a single SQL constant of type ``array<array<double>>``."""
    return f"from_json('{json.dumps(matrix.tolist())}', 'array<array<double>>')"


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def sparse_to_dense(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Convert sparse vectors in list columns ``dims`` and ``weights`` to a dense matrix.

    Dimension -1 maps to the last column.
    """
    row_indices = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["dims"]))
    dims, weights = (
        np.asarray(pc.list_flatten(batch[name])) for name in ("dims", "weights")
    )
    matrix = np.zeros((len(batch), width))
    matrix[row_indices, dims] = weights
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. The inverse of :func:`to_matrix`."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def row_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Split ``num_rows`` into slices that bound the size of a matrix with ``num_cols`` columns."""
    step = max(1, _CELLS_PER_SLICE // max(1, num_cols))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def split_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that bound the size of a matrix with ``width`` columns."""
    return (
        batch[chunk] for batch in batches for chunk in row_slices(len(batch), width)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, width: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches.

    Groups per batch are limited to bound a matrix with one row per group and ``width`` columns.
    """
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        _, offsets = np.unique(rows[key], return_index=True)
        for chunk in row_slices(len(offsets) - 1, width):
            yield rows[offsets[chunk.start] : offsets[1:][chunk][-1]]
        pending_group = rows[offsets[-1] :] if len(offsets) else None
    if pending_group is not None:
        yield pending_group


def top_n_by_dot_product(
    queries: np.ndarray, candidates: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of each query's top ``n`` candidates.

    Ties are broken by lowest index.
    """
    n = min(n, len(candidates))
    top_indices = np.empty((len(queries), n), dtype=np.int64)
    top_scores = np.empty((len(queries), n))
    for chunk in row_slices(len(queries), len(candidates)):
        scores = queries[chunk] @ candidates.T
        rows = np.arange(len(scores))
        for rank in range(n):
            best_cols = scores.argmax(axis=1)
            top_indices[chunk, rank], top_scores[chunk, rank] = (
                best_cols,
                scores[rows, best_cols],
            )
            scores[rows, best_cols] = -np.inf
    return top_indices, top_scores


def top_n_mask_per_group(
    scores: np.ndarray, tie_breakers: np.ndarray, groups: np.ndarray, n: int
) -> np.ndarray:
    """Return a mask of each row's top ``n`` scores within each column group.

    ``groups`` labels the columns and must be sorted. Ties go to the lowest ``tie_breakers`` value.
    """
    _, offsets, sizes = np.unique(groups, return_index=True, return_counts=True)
    mask = np.zeros(scores.shape, dtype=bool)
    for _ in range(min(n, sizes.max(initial=0))):
        remaining = np.where(mask, -np.inf, scores)
        is_max = remaining == np.maximum.reduceat(remaining, offsets, axis=1).repeat(
            sizes, axis=1
        )
        tie_keys = np.where(is_max, tie_breakers, np.iinfo(np.int64).max)
        mask |= tie_keys == np.minimum.reduceat(tie_keys, offsets, axis=1).repeat(
            sizes, axis=1
        )
    return mask


def top_n_mask_per_column(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of each column's top ``n`` scores, including ties at the cutoff."""
    cutoff_index = max(0, len(scores) - n)
    return scores >= np.partition(scores, cutoff_index, axis=0)[cutoff_index]
