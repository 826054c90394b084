"""Nearest neighbours among the few customers that one task holds."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from aislewise.functions.dense import top_n_by_dot_product
from aislewise.functions.ranking import TIE_DECIMALS

# Tasks get these few functions with their closure, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The most children that a node of a pivot tree has.
FANOUT = 32
# Up to this size, a group's whole matrix of similarities is sorted.
_SMALL_GROUP_SIZE = 256
_KMEANS_ITERATIONS = 5


def fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` directions around which the unit vectors of a shuffled sample gather (k-means)."""
    centres = sample[:count]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centres.copy()
        np.add.at(sums, find_nearest_neighbours(sample, centres, 1)[:, 0], sample)
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres.astype(np.float32)


def find_nearest_neighbours(
    vectors: np.ndarray, others: np.ndarray, n: int
) -> np.ndarray:
    """The indexes of each vector's ``n`` most similar ``others``, judged in single precision."""
    return top_n_by_dot_product(
        np.asarray(vectors, np.float32), np.asarray(others, np.float32), n
    )[0]


def find_nearest_pivot(
    vectors: np.ndarray, pivots: np.ndarray, seed: int
) -> np.ndarray:
    """The index of each vector's most similar pivot. Ties are drawn by lot, to split any crowd."""
    scores = np.rint(vectors @ pivots.T * 10**TIE_DECIMALS)
    return (scores + np.random.default_rng(abs(seed)).random(scores.shape) / 2).argmax(
        axis=1
    )


def partition_into_leaves(
    vectors: np.ndarray, leaf_rows: int, seed: int
) -> Iterator[np.ndarray]:
    """Split the rows around random pivots until no part has over twice ``leaf_rows``."""
    random = np.random.default_rng(abs(seed))
    nodes = [np.arange(len(vectors))]
    while nodes:
        rows = nodes.pop()
        if len(rows) <= 2 * leaf_rows:
            yield rows
            continue
        pivots = random.choice(
            rows, min(FANOUT, len(rows) // leaf_rows + 1), replace=False
        )
        child = find_nearest_pivot(
            vectors[rows], vectors[pivots], random.integers(1 << 62)
        )
        nodes += [rows[child == number] for number in np.unique(child)]


def find_neighbours_in_groups(
    groups: Iterable[np.ndarray],
    ids: np.ndarray,
    vectors: np.ndarray,
    n: int,
    bars: np.ndarray | None = None,
    known: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Each row's ``n`` most similar others in each of its groups.

    Left out are those at or below the row's entry in ``bars``, or 0, and its ``known`` ids.
    """
    bars = np.zeros(len(ids)) if bars is None else np.rint(bars * 10**TIE_DECIMALS)
    found = []
    for rows in groups:
        best, products = _top_n_neighbours(vectors[rows], n)
        own, place = np.nonzero(np.rint(products * 10**TIE_DECIMALS) > bars[rows, None])
        found.append((rows[own], ids[rows[best[own, place]]], products[own, place]))
    own, others, values = (np.concatenate(parts) for parts in zip(*found))
    pairs = pa.record_batch(
        {"customer_id": ids[own], "neighbour_id": others, "similarity": values}
    )
    return (
        pairs
        if known is None
        else pairs.filter((known[own] != others[:, None]).all(axis=1))
    )


def _top_n_neighbours(members: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of each member's ``n`` most similar others, and the exact similarities."""
    places = np.arange(len(members))
    if len(members) > _SMALL_GROUP_SIZE:
        best = find_nearest_neighbours(members, members, n + 1)
        itself_last = np.argsort(best == places[:, None], axis=1, kind="stable")
        best = np.take_along_axis(best, itself_last[:, :-1], axis=1)
        return best, np.stack(
            [np.einsum("ij,ij->i", members, members[at]) for at in best.T], 1
        )
    products = members @ members.T
    np.fill_diagonal(products, 0)
    # One integer holds the score and the column, so a plain sort gives ties to the first.
    scores = np.rint(products * 10**TIE_DECIMALS).astype(np.int64)
    best = np.sort(places - scores * len(members), axis=1)[:, :n] % len(members)
    return best, np.take_along_axis(products, best, axis=1)
