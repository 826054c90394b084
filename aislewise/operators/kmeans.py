"""Euclidean k-means over customer feature vectors.

Randomly initialized training uses Spark ML. Its estimator cannot take initial centroids or train
several models in one pass, so deterministic segments, the elbow curve and streaming updates run each
iteration as a custom aggregation. Only centroids and per-cluster sums are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from aislewise.functions.dense import matrix_literal, split_batches, to_matrix
from aislewise.functions.ranking import TIE_DECIMALS
from aislewise.functions.sql import aggregate, double_literal, long_array_literal
from aislewise.operators.points import Points
from aislewise.scaling.limits import single_task_rows
from aislewise.scaling.sized import local_frame
from aislewise.settings import Clustering

_SEEDING_PASSES = 3
_SEEDING_TRIALS = 8


@dataclass(frozen=True)
class ClusterSums:
    """Per-cluster point count, sum of squared distances to the centroid, and vector sum."""

    counts: np.ndarray
    costs: np.ndarray
    vectors: np.ndarray


def compute_centroids(
    sums: np.ndarray, counts: np.ndarray, otherwise: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean vector, or its row of ``otherwise`` if the cluster is empty."""
    return np.divide(
        sums, counts[:, None], out=otherwise.copy(), where=counts[:, None] > 0
    )


def has_converged(previous: np.ndarray, current: np.ndarray) -> bool:
    """Return whether all centroids are unchanged, up to rounding error."""
    return np.allclose(previous, current, rtol=0, atol=1e-14)


def cluster_sums(points: Points, models: Sequence[np.ndarray]) -> list[ClusterSums]:
    """Compute per-cluster sums for each set of centroids in ``models``, in a single pass."""
    width = points.width
    offsets = np.cumsum([len(centroids) for centroids in models])
    shape = (offsets[-1], width + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            x = to_matrix(batch["features"], width)
            sq_norms = np.square(x).sum(axis=1, keepdims=True)
            for centroids, total in zip(models, np.split(totals, offsets[:-1])):
                distances = (
                    sq_norms - 2 * (x @ centroids.T) + np.square(centroids).sum(axis=1)
                )
                nearest = distances.round(TIE_DECIMALS).argmin(axis=1)
                membership = np.eye(len(centroids))[nearest].T
                total[:, 0] += membership.sum(axis=1)
                total[:, 1] += membership @ np.square(x - centroids[nearest]).sum(
                    axis=1
                )
                total[:, 2:] += membership @ x
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    cells = points.frame.selectExpr("features").mapInArrow(
        sum_partition, "cell long, total double"
    )
    if points.rows > single_task_rows(cells.sparkSession):
        cells = aggregate(cells, ["cell"], "sum(total) as total")
    collected = cells.toArrow()
    totals = np.bincount(collected["cell"], collected["total"], np.prod(shape)).reshape(
        shape
    )
    return [
        ClusterSums(t[:, 0], t[:, 1], t[:, 2:]) for t in np.split(totals, offsets[:-1])
    ]


def run_lloyd(
    points: Points, initial_models: Sequence[np.ndarray], iterations: int
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from each set of initial centroids. Converged models stop early."""
    models = list(initial_models)
    active = [index for index, centroids in enumerate(models) if len(centroids)]
    for _ in range(iterations):
        if not active:
            break
        previous = {index: models[index] for index in active}
        for index, sums in zip(active, cluster_sums(points, list(previous.values()))):
            models[index] = compute_centroids(
                sums.vectors, sums.counts, otherwise=previous[index]
            )
        active = [i for i in active if not has_converged(previous[i], models[i])]
    return models


def fit(points: Points, clustering: Clustering = Clustering()) -> np.ndarray:
    """Fit centroids using seeded k-means||. May return fewer than k if few points are distinct."""
    if min(clustering.clusters, points.rows) < 2 or points.width == 0:
        return run_lloyd(points, [points.first(1)], iterations=1)[0]
    estimator = KMeans(
        k=clustering.clusters, maxIter=clustering.iterations, seed=clustering.seed
    )
    vectors = points.frame.select(array_to_vector("features").alias("features"))
    return np.array(estimator.fit(vectors).clusterCenters())


def fit_from_first(points: Points, clustering: Clustering = Clustering()) -> np.ndarray:
    """Fit centroids deterministically, initializing from the customers with the smallest ids."""
    return run_lloyd(
        points, [points.first(clustering.clusters)], clustering.iterations
    )[0]


def init_kmeans_parallel(
    points: Points, k: int, seed: int, initial_centroids: Sequence = ()
) -> np.ndarray:
    """Extend ``initial_centroids`` until there are ``k``, or one for every distinct point.

    Implements k-means|| (Bahmani et al., 2012). A few full passes sample candidates in proportion
    to their squared distance from existing ones, so even a single outlier is found. Greedy k-means++
    then selects among the candidates, each weighted by the number of points nearest to it. Every
    prefix of the result is a valid initialization for a smaller ``k``.
    """
    centroids = list(initial_centroids)
    candidates = np.array(centroids).reshape(len(centroids), points.width)
    for pass_index in count():
        if pass_index >= _SEEDING_PASSES and len(candidates) >= k:
            break
        sampled = _sample_by_distance(
            points, candidates, _SEEDING_TRIALS * k, (seed, pass_index)
        )
        if not len(sampled):
            break
        candidates = np.vstack([candidates, sampled])
    if len(candidates) == len(centroids):
        return candidates

    weights = cluster_sums(points, [candidates])[0].counts
    rng = np.random.default_rng(abs(seed))
    centroids = centroids or [
        candidates[rng.choice(len(weights), p=weights / weights.sum())]
    ]
    sq_dists = (
        np.square(candidates - np.array(centroids)[:, None]).sum(axis=2).min(axis=0)
    )
    while len(centroids) < k and (cost := weights @ sq_dists) > 0:
        trials = candidates[
            rng.choice(len(weights), _SEEDING_TRIALS, p=weights * sq_dists / cost)
        ]
        trial_sq_dists = np.minimum(
            sq_dists, np.square(candidates - trials[:, None]).sum(axis=2)
        )
        best = (trial_sq_dists @ weights).argmin()
        centroids.append(trials[best])
        sq_dists = trial_sq_dists[best]
    return np.array(centroids).reshape(len(centroids), points.width)


def _sample_by_distance(
    points: Points, centroids: np.ndarray, n: int, seeds: Sequence[int]
) -> np.ndarray:
    """Sample up to ``n`` distinct vectors, weighted by squared distance to the nearest centroid.

    Each point gets an exponentially distributed sort key, derived from a hash of its id with its
    weight as the rate. The vectors with the ``n`` smallest keys are selected, then deduplicated.
    """
    width = points.width

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max(width, len(centroids))):
            x = to_matrix(batch["features"], width)
            rates = np.ones(len(batch))
            if len(centroids):
                nearest = (
                    np.square(centroids).sum(axis=1) - 2 * (x @ centroids.T)
                ).argmin(axis=1)
                rates = (
                    np.square(x - centroids[nearest]).sum(axis=1).round(TIE_DECIMALS)
                )
            nonzero = np.flatnonzero(rates)
            sort_keys = batch["wait"].to_numpy()[nonzero] / rates[nonzero]
            selected = np.argsort(sort_keys)[:n]
            features = batch["features"].take(nonzero[selected])
            yield pa.record_batch({"features": features, "wait": sort_keys[selected]})

    uniform_expr = f"(pmod(xxhash64({long_array_literal(seeds)}, customer_id), {1 << 53}) + 1) / {double_literal(1 << 53)}"
    candidates = points.frame.selectExpr("features", f"-ln({uniform_expr}) as wait")
    sampled = (
        candidates.mapInArrow(sample_partition, candidates.schema)
        .orderBy("wait")
        .limit(n)
        .toArrow()
    )
    return np.unique(to_matrix(sampled["features"], width), axis=0)


def elbow_curve(
    points: Points, max_k: int, clustering: Clustering = Clustering()
) -> DataFrame:
    """Return ``(k, wssse, centres)`` for k from 1 to ``max_k``. All models share each data pass."""
    curve = []
    if points.rows:
        initial = init_kmeans_parallel(points, max_k, clustering.seed)
        models = run_lloyd(
            points, [initial[:k] for k in range(1, max_k + 1)], clustering.iterations
        )
        curve = [
            (k, float(sums.costs.sum()), json.dumps(centroids.tolist()))
            for k, (centroids, sums) in enumerate(
                zip(models, cluster_sums(points, models)), start=1
            )
        ]
    return local_frame(
        points.frame.sparkSession, curve, "k long, wssse double, centres string"
    )


def squared_distances(centroids: np.ndarray) -> str:
    """Build a SQL expression for the squared distance from ``features`` to each centroid."""
    sq_diffs_expr = "zip_with(features, centre, (x, c) -> (x - c) * (x - c))"
    sum_expr = f"aggregate({sq_diffs_expr}, 0D, (sum, square) -> sum + square)"
    return f"transform({matrix_literal(centroids)}, centre -> {sum_expr})"


def assign(features: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and rounded ``sq_distance``; lower ids win ties."""
    distances_expr = (
        f"transform({squared_distances(centroids)}, "
        f"(d, i) -> struct(round(d, {TIE_DECIMALS}) as sq_distance, bigint(i) as cluster_id))"
    )
    return features.selectExpr("*", f"inline(array(array_min({distances_expr})))")
