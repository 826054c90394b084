"""Token classes and within-class probabilities for a class-factored softmax.

The network can only distinguish tokens in different classes. Grouping tokens that follow the same
contexts loses the least information, so classes are clustered from ``pair_counts``, a co-occurrence
matrix of how often each embedding slot (column) follows each context (row). Its size depends only
on the model architecture, not on the corpus size.
"""

from __future__ import annotations

import numpy as np

_CLUSTERING_STEPS = 30
_CONTEXT_SMOOTHING = 0.1
# Prior strength: the (context, class) count at which observed pairs and overall frequencies have
# equal weight.
_PRIOR_PAIRS = 10.0


def frequency_classes(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign each token a class label so that classes have roughly equal total ``counts``."""
    order = np.argsort(-counts, kind="stable")
    prefix_sums = np.cumsum(counts[order])[np.argsort(order)] - counts
    return (prefix_sums / counts.sum() * n_classes).astype(int)


def context_classes(pair_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign each slot a class label using k-means with KL divergence (Dhillon et al., 2003)."""
    labels = np.arange(pair_counts.shape[1]) % n_classes
    for _ in range(_CLUSTERING_STEPS):
        centroids = _sum_by_class(pair_counts, labels) + _CONTEXT_SMOOTHING
        new_labels = (pair_counts.T @ np.log(centroids / centroids.sum(axis=0))).argmax(
            axis=1
        )
        if (new_labels == labels).all():
            break
        labels = new_labels
    return labels


def compute_log_lifts(
    pair_counts: np.ndarray, labels: np.ndarray, slot_counts: np.ndarray
) -> np.ndarray:
    """Return the log of the factor by which each context scales a slot's within-class probability.

    The scaled probabilities still sum to one per class. Unseen contexts have a log lift of zero.
    """
    class_counts = np.bincount(labels, slot_counts)[labels]
    inverse_priors = class_counts / np.where(slot_counts > 0, slot_counts, 1)
    lifts = pair_counts * inverse_priors + _PRIOR_PAIRS
    lifts /= (_sum_by_class(pair_counts, labels) + _PRIOR_PAIRS)[:, labels]
    return np.log(lifts, out=lifts).astype(np.float32)


def _sum_by_class(pair_counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return pair_counts @ np.eye(labels.max() + 1)[labels]
