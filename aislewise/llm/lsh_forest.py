"""A MinHash LSH forest over word shingles (Bawa, Condie and Ganesan, 2005).

Each tree assigns a text a label of eight one-byte MinHash values, packed into a big-endian integer.
Sorted labels therefore form the leaves of a prefix trie, and a node is a label with its trailing
bytes shifted out. Texts that share a node are candidate pairs. Labels can be reused for any
threshold and recall: only the prefix depth changes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import mix64
from aislewise.llm.words import shingles

FULL_DEPTH = 8


@dataclass(frozen=True)
class LSHForest:
    """LSH settings. ``target_recall`` is the minimum recall for pairs at or above ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.9999
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.expected_recall(1) < self.target_recall:
            raise ValueError(
                "this recall cannot be reached at this threshold; add trees"
            )

    def labels(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-tree labels and shingle count, all zero if it has no shingles."""
        hashes, offsets = shingles(texts, self.shingle_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
        starts = offsets[non_empty]
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=self.trees * FULL_DEPTH, dtype=np.uint32) | 1
        )
        minima = np.empty((len(multipliers), len(non_empty)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(texts), len(multipliers)), np.uint8)
        signatures[non_empty] = mix64(minima.T.astype(np.uint64)) >> np.uint64(56)
        return signatures.view(">i8").astype(np.int64), np.diff(offsets)

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides in any tree at ``depth``."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def neighbour_depths(self, labels: np.ndarray) -> np.ndarray:
        """Return a histogram of match depths for similar adjacent rows of ``labels``.

        Rows must be sorted by their first-tree label. Adjacent rows are similar if their signature
        agreement meets the threshold. Their match depth is the length of their longest common
        prefix in any other tree, where they need not be adjacent.
        """
        signatures = (
            labels.astype(">i8").view(np.uint8).reshape(-1, self.trees, FULL_DEPTH)
        )
        matches = signatures[1:] == signatures[:-1]
        other_tree_matches = matches[matches.mean(axis=(1, 2)) >= self.threshold, 1:]
        depths = (
            np.logical_and.accumulate(other_tree_matches, axis=2)
            .sum(axis=2)
            .max(axis=1, initial=0)
        )
        return np.bincount(depths, minlength=FULL_DEPTH + 1)

    def shorten(self, depth_counts: np.ndarray) -> int:
        """Reduce the prefix depth until both expected and measured recall meet the target."""
        depth = FULL_DEPTH
        required_pairs = self.target_recall * depth_counts.sum()
        while depth > 1 and (
            self.expected_recall(depth) < self.target_recall
            or depth_counts[depth:].sum() < required_pairs
        ):
            depth -= 1
        return depth


def prefix_shift(depth: int) -> int:
    """Return the right shift, in bits, that reduces a label to its prefix at ``depth``."""
    return 8 * (FULL_DEPTH - depth)


def collision_matrix(labels: np.ndarray, depth: int) -> np.ndarray:
    """Return a boolean matrix of the row pairs that collide in any tree at ``depth``."""
    collisions = np.zeros((len(labels), len(labels)), bool)
    for prefixes in np.ascontiguousarray(labels.T >> prefix_shift(depth)):
        collisions |= prefixes[:, None] == prefixes
    return collisions
