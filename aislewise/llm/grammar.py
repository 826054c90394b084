"""Compute minimum-cost paths over Re-Pair compressed sequences (Larsson and Moffat, 1999).

Each symbol has a transfer matrix holding the minimum cost of each state transition. A rule replaces
a pair of symbols, and its matrix is their min-plus product, computed once however often the rule is
used. Each cell also has a backpointer: the intermediate state, which identifies one cell in each
child's matrix. Following the backpointers reconstructs the path.

Equal-cost paths are ordered lexicographically by their output, and none is a prefix of another. The
``rank`` of each cell within its row is therefore enough to break ties without comparing full paths.
"""

from __future__ import annotations

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets, offsets_to_run_ids, run_start_mask


class Grammar:
    """A Re-Pair grammar that extends the terminals' ``costs`` and ``ranks`` with each new rule."""

    def __init__(self, costs: np.ndarray, ranks: np.ndarray) -> None:
        self.costs, self.ranks = costs, ranks
        self.terminals = len(costs)
        self._halves = np.zeros((len(costs), 2), np.int64)
        self._middles = np.zeros(costs.shape, np.int8)

    def compress(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Replace adjacent pairs with rules until each non-empty sequence is a single symbol."""
        symbols = symbols.astype(np.int64)
        sequence_ids = offsets_to_run_ids(offsets)
        while len(positions := np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])):
            positions = positions[
                _select_pairs_to_replace(
                    symbols[positions] << 32 | symbols[positions + 1]
                )
            ]
            # Keep every other occurrence in each run of overlapping pairs.
            run_starts = np.where(
                run_start_mask(positions - np.arange(len(positions))), positions, 0
            )
            positions = positions[
                (positions - np.maximum.accumulate(run_starts)) % 2 == 0
            ]

            pairs, rule_indices = np.unique(
                symbols[positions] << 32 | symbols[positions + 1], return_inverse=True
            )
            symbols[positions] = len(self.costs) + rule_indices
            self._add_rules(pairs >> 32, pairs & 0xFFFFFFFF)
            symbols = np.delete(symbols, positions + 1)
            sequence_ids = np.delete(sequence_ids, positions + 1)
        return symbols

    def unwind(
        self, symbols: np.ndarray, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> np.ndarray:
        """Return the given cells' concatenated paths as rows of terminal, entry and exit state."""
        path = np.stack([symbols, entry_states, exit_states])
        while (is_rule := path[0] >= self.terminals).any():
            cells = path[:, is_rule]
            left_positions = lengths_to_offsets(1 + is_rule)[:-1][is_rule]
            path = np.repeat(path, 1 + is_rule, axis=1)
            path[0, left_positions], path[0, left_positions + 1] = self._halves[
                cells[0]
            ].T
            path[2, left_positions] = path[1, left_positions + 1] = self._middles[
                tuple(cells)
            ]
        return path

    def _add_rules(self, left: np.ndarray, right: np.ndarray) -> None:
        num_states = self.costs.shape[1]
        # Axes: (rule, entry state, intermediate state, exit state).
        path_costs = self.costs[left][:, :, :, None] + self.costs[right][:, None]
        backpointers = np.argmin(
            path_costs * num_states + self.ranks[left][:, :, :, None], axis=2
        )
        sort_keys = num_states * np.take_along_axis(
            self.ranks[left], backpointers, axis=2
        )
        sort_keys += np.take_along_axis(self.ranks[right], backpointers, axis=1)

        self.costs = np.concatenate([self.costs, path_costs.min(axis=2)])
        self.ranks = np.concatenate(
            [self.ranks, sort_keys.argsort().argsort().astype(np.int8)]
        )
        self._middles = np.concatenate([self._middles, backpointers.astype(np.int8)])
        self._halves = np.concatenate([self._halves, np.column_stack([left, right])])


def _select_pairs_to_replace(pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the most frequent pair's occurrences, or of all pairs if none repeats.

    Pairs more than half as frequent are selected in the same pass if they cannot overlap an already
    selected pair, since the earlier replacements would not change their counts.
    """
    unique_pairs, inverse, counts = np.unique(
        pairs, return_inverse=True, return_counts=True
    )
    if counts.max() == 1:
        return np.ones(len(pairs), bool)
    is_selected = np.zeros(len(unique_pairs), bool)
    left_symbols = set()
    right_symbols = set()
    for pair_index in np.argsort(-counts, kind="stable")[
        : np.sum(2 * counts > counts.max())
    ]:
        left, right = divmod(int(unique_pairs[pair_index]), 1 << 32)
        if left not in right_symbols and right not in left_symbols:
            is_selected[pair_index] = True
            left_symbols.add(left)
            right_symbols.add(right)
    return is_selected[inverse]
