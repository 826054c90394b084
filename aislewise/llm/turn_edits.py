"""Minimum-cost edits that make a conversation well formed, using four-state transition matrices.

A well-formed conversation is either empty or consists of an optional system turn followed by
user/assistant pairs. Each row is encoded as one of ``SYMBOLS``, and its edits as an *edit script*:
``K`` keeps the row, ``D`` deletes it, ``u`` and ``a`` reassign its role, and ``U`` and ``A`` insert
a turn.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from aislewise.llm.grammar import Grammar

# System, user, assistant or other; uppercase if truncated. A dash marks a row that must be deleted.
SYMBOLS = "suaoSUAO-"
# Audit codes record that a turn was inserted or reassigned, but omit the target role.
SCRIPT_LETTERS, AUDIT_LETTERS = "UAua", "IIRR"

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_SHAPE = (-1, len(_STATES), len(_STATES))
# Insertions needed to complete a conversation, indexed by its final state.
_CLOSING_EDITS = ("", "UA", "A", "")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for retaining a truncated row. Other keeps are free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("no cost can be negative, and insertions cannot be free")


class EditScriptSolver:
    """Finds minimum-cost edit scripts per segment and state pair, then across segment chains."""

    def __init__(self, costs: EditCosts) -> None:
        self._prices = costs
        cells = [self._cheapest(*cell) for cell in product(SYMBOLS, _STATES, _STATES)]
        cell_costs, audit_codes, scripts = zip(*cells)
        self._costs = np.reshape(cell_costs, _SHAPE)
        self._ranks = (
            np.reshape(audit_codes, _SHAPE).argsort().argsort().astype(np.int8)
        )
        self._scripts = pa.array(scripts)

    def solve_segments(self, segments: pa.Array) -> dict:
        """Return flattened ``costs``, ``ranks`` and ``scripts`` matrices for each symbol string."""
        encoded = segments.dictionary_encode()
        symbol_bytes, offsets = flatten_bytes(encoded.dictionary)
        symbol_to_id = bytes.maketrans(SYMBOLS.encode(), bytes(range(len(SYMBOLS))))
        grammar = Grammar(self._costs, self._ranks)
        roots = grammar.compress(
            np.frombuffer(symbol_to_id, np.uint8)[symbol_bytes], offsets
        )

        is_feasible = np.isfinite(grammar.costs[roots])
        segment_indices, entry_states, exit_states = np.nonzero(is_feasible)
        path = grammar.unwind(roots[segment_indices], entry_states, exit_states)
        row_scripts = self._scripts.take(np.ravel_multi_index(path, self._costs.shape))
        lengths = is_feasible * np.diff(offsets)[:, None, None]
        cells = {
            "costs": grammar.costs[roots].ravel(),
            "ranks": grammar.ranks[roots].ravel(),
            "scripts": pc.binary_join(
                to_list_array(row_scripts, lengths_to_offsets(lengths.ravel())), ""
            ),
        }
        cell_offsets = np.arange(len(roots) + 1) * len(_STATES) ** 2
        return {
            name: to_list_array(x, cell_offsets).take(encoded.indices)
            for name, x in cells.items()
        }

    def route(self, chains: pa.RecordBatch) -> pa.RecordBatch:
        """Multiply each conversation's matrices and return the optimal ``cell`` per ``segment``.

        For a conversation's last segment, ``closing`` holds the insertions to append after it.
        """
        segments, offsets = flatten_lists(chains["segments"])
        costs, ranks = (
            flatten_lists(chains[name])[0].reshape(_SHAPE)
            for name in ("costs", "ranks")
        )
        # End every chain with an extra terminal that transitions back to the start state.
        closing_costs = np.full((1, *_SHAPE[1:]), np.inf)
        closing_costs[0, :, _START] = [
            self._prices.insert * len(closing) for closing in _CLOSING_EDITS
        ]
        grammar = Grammar(
            np.vstack([costs, closing_costs]), np.vstack([ranks, self._ranks[:1]])
        )
        terminals = np.insert(np.arange(len(segments)), offsets[1:], len(segments))
        roots = grammar.compress(terminals, offsets + np.arange(len(offsets)))

        start_states = np.full_like(roots, _START)
        _, entry_states, exit_states = grammar.unwind(
            roots, start_states, start_states
        )[:, terminals < len(segments)]
        final_states = np.full_like(exit_states, _START)
        final_states[offsets[1:] - 1] = exit_states[offsets[1:] - 1]
        cell = entry_states * len(_STATES) + exit_states
        closing = pa.array(_CLOSING_EDITS).take(final_states)
        return pa.record_batch({"segment": segments, "cell": cell, "closing": closing})

    def _cheapest(
        self, symbol: str, state: int, target_state: int
    ) -> tuple[float, str, str]:
        """Return the optimal ``(cost, audit, script)`` for a row, allowing insertions before it."""
        costs, candidates, insertions = self._prices, [(np.inf, "")], ""
        penalty = np.inf if symbol == "-" else costs.truncated * symbol.isupper()
        # Try at most two insertions; a third would only revisit a state reachable with fewer.
        for _ in range(3):
            expected_role, next_state = (
                ("a", _AFTER_ASSISTANT) if state == _AFTER_USER else ("u", _AFTER_USER)
            )
            edits = [
                ("D", costs.delete, state),
                (expected_role, costs.rerole + penalty, next_state),
            ]
            if symbol.lower() == expected_role:
                edits.append(("K", penalty, next_state))
            if symbol.lower() == "s" and state == _START:
                edits.append(("K", penalty, _AFTER_SYSTEM))
            insert_cost = costs.insert * len(insertions)
            candidates += [
                (insert_cost + cost, insertions + edit)
                for edit, cost, dest in edits
                if dest == target_state
            ]
            insertions, state = insertions + expected_role.upper(), next_state
        script_to_audit = str.maketrans(SCRIPT_LETTERS, AUDIT_LETTERS)
        return min(
            (cost, script.translate(script_to_audit), script)
            for cost, script in candidates
        )
