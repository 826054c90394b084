"""Split word id sequences into tiles and find the periodic intervals in each tile.

An octave is the range of periods ``[low, 2 * low)``. A run of period q is an interval of *matches*:
positions whose word repeats q positions later. Boundaries within a tile are spaced so that every
sufficiently long interval contains one. Forward and backward Z-functions at each boundary give how
far each period extends in either direction, following Main and Lorentz (1984).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from aislewise.llm.arrays import expand_ranges, run_offsets, run_start_mask

# Compare a boundary's periods directly while a step takes at most this many passes over its words.
_DIRECT_PASSES = 8
_KEPT_WINDOWS = 32


class Tiles(NamedTuple):
    """Tiles for one octave. Tile ``i`` is ``ids[starts[i]:ends[i]]``, within text ``texts[i]``."""

    low: int
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_into_tiles(
    offsets: np.ndarray, tile_words: int, min_length: int
) -> Iterator[Tiles]:
    """Yield each octave's tiles, overlapping by the minimum run length of its longest period."""
    lengths, min_period = np.diff(offsets), 1
    while len(
        text_indices := np.flatnonzero(lengths >= max(2 * min_period, min_length))
    ):
        overlap = max(4 * min_period, min_length)
        stride = max(tile_words, 2 * overlap)
        counts = np.maximum(1, -((overlap - lengths[text_indices]) // stride))
        text_indices = np.repeat(text_indices, counts)
        starts = offsets[text_indices] + stride * expand_ranges(
            np.zeros_like(counts), counts
        )
        yield Tiles(
            min_period,
            text_indices,
            starts,
            np.minimum(starts + stride + overlap, offsets[text_indices + 1]),
        )
        min_period *= 2


def find_match_intervals(ids: np.ndarray, tiles: Tiles, min_length: int) -> np.ndarray:
    """Return the sufficiently long match intervals as an array with rows tile, period, start, end.

    If several periods in the octave cover the same span of words, only the smallest is kept.
    """
    spacing = max(tiles.low, (min_length + 1) // 2)
    tile, period, start, end = intervals = _find_boundary_matches(ids, tiles, spacing)
    if not len(tile):
        return intervals

    tile, period, start, end = intervals = intervals[
        :, np.lexsort((end, start, period, tile))
    ]
    is_start = run_start_mask(tile) | run_start_mask(period)
    is_start[1:] |= start[1:] > end[:-1]
    tile, period, start, end = intervals = np.vstack(
        [intervals[:3, is_start], end[np.roll(is_start, -1)]]
    )

    order = np.lexsort((period, end + period, start, tile))
    order = order[(end - start >= np.maximum(min_length - period, period))[order]]
    tile, period, start, end = intervals = intervals[:, order]
    return intervals[
        :, run_start_mask(tile) | run_start_mask(start) | run_start_mask(end + period)
    ]


def _find_boundary_matches(ids: np.ndarray, tiles: Tiles, spacing: int) -> np.ndarray:
    """Find match intervals of at least ``spacing`` words around each boundary.

    Each interval extends at most to the adjacent boundary on either side.
    """
    min_period, _, starts, ends = tiles
    counts = -((starts + min_period - ends) // spacing)
    tile = np.repeat(np.arange(len(counts)), counts)
    pos = starts[tile] + spacing * expand_ranges(np.zeros_like(counts), counts)

    # Keep only periods with a nonzero Z-value, which takes a single comparison to check.
    lookahead = sliding_window_view(np.pad(ids, (0, min_period)), min_period)[
        pos + min_period
    ]
    boundary, period = np.divmod(
        np.flatnonzero(lookahead == ids[pos, None]), min_period
    )
    in_bounds = pos[boundary] + min_period + period < ends[tile[boundary]]
    boundary = boundary[in_bounds]
    period = min_period + period[in_bounds]
    tile, pos = tile[boundary], pos[boundary]

    forward = _z_values(
        ids, boundary, pos, pos + period, ends[tile] - pos - period, spacing
    )
    reversed_pos = len(ids) - pos
    backward = _z_values(
        ids[::-1],
        boundary,
        reversed_pos,
        reversed_pos - period,
        pos - starts[tile],
        spacing,
    )
    return np.stack([tile, period, pos - backward, pos + forward])[
        :, forward + backward >= spacing
    ]


def _z_values(
    ids: np.ndarray,
    boundary: np.ndarray,
    origins: np.ndarray,
    targets: np.ndarray,
    max_lengths: np.ndarray,
    spacing: int,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each origin and target position.

    Lengths are capped by ``max_lengths`` and ``spacing``. Comparisons are vectorized across all
    boundaries, with a doubling step size. This would be quadratic when many periods of a boundary
    keep matching, so those boundaries fall back to the linear Z-algorithm. The fallback occurs in
    repetitive text, where boundaries see identical windows, so recent results are cached.
    """

    @lru_cache(maxsize=_KEPT_WINDOWS)
    def cached_z_function(window: bytes) -> np.ndarray:
        return z_function(np.frombuffer(window, ids.dtype).tolist())

    lcp = np.minimum(max_lengths, spacing)
    active, n_matched = np.flatnonzero(lcp), 0
    while len(active):
        widths = np.minimum(n_matched + 1, lcp[active] - n_matched)
        group_offsets = run_offsets(boundary[active])
        n_comparisons = np.add.reduceat(widths, group_offsets[:-1])
        for group in np.flatnonzero(n_comparisons > _DIRECT_PASSES * spacing):
            group_slice = slice(group_offsets[group], group_offsets[group + 1])
            indices, widths[group_slice] = active[group_slice], 0
            pattern = ids[origins[indices[0]] :][:spacing]
            start = targets[indices].min()
            window = pattern, [-1], ids[start : targets[indices].max() + spacing]
            z = cached_z_function(np.concatenate(window, dtype=ids.dtype).tobytes())
            lcp[indices] = np.minimum(
                lcp[indices], z[targets[indices] - start + len(pattern) + 1]
            )

        pair = np.repeat(active, widths)
        offset = expand_ranges(np.full_like(widths, n_matched), widths)
        mismatches = np.flatnonzero(
            ids[origins[pair] + offset] != ids[targets[pair] + offset]
        )
        mismatches = mismatches[run_start_mask(pair[mismatches])]
        lcp[pair[mismatches]] = offset[mismatches]
        n_matched += n_matched + 1
        active = active[(widths > 0) & (lcp[active] > n_matched)]
    return lcp


def z_function(items: list) -> np.ndarray:
    """Return the longest common prefix length of ``items`` and each suffix, with ``z[0] = 0``."""
    z, left, right = [0] * len(items), 0, 0
    for i in range(1, len(items)):
        length = min(z[i - left], right - i) if i < right else 0
        while i + length < len(items) and items[length] == items[i + length]:
            length += 1
        if i + length > right:
            left, right = i, i + length
        z[i] = length
    return np.array(z)
