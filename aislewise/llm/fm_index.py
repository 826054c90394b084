"""An FM-index over a sequence of word ids (Ferragina and Manzini, 2000).

The index stores the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array. All
operations are vectorized, so phrases are searched and matches are located in bulk.
"""

from __future__ import annotations

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets, run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique 0 sentinel.

    The first pass compares as many symbols as fit in 63 bits. Later passes sort only the suffixes
    that are still tied, which are rare in natural language.
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // bits_per_symbol, size)
    keys = symbols.astype(np.int64)
    for offset in range(1, prefix_length):
        keys <<= bits_per_symbol
        keys[:-offset] |= symbols[offset:]

    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = tied_suffixes = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = tied_suffixes = tied_suffixes[order]
        is_run_start = run_start_mask(keys[order])
        rank[tied_suffixes] = run_start_rows = np.maximum.accumulate(
            rows * is_run_start
        )
        tied_indices = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        rows = rows[tied_indices]
        tied_suffixes = tied_suffixes[tied_indices]
        keys = run_start_rows[tied_indices] * size + rank[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree for rank queries, with one bit vector per level (Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for level, bit_vector in enumerate(self._levels):
            positions = _descend(bit_vector, symbols >> level & 1, positions)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bit_vector in enumerate(self._levels):
            is_set = bit_vector.get(positions)
            symbols += is_set * (1 << level)
            positions = _descend(bit_vector, is_set, positions)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """A phrase search index over positive integers that samples every ``sampling``-th position."""

    def __init__(self, sequence: np.ndarray, sampling: int = 8) -> None:
        symbols = np.append(sequence, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._first_row = lengths_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffixes - 1], len(self._first_row) - 1)
        is_sampled = suffixes // sampling * sampling == suffixes
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run backward search for the non-empty phrases ``symbols[start:start + length]``.

        Returns the start and exclusive end row of each phrase's suffix array range; both are 0 if
        there is no match. A negative symbol denotes a word missing from the indexed sequence.
        """
        match_ranges = np.zeros((2, len(starts)), np.int64)
        missing_prefix_sum = lengths_to_offsets(symbols < 0)
        phrase_ids = np.flatnonzero(
            missing_prefix_sum[starts] == missing_prefix_sum[starts + lengths]
        )
        positions = (starts + lengths)[phrase_ids]
        ranges = np.repeat([[0], [self._first_row[-1]]], len(phrase_ids), axis=1)
        while len(phrase_ids):
            positions = positions - 1
            ranges = self._first_row[symbols[positions]] + self._preceding.rank(
                symbols[positions], ranges
            )
            has_match = ranges[0] < ranges[1]
            is_complete = positions == starts[phrase_ids]
            match_ranges[:, phrase_ids[has_match & is_complete]] = ranges[
                :, has_match & is_complete
            ]
            pending = np.flatnonzero(has_match & ~is_complete)
            phrase_ids = phrase_ids[pending]
            positions = positions[pending]
            ranges = ranges.take(pending, axis=1)
        return match_ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start position by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_row[symbols] + ranks
            steps = steps + 1
        return positions


def _descend(
    bit_vector: RankBitVector, is_set: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    rank = bit_vector.rank(positions)
    return np.where(is_set, bit_vector.zeros + rank, positions - rank)
