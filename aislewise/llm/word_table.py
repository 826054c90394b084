"""An exact-match hash table of words, reused across blocks within a task.

Arrow's hash kernels rebuild their table on every call and stall on memory access for each word.
This table is populated once and vectorizes lookups over a whole block of words.
"""

from __future__ import annotations

import numpy as np

from aislewise.llm.arrays import GOLDEN_GAMMA

# Key layout: the word's bytes, zero padding, and its length in the last byte. Words too long to
# fit store a serial number instead of their bytes.
_KEY_BYTES = 16
_KEY = np.dtype((np.void, _KEY_BYTES))
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
_SLOTS_PER_WORD = 4
# Cap the insert batch size, since capacity is reserved for all missing words, including duplicates.
_ADDED_WORDS = 1 << 16
_FULL_BYTES = 12 << 20
# Memory overhead of a Python dict entry, excluding the word itself.
_ENTRY_BYTES = 100


class WordTable:
    """Maps distinct words to IDs from 0. Word ``i`` of a block is ``data[starts[i]:ends[i]]``."""

    def __init__(self) -> None:
        self.size = 0
        self._slots = np.full(2, -1, np.int32)
        self._keys = np.zeros((1, 2), np.uint64)
        self._serials: dict[bytes, int] = {}
        self._bytes = 0

    @property
    def full(self) -> bool:
        """Whether the task should start a new table to keep its memory bounded."""
        return self._bytes >= _FULL_BYTES

    def add(
        self, data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add words and return their IDs, plus one input index per new word, ordered by ID."""
        keys = self._keys_of(data, starts, ends, adding=True)
        word_ids = np.empty(len(keys), np.int32)
        old_size = self.size
        for batch_start in range(0, len(keys), _ADDED_WORDS):
            batch = slice(batch_start, batch_start + _ADDED_WORDS)
            word_ids[batch] = self._probe(keys[batch])
            missing = batch_start + np.flatnonzero(word_ids[batch] < 0)
            word_ids[missing] = self._insert(keys.take(missing, axis=0))
        missing = np.flatnonzero(word_ids >= old_size)
        new_indices = np.empty(self.size - old_size, np.int64)
        new_indices[word_ids[missing] - old_size] = missing
        lengths = ends[new_indices] - starts[new_indices]
        self._bytes += np.where(
            lengths < _KEY_BYTES, _KEY_BYTES, lengths + _ENTRY_BYTES
        ).sum()
        return word_ids, new_indices

    def find(
        self, data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the ID of each word, or -1 if it is not in the table."""
        return self._probe(self._keys_of(data, starts, ends, adding=False))

    def _keys_of(
        self,
        data: bytes | np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        adding: bool,
    ) -> np.ndarray:
        padded = b"".join([data, bytes(_KEY_BYTES)])
        lengths = np.minimum(ends - starts, _KEY_BYTES)
        keys = np.ndarray(len(data) + 1, _KEY, padded, strides=(1,))[starts]
        keys = keys.view(np.uint64).reshape(-1, 2)
        keys &= _KEY_MASKS.take(lengths, axis=0)
        long_indices = np.flatnonzero(lengths == _KEY_BYTES)
        serials = self._serials
        long_words = [
            padded[start:end]
            for start, end in zip(
                starts[long_indices].tolist(), ends[long_indices].tolist()
            )
        ]
        if adding:
            keys[long_indices, 0] = [
                serials.setdefault(word, len(serials)) for word in long_words
            ]
        else:
            keys[long_indices, 0] = [
                serials.get(word, len(serials)) for word in long_words
            ]
        keys[long_indices, 1] = 0
        keys.view(np.uint8)[:, -1] = lengths
        return keys

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        slots, step = self._homes(keys), 0
        word_ids = self._slots.take(slots)
        pending = self._mismatches(word_ids, keys)
        while len(pending):
            step += 1
            slots[pending] = next_slots = (slots[pending] + step) % len(self._slots)
            word_ids[pending] = probed_ids = self._slots.take(next_slots)
            pending = pending[self._mismatches(probed_ids, keys.take(pending, axis=0))]
        return word_ids

    def _insert(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys not yet in the table and return their IDs. Duplicate keys are allowed."""
        self._reserve(self.size + len(keys))
        word_ids = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots, step = self._homes(keys), 0
        while len(pending):
            # Keys colliding on an empty slot each write their index; the surviving write claims it.
            claimants = np.flatnonzero(self._slots.take(slots) < 0)
            self._slots[slots[claimants]] = claimants
            winners = claimants[self._slots.take(slots[claimants]) == claimants]
            first_id, self.size = self.size, self.size + len(winners)
            self._slots[slots[winners]] = np.arange(first_id, self.size)
            self._keys[first_id : self.size] = keys.take(winners, axis=0)
            word_ids[pending] = probed_ids = self._slots.take(slots)
            collisions = self._mismatches(probed_ids, keys)
            step = step + 1
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            slots = (slots[collisions] + step) % len(self._slots)
        return word_ids

    def _reserve(self, min_capacity: int) -> None:
        if min_capacity <= len(self._keys):
            return
        keys = self._keys[: self.size]
        capacity = 1 << (min_capacity - 1).bit_length()
        self._keys = np.zeros((capacity, 2), np.uint64)
        self._keys[: self.size] = keys
        self._slots = np.full(capacity * _SLOTS_PER_WORD, -1, np.int32)
        word_ids = np.arange(self.size, dtype=np.int32)
        slots = self._homes(keys)
        step = 0
        while len(word_ids):
            is_free = self._slots.take(slots) < 0
            self._slots[slots[is_free]] = word_ids[is_free]
            collisions = np.flatnonzero(self._slots.take(slots) != word_ids)
            step = step + 1
            word_ids = word_ids[collisions]
            slots = (slots[collisions] + step) % len(self._slots)

    def _mismatches(self, word_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys whose probed slot is occupied by a different key."""
        differs = (self._keys.take(word_ids, axis=0) != keys).view(np.uint16).ravel()
        return np.flatnonzero((differs != 0) & (word_ids >= 0))

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(32)
        hashes += keys[:, 1]
        hashes *= GOLDEN_GAMMA
        hashes >>= np.uint64(65 - len(self._slots).bit_length())
        return hashes.view(np.int64)
