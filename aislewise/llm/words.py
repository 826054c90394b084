"""Vectorized word tokenization and n-gram hashing for blocks of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    expand_ranges,
)

# Lookup tables marking word bytes: either everything except ASCII whitespace, or ASCII letters
# and digits plus all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A block of texts tokenized into ASCII-lowercased words.

    ``data`` concatenates the texts, each preceded by a newline, and ``origins`` holds their start
    offsets. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices
    ``offsets[t]:offsets[t + 1]``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NON_SPACE) -> TokenizedTexts:
        text_bytes, byte_offsets = flatten_bytes(texts)
        view = memoryview(text_bytes)
        boundaries = byte_offsets.tolist()
        text_slices = [
            view[start:end] for start, end in zip(boundaries, boundaries[1:])
        ]
        data = b"\n".join([b"", *text_slices, b"\n" * 8]).lower()
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = word_bounds[::2] + 1
        text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        return cls(
            data,
            text_starts,
            starts,
            word_bounds[1::2] + 1,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_run_ids(self.offsets)

    def spellings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as a binary array."""
        word_bounds = np.zeros(2 * len(self.starts) + 1, np.int64)
        word_bounds[1::2], word_bounds[2::2] = self.starts, self.ends
        indices = np.arange(len(self.starts)) if indices is None else indices
        return to_binary_array(self.data, word_bounds).take(2 * indices + 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            chunk_counts = (lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, chunk_counts)
            chunk_offsets = 8 * expand_ranges(np.ones_like(chunk_counts), chunk_counts)
            masks = _LOW_BYTE_MASKS[
                np.minimum(lengths[word_indices] - chunk_offsets, 8)
            ]
            tail_hashes = mix64(
                (chunks[self.starts[word_indices] + chunk_offsets] & masks)
                + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA
            )
            hashes[long_indices] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(chunk_counts)[:-1]
            )
        return mix64(hashes)


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` tokens starting at each position, truncated at the text's end."""
    shifted_hashes = hashes.copy()
    ngrams = hashes.copy()
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    for _ in range(size - 1):
        shifted_hashes[:-1] = shifted_hashes[1:]
        shifted_hashes[last_indices] = 0
        ngrams *= GOLDEN_GAMMA
        ngrams += shifted_hashes
    return mix64(ngrams)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles and their per-text offsets.

    A text with fewer than ``size`` words yields one shingle of all its words, or none if it has
    no words.
    """
    words = TokenizedTexts.of(texts)
    shingle_counts = np.maximum(words.counts - size + 1, words.counts > 0)
    ngrams = ngram_hashes(words.hashes(), words.offsets, size)
    return ngrams[
        expand_ranges(words.offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)
