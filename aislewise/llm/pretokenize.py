r"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

The splits match the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Word boundaries depend only on neighbouring characters, so a whole block of texts can be split with
a few vectorized comparisons.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from aislewise.llm.arrays import to_binary_array, flatten_bytes, expand_ranges

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Splits texts into words, treating each special token as a separate word."""

    def __init__(self, special_tokens: Sequence[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._ascii = bytes(map(_classify_code_point, range(128))) + bytes(128)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all words in order, with per-text offsets."""
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        char_classes = self._kinds_by_byte(raw, data)
        matches = self._specials.finditer(raw) if self._specials else ()
        special_spans = [match.span() for match in matches]
        special_starts, special_ends = (
            np.array(special_spans, np.int64).reshape(-1, 2).T
        )

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_starts] = is_boundary[
            special_ends
        ] = True
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word; an ASCII space joins that word.
        is_space = char_classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        is_word_start[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
        is_word_start[:-2] |= is_last_space & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
        is_word_start[
            multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)
        ] = True

        for match in _CONTRACTION.finditer(raw):
            start, end = match.span()
            if is_word_start[start] and not (
                is_boundary[start + 1] or is_boundary[end - 1]
            ):
                is_word_start[start + 1], is_word_start[end] = False, True

        for start, end in special_spans:
            if offsets[np.searchsorted(offsets, start, "right")] < end:
                return self._cut_apart(texts)
            is_word_start[start + 1 : end] = False

        starts = np.flatnonzero(is_word_start)
        return to_binary_array(raw, starts), np.searchsorted(starts, offsets)

    def _cut_apart(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split each text separately; used when a special token match crosses a text boundary."""
        words = [self.cut(texts[row : row + 1])[0] for row in range(len(texts))]
        return pa.concat_arrays(words), np.cumsum([0, *map(len, words)])

    def _kinds_by_byte(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(raw.translate(self._ascii), np.uint8).copy()
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        positions = expand_ranges(lead_positions, widths)
        code_points = np.frombuffer(
            data[positions].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            self._kinds[code_point] = _classify_code_point(code_point)
        char_classes[positions] = np.repeat(self._kinds[code_points], widths)
        return char_classes


def _classify_code_point(point: int) -> int:
    """Classify a code point using ``tokenizers``, whose Unicode version may differ from Python's."""
    splitter = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(splitter.pre_tokenize_str(example + chr(point))) == 1:
            return char_class
    return _SPACE
