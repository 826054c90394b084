"""Byte-level BPE using speculative greedy tokenization with verification.

Pairwise merging is slow, while greedy longest-match tokenization is fast but sometimes wrong. A
token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). The encoder therefore tokenizes greedily,
validates all pairs in one vectorized pass, and falls back to exact BPE only for words that fail.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    iter_blocks,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
)
from aislewise.llm.pretokenize import PreTokenizer
from aislewise.llm.word_table import WordTable

_VALUE_BITS = 21
_NOT_FOUND = (1 << _VALUE_BITS) - 1
_ID = np.dtype(np.int32)
_WORKING_BYTES = 1 << 18
# Words are processed in lockstep, one array operation per step. Longer words would stall the batch,
# so they are greedily tokenized in chunks of this length and fall back to heap-based merging.
_LOCKSTEP_BYTES = 64


class EncodedWordCache:
    """Cache of one codec's recently encoded words, with packed token ``ids`` by word index."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.table, self.ids = WordTable(), pa.array([], pa.large_binary())


class BytePairCodec:
    """Encodes and decodes batches of texts with the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        self.size = max([*vocab.values(), *specials.values()]) + 1
        token_bytes = [b""] * self.size
        alphabet = _byte_alphabet()
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for special_token, token_id in specials.items():
            token_bytes[token_id] = special_token

        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = np.array([len(raw_token) for raw_token in token_bytes])
        self._special_ids = np.array(list(specials.values()), np.int32)
        self._cutter = PreTokenizer(list(specials))
        self._byte_ids = np.array([vocab[char] for char in alphabet])

        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        self._left, self._right, self._merged = (
            np.array(triples, np.int64).reshape(-1, 3).T.copy()
        )
        ranks = np.arange(len(merges))
        self._ranks = _VectorizedHashTable(self._left * self.size + self._right, ranks)
        self._made_by = np.full(self.size, -1)
        self._made_by[self._merged] = ranks
        max_child_ranks = np.maximum(
            self._made_by[self._left], self._made_by[self._right]
        )
        if (self._made_by[self._merged] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, later than its parts"
            )
        self._children, self._token_at = _build_trie(
            token_bytes, self._reachable_tokens()
        )

    def encode(
        self, texts: pa.Array, cache: EncodedWordCache | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets.

        Each distinct word is encoded once, and words already in ``cache`` are not re-encoded.
        """
        ids = [np.zeros(0, _ID)]
        counts = [np.zeros(0, np.int64)]
        for chunk_ids, offsets in self.encode_in_parts(texts, cache):
            ids.append(chunk_ids)
            counts.append(np.diff(offsets))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def encode_in_parts(
        self, texts: pa.Array, cache: EncodedWordCache | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the output of ``encode`` in chunks of consecutive texts.

        Uncached words from all texts are encoded together. Only materializing the token ids is
        done chunk by chunk, since they take many times the memory of the text.
        """
        if not len(texts):
            return
        cache = cache or EncodedWordCache()
        # Clear the cache and restore it on success, so a failure cannot leave words without ids.
        table, ids = cache.table, cache.ids
        cache.forget()
        chunks, new_words = [], []
        for words, offsets in map(self._cutter.cut, iter_blocks(texts, _WORKING_BYTES)):
            data, bounds = flatten_bytes(words)
            word_ids, new_indices = table.add(data, bounds[:-1], bounds[1:])
            chunks.append((word_ids, offsets))
            new_words.append(words.take(new_indices))
        encodings = [ids]
        for block in iter_blocks(pa.concat_arrays(new_words), _WORKING_BYTES):
            tokens, offsets = flatten_lists(self._encode_words(block))
            encodings.append(to_binary_array(tokens, offsets * _ID.itemsize))
        ids = pa.concat_arrays(encodings)
        del new_words, encodings
        if not table.full:
            cache.table, cache.ids = table, ids
        for word_ids, offsets in chunks:
            packed, byte_offsets = flatten_bytes(ids.take(word_ids))
            yield packed.view(_ID), byte_offsets[offsets] // _ID.itemsize

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids into texts, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown = np.flatnonzero((ids < 0) | (ids >= self.size))
        if len(unknown):
            ids = np.delete(ids, unknown)
            offsets = offsets - np.searchsorted(unknown, offsets)
        data, byte_offsets = flatten_bytes(self._spellings.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match, returning token ids and per-word offsets."""
        data, offsets = flatten_bytes(words)
        chunk_counts = -(-np.diff(offsets) // _LOCKSTEP_BYTES)
        chunk_offsets = _LOCKSTEP_BYTES * expand_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        pos = np.repeat(offsets[:-1], chunk_counts) + chunk_offsets
        end = np.minimum(np.repeat(offsets[1:], chunk_counts), pos + _LOCKSTEP_BYTES)
        token_by_start = np.full(len(data), -1)
        while len(pos):
            token_by_start[pos] = tokens = self._longest_tokens(data, pos, end)
            pos = pos + self._lengths[tokens]
            active = np.flatnonzero(pos < end)
            pos, end = pos[active], end[active]
        starts = np.flatnonzero(token_by_start >= 0)
        return token_by_start[starts], np.searchsorted(starts, offsets)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NOT_FOUND,
    ) -> np.ndarray:
        """Check whether each pair's bytes encode to that pair using merges below ``rank_limit``.

        The merges that built the two tokens are undone in reverse rank order. A pair is invalid if,
        at any step, the subtokens at its boundary would have merged before the merge being undone.
        """
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._rank_of(left, right) < rank_limit
            is_valid[pairs[crosses_boundary]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            rank = np.maximum(left_rank, right_rank)
            active = np.flatnonzero(~crosses_boundary & (rank >= 0))
            pairs = pairs[active]
            rank = rank[active]
            on_right = (right_rank >= left_rank)[active]
            left = np.where(on_right, left[active], self._right[rank])
            right = np.where(on_right, self._left[rank], right[active])
            # Merges of equal rank are applied left to right.
            rank_limit = rank + on_right
        return is_valid

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = self.propose(words)
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))
        pair_pos = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(words), bool)
        failed[
            word_ids[pair_pos[~self.compatible(ids[pair_pos], ids[pair_pos + 1])]]
        ] = True

        special_indices = pc.index_in(words, self._spellings.take(self._special_ids))
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        is_long = pc.binary_length(words).to_numpy() > _LOCKSTEP_BYTES
        short = np.flatnonzero(failed & ~is_long)
        long = np.flatnonzero(failed & is_long)
        special_ids = self._special_ids[special_indices.drop_null().to_numpy()]
        dtype = pa.list_(pa.int32())
        encodings = [
            to_list_array(ids, offsets).cast(dtype),
            to_list_array(*self._merge_in_lockstep(words.take(short))).cast(dtype),
            pa.array(
                [self._merge_with_heap(word) for word in words.take(long).to_pylist()],
                dtype,
            ),
            to_list_array(special_ids, np.arange(len(special_ids) + 1)),
        ]
        take_indices = np.arange(len(words))
        base_offset = len(words)
        for reencoded in (short, long, np.flatnonzero(is_special)):
            take_indices[reencoded] = base_offset + np.arange(len(reencoded))
            base_offset += len(reencoded)
        return pa.concat_arrays(encodings).take(take_indices)

    def _longest_tokens(
        self, data: np.ndarray, pos: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        node = data[pos].astype(np.int64)
        longest = self._token_at[node]
        indices = np.arange(len(pos))
        while len(indices):
            pos = pos + 1
            node = self._children.get(node << 8 | data.take(pos, mode="clip"))
            active = np.flatnonzero((node != _NOT_FOUND) & (pos < end))
            indices = indices[active]
            node = node[active]
            pos = pos[active]
            end = end[active]
            token = self._token_at[node]
            matched = np.flatnonzero(token >= 0)
            longest[indices[matched]] = token[matched]
        return longest

    def _merge_in_lockstep(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply exact BPE to a batch of words.

        Words with equal token counts form a matrix. Each step merges the lowest-rank pair per row.
        """
        data, offsets = flatten_bytes(words)
        tokens = self._byte_ids[data]
        lengths = np.diff(offsets)
        pair_ranks = self._rank_of(tokens, np.roll(tokens, -1))
        pair_ranks[offsets[1:] - 1] = _NOT_FOUND
        # High bits hold the rank of the merge with the next token; low bits hold the token id.
        initial_packed = pair_ranks << _VALUE_BITS | tokens
        counts = lengths.copy()
        max_length = int(lengths.max(initial=0))
        word_ids = np.zeros(0, np.int64)
        packed = np.zeros((0, max_length), np.int64)
        for width in range(max_length, 0, -1):
            columns = np.arange(width)
            new_word_ids = np.flatnonzero(lengths == width)
            word_ids = np.concatenate([word_ids, new_word_ids])
            packed = np.concatenate(
                [packed, initial_packed[offsets[new_word_ids, None] + columns]]
            )
            pos = packed.argmin(axis=1)
            rank = packed[np.arange(len(word_ids)), pos] >> _VALUE_BITS

            done = np.flatnonzero(rank == _NOT_FOUND)
            active = np.flatnonzero(rank != _NOT_FOUND)
            tokens[offsets[word_ids[done], None] + columns] = packed[done] & _NOT_FOUND
            counts[word_ids[done]] = width

            word_ids = word_ids[active]
            pos = pos[active]
            merged = self._merged[rank[active]]
            flat = packed.take(active, axis=0).ravel()
            idx = np.arange(len(active)) * width + pos
            next_rank = self._rank_of(
                merged, flat.take(idx + 2, mode="clip") & _NOT_FOUND
            )
            flat[idx] = (
                np.where(pos + 2 < width, next_rank, _NOT_FOUND) << _VALUE_BITS | merged
            )
            with_prev = np.flatnonzero(pos > 0)
            prev = flat[idx[with_prev] - 1] & _NOT_FOUND
            flat[idx[with_prev] - 1] = (
                self._rank_of(prev, merged[with_prev]) << _VALUE_BITS | prev
            )
            packed = np.delete(flat, idx + 1).reshape(len(word_ids), width - 1)
        return tokens[expand_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)

    def _merge_with_heap(self, word: bytes) -> list[int]:
        """Apply exact BPE to a single long word in O(n log n) time."""
        byte_ids = self._byte_ids[np.frombuffer(word, np.uint8)]
        tokens, size = byte_ids.tolist(), len(word)
        ranks = [*self._rank_of(byte_ids[:-1], byte_ids[1:]).tolist(), _NOT_FOUND]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NOT_FOUND
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self._merged[rank]), -1
            ranks[pos] = ranks[removed_pos] = _NOT_FOUND
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    key = tokens[left] * self.size + tokens[next_pos[left]]
                    ranks[left] = self._ranks.get_one(key)
                    if ranks[left] != _NOT_FOUND:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token >= 0]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks.get(left * self.size + right)

    def _reachable_tokens(self) -> list[int]:
        """Return tokens whose bytes encode back to the same token. Only these may be proposed."""
        is_valid = self.compatible(
            self._left, self._right, np.arange(len(self._merged))
        )
        reachable = set(self._byte_ids.tolist())
        for left, right, merged in np.c_[self._left, self._right, self._merged][
            is_valid
        ].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        return sorted(reachable)


class _VectorizedHashTable:
    """Hash table from integer keys to small integer values, with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        order = np.argsort(self._home(keys), kind="stable")
        # Linear probing without wraparound: each key takes its hash slot or follows the prior key.
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys)[order] - indices) + indices
        self._entries = np.full((1 << bits) + len(keys) + 1, -1)
        self._entries[slots] = (keys << _VALUE_BITS | values)[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        entries = self._entries[slots]
        pending = np.flatnonzero((entries >> _VALUE_BITS != keys) & (entries >= 0))
        while len(pending):
            slots[pending] += 1
            entries[pending] = probed = self._entries[slots[pending]]
            pending = pending[(probed >> _VALUE_BITS != keys[pending]) & (probed >= 0)]
        return entries & _NOT_FOUND

    def get_one(self, key: int) -> int:
        slot = key * int(GOLDEN_GAMMA) % (1 << 64) >> int(self._shift)
        while (entry := self._entries.item(slot)) >= 0 and entry >> _VALUE_BITS != key:
            slot += 1
        return entry & _NOT_FOUND

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> self._shift).view(np.int64)


def _build_trie(
    token_bytes: list[bytes], tokens: list[int]
) -> tuple[_VectorizedHashTable, np.ndarray]:
    """Build a trie's (node, byte) -> child and node -> token lookups. Nodes 0-255 are the roots."""
    children: dict[int, int] = {}
    terminal_nodes = []
    for token in tokens:
        node, *suffix = token_bytes[token]
        for byte in suffix:
            node = children.setdefault(node << 8 | byte, 256 + len(children))
        terminal_nodes.append(node)
    token_by_node = np.full(256 + len(children), -1)
    token_by_node[terminal_nodes] = tokens
    keys = np.array(list(children), np.int64)
    return _VectorizedHashTable(keys, 256 + np.arange(len(keys))), token_by_node


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    escaped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + escaped.index(byte) if byte in escaped else byte)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
