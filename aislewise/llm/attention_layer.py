"""Tiled forward and backward passes for the attention model.

With only a few dozen features per token, the computation is memory-bound. Work buffers are
therefore allocated once and sized to fit in the CPU cache. They have one row per feature and one
column per token, so scaling and summation run over contiguous rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

# Logits are converted to base 2 because exp2 is the cheapest exponential.
_LOG2_E = math.log2(math.e)
# Clipping logits to this magnitude lets the softmax skip the usual max subtraction.
_LOGIT_LIMIT = 25 * _LOG2_E
_TILE_TOKENS = 2048
# BLAS multiplies this many columns without copying; larger inputs are repacked first.
_CHUNK_TOKENS = 512
_CACHE_LINE = 64
_BUFFERED_VALUES = 64


class Weights(NamedTuple):
    """Named views into a flat parameter or gradient vector."""

    embedding: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    direct_output: np.ndarray
    value_output: np.ndarray
    class_bias: np.ndarray


def _without_ufunc_buffering(method: Callable) -> Callable:
    """Shrink the ufunc buffer, since NumPy copies a broadcast row when several fit in it."""

    @wraps(method)
    def wrapper(*args: object, **kwargs: object) -> object:
        with np.errstate():
            np.setbufsize(_BUFFERED_VALUES)
            return method(*args, **kwargs)

    return wrapper


class AttentionLayer:
    """Runs the network, reading the current values of ``weights`` on each call.

    Inputs have one stride per row. ``slots`` holds embedding indices, with an extra leading row of
    context, and ``classes`` holds the targets. ``is_text_start`` flags rows that begin a text and
    must not attend to the previous row. ``training`` uses twice as many buffers, so it halves the
    tile size.
    """

    def __init__(self, weights: Weights, training: bool = False) -> None:
        self._weights = weights
        dtype = weights.embedding.dtype
        (width, num_classes), window = weights.direct_output.shape, len(
            weights.distance_bias
        )
        self._stride = stride = window // 2
        num_pairs = max(1, _TILE_TOKENS // (2 if training else 1) // window)
        self._tokens = num_tokens = num_pairs * window
        # Each feature row holds one stride of context followed by the tile's tokens.
        self._columns = num_cols = stride + num_tokens
        self._distances = np.arange(stride, window)[:, None] - np.arange(window)
        self._ones = np.ones(max(window, num_classes, width, 2 * num_pairs), dtype)

        self._embedded = _aligned_zeros((num_cols, width), dtype)
        # Rows of ones around the inputs and context vectors fold additive terms into the matmuls.
        features = _aligned_zeros((2 * width + 2, num_cols), dtype)
        features[[0, -1]] = 1
        self._features = _TileFeatures.of(features[1:], stride)
        self._inputs = _TileFeatures.of(features[1 : 1 + width], stride)
        self._context = _TileFeatures.of(features[1 + width : -1], stride)
        self._one_and_keys = _block_views(features[: 1 + width], stride, window)
        self._keys = self._one_and_keys[:, :, 1:]
        self._values = _block_views(self._embedded.T, stride, window)
        self._queries = _TileFeatures.of(
            _aligned_zeros((width, num_cols), dtype), stride
        )
        self._attention = _aligned_zeros((num_pairs, 2, stride, window), dtype)
        self._attention_scale = _aligned_zeros((num_cols,), dtype)
        outputs = _aligned_zeros((num_classes + width, num_cols), dtype)
        self._odds = _TileFeatures.of(outputs[:num_classes], stride)

        self._odds_scale = _aligned_zeros((num_cols,), dtype)
        self._d_queries = _TileFeatures.of(outputs[num_classes:], stride)
        self._d_outputs = _TileFeatures.of(outputs, stride)
        self._mean_and_d_context = _TileFeatures.of(
            _aligned_zeros((1 + width, num_cols), dtype), stride
        )
        self._d_context = _TileFeatures.of(self._mean_and_d_context.whole[1:], stride)
        self._d_scores = _aligned_zeros(self._attention.shape, dtype)
        self._d_inputs = _aligned_zeros((0, width), dtype)
        # Adjacent windows overlap, so even and odd windows write to separate planes.
        self._d_planes = planes = _aligned_zeros((2, num_cols, width), dtype)
        plane_step, token_step, feature_step = planes.strides
        steps = (
            window * token_step,
            plane_step + stride * token_step,
            token_step,
            feature_step,
        )
        self._d_windows = as_strided(planes, (num_pairs, 2, window, width), steps)
        # Viewing feature pairs as complex numbers lets the scatter-add update two at a time.
        self._cell_type = dtype if width % 2 else np.result_type(dtype, np.complex64)
        packed = weights.embedding.view(self._cell_type)
        self._embedding_cells = np.arange(packed.size).reshape(packed.shape)

    @_without_ufunc_buffering
    def probabilities(
        self, slots: np.ndarray, classes: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return the predicted probability of each target in ``classes`` as a flat array."""
        tile_probs = []
        for _, target_indices, sums in self._forward(slots, classes, is_text_start):
            tile_probs.append(self._odds.whole.take(target_indices) / sums)
        return np.concatenate(tile_probs)

    @_without_ufunc_buffering
    def add_gradient(
        self,
        gradient: Weights,
        slots: np.ndarray,
        classes: np.ndarray,
        is_text_start: np.ndarray,
        target_mask: np.ndarray,
    ) -> None:
        """Accumulate the negative log likelihood gradient where ``target_mask`` is true."""
        weights = self._weights
        stride = self._stride
        width = self._embedded.shape[1]
        d_logits = self._odds
        d_context = self._d_context
        d_scores = self._d_scores
        input_grad_proj = np.hstack([weights.direct_output, weights.query_key]).T
        if len(self._d_inputs) < slots.size + self._tokens:
            self._d_inputs = _aligned_zeros(
                (slots.size + self._tokens, width), self._ones.dtype
            )
        d_inputs = self._d_inputs
        d_inputs[:stride] = 0
        d_scores_by_row = d_scores.reshape(-1, self._distances.size)
        d_output = d_query_key = d_bias = 0

        for start, indices, sums in self._forward(slots, classes, is_text_start):
            np.subtract.at(d_logits.whole.ravel(), indices, sums)
            self._odds_scale[stride + len(sums) :] = 0
            tile_mask = target_mask.ravel()[start : start + len(sums)]
            np.divide(
                tile_mask, sums, out=self._odds_scale[stride : stride + len(sums)]
            )
            d_logits.scale(self._odds_scale)
            d_output += self._features.slabs @ d_logits.slabs.mT

            np.matmul(weights.value_output, d_logits.slabs, out=d_context.slabs)
            d_context.scale(self._attention_scale)
            self._context.scale(d_context.whole)
            self._mean_and_d_context.whole[0] = (
                -self._ones[:width] @ self._context.whole
            )
            np.matmul(
                self._mean_and_d_context.strides.mT, self._one_and_keys, out=d_scores
            )
            d_scores *= self._attention
            d_bias += self._ones[: len(d_scores_by_row)] @ d_scores_by_row
            np.matmul(self._values, d_scores.mT, out=self._d_queries.strides)
            d_query_key += self._inputs.slabs @ self._d_queries.slabs.mT

            d_tile = d_inputs[start : start + self._columns]
            d_chunks = d_tile[stride:].reshape(len(d_logits.slabs), -1, width)
            np.matmul(self._d_outputs.slabs.mT, input_grad_proj, out=d_chunks)
            self._queries.scale(1 / _LOG2_E)
            for by_key, by_query in (
                (d_scores, self._queries),
                (self._attention, d_context),
            ):
                np.matmul(by_key.mT, by_query.strides.mT, out=self._d_windows)
                for plane in self._d_planes:
                    d_tile += plane

        d_output = d_output.sum(axis=0)
        gradient.direct_output[:] += d_output[:width]
        gradient.value_output[:] += d_output[width:-1]
        gradient.class_bias[:] += d_output[-1]
        gradient.query_key[:] += d_query_key.sum(axis=0)
        gradient.distance_bias[:] += np.bincount(
            np.maximum(self._distances, 0).ravel(), d_bias
        )
        indices = self._embedding_cells.take(slots, axis=0).ravel()
        updates = d_inputs[: slots.size].view(self._cell_type).ravel()
        np.add.at(gradient.embedding.view(self._cell_type).ravel(), indices, updates)

    def _forward(
        self, slots: np.ndarray, classes: np.ndarray, is_text_start: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Run the forward pass one tile at a time, overwriting the work buffers.

        Yields each tile's start offset, the flat indices of its targets in ``_odds``, and the
        softmax denominators.
        """
        weights = self._weights
        stride = self._stride
        attention = self._attention
        row_attn = attention.reshape(-1, stride, 2 * stride)
        token_attn = attention.reshape(-1, 2 * stride)
        query_proj = weights.query_key.T * _LOG2_E
        output = np.vstack(
            [weights.direct_output, weights.value_output, weights.class_bias]
        )
        logit_proj = output.T * _LOG2_E
        decay = _exp2_in_place(weights.distance_bias * _LOG2_E).take(self._distances)
        decay *= self._distances >= 0
        slots = slots.ravel()
        row_offsets = classes.ravel() * self._columns
        columns = np.arange(stride, self._columns)

        for start in range(0, len(row_offsets), self._tokens):
            count = min(self._tokens, len(row_offsets) - start)
            tile = slots[start : start + stride + count]
            weights.embedding.take(
                tile, axis=0, out=self._embedded[: len(tile)], mode="clip"
            )
            self._embedded[len(tile) :] = 0
            self._inputs.whole[:] = self._embedded.T
            np.matmul(query_proj, self._inputs.slabs, out=self._queries.slabs)

            _exp2_in_place(
                np.matmul(self._queries.strides.mT, self._keys, out=attention)
            )
            row_attn *= decay
            (start_rows,) = is_text_start[
                start // stride : (start + count) // stride
            ].nonzero()
            row_attn[start_rows, :, :stride] = 0
            np.divide(
                1,
                token_attn @ self._ones[: 2 * stride],
                out=self._attention_scale[stride:],
            )
            np.matmul(self._values, attention.mT, out=self._context.strides)
            self._context.scale(self._attention_scale)

            np.matmul(logit_proj, self._features.slabs, out=self._odds.slabs)
            logits = self._odds.whole
            logits[:, :stride] = 0
            sums = self._ones[: len(logits)] @ _exp2_in_place(logits)
            target_indices = row_offsets[start : start + count] + columns[:count]
            yield start, target_indices, sums[stride : stride + count]


class _TileFeatures(NamedTuple):
    """A tile's feature matrix, with per-chunk and per-stride views that omit leading context."""

    whole: np.ndarray
    slabs: np.ndarray
    strides: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, stride: int) -> _TileFeatures:
        tile = matrix[:, stride:]
        chunks = tile.reshape(
            len(tile), -1, math.gcd(tile.shape[1], _CHUNK_TOKENS)
        ).swapaxes(0, 1)
        return cls(matrix, chunks, _block_views(tile, stride, stride))

    def scale(self, factors: np.ndarray | float) -> None:
        np.multiply(self.whole, factors, out=self.whole)


def _block_views(matrix: np.ndarray, stride: int, size: int) -> np.ndarray:
    """Return a view of ``size``-column windows, ``stride`` apart, grouped in (even, odd) pairs."""
    row_step, col_step = matrix.strides
    num_pairs = ((matrix.shape[1] - size) // stride + 1) // 2
    steps = (2 * stride * col_step, stride * col_step, row_step, col_step)
    return as_strided(matrix, (num_pairs, 2, len(matrix), size), steps)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-aligned array so that SIMD loads do not span cache lines."""
    buffer = np.zeros(math.prod(shape) * dtype.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)


def _exp2_in_place(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _LOGIT_LIMIT:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp2(logits, out=logits)
