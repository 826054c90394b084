"""A small causal self-attention language model in NumPy, with its gradients and optimizer.

The model is a single-layer, single-head, attention-only transformer with a learned relative
position bias. With one head, the query and key projections can be fused into one matrix, as can the
value and output projections, so only the fused matrices are stored. The softmax over the vocabulary
is factored by class (Goodman, 2001; Mikolov et al., 2011): the network predicts the class of the
next token, and corpus bigram counts give the distribution within that class. Probabilities
therefore sum to one over the vocabulary, at a per-token cost low enough to train on and score a
whole corpus on CPUs.

Each text is split into strides. The attention window of a stride includes the previous stride, so
windows overlap by half. Each token is predicted once, in the window that gives it the most context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets
from aislewise.llm.attention_layer import AttentionLayer, Weights
from aislewise.llm.token_classes import (
    context_classes,
    frequency_classes,
    compute_log_lifts,
)

_COUNT_SMOOTHING = 0.1


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Rare tokens share the last quarter of the embedding table.

    ``contexts`` is the number of previous-token buckets used for within-class probabilities.
    """

    width: int = 16
    window: int = 32
    classes: int = 32
    embeddings: int = 2048
    contexts: int = 512
    batch_tokens: int = 4096

    def __post_init__(self) -> None:
        if self.window < 2 or self.window % 2 or self.batch_tokens < self.window:
            raise ValueError(
                "the window must be even, and a batch must hold at least one"
            )

    @property
    def stride(self) -> int:
        return self.window // 2


class StridedBatch(NamedTuple):
    """Tokenized texts with one stride per row. ``inputs`` has an extra leading row of context."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    opens_text: np.ndarray

    def batches(self, batch_size: int) -> Iterator[StridedBatch]:
        for start in range(0, len(self.targets), batch_size):
            rows = slice(start, start + batch_size)
            inputs = self.inputs[start : start + batch_size + 1]
            yield StridedBatch(
                inputs, self.targets[rows], self.real[rows], self.opens_text[rows]
            )


@dataclass(frozen=True)
class AttentionModel:
    """Model parameters and lookup tables. The last token id marks the start and end of a text.

    Tables are indexed by token id, except ``log_lift``, which is indexed by context and embedding
    slot like the bigram counts it is derived from.
    """

    shape: Architecture
    slot_of: np.ndarray
    class_of: np.ndarray
    log_share_of: np.ndarray
    log_lift: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        arch: Architecture,
        seed: int = 0,
        pairs: np.ndarray | None = None,
    ) -> AttentionModel:
        """Initialize a model whose network predicts the class priors given by token ``counts``.

        ``pairs`` holds bigram counts from :meth:`count_pairs`. If it is omitted or all zero, the
        result is a unigram model.
        """
        smoothed = counts + _COUNT_SMOOTHING
        rank = np.argsort(np.argsort(-smoothed, kind="stable"))
        num_shared = max(1, arch.embeddings // 4)
        num_dedicated = arch.embeddings - num_shared
        slot_of = np.where(
            rank < num_dedicated, rank, num_dedicated + rank % num_shared
        )

        if pairs is None or not pairs.any():
            labels = frequency_classes(smoothed, arch.classes)
            log_lift = np.zeros((arch.contexts, arch.embeddings), np.float32)
        else:
            pairs = pairs.reshape(arch.contexts, arch.embeddings)
            slot_labels = context_classes(pairs, arch.classes)
            labels = slot_labels[slot_of]
            log_lift = compute_log_lifts(
                pairs, slot_labels, np.bincount(slot_of, smoothed, arch.embeddings)
            )
        _, class_of = np.unique(labels, return_inverse=True)
        class_counts = np.bincount(class_of, smoothed)
        arch = replace(arch, classes=len(class_counts))

        parameters = np.zeros(sum(map(math.prod, _parameter_shapes(arch))), np.float32)
        weights = _unflatten_weights(parameters, arch)
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, arch.width**-0.5, weights.embedding.shape)
        weights.distance_bias[:] = -np.log1p(np.arange(arch.window))
        weights.class_bias[:] = np.log(class_counts / class_counts.mean())
        log_share_of = np.log(smoothed / class_counts[class_of])
        return cls(arch, slot_of, class_of, log_share_of, log_lift, parameters)

    @property
    def weights(self) -> Weights:
        return _unflatten_weights(self.parameters, self.shape)

    def count_pairs(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the (context, slot) bigram counts of the texts as a flat array."""
        slots = self.slot_of.take(
            np.insert(ids.astype(np.int32), offsets, len(self.slot_of) - 1)
        )
        return np.bincount(
            self._pair_cells(slots[:-1], slots[1:]), minlength=self.log_lift.size
        )

    def lay_out(self, ids: np.ndarray, offsets: np.ndarray) -> StridedBatch:
        """Pad each text to whole rows, prepending BOS to inputs and appending EOS to targets."""
        stride = self.shape.stride
        boundary_id = len(self.slot_of) - 1
        lengths = np.diff(offsets)
        row_offsets = lengths_to_offsets(lengths // stride + 1)
        padded = np.full((row_offsets[-1] + 1) * stride + 1, boundary_id)
        inputs = padded[:-1].reshape(-1, stride)
        targets = padded[stride + 1 :].reshape(-1, stride)
        last_rows = row_offsets[1:] - 1
        eos_columns = lengths % stride
        target_mask = np.ones(targets.shape, bool)
        target_mask[last_rows] = np.arange(stride) < eos_columns[:, None]
        targets[target_mask] = ids
        target_mask[last_rows, eos_columns] = True
        is_text_start = np.zeros(row_offsets[-1], bool)
        is_text_start[row_offsets[:-1]] = True
        return StridedBatch(inputs, targets, target_mask, is_text_start)

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of every token, including each text's EOS token."""
        batch = self.lay_out(ids, offsets)
        slots = self.slot_of.take(batch.inputs)
        classes = self.class_of.take(batch.targets)
        class_probs = AttentionLayer(self.weights).probabilities(
            slots, classes, batch.opens_text
        )
        logp = self.log_share_of.take(batch.targets)
        logp += self.log_lift.take(
            self._pair_cells(slots[1:], self.slot_of.take(batch.targets))
        )
        logp += np.log(class_probs).reshape(logp.shape)
        return logp[batch.real]

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the total log10 probability of each text."""
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        return np.add.reduceat(
            self.token_log_probabilities(ids, offsets), starts
        ) / np.log(10)

    def batches(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[StridedBatch]:
        return self.lay_out(ids, offsets).batches(
            self.shape.batch_tokens // self.shape.stride
        )

    def gradient(
        self, batch: StridedBatch, layer: AttentionLayer | None = None
    ) -> np.ndarray:
        """Compute the gradient of the batch's negative log likelihood.

        Pass a ``layer`` built on this model's weights to reuse its buffers across batches.
        """
        layer = layer or AttentionLayer(self.weights, training=True)
        grad = np.zeros_like(self.parameters)
        slots = self.slot_of.take(batch.inputs)
        classes = self.class_of.take(batch.targets)
        layer.add_gradient(
            _unflatten_weights(grad, self.shape),
            slots,
            classes,
            batch.opens_text,
            batch.real,
        )
        return grad

    def _pair_cells(self, prev_slots: np.ndarray, slots: np.ndarray) -> np.ndarray:
        num_slots = self.shape.embeddings
        return (np.arange(num_slots) % self.shape.contexts * num_slots).take(
            prev_slots
        ) + slots


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that trains a copy of the model on mini-batches."""

    def __init__(self, model: AttentionModel, learning_rate: float) -> None:
        self.model = replace(model, parameters=model.parameters.copy())
        self._layer = AttentionLayer(self.model.weights, training=True)
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(model.parameters)
        self._square = np.zeros_like(model.parameters)
        self._steps = 0

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        first_moment = self._mean
        second_moment = self._square
        for batch in self.model.batches(ids, offsets):
            update = self.model.gradient(batch, self._layer)
            # The offset keeps the moments of unused embeddings from decaying into slow subnormals.
            update += 1e-12
            self._steps += 1
            # The moments are stored as decayed sums: 10 and 100 times the usual moving averages.
            first_moment *= 0.9
            first_moment += update
            second_moment *= 0.99
            second_moment += np.square(update, out=update)
            np.sqrt(second_moment, out=update)
            update += 10 * 1e-3
            np.divide(first_moment, update, out=update)
            update *= (
                self._learning_rate
                * (1 - 0.99**self._steps) ** 0.5
                / (1 - 0.9**self._steps)
            )
            self.model.parameters[:] -= update


def _parameter_shapes(arch: Architecture) -> list[tuple[int, ...]]:
    output = (arch.width, arch.classes)
    query_key = (arch.width, arch.width)
    return [
        (arch.embeddings, arch.width),
        query_key,
        (arch.window,),
        output,
        output,
        output[1:],
    ]


def _unflatten_weights(flat: np.ndarray, arch: Architecture) -> Weights:
    views, start = [], 0
    for shape in _parameter_shapes(arch):
        end = start + math.prod(shape)
        views.append(flat[start:end].reshape(shape))
        start = end
    return Weights(*views)
