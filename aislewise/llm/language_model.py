"""Train the attention model on a full corpus and score documents with it.

Texts are encoded once and stored as packed ids. Training is one pass over every training token, in
a few phases: each task starts from the current parameters and trains on its own partition, and the
results are averaged, weighted by token count (iterative parameter mixing; McDonald et al., 2010).
Only counts and parameters are shuffled, and a failed task simply reprocesses its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.attention import Adam, Architecture, AttentionModel
from aislewise.llm.bpe import BytePairCodec
from aislewise.llm.tasks import (
    iter_column_blocks,
    sum_over_partitions,
    with_computed_columns,
)
from aislewise.llm.tokenization import encode_documents, unpack
from aislewise.storage.scratch import materialize


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized documents with ``text`` replaced by ``token_ids`` and ``n_tokens``."""

    rows: DataFrame
    vocabulary_size: int
    packing: str

    @classmethod
    def of(cls, docs: DataFrame, codec: BytePairCodec) -> EncodedCorpus:
        token_dtype = "<u2" if codec.size <= 1 << 16 else "<u4"
        rows = encode_documents(docs, codec, token_dtype).drop("text")
        return cls(materialize(rows), codec.size, token_dtype)

    def where(self, condition: Column | str) -> EncodedCorpus:
        return replace(self, rows=self.rows.where(condition))


def train_language_model(
    corpus: EncodedCorpus,
    architecture: Architecture = Architecture(),
    phases: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> AttentionModel:
    """Train for ``epochs`` passes over every token in ``corpus``, including duplicate rows.

    Each epoch splits the documents by hash into ``phases`` phases, and the learning rate decays
    linearly with each phase. The result is deterministic given the same rows and partitioning. An
    empty corpus yields a uniform model.
    """
    token_counts = _count_tokens(corpus)
    pair_counts = _count_pairs(
        corpus, AttentionModel.untrained(token_counts, architecture)
    )
    model = AttentionModel.untrained(token_counts, architecture, seed, pair_counts)
    for step in range(epochs * phases):
        epoch, phase = divmod(step, phases)
        assigned_phase = F.pmod(
            F.xxhash64("token_ids", F.lit(seed + epoch)), F.lit(phases)
        )
        decayed_rate = learning_rate * (1 - step / (epochs * phases))
        model = _train_phase(model, corpus.where(assigned_phase == phase), decayed_rate)
    return model


def score_documents(corpus: EncodedCorpus, model: AttentionModel) -> DataFrame:
    """Add ``score``, the log10 probability of the text and its end-of-text token, and ``perplexity``.

    Perplexity is per subword, counting the end-of-text token. An empty text scores only that token.
    """
    token_dtype = corpus.packing

    def score_block(block: pa.Array) -> dict:
        ids, offsets = unpack(block, token_dtype)
        scores = model.log10_probabilities(ids, offsets)
        return {"score": scores, "perplexity": 10 ** (-scores / (np.diff(offsets) + 1))}

    return with_computed_columns(
        corpus.rows, F.col("token_ids"), score_block, "score double, perplexity double"
    )


def _count_tokens(corpus: EncodedCorpus) -> np.ndarray:
    """Return the count of each token id, with the number of texts as the last element."""
    size = corpus.vocabulary_size + 1
    token_dtype = corpus.packing

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size)
        for block in iter_column_blocks(batches, 1 << 20):
            counts += np.bincount(unpack(block, token_dtype)[0], minlength=size)
            counts[-1] += len(block)
        return counts

    return sum_over_partitions(corpus.rows.select("token_ids"), count_partition, size)


def _count_pairs(corpus: EncodedCorpus, model: AttentionModel) -> np.ndarray:
    """Count how often each of the model's slots follows each of its contexts."""
    size = model.log_lift.size
    token_dtype = corpus.packing

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size)
        for block in iter_column_blocks(batches, 1 << 20):
            counts += model.count_pairs(*unpack(block, token_dtype))
        return counts

    return sum_over_partitions(corpus.rows.select("token_ids"), count_partition, size)


def _train_phase(
    model: AttentionModel, corpus: EncodedCorpus, learning_rate: float
) -> AttentionModel:
    token_dtype = corpus.packing

    def compute_weighted_delta(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        optimizer = Adam(model, learning_rate)
        num_tokens = 0
        for block in iter_column_blocks(batches):
            ids, offsets = unpack(block, token_dtype)
            optimizer.learn(ids, offsets)
            num_tokens += len(ids) + len(block)
        return (
            np.append(optimizer.model.parameters - model.parameters, 1.0) * num_tokens
        )

    rows = corpus.rows.select("token_ids")
    totals = sum_over_partitions(
        rows, compute_weighted_delta, len(model.parameters) + 1
    )
    mean_delta = totals[:-1] / max(totals[-1], 1)
    return replace(model, parameters=(model.parameters + mean_delta).astype(np.float32))
