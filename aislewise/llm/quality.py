"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: word unigrams and bigrams, and word shape
n-grams up to trigrams. Shape features capture all-caps text, symbol noise and repetition in
out-of-vocabulary words. Each indicator is scaled by its log-count ratio between the two classes,
and the vector is normalized for n-gram count so that scores are comparable across text lengths.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    iter_blocks,
    distinct_pairs,
    flatten_bytes,
    mix64,
    offsets_to_run_ids,
    run_start_mask,
)
from aislewise.llm.frames import prepare_join_side
from aislewise.llm.tasks import (
    BLOCK_BYTES,
    release_memory,
    sum_over_partitions,
    sanitized_text,
    with_computed_columns,
)
from aislewise.llm.tokenization import pack, unpack
from aislewise.llm.words import TokenizedTexts, ngram_hashes

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_CHARACTER_CLASS = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _CHARACTER_CLASS[_first : _last + 1] = _first


@dataclass(frozen=True)
class QualityModel:
    """A linear model whose ``weights`` are the SVM weights multiplied by the log-count ratios."""

    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        features, offsets = ngram_indicators(texts)
        sums = np.bincount(
            offsets_to_run_ids(offsets), self.weights[features], len(texts)
        )
        return sums / np.sqrt(np.maximum(np.diff(offsets), 1)) + self.bias


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 0.3,
    smoothing: float = 4.0,
    sample_features: int = 16_000_000,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents that ``labels (doc_id, label)`` marks as good (1) or bad (0).

    Log-count ratios are computed from all labelled documents. The hinge loss is minimised on a
    uniform sample of whole documents containing about ``sample_features`` n-grams (four bytes
    each), or on all documents if they contain fewer. Conflicting labels are resolved by majority
    vote; ties, nulls and other values are ignored. With no labels, every text scores 0.5.
    """
    votes = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    majority_labels = votes.agg(F.avg("label").alias("vote")).where("vote != 0.5")
    majority_labels = prepare_join_side(
        majority_labels.select("doc_id", (F.col("vote") > 0.5).alias("good"))
    )
    labelled = docs.select("doc_id", "text").join(majority_labels, "doc_id")

    counts, num_docs = _count_features_by_class(labelled)
    ratios = log_count_ratios(counts, smoothing)

    # Each document also costs one solver step per epoch, budgeted as a fixed number of n-grams.
    sample_fraction = min(1.0, sample_features / max(1.0, counts.sum() + 64 * num_docs))
    sample_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    sample = labelled.withColumn("draw", sample_hash).where(
        F.col("draw") / 2.0**64 + 0.5 <= sample_fraction
    )
    sample = with_computed_columns(
        sample,
        sanitized_text(),
        lambda texts: {"features": pack(*ngram_indicators(texts), "<u4")},
        "features binary",
    )
    sample = sample.select("draw", "good", "features").dropDuplicates(["draw"])
    examples = _TrainingExamples(sample.toArrow(), counts, smoothing)
    weights, bias = dual_coordinate_descent(examples, examples.signs, cost, seed)
    del examples
    release_memory()
    return QualityModel(weights * ratios, bias)


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, a logistic function of the margin, and ``predicted`` (1 if ``score >= 0.5``).

    A text with no words is scored from the bias alone.
    """

    def score_texts(texts: pa.Array) -> dict:
        return {"score": (1 + np.tanh(1.5 * model.margins(texts))) / 2}

    scored = with_computed_columns(docs, sanitized_text(), score_texts, "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the documents classified as good, with their columns unchanged."""
    classified = classify_quality(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return classified.where("predicted = 1").select("row.*")


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text, with per-text offsets."""
    words = TokenizedTexts.of(texts)
    text_indices = words.text_numbers
    hashes = words.hashes()
    shapes = _word_shape_features(flatten_bytes(texts)[0], words, text_indices, hashes)
    ngrams = [hashes, ngram_hashes(hashes, words.offsets, 2), shapes]
    ngrams += [ngram_hashes(shapes, words.offsets, size) for size in (2, 3)]
    features = (np.concatenate(ngrams) >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
    text_indices, features = distinct_pairs(
        np.tile(text_indices, len(ngrams)), features
    )
    return features, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    bad_freq, good_freq = counts / totals + 2 * smoothing / totals.sum()
    return np.log(good_freq / bad_freq)


def dual_coordinate_descent(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: list[int],
    cost: float,
    seed: int = 0,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise the L2-regularised hinge loss (Hsieh et al., 2008).

    Each example holds distinct feature indices and their values; the bias is a constant feature.
    Uses the shrinking heuristic: examples at a bound with a large outward gradient leave the active
    set until the others have converged.
    """
    weights = np.zeros(_NUM_FEATURES)
    bias = 0.0
    duals = [0.0] * len(examples)
    squared_norms = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(seed)
    active = list(range(len(examples)))
    for _ in range(max_epochs):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            (features, values), sign, dual = examples[i], signs[i], duals[i]
            current_weights = weights.take(features)
            gradient = sign * (float(current_weights @ values) + bias) - 1
            duals[i] = min(max(dual - gradient / squared_norms[i], 0.0), cost)
            if step := (duals[i] - dual) * sign:
                weights.put(features, current_weights + step * values)
                bias = bias + step
                max_violation = max(max_violation, abs(gradient))
            if step or abs(gradient) < 0.5:
                next_active.append(i)
        if max_violation < tolerance and len(active) == len(examples):
            break
        active = (
            next_active if max_violation >= tolerance else list(range(len(examples)))
        )
    else:
        warnings.warn(
            f"the classifier has not converged within {max_epochs} epochs", stacklevel=2
        )
    return weights, bias


def _count_features_by_class(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Return each feature's document frequency per class (bad, good) and the document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2 * _NUM_FEATURES + 1)
        for batch in batches:
            is_good = batch["good"].to_numpy(zero_copy_only=False)
            block_start = 0
            for texts in iter_blocks(batch["text"], BLOCK_BYTES):
                features, offsets = ngram_indicators(texts)
                np.add.at(
                    counts,
                    features
                    + _NUM_FEATURES
                    * is_good[block_start + offsets_to_run_ids(offsets)],
                    1.0,
                )
                block_start += len(texts)
            counts[-1] += len(batch)
        return counts

    rows = labelled.select(sanitized_text().alias("text"), "good")
    counts = sum_over_partitions(rows, count_partition, 2 * _NUM_FEATURES + 1)
    return counts[:-1].reshape(2, _NUM_FEATURES), counts[-1]


class _TrainingExamples(Sequence):
    """Sampled training documents, with feature values computed on access rather than stored.

    Each example uses leave-one-out ratios that exclude its own counts, as for an unseen text.
    Otherwise its rare n-grams would leak its label and the SVM would overfit to them.
    """

    def __init__(self, table: pa.Table, counts: np.ndarray, smoothing: float) -> None:
        held_out_counts = np.eye(2)[:, :, None]
        self._ratios = [
            log_count_ratios((counts - held_out).clip(0), smoothing)
            for held_out in held_out_counts
        ]
        self._rows = []
        for batch in table.to_batches():
            features, offsets = unpack(batch["features"], "<u4")
            features_by_doc = np.split(features, offsets[1:-1])
            self._rows += zip(
                batch["draw"].to_pylist(), batch["good"].to_pylist(), features_by_doc
            )
        self._rows.sort(key=lambda row: row[0])
        self.signs = [2 * is_good - 1 for _, is_good, _ in self._rows]

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        _, is_good, features = self._rows[index]
        return (
            features,
            self._ratios[is_good].take(features) / max(len(features), 1) ** 0.5,
        )


def _word_shape_features(
    raw: np.ndarray, words: TokenizedTexts, text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Hash each word's shape: the classes of three characters, a length bucket and a repeat flag."""
    starts = words.starts - text_indices - 1
    lengths = words.ends - words.starts
    phrase_hashes = ngram_hashes(hashes, words.offsets, 4) + text_indices.view(
        np.uint64
    )
    order = np.argsort(phrase_hashes)
    is_repeat = ~run_start_mask(phrase_hashes[order])
    shapes = np.empty(len(hashes), np.uint64)
    shapes[order] = is_repeat | np.roll(is_repeat, -1)
    for position in (starts, starts + lengths // 3, starts + lengths - 1):
        shapes = shapes << np.uint64(8) | _CHARACTER_CLASS[raw[position]]
    return mix64(shapes << np.uint64(8) | np.minimum(lengths // 4, 4).view(np.uint64))
