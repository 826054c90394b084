"""Smoothed unigram scores from exact word counts, used as a language model baseline.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words, which are
also the hot join keys, are sent to every task and scored map-side. Only occurrences of rarer words
are shuffled to join with their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import flatten_bytes, to_list_array, offsets_to_run_ids
from aislewise.llm.frames import document_key
from aislewise.llm.tasks import (
    iter_column_blocks,
    map_batches,
    sanitized_text,
    with_computed_columns,
)
from aislewise.llm.word_table import WordTable
from aislewise.llm.words import TokenizedTexts
from aislewise.storage.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = b""
_MAX_FREQUENT_WORD_LENGTH = 32
# Bytes of text per batched word lookup.
_LOOKUP_BYTES = 1 << 19


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for all words, split on ASCII whitespace and ASCII-lowercased.

    Words are binary values. The count of the empty word is the number of texts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_column_blocks(batches, _LOOKUP_BYTES)
        for first_block in blocks:
            yield from _count_words_until_full(chain([first_block], blocks))

    partial_counts = map_batches(
        docs.select(sanitized_text().alias("text")),
        count_partition,
        "word binary, count long",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    frequent_words: int = 500_000,
) -> DataFrame:
    """Score each document's words and end-of-text token using counts from ``train_docs``.

    Returns one row per document key, to be joined with ``frames.left_join_results``. Each row has
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``: the
    sum of log10 probabilities, treating all unseen words as one extra vocabulary entry. At most
    ``frequent_words`` words are sent to every task; this limit does not affect the result.
    """
    counts = materialize(count_words(train_docs))
    total_tokens, vocab_size, n_texts, frequent_counts = _summarize_word_counts(
        counts, frequent_words
    )
    table = WordTable()
    word_bytes, byte_offsets = flatten_bytes(frequent_counts["word"].combine_chunks())
    _, row_indices = table.add(word_bytes, byte_offsets[:-1], byte_offsets[1:])
    # A token's gain is its log probability minus that of an unseen token.
    gains = np.append(
        np.log10(1 + frequent_counts["count"].to_numpy()[row_indices] / smoothing), 0
    )
    end_gain = math.log10(1 + n_texts / smoothing)
    unseen_log_prob = math.log10(
        smoothing / (total_tokens + smoothing * (vocab_size + 1))
    )

    def score_frequent_words(block: pa.Array) -> dict:
        words = TokenizedTexts.of(block)
        word_ids = table.find(words.data, words.starts, words.ends)
        offsets = words.offsets
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        return {
            "n_tokens": np.diff(offsets) + 1,
            "n_known": np.diff(offsets) - np.diff(rare_offsets) + (n_texts > 0),
            "gain": np.bincount(
                offsets_to_run_ids(offsets), gains.take(word_ids), len(block)
            )
            + end_gain,
            "rare": to_list_array(words.spellings(rare_indices), rare_offsets),
        }

    key_cols = list(document_key())
    keyed_docs = docs.withColumns(document_key()).select(*key_cols, "text")
    schema = "n_tokens long, n_known long, gain double, rare array<binary>"
    partial_scores = with_computed_columns(
        keyed_docs, sanitized_text(), score_frequent_words, schema, _LOOKUP_BYTES
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    rare_scores = partial_scores.select("row", F.explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_scores = rare_scores.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(1 + F.col("count") / smoothing)).alias("rare_gain"),
    )
    scores = partial_scores.join(rare_scores, "row", "left").fillna(
        0, ["rare_known", "rare_gain"]
    )
    return scores.select(
        *key_cols,
        "n_tokens",
        F.expr("n_known + rare_known as n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (F.expr("gain + rare_gain") + F.col("n_tokens") * unseen_log_prob).alias(
            "base_score"
        ),
    ).dropDuplicates(key_cols)


def _summarize_word_counts(
    counts: DataFrame, frequent_words: int
) -> tuple[int, int, int, pa.Table]:
    """Return the token total, vocabulary size, text count and a table of short, frequent words.

    The frequency cutoff is chosen so that at most ``frequent_words`` words qualify.
    """
    bucket = F.floor(8 * F.log2("count"))
    histogram = counts.groupBy(bucket.alias("band")).agg(
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count")).otherwise(0)).alias(
            "texts"
        ),
    )
    total_tokens = vocab_size = n_texts = 0
    min_bucket = math.inf
    for row in sorted(histogram.collect(), reverse=True):
        total_tokens = total_tokens + row.tokens
        vocab_size = vocab_size + row.words
        n_texts = n_texts + row.texts
        if vocab_size <= frequent_words:
            min_bucket = row.band
    frequent_counts = counts.where(
        (bucket >= min_bucket) & (F.length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    )
    return total_tokens, vocab_size, n_texts, frequent_counts.toArrow()


def _count_words_until_full(blocks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Consume text ``blocks`` until they run out or the word table is full, then yield counts."""
    table = WordTable()
    vocab_chunks = []
    counts = np.zeros(0, np.int64)
    n_texts = 0
    for block in blocks:
        words = TokenizedTexts.of(block)
        word_ids, new_indices = table.add(words.data, words.starts, words.ends)
        vocab_chunks.append(words.spellings(new_indices))
        if len(counts) < table.size:
            counts = np.pad(counts, (0, table.size))
        np.add.at(counts, word_ids, 1)
        n_texts += len(block)
        if table.full:
            break
    vocab = pa.concat_arrays(vocab_chunks).cast(pa.binary())
    yield pa.record_batch({"word": vocab, "count": counts[: table.size]})
    yield pa.record_batch({"word": [_END_TOKEN], "count": [n_texts]})
