"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes, builds a word-level FM-index per
shard, and searches it for every benchmark window. Documents are never shuffled, and even for a
passage that occurs in a third of them, each shard processes only its local occurrences.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    distinct_pairs,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    iter_slices,
)
from aislewise.llm.fm_index import FMIndex
from aislewise.llm.frames import left_join_results, document_key, unique_column_name
from aislewise.llm.spans import total_span_length, merge_spans, remove_spans
from aislewise.llm.tasks import sanitized_text, with_computed_columns
from aislewise.llm.words import ALPHANUMERIC, TokenizedTexts
from aislewise.scaling.sized import measured
from aislewise.storage.scratch import materialize

_SEPARATOR, _FIRST_WORD = 1, 2
_MATCH_COLUMNS = ("word_spans", "spans", "item_ids")


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_share: float = 0.05,
    shard_bytes: int = 4 << 20,
    benchmark_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag words in ``docs_df`` covered by a window of a benchmark item ``(item_id, text)``.

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit``, the merged ``word_spans`` of the matches, the same ``spans`` in code
    points (each extended to the next word), the sorted ``item_ids`` as strings, and
    ``contaminated``, which is true if the fraction of matched words is nonzero and at least
    ``min_hit_share``. Items without words match nothing. Items with a null id still match but are
    omitted from ``item_ids``, and duplicate ids are listed once.

    The benchmark is sent to tasks in partitions of about ``benchmark_bytes``, each requiring one
    pass over the documents. Neither ``shard_bytes`` nor ``benchmark_bytes`` affects the result.
    """
    partitions = _partition_benchmark(benchmark, window_words, benchmark_bytes)
    matches_df = _search(docs_df, next(partitions), shard_bytes)
    extra_match_dfs = [
        _materialize_matches(docs_df, windows, shard_bytes) for windows in partitions
    ]
    if extra_match_dfs:
        matches_df = _merge_matches(
            matches_df, reduce(DataFrame.unionByName, extra_match_dfs)
        )
    matches_df = matches_df.withColumn("n_hit", total_span_length(F.col("word_spans")))
    hit_share = F.try_divide("n_hit", "n_words")
    return matches_df.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (hit_share >= min_hit_share)
    )


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and return the rest unchanged."""
    nested_df = docs_df.select(F.struct("*").alias("row"), "text")
    flagged_df = find_contamination(nested_df, benchmark, **options)
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def remove_contaminated_spans() -> Column:
    """Return the text with the spans from ``find_contamination`` removed, preserving nulls."""
    cleaned_text = F.array_join(remove_spans(F.split("text", ""), F.col("spans")), "")
    return F.when(F.col("n_hit") > 0, cleaned_text).otherwise(F.col("text"))


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Dictionary-encoded word windows (n-grams) of a benchmark.

    Window ``i`` is ``words[starts[i]:starts[i] + lengths[i]]`` and belongs to item ``items[i]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> _BenchmarkWindows:
        benchmark = benchmark.sort_by("item_id")
        encoded_ids = benchmark["item_id"].combine_chunks().dictionary_encode()
        words = TokenizedTexts.of(benchmark["text"].combine_chunks(), ALPHANUMERIC)
        encoded_words = words.spellings().dictionary_encode()
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        return cls(
            vocabulary=encoded_words.dictionary,
            words=encoded_words.indices.to_numpy(),
            starts=expand_ranges(words.offsets[:-1], window_counts).astype(np.int32),
            lengths=np.repeat(
                np.minimum(words.counts, window_words), window_counts
            ).astype(np.int32),
            items=np.repeat(
                encoded_ids.indices.fill_null(-1).to_numpy(), window_counts
            ),
            item_ids=encoded_ids.dictionary,
        )


def _partition_benchmark(
    benchmark: DataFrame, window_words: int, partition_bytes: int
) -> Iterator[_BenchmarkWindows]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    )
    items = measured(items.distinct())
    num_partitions = max(1, math.ceil(items.bytes / partition_bytes))
    for partition_id in range(num_partitions):
        partition_df = items.frame.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition_id
        )
        yield _BenchmarkWindows.of(partition_df.toArrow(), window_words)


def _search(
    docs_df: DataFrame, windows: _BenchmarkWindows, shard_bytes: int
) -> DataFrame:
    spans_type = "array<struct<start: long, end: long>>"
    schema = f"n_words long, word_spans {spans_type}, spans {spans_type}, item_ids array<string>"
    return with_computed_columns(
        docs_df,
        sanitized_text(),
        lambda texts: _search_shard(texts, windows),
        schema,
        shard_bytes,
    )


def _materialize_matches(
    docs_df: DataFrame, windows: _BenchmarkWindows, shard_bytes: int
) -> DataFrame:
    doc_key = document_key()
    matches_df = _search(
        docs_df.withColumns(doc_key).select(*doc_key, "text"), windows, shard_bytes
    )
    matches_df = matches_df.where(F.size("spans") > 0).select(*doc_key, *_MATCH_COLUMNS)
    return materialize(matches_df.dropDuplicates(list(doc_key)))


def _merge_matches(matches_df: DataFrame, extra_matches_df: DataFrame) -> DataFrame:
    doc_key = document_key()
    temp_col = unique_column_name(matches_df, "more")
    agg_exprs = [F.flatten(F.collect_list(name)).alias(name) for name in _MATCH_COLUMNS]
    matches_df = left_join_results(
        matches_df,
        extra_matches_df.groupBy(*doc_key).agg(F.struct(*agg_exprs).alias(temp_col)),
        doc_key,
    )
    word_spans, spans, item_ids = (
        F.concat(F.col(name), F.coalesce(F.col(temp_col)[name], F.array()))
        for name in _MATCH_COLUMNS
    )
    merged_cols = {
        "word_spans": merge_spans(word_spans["start"], word_spans["end"]),
        "spans": merge_spans(spans["start"], spans["end"]),
        "item_ids": F.sort_array(F.array_distinct(item_ids)),
    }
    return matches_df.withColumns(merged_cols).drop(temp_col)


def _search_shard(texts: pa.Array, windows: _BenchmarkWindows) -> dict:
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    encoded_words = words.spellings().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy() + _FIRST_WORD
    index = FMIndex(np.insert(word_ids, words.offsets[1:], _SEPARATOR))
    symbols = pc.add(
        pc.index_in(windows.vocabulary, encoded_words.dictionary), _FIRST_WORD
    )
    symbols = symbols.fill_null(-1).to_numpy()[windows.words]
    start_rows, end_rows = index.search(symbols, windows.starts, windows.lengths)

    # Deduplicate identical windows into phrases so each phrase's occurrences are located once.
    matched_windows = np.flatnonzero(end_rows)
    phrase_keys = start_rows[matched_windows] << 32 | windows.lengths[matched_windows]
    _, unique_windows, match_to_phrase = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    unique_windows = matched_windows[unique_windows]
    counts = end_rows[unique_windows] - start_rows[unique_windows]
    phrase_ids = np.repeat(np.arange(len(unique_windows)), counts)
    positions = index.locate(expand_ranges(start_rows[unique_windows], counts))
    text_indices = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )

    has_item_id = windows.items[matched_windows] >= 0
    phrase_item_pairs = distinct_pairs(
        match_to_phrase[has_item_id], windows.items[matched_windows][has_item_id]
    )
    joined_text_indices, item_indices = _join_on_phrase(
        *distinct_pairs(text_indices, phrase_ids), *phrase_item_pairs
    )
    item_offsets = np.searchsorted(joined_text_indices, np.arange(len(texts) + 1))
    return {
        "n_words": words.counts,
        "item_ids": to_list_array(windows.item_ids.take(item_indices), item_offsets),
        **_compute_removal_spans(
            words, positions, positions + windows.lengths[unique_windows][phrase_ids]
        ),
    }


def _compute_removal_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Merge matches into per-text word and code point spans.

    Separators prevent spans from merging across texts.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = np.append(starts[:1], starts[gaps + 1]), np.append(
        ends[gaps], ends[-1:]
    )
    text_starts = words.offsets + np.arange(len(words.offsets))
    text_indices = np.searchsorted(text_starts, starts, "right") - 1

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    word_starts = np.append(words.starts, len(words.data))

    def to_code_point_offsets(positions: np.ndarray) -> np.ndarray:
        byte_offsets = np.minimum(
            word_starts[positions - text_indices], words.origins[text_indices + 1] - 1
        )
        byte_bounds = np.stack([byte_offsets, words.origins[text_indices]])
        return np.subtract(
            *(byte_bounds - np.searchsorted(continuation_offsets, byte_bounds))
        )

    def build_span_column(span_starts: np.ndarray, span_ends: np.ndarray) -> pa.Array:
        spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])
        return to_list_array(spans, np.searchsorted(starts, text_starts))

    return {
        "word_spans": build_span_column(
            starts - text_starts[text_indices], ends - text_starts[text_indices]
        ),
        "spans": build_span_column(
            to_code_point_offsets(starts), to_code_point_offsets(ends)
        ),
    }


def _join_on_phrase(
    text_indices: np.ndarray,
    text_phrase_ids: np.ndarray,
    item_phrase_ids: np.ndarray,
    item_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, item) pairs that share a phrase, expanding the join in chunks."""
    match_starts = np.searchsorted(item_phrase_ids, text_phrase_ids)
    counts = np.searchsorted(item_phrase_ids, text_phrase_ids, "right") - match_starts
    pairs = [np.zeros((2, 0), np.int64)]
    for chunk in iter_slices(lengths_to_offsets(counts), 1 << 20):
        matched_items = item_indices[expand_ranges(match_starts[chunk], counts[chunk])]
        pairs.append(
            np.stack(
                distinct_pairs(
                    np.repeat(text_indices[chunk], counts[chunk]), matched_items
                )
            )
        )
    return distinct_pairs(*np.hstack(pairs))
