"""Detect and collapse periodic runs (consecutively repeated word sequences) of any period.

Each text is split into overlapping tiles, once per octave (doubling range) of periods. Tiles are
searched independently, and the fragments are shuffled by document and period and merged into runs.

Tiles total several times the size of their text, so they are processed in the task that creates
them. Only tiles of very long texts are shuffled, to distribute that work across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
)
from aislewise.llm.frames import (
    left_join_results,
    document_key,
    text_or_empty,
    split_words,
)
from aislewise.llm.spans import total_span_length, merge_spans, remove_spans
from aislewise.llm.tasks import Batches, map_batches, sanitized_text
from aislewise.llm.tiles import Tiles, split_into_tiles, find_match_intervals
from aislewise.scaling.limits import shuffle_partitions
from aislewise.storage.scratch import materialize

_KEY = ["doc", "variant"]
# Fragment rows have null words. Tile rows have words, and period holds their octave's lower bound.
_FRAGMENT_SCHEMA = (
    "doc long, variant long, period long, start long, end long, words array<int>"
)
_BLOCK_BYTES = 1 << 20


def find_periodic_runs(
    docs: DataFrame,
    min_length: int = 12,
    tile_words: int = 4096,
    spread_words: int = 1 << 17,
) -> DataFrame:
    """Add ``runs``, as ``(start, length, period)`` sorted by start and period, and ``collapsed``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is maximal, is
    reported with its smallest period, and spans at least two periods and ``min_length`` words. Runs
    may overlap or nest. ``collapsed`` drops the words after each run's first period and joins the
    rest with single spaces.

    Null or empty texts have no runs and collapse to an empty string. Texts are never truncated, and
    memory use is linear in their length. Ids may be null or duplicated; duplicate rows each get the
    result. ``tile_words`` is the minimum tile stride, and tiles of texts longer than
    ``spread_words`` are shuffled; neither setting affects the result.
    """

    def tile_batches(batches: Batches) -> Batches:
        for batch in batches:
            for block_slice in iter_slices(
                flatten_bytes(batch["text"])[1], _BLOCK_BYTES
            ):
                yield from _tile_block(
                    batch[block_slice], min_length, tile_words, spread_words
                )

    def solve_tiles(batches: Batches) -> Batches:
        for batch in batches:
            yield from _solve_shuffled_tiles(batch, min_length)

    key_cols = document_key()
    texts = docs.select(
        *[key_cols[name].alias(name) for name in _KEY], sanitized_text().alias("text")
    )
    tiles_and_fragments = materialize(
        map_batches(texts, tile_batches, _FRAGMENT_SCHEMA)
    )
    # Repetitive tiles compress so well that AQE would coalesce them into a single partition.
    num_partitions = shuffle_partitions(docs.sparkSession)
    tiles = tiles_and_fragments.where("words is not null").repartition(
        num_partitions, *_KEY, "period", "start"
    )
    fragments = tiles_and_fragments.where("words is null").unionByName(
        map_batches(tiles, solve_tiles, _FRAGMENT_SCHEMA)
    )

    docs_with_runs = left_join_results(
        docs, _merge_fragments(fragments), key_cols, sparse=True
    )
    return docs_with_runs.withColumns(
        {"runs": F.coalesce("runs", F.array()), "collapsed": _collapsed_text()}
    )


def text_without_repeats() -> Column:
    """Return the words of ``collapsed`` with their original whitespace.

    Requires the output of :func:`find_periodic_runs`. Words are removed along with their leading
    whitespace, so a line break after a run is preserved. Null texts and texts without runs are
    unchanged.
    """
    spaced_words = F.split(sanitized_text(), r"(?<=\S)(?=\s)")
    cleaned = F.array_join(remove_spans(spaced_words, _repeated_spans()), "")
    return F.when(F.size("runs") > 0, cleaned).otherwise(F.col("text"))


def repeated_word_ratio() -> Column:
    """Return the fraction of words :func:`find_periodic_runs` marked as repeats, or 0 if none."""
    ratio = total_span_length(_repeated_spans()) / F.size(split_words(text_or_empty()))
    return F.when(F.size("runs") > 0, ratio).otherwise(0.0)


def _tile_block(
    batch: pa.RecordBatch, min_length: int, tile_words: int, spread_words: int
) -> Batches:
    word_ids, offsets = _encode_words(batch["text"])
    for tiles in split_into_tiles(offsets, tile_words, min_length):
        tile_spans = np.stack(tiles[1:])
        is_long = np.diff(offsets)[tiles.texts] > spread_words
        local_tiles = Tiles(tiles.low, *tile_spans[:, ~is_long])
        yield _find_run_fragments(
            batch, word_ids, local_tiles, -offsets[local_tiles.texts], min_length
        )
        for text_index, start, end in tile_spans[:, is_long].T:
            words = to_list_array(word_ids[start:end], [0, end - start])
            bounds = [start - offsets[text_index]], [end - offsets[text_index]]
            yield _build_fragment_batch(
                batch, [text_index], [tiles.low], *bounds, words
            )


def _solve_shuffled_tiles(batch: pa.RecordBatch, min_length: int) -> Batches:
    word_ids, offsets = flatten_lists(batch["words"])
    min_periods = batch["period"].to_numpy()
    tile_starts = batch["start"].to_numpy()
    for min_period in np.unique(min_periods).tolist():
        indices = np.flatnonzero(min_periods == min_period)
        tiles = Tiles(min_period, indices, offsets[indices], offsets[indices + 1])
        yield _find_run_fragments(
            batch, word_ids, tiles, tile_starts[indices] - offsets[indices], min_length
        )


def _find_run_fragments(
    batch: pa.RecordBatch,
    word_ids: np.ndarray,
    tiles: Tiles,
    shifts: np.ndarray,
    min_length: int,
) -> pa.RecordBatch:
    """Find each tile's run fragments; ``shifts`` makes ``word_ids`` positions text-relative."""
    tile, period, start, end = find_match_intervals(word_ids, tiles, min_length)
    null_words = pa.nulls(len(tile), pa.list_(pa.int32()))
    bounds = start + shifts[tile], end + shifts[tile]
    return _build_fragment_batch(batch, tiles.texts[tile], period, *bounds, null_words)


def _build_fragment_batch(
    batch: pa.RecordBatch, row_indices: object, *columns: object
) -> pa.RecordBatch:
    keys = [batch[name].take(row_indices) for name in _KEY]
    return pa.record_batch(
        [*keys, *columns], [*_KEY, "period", "start", "end", "words"]
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return their ids and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    ids = tokens.values.dictionary_encode().indices.to_numpy()
    return ids[is_word], lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each period's match intervals into runs, keeping the smallest period for each span."""
    spans = fragments.groupBy(*_KEY, "period").agg(
        F.expr("collect_set((start, end)) as all")
    )
    merged = spans.select(
        "*", F.inline(merge_spans(F.col("all.start"), F.col("all.end")))
    )
    grouped_spans = merged.groupBy(
        *_KEY, "start", F.expr("end - start + period as length")
    )
    runs = grouped_spans.agg(F.min("period").alias("period"))
    sorted_expr = "sort_array(collect_list(struct(start, period, length)))"
    runs_expr = (
        f"transform({sorted_expr}, x -> struct(x.start, x.length, x.period)) as runs"
    )
    return runs.groupBy(*_KEY).agg(F.expr(runs_expr))


def _repeated_spans() -> Column:
    """Return the merged word spans covering each run after its first period."""
    return merge_spans(
        F.transform("runs", lambda run: run.start + run.period),
        F.transform("runs", lambda run: run.start + run["length"]),
    )


def _collapsed_text() -> Column:
    collapsed = F.array_join(
        remove_spans(split_words(text_or_empty()), _repeated_spans()), " "
    )
    normalized = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}+|[\t-\r]", " "))
    return F.when(F.col("runs").isNotNull(), collapsed).otherwise(normalized)
