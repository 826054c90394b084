"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Vectors are rows ``(id, terms, weights)`` with two integer arrays of equal length, such as a text's
term impact scores or the components of a quantized embedding. Weights may be negative.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
builds an inverted index for one shard and runs one query block against it; the per-shard results
are then merged per query. Shards are searched in rounds that grow by a factor of four. Each round
starts from the k-th best score of all previous rounds, so most shards prune against a tighter
threshold than they could compute locally.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    flatten_lists,
    offsets_to_run_ids,
    run_offsets,
    run_start_mask,
)
from aislewise.scaling.sized import measured
from aislewise.storage.scratch import materialize

_LONG_LIMIT = 1 << 63
_ROUND_GROWTH_FACTOR = 4
# Search a shard's first rows separately to seed the pruning threshold for the rest.
_INITIAL_ROWS = 512
_SEGMENT_ROWS = 16384
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query", "query_id", "id", "score")]
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert ``(vec_id, embedding)`` rows to vectors with weights ``floor(scale * x)``.

    Terms are the dimension indices. Null vectors and vectors with a null or non-finite component
    are dropped. A weight that overflows 64 bits raises an error. Shorter vectors are treated as
    zero-padded.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        quantized = F.when(F.abs(scaled) < float(_LONG_LIMIT), F.floor(scaled))
        return quantized.otherwise(
            F.raise_error("a scaled component does not fit 64 bits")
        )

    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return embeddings.where(is_finite).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda _, position: position).alias("terms"),
        F.when(is_finite, F.transform("embedding", quantize_component)).alias(
            "weights"
        ),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    shard_bytes: int = 16 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``(query_id, rank, id, score)``.

    Ties are broken by ascending id, and a candidate with no matching terms scores 0. Rows with a
    null id or a malformed vector are ignored. Queries are deduplicated but candidates are not.
    Distinct queries that share an id are ranked separately. Sums are exact at any magnitude; a top
    score that overflows 64 bits raises an error.
    """
    row_id = F.monotonically_increasing_id()
    sized_queries = measured(
        _filter_valid_vectors(queries).distinct().withColumn("serial", row_id)
    )
    sized_candidates = measured(
        _filter_valid_vectors(candidates).withColumn("serial", row_id)
    )
    num_shards = max(1, math.ceil(sized_candidates.bytes / shard_bytes))
    num_blocks = max(1, math.ceil(sized_queries.bytes / block_bytes))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, exclude_own_id)[0]

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    round_queries = sized_queries.frame.withColumn("floor", F.lit(None).cast("long"))
    top_hits = None
    first_shard = 0
    while True:
        round_shards = range(
            first_shard, min(num_shards, max(1, _ROUND_GROWTH_FACTOR * first_shard))
        )
        cogrouped = _partition_and_replicate(
            round_queries, "block", num_blocks, range(num_blocks), "shard", round_shards
        ).cogroup(
            _partition_and_replicate(
                sized_candidates.frame,
                "shard",
                num_shards,
                round_shards,
                "block",
                range(num_blocks),
            )
        )
        hits = cogrouped.applyInArrow(
            search, "query long, query_id long, id long, score long"
        )
        hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
        top_hits = hits.withColumn("rank", rank).where(F.col("rank") <= k)
        if round_shards.stop == num_shards:
            return top_hits.select("query_id", "rank", "id", "score")
        top_hits = materialize(top_hits)
        first_shard = round_shards.stop
        thresholds = top_hits.where(F.col("rank") == k).selectExpr(
            "query as serial", "score as floor"
        )
        round_queries = sized_queries.frame.join(thresholds, "serial", "left")


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    partition_ids: range,
    replica_col: str,
    replica_ids: range,
) -> GroupedData:
    """Hash-partition rows, keep those in ``partition_ids`` and replicate them per replica id."""
    df = df.withColumn(
        partition_col, F.pmod(F.xxhash64("serial"), F.lit(num_partitions)).cast("int")
    )
    df = df.where(F.col(partition_col).between(partition_ids[0], partition_ids[-1]))
    df = df.withColumn(
        replica_col,
        F.explode(F.sequence(F.lit(replica_ids[0]), F.lit(replica_ids[-1]))),
    )
    return df.groupBy("shard", "block")


class IndexSegment:
    """An inverted index segment with a posting list and min/max weights for each term.

    ``kind`` is the accumulator dtype: 64-bit integers, or ``object`` for arbitrary precision.
    """

    def __init__(self, vectors: pa.Table, kind: type = np.int64) -> None:
        self.ids = vectors["id"].to_numpy()
        terms, offsets = flatten_lists(vectors["terms"])
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = offsets_to_run_ids(offsets)[order]
        posting_starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(rows))
        weights = flatten_lists(vectors["weights"])[0][order].astype(kind, copy=False)
        self._weights = np.add.reduceat(weights, posting_starts)
        self._rows = rows[posting_starts]
        self._offsets = run_offsets(terms[posting_starts])
        self._terms = terms[posting_starts[self._offsets[:-1]]]
        self._highest = np.maximum.reduceat(self._weights, self._offsets[:-1])
        self._lowest = np.minimum.reduceat(self._weights, self._offsets[:-1])
        self.postings_read = 0

    def above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all rows that score above ``threshold``."""
        postings = self._postings(terms, weights)
        # The first n terms contribute at most cumulative_bounds[n] to a score.
        cumulative_bounds = [0, *accumulate(bound for bound, *_ in postings)]
        num_non_essential = max(0, bisect_right(cumulative_bounds, threshold) - 1)

        num_rows = len(self.ids)
        scores = np.zeros(num_rows, self._weights.dtype)
        is_candidate = np.full(num_rows, threshold < 0)
        for _, weight, start, end in postings[num_non_essential:]:
            rows = slice(None) if end - start == num_rows else self._rows[start:end]
            scores[rows] += weight * self._weights[start:end]
            is_candidate[rows] = True
            self.postings_read += end - start

        rows = np.flatnonzero(
            is_candidate & (scores > threshold - cumulative_bounds[num_non_essential])
        )
        scores = scores[rows]
        for term in reversed(range(num_non_essential)):
            if not len(rows):
                break
            _, weight, start, end = postings[term]
            scores += weight * self._probe(rows, start, end)
            competitive = np.flatnonzero(scores > threshold - cumulative_bounds[term])
            rows = rows[competitive]
            scores = scores[competitive]
        return self.ids[rows], scores

    def _postings(self, terms: np.ndarray, weights: np.ndarray) -> list[list[int]]:
        """Return ``[score bound, query weight, start, end]`` per matched term, sorted by bound."""
        indices = np.searchsorted(self._terms, terms)
        is_indexed = indices < np.searchsorted(self._terms, terms, "right")
        indices = indices[is_indexed]
        weights = weights[is_indexed]
        bounds = np.maximum(
            weights * self._highest[indices], weights * self._lowest[indices]
        ).clip(0)
        postings = np.column_stack(
            [bounds, weights, self._offsets[indices], self._offsets[indices + 1]]
        )
        return postings[np.argsort(bounds)].tolist()

    def _probe(self, rows: np.ndarray, start: int, end: int) -> np.ndarray:
        self.postings_read += len(rows)
        if end - start == len(self.ids):
            return self._weights[start:end][rows]
        positions = start + np.searchsorted(self._rows[start : end - 1], rows)
        return np.where(self._rows[positions] == rows, self._weights[positions], 0)


def search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> tuple[pa.Table, int]:
    """Return each query's top hits scoring at least its ``floor``, and the total postings read."""
    if not len(block) or not len(shard):
        return _HITS_SCHEMA.empty_table(), 0
    # Sort by id so that later rows lose ties and must strictly exceed the threshold.
    shard = shard.sort_by("id")
    dtype = (
        np.int64
        if 2 * _max_l1_norm(block) * _max_l1_norm(shard) < _LONG_LIMIT
        else object
    )
    boundaries = [0, *range(_INITIAL_ROWS, len(shard), _SEGMENT_ROWS), len(shard)]
    segments = [
        IndexSegment(shard[start:end], dtype)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    terms, offsets = flatten_lists(block["terms"])
    weights = flatten_lists(block["weights"])[0].astype(dtype, copy=False)

    hits_by_query = []
    for query, start, end in zip(
        block.select(["id", "floor"]).to_pylist(), offsets, offsets[1:]
    ):
        top_hits = np.zeros((2, 0), dtype)
        threshold = -math.inf if query["floor"] is None else query["floor"] - 1
        for segment in segments:
            matches = np.stack(
                segment.above(terms[start:end], weights[start:end], threshold)
            )
            top_hits = np.hstack(
                [
                    top_hits,
                    (
                        matches[:, matches[0] != query["id"]]
                        if exclude_own_id
                        else matches
                    ),
                ]
            )
            top_hits = top_hits[:, np.argsort(-top_hits[1], kind="stable")[:k]]
            threshold = int(top_hits[1, -1]) if top_hits.shape[1] == k else threshold
        hits_by_query.append(top_hits)
    query_indices = np.repeat(
        np.arange(len(block)), [top_hits.shape[1] for top_hits in hits_by_query]
    )
    hits = np.hstack(hits_by_query)
    if np.abs(hits[1]).max(initial=0) >= _LONG_LIMIT:
        raise OverflowError("a score does not fit 64 bits")
    columns = [
        block["serial"].take(query_indices),
        block["id"].take(query_indices),
        *hits.astype(np.int64),
    ]
    return pa.table(columns, _HITS_SCHEMA), sum(
        segment.postings_read for segment in segments
    )


def _max_l1_norm(vectors: pa.Table) -> float:
    """Return the largest L1 norm among the vectors, with a minimum of 1."""
    weights, offsets = flatten_lists(vectors["weights"])
    return np.bincount(offsets_to_run_ids(offsets), np.abs(weights.astype(float))).max(
        initial=1
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "cast(id as long)", "cast(terms as array<long>)", "cast(weights as array<long>)"
    )
    return typed.where(
        "id is not null and array_size(terms) = array_size(weights)"
        " and not exists(concat(terms, weights), x -> x is null)"
    )
