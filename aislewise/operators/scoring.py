"""Cosine similarity scoring of customers or baskets against all subclass vectors.

Inputs are sparse rows ``(<key>, dim_id, weight)`` and need not be normalized. An input vector
shares a dimension with most subclasses, so a join produces hundreds of intermediate rows per output
row. When the subclass vectors fit in a broadcast matrix, matrix multiplication is used instead, at
about a tenth of the cost. Larger taxonomies fall back to the join, with the same results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from aislewise.functions.dense import (
    top_n_mask_per_column,
    top_n_mask_per_group,
    rebatch_by_key,
)
from aislewise.functions.ranking import (
    TIE_DECIMALS,
    order_by_score_desc,
    with_row_number,
    top_n,
)
from aislewise.operators.similarity import cosine_join, l2_normalize
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.limits import broadcast_bytes
from aislewise.scaling.sized import SizedFrame, measured
from aislewise.settings import TIERS

# Sentinel ``pick`` for a subclass with nothing eligible to recommend.
CLOSED = -1

# A float64 weight plus an int8 tier code.
_BYTES_PER_CELL = 9


class Scorer(ABC):
    """Computes cosine similarity to the subclass vectors. Only positive scores are returned.

    ``candidates`` lists the subclasses to rank, as ``(subclass_id, pool, pick)``. Top subclasses
    are selected per ``pool``. ``pick`` is the value recommended for a subclass, such as a product
    id, and ties are broken by the lower pick. When ranking candidates, the input entries also need
    a ``pick``, which overrides that of subclass ``dim_id`` for their vector and may be ``CLOSED``.
    """

    @staticmethod
    def of(vectors: DataFrame, subclass_count: int) -> Scorer:
        """Choose a scorer for ``(subclass_id, dim_id, tier, weight)`` vectors by matrix size."""
        cell_count = (subclass_count + 1) * subclass_count
        if cell_count * _BYTES_PER_CELL <= broadcast_bytes(vectors.sparkSession):
            return MatrixScorer(vectors, subclass_count)
        return JoinScorer(vectors)

    @abstractmethod
    def scores(self, entries: DataFrame, key: str) -> DataFrame:
        """Return ``(key, subclass_id, similarity)`` for all subclasses."""

    @abstractmethod
    def best_subclasses(
        self,
        entries: DataFrame,
        key: str,
        candidates: SizedFrame,
        n: int,
        tiers: Sequence[str] = (),
    ) -> DataFrame:
        """Return each vector's top ``n`` subclasses per pool.

        Columns: ``(key, subclass_id, pool, pick, similarity, rank)``, with ``rank`` computed across
        pools. Each of ``tiers`` adds a ``<tier>_part`` column with its contribution to the score.
        """

    @abstractmethod
    def best_vectors(
        self, entries: DataFrame, key: str, candidates: SizedFrame, n: int
    ) -> DataFrame:
        """Return the top ``n`` eligible vectors per subclass.

        Columns: ``(subclass_id, key, rank, similarity)``.
        """


def _rank_vectors(scores: DataFrame, key: str, n: int) -> DataFrame:
    top_scores = top_n(
        scores, ["subclass_id"], order_by_score_desc("similarity", key), n
    )
    return top_scores.selectExpr("subclass_id", key, "rank", "similarity")


class JoinScorer(Scorer):
    """Scores vectors by joining on shared dimensions. Supports taxonomies of any size."""

    def __init__(self, vectors: DataFrame) -> None:
        self._units = measured(l2_normalize(vectors, "subclass_id"))

    def scores(self, entries: DataFrame, key: str) -> DataFrame:
        return cosine_join(entries, key, self._units, "subclass_id")

    def best_subclasses(
        self,
        entries: DataFrame,
        key: str,
        candidates: SizedFrame,
        n: int,
        tiers: Sequence[str] = (),
    ) -> DataFrame:
        order = order_by_score_desc("similarity", "pick")
        top_scores = top_n(
            self._open_scores(entries, key, candidates, tiers), [key, "pool"], order, n
        )
        return with_row_number(top_scores, [key], order)

    def best_vectors(
        self, entries: DataFrame, key: str, candidates: SizedFrame, n: int
    ) -> DataFrame:
        return _rank_vectors(self._open_scores(entries, key, candidates), key, n)

    def _open_scores(
        self,
        entries: DataFrame,
        key: str,
        candidates: SizedFrame,
        tiers: Sequence[str] = (),
    ) -> DataFrame:
        # A subclass is a dimension of its own vector, so the same aggregation finds the override.
        override_agg = "max(if(dim_id = subclass_id, pick, null)) as own_pick"
        tier_aggs = [
            f"sum(if(tier = '{tier}', term, 0)) as {tier}_part" for tier in tiers
        ]
        scores = cosine_join(
            entries, key, self._units, "subclass_id", [override_agg, *tier_aggs]
        )
        candidate_scores = lookup_join(scores, candidates, ["subclass_id"]).selectExpr(
            key,
            "subclass_id",
            "pool",
            "coalesce(own_pick, pick) as pick",
            "similarity",
            *(f"{tier}_part" for tier in tiers),
        )
        return candidate_scores.where(f"pick != {CLOSED}")


class MatrixScorer(Scorer):
    """Scores vectors by repartitioning on their key and multiplying each batch by a matrix.

    The matrix has the subclasses' unit vectors as columns. Its rows are the dimensions in id order,
    with the unknown dimension (-1) last.
    """

    def __init__(self, vectors: DataFrame, subclass_count: int) -> None:
        entries = vectors.toArrow().to_pandas(strings_to_categorical=True)
        indices = entries["dim_id"], entries["subclass_id"]
        self._weights = np.zeros((subclass_count + 1, subclass_count))
        self._weights[indices] = entries["weight"]
        self._weights /= np.linalg.norm(self._weights, axis=0)
        self._tiers = np.zeros(self._weights.shape, dtype=np.int8)
        self._tiers[indices] = entries["tier"].cat.set_categories(TIERS).cat.codes

    def scores(self, entries: DataFrame, key: str) -> DataFrame:
        candidates_pdf = pd.DataFrame(
            {"subclass_id": range(self._weights.shape[1]), "pool": 0, "pick": 0}
        )
        eligible_entries = entries.selectExpr(key, "dim_id", "weight", "0L as pick")
        return self._select(
            eligible_entries, key, candidates_pdf, lambda *_: True
        ).drop("pool", "pick", "rank")

    def best_subclasses(
        self,
        entries: DataFrame,
        key: str,
        candidates: SizedFrame,
        n: int,
        tiers: Sequence[str] = (),
    ) -> DataFrame:
        candidates_pdf = candidates.frame.toArrow().to_pandas().sort_values("pool")
        pools = candidates_pdf["pool"].to_numpy()
        return self._select(
            entries,
            key,
            candidates_pdf,
            lambda scores, picks: top_n_mask_per_group(scores, picks, pools, n),
            tiers,
        )

    def best_vectors(
        self, entries: DataFrame, key: str, candidates: SizedFrame, n: int
    ) -> DataFrame:
        candidates_pdf = candidates.frame.toArrow().to_pandas()
        top_per_batch = self._select(
            entries,
            key,
            candidates_pdf,
            lambda scores, _: top_n_mask_per_column(scores, n),
        )
        return _rank_vectors(top_per_batch, key, n)

    def _select(
        self,
        entries: DataFrame,
        key: str,
        candidates_pdf: pd.DataFrame,
        mask_fn: Callable[[np.ndarray, np.ndarray], np.ndarray | bool],
        tiers: Sequence[str] = (),
    ) -> DataFrame:
        """Return the eligible pairs selected by ``mask_fn(rounded_scores, picks)`` per batch."""
        subclass_ids, pools, default_picks = (
            candidates_pdf[["subclass_id", "pool", "pick"]].to_numpy(np.int64).T
        )
        matrix = self._weights[:, subclass_ids]
        cell_tiers = self._tiers[:, subclass_ids]
        tier_codes = {f"{tier}_part": TIERS.index(tier) for tier in tiers}
        width = len(matrix)
        dim_to_col = np.full(width, -1)
        dim_to_col[subclass_ids] = np.arange(len(subclass_ids))

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            # Build one row per vector: its L2-normalized weights and its pick for each candidate.
            keys, dims, weights, overrides = map(np.asarray, batch.columns)
            keys, key_idx = np.unique(keys, return_inverse=True)
            unit_vectors = np.zeros((len(keys), width))
            unit_vectors[key_idx, dims] = (
                weights / np.sqrt(np.bincount(key_idx, weights * weights))[key_idx]
            )
            picks = np.tile(default_picks, (len(keys), 1))
            is_candidate = dim_to_col[dims] >= 0
            picks[key_idx[is_candidate], dim_to_col[dims[is_candidate]]] = overrides[
                is_candidate
            ]

            scores = {"similarity": unit_vectors @ matrix}
            scores |= {
                name: unit_vectors @ (matrix * (cell_tiers == t))
                for name, t in tier_codes.items()
            }
            is_eligible = (scores["similarity"] > 0) & (picks != CLOSED)
            rounded_scores = np.where(
                is_eligible, scores["similarity"].round(TIE_DECIMALS), -np.inf
            )
            row, column = np.nonzero(is_eligible & mask_fn(rounded_scores, picks))

            # Indices are row-major. Sort each row by descending score so that position gives rank.
            column = column[
                np.lexsort((picks[row, column], -rounded_scores[row, column], row))
            ]
            return pa.record_batch(
                {
                    key: keys[row],
                    "subclass_id": subclass_ids[column],
                    "pool": pools[column],
                    "pick": picks[row, column],
                    **{name: values[row, column] for name, values in scores.items()},
                    "rank": np.arange(len(row)) - np.searchsorted(row, row) + 1,
                }
            )

        score_ddl = ", ".join(f"{name} double" for name in ("similarity", *tier_codes))
        schema = f"{key} long, subclass_id long, pool long, pick long, {score_ddl}, rank long"
        projected = entries.selectExpr(
            key, "dim_id", "double(weight) as weight", "pick"
        )
        partitioned = projected.repartition(key).sortWithinPartitions(key)
        return partitioned.mapInArrow(
            lambda batches: map(score_batch, rebatch_by_key(batches, key, width)),
            schema,
        )
