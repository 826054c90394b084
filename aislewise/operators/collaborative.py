"""Product-level collaborative filtering with a closed-form linear model.

Products are ranked by buyer count. A product's position is its ``slot``, and ``leaders`` is the
number of top products. A customer's features are a purchase indicator for each top product and
per-subclass counts of the other products bought, so every purchase contributes to the model. Each
top product's indicator is regressed on all other features. As in EASE (Steck, 2019), a single
inverse of the feature covariance matrix solves all these ridge regressions at once.

Spark aggregates the covariance over customers. Its size depends only on the number of features, so
training takes one pass at any data size, and even a hot key such as the house card is a single row.
Long-tail products are scored by buyer share and backfill the recommendations of customers with too
few unbought top products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.dense import (
    sparse_to_dense,
    split_batches,
    to_list_array,
    to_matrix,
)
from aislewise.functions.ranking import TIE_DECIMALS, top_n
from aislewise.functions.sql import aggregate
from aislewise.operators.matching import first_free_slots
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.numbering import number_rows
from aislewise.scaling.sized import SizedFrame, measured

# Subclass ids are hashed by modulo into this many features.
_SUBCLASS_FEATURES = 256
# The model's matrices have a row and a column per feature; this limit keeps them below 50 MB.
_MOST_LEADERS = 2048
# Candidate ridge penalties, validated on a holdout of one in _FOLDS customers.
_PENALTIES = (100_000, 10_000, 3000, 1000, 300, 100, 30)
_FOLDS = 5


@dataclass(frozen=True)
class CustomerPurchases:
    """Customer purchases encoded against a product ranking.

    ``history``: (customer_id, slot), with a null slot for unranked products.
    ``features``: (customer_id, dims, weights, leaders_bought), one bounded-size row per customer.
    """

    leaders: int
    history: DataFrame
    features: SizedFrame

    @classmethod
    def of(
        cls, history: DataFrame, ranking: SizedFrame, leaders: int
    ) -> CustomerPurchases:
        """Encode a ``history`` of distinct ``(customer_id, product_id, subclass_id)`` rows."""
        indexed = lookup_join(
            history, ranking.select("product_id", "slot"), ["product_id"], "left"
        )
        dim_expr = f"if(slot < {leaders}, slot, {leaders} + subclass_id % {_SUBCLASS_FEATURES}) as dim"
        feature_counts = aggregate(
            indexed.selectExpr("*", dim_expr), ["customer_id", "dim"], "count(*) as n"
        )
        vectors = aggregate(
            feature_counts.selectExpr(
                "*", f"if(dim < {leaders}, 1, ln(1 + n)) as weight"
            ),
            ["customer_id"],
            "sort_array(collect_list(struct(dim, weight))) as cells",
            f"count_if(dim < {leaders}) as leaders_bought",
        ).selectExpr("* except (cells)", "cells.dim as dims", "cells.weight as weights")
        return cls(leaders, indexed.select("customer_id", "slot"), measured(vectors))

    @property
    def width(self) -> int:
        return self.leaders + _SUBCLASS_FEATURES


def train(
    history: DataFrame, leaders: int = 256, seed: int = 1
) -> tuple[DataFrame, CustomerPurchases]:
    """Fit a model on a purchase history and return it along with the encoded history.

    The model has a row ``(product_id, slot, buyer_share, intercept, coefficients)`` for every
    purchased product; the last two are null outside the top ``leaders`` products. ``seed`` selects
    the validation customers used to tune the ridge penalty. The final fit uses all customers.
    """
    if not 1 <= leaders <= _MOST_LEADERS:
        raise ValueError(f"there must be 1 to {_MOST_LEADERS} leading products")
    buyer_counts = measured(aggregate(history, ["product_id"], "count(*) as buyers"))
    order = [F.desc("buyers"), "product_id"]
    ranking = measured(
        number_rows(buyer_counts.frame, order, "slot", at_most=buyer_counts.rows)
    )
    purchases = CustomerPurchases.of(history, ranking, min(leaders, ranking.rows))

    solution = _fit_ridge(_second_moments(purchases, seed), purchases.leaders)
    model_params = pa.table(
        {
            "slot": np.arange(purchases.leaders),
            "intercept": solution[-1],
            "coefficients": to_list_array(np.ascontiguousarray(solution[:-1].T)),
        }
    )
    buyer_shares = ranking.frame.selectExpr(
        "product_id", "slot", f"buyers / {purchases.features.rows}L as buyer_share"
    )
    model_params = F.broadcast(history.sparkSession.createDataFrame(model_params))
    return buyer_shares.join(model_params, "slot", "left"), purchases


def _second_moments(purchases: CustomerPurchases, seed: int) -> np.ndarray:
    """Return the training and validation Gram matrices, with a constant 1 as the last feature."""
    size = purchases.width + 1
    vectors = purchases.features.frame.selectExpr(
        f"int(pmod(xxhash64({int(seed)}L, customer_id), {_FOLDS}) = 0) as fold",
        f"array_append(dims, {purchases.width}L) as dims",
        "array_append(weights, 1D) as weights",
    )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((2, size, size))
        for batch in split_batches(batches, size):
            features = sparse_to_dense(batch, size)
            folds = batch["fold"].to_numpy()
            for fold, fold_moments in enumerate(moments):
                fold_features = features[folds == fold]
                fold_moments += fold_features.T @ fold_features
        flat_indices = np.flatnonzero(np.triu(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "total": moments.ravel()[flat_indices]}
        )

    partial_sums = vectors.mapInArrow(accumulate_moments, "cell long, total double")
    totals = aggregate(partial_sums, ["cell"], "sum(total) as total").toArrow()
    upper = np.zeros((2, size, size))
    upper.ravel()[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return upper + np.triu(upper, 1).transpose(0, 2, 1)


def _fit_ridge(moments: np.ndarray, leaders: int) -> np.ndarray:
    """Select the penalty with the lowest validation error, then refit on all customers."""
    targets = np.eye(len(moments[1]), leaders)
    residuals = (
        targets - solution
        for solution in _solve_ridge_path(moments[0], leaders, _PENALTIES)
    )
    errors = [np.sum(residual * (moments[1] @ residual)) for residual in residuals]
    return next(
        _solve_ridge_path(moments.sum(axis=0), leaders, [_PENALTIES[np.argmin(errors)]])
    )


def _solve_ridge_path(
    moments: np.ndarray, leaders: int, penalties: Sequence[float]
) -> Iterator[np.ndarray]:
    """Yield one solution matrix per penalty.

    Each column holds a top product's coefficients on all other features, then its intercept.
    """
    sums = moments[-1, :-1]
    means = sums / max(moments[-1, -1], 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(sums, means)
    )
    for penalty in penalties:
        precision = (eigenvectors / (eigenvalues + penalty)) @ eigenvectors[:leaders].T
        coefficients = np.eye(*precision.shape) - precision / np.diag(precision)
        yield np.vstack([coefficients, means[:leaders] - means @ coefficients])


def recommend(
    model: SizedFrame, purchases: CustomerPurchases, n: int, personal: bool = True
) -> DataFrame:
    """Return ``n`` unbought products per customer as ``(customer_id, rank, product_id, score)``.

    A customer gets fewer only if fewer than ``n`` of the model's products remain unbought. If
    ``personal`` is false, all products are scored by buyer share, which gives each customer their
    unbought best sellers.
    """
    needs_backfill = purchases.features.where(
        f"leaders_bought + {n} > {purchases.leaders}"
    )
    slots = first_free_slots(
        needs_backfill.select("customer_id"), purchases.history.dropna(), n
    )
    popularity = model.select("slot", "product_id", "buyer_share as score")
    backfill = lookup_join(
        slots.where(f"slot >= {purchases.leaders}"), popularity, ["slot"]
    ).drop("slot")
    candidates = _recommend_top_products(model, purchases, n, personal).unionByName(
        backfill
    )
    ranked = top_n(candidates, ["customer_id"], [F.desc("score"), "product_id"], n)
    return ranked.select("customer_id", "rank", "product_id", "score")


def _recommend_top_products(
    model: SizedFrame, purchases: CustomerPurchases, n: int, personal: bool
) -> DataFrame:
    leaders = purchases.leaders
    num_features = purchases.width
    model_params = (
        model.frame.where(f"slot < {leaders}").toArrow().sort_by("product_id")
    )
    product_ids = model_params["product_id"].to_numpy()
    slots = model_params["slot"].to_numpy()
    baseline = model_params["intercept" if personal else "buyer_share"].to_numpy()
    coefficients = to_matrix(model_params["coefficients"], num_features).T

    def recommend_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = sparse_to_dense(batch, num_features)
        scores = (
            (baseline + features @ coefficients).round(TIE_DECIMALS)
            if personal
            else baseline
        )
        scores = np.where(features[:, slots] > 0, -np.inf, scores)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        rows, ranks = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
        )
        cols = top_indices[rows, ranks]
        customer_ids = batch["customer_id"].take(rows)
        return pa.record_batch(
            {
                "customer_id": customer_ids,
                "product_id": product_ids[cols],
                "score": scores[rows, cols],
            }
        )

    return purchases.features.frame.mapInArrow(
        lambda batches: map(recommend_batch, split_batches(batches, num_features)),
        "customer_id long, product_id long, score double",
    )
