"""Dense customer feature vectors for matrix-based algorithms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.dense import to_matrix
from aislewise.functions.sql import aggregate
from aislewise.scaling.sized import measured


def densify(
    entries: DataFrame, index_col: str, value_col: str, width: int
) -> DataFrame:
    """Convert sparse rows to ``(customer_id, features)``, dropping indexes not in [0, width)."""
    map_expr = f"map_from_entries(collect_list(({index_col}, {value_col})))"
    # Binding the map to a lambda variable builds it once per customer rather than once per index.
    dense_expr = (
        f"transform(array_repeat(0D, {width}), (zero, i) -> coalesce(known[i], zero))"
    )
    features_expr = (
        f"transform(array({map_expr}), known -> {dense_expr})[0] as features"
    )
    return aggregate(entries, ["customer_id"], features_expr)


def sample_customers(df: DataFrame, row_count: int, n: int, seed: int) -> pa.Table:
    """Sample ``n`` of the ``row_count`` rows in ``df``, independently of its partitioning."""
    bucket_expr = f"pmod(xxhash64({int(seed)}L, customer_id), {max(row_count, 1)})"
    # Pre-filter with a safety margin; otherwise every task would send its own top n rows.
    candidates = df.where(f"{bucket_expr} < {2 * n + 100}")
    return candidates.orderBy(F.expr(bucket_expr), "customer_id").limit(n).toArrow()


@dataclass(frozen=True)
class Points:
    """A materialized ``(customer_id, features)`` table of ``rows`` vectors of size ``width``."""

    frame: DataFrame
    rows: int
    width: int

    @classmethod
    def store(cls, features: DataFrame, width: int) -> Points:
        materialized = measured(features)
        return cls(materialized.frame, materialized.rows, width)

    def first(self, n: int) -> np.ndarray:
        """Return the vectors of the ``n`` customers with the smallest ids, in id order."""
        head = self.frame.orderBy("customer_id").limit(n).toArrow()
        return to_matrix(head["features"], self.width)
