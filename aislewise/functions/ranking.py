"""Deterministic ranking of floating-point scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores equal to this many decimal places are treated as ties. Floating-point error varies with
# summation order and must not affect the ranking.
TIE_DECIMALS = 9

Order = Sequence[Column | str]


def order_by_score_desc(score: str, tie_breaker: str) -> Order:
    """Order by ``score`` descending, rounded to ``TIE_DECIMALS``, then ``tie_breaker`` ascending."""
    return [F.expr(f"-rint({score} * 1e{TIE_DECIMALS})"), F.expr(tie_breaker)]


def with_row_number(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: Order,
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group. Only safe for groups of bounded size."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return df.withColumn(output_col, row_number.cast("long"))


def top_n(
    df: DataFrame, partition_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    Filtering directly on the row number lets Spark limit each group in every task before the
    shuffle (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``). That makes
    it safe for groups of any size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    top_df = df.withColumn("rank", row_number).where(f"rank <= {int(n)}")
    return top_df.withColumn("rank", F.expr("bigint(rank)"))
