"""Customer profiles: materialized spending, population averages, and views derived from both."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from aislewise.operators.checks import compare_totals, require_reconciled
from aislewise.operators.insight import favourite_subclasses, unbought_products
from aislewise.operators.profiles import (
    normalization_factors,
    normalize,
    spending_shares,
    subclass_interest,
    taste_vectors,
)
from aislewise.plans.sales import Sales
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import SizedFrame, measured
from aislewise.settings import CATEGORY_LEVELS


def customer_ids(df: DataFrame) -> SizedFrame:
    """Return the distinct ``customer_id`` values, for use with :func:`filter_by_customers`."""
    return measured(df.select("customer_id").distinct())


def filter_by_customers(df: DataFrame, ids: SizedFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``customer_id`` is in ``ids``."""
    return lookup_join(df, ids, ["customer_id"], "left_semi")


@dataclass(frozen=True)
class CustomerProfiles:
    """``spending`` per customer and subclass, with normalization ``factors`` per category."""

    spending: SizedFrame
    factors: SizedFrame

    @classmethod
    def of(cls, sales: Sales, also: Sequence[str] = ()) -> CustomerProfiles:
        """Profile all customers in ``sales``; ``also`` adds item aggregates to the spending."""
        return cls.from_spending(sales.spending(also=also))

    @classmethod
    def from_spending(cls, spending: DataFrame) -> CustomerProfiles:
        materialized = measured(spending, compact=True)
        return cls(
            materialized, normalization_factors(materialized.spread("customer_id"))
        )

    def only(self, ids: SizedFrame) -> CustomerProfiles:
        """Filter to the given customers, keeping the full population's normalization factors."""
        spending = filter_by_customers(self.spending.frame, ids)
        return replace(self, spending=self.spending.reduced_to(spending))

    def require_reconciled_with(self, sales: Sales) -> None:
        """Raise unless item and share totals reconcile with the raw baskets at both levels."""
        totals = self.factors.frame.withColumnRenamed("share_total", "share")
        require_reconciled(compare_totals(sales.raw_totals, totals, summed=True))

    def ids(self) -> SizedFrame:
        return self.spending.distinct("customer_id")

    def profiles(self, levels: Sequence[str] = CATEGORY_LEVELS) -> DataFrame:
        """Return ``(customer_id, level, category_id, item_count, share, normalized)``."""
        spending = self.spending.spread("customer_id", fan_out=len(levels))
        return normalize(spending_shares(spending, levels), self.factors)

    def interest(self) -> DataFrame:
        """Return the spending rows with their ``normalized`` value."""
        return subclass_interest(self.spending.spread("customer_id"), self.factors)

    def taste_vectors(self) -> DataFrame:
        """Return sparse vectors ``(customer_id, dim_id, weight)``.

        Each vector is proportional to the customer's :meth:`interest`.
        """
        return taste_vectors(self.spending.frame, self.factors)


def unbought_favourites(
    sales: Sales, profiles: CustomerProfiles, targets: DataFrame, n: int
) -> DataFrame:
    """Return the unpurchased products in each target customer's top ``n`` subclasses that have any.

    ``profiles`` covers all customers and must have been built with ``BOUGHT_COUNT``.
    """
    ids = customer_ids(targets)
    favourites = measured(
        favourite_subclasses(profiles.only(ids).interest(), sales.taxonomy, n)
    )
    return unbought_products(
        favourites, filter_by_customers(sales.purchases(), ids), sales.taxonomy
    )
