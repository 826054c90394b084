"""Reconcile customer profiles with their source baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.errors import ReconciliationError
from aislewise.functions.sql import aggregate, double_literal
from aislewise.scaling.sized import local_frame, totals
from aislewise.settings import CLASS, SUBCLASS

# Rounding error in a sum of shares grows with the number of customers, hence the relative bound.
ABSOLUTE_TOLERANCE = 1e-7
RELATIVE_TOLERANCE = 1e-9


def reconcile(baskets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare basket and profile totals, returning one row each for the class and subclass levels.

    ``baskets`` has ``customer_id`` and ``basket_size``, the length of the raw list of names.
    ``profiles`` has ``level``, ``item_count`` and ``share``, per customer or pre-aggregated.
    ``items_ok`` means that no item was dropped or duplicated, and ``shares_ok`` that the shares sum
    to the number of active customers.
    """
    return compare_totals(basket_totals(baskets), profiles)


def basket_totals(baskets: DataFrame) -> DataFrame:
    """Return one row with the expected ``items`` and ``customers`` counts for :func:`reconcile`."""
    valid_baskets = baskets.where("customer_id is not null and basket_size > 0")
    customer_totals = aggregate(
        valid_baskets, ["customer_id"], "sum(basket_size) as items"
    )
    counts = totals(
        customer_totals, "coalesce(sum(items), 0) as items", "count(*) as customers"
    )
    row = counts["items"], counts["customers"]
    return local_frame(baskets.sparkSession, [row], "items long, customers long")


def compare_totals(
    expected: DataFrame, profiles: DataFrame, summed: bool = False
) -> DataFrame:
    """Build the :func:`reconcile` report from precomputed :func:`basket_totals`.

    Set ``summed`` for profiles already aggregated per category, to compare them in one partition.
    """
    combined = expected.selectExpr(
        f"explode(array('{CLASS}', '{SUBCLASS}')) as level", "*"
    ).unionByName(
        profiles.selectExpr("level", "item_count", "share"), allowMissingColumns=True
    )
    level_totals = aggregate(
        combined.coalesce(1) if summed else combined,
        ["level"],
        "coalesce(sum(items), 0) as expected_items",
        "coalesce(sum(item_count), 0) as actual_items",
        "sum(customers) as expected_shares",
        "coalesce(sum(share), 0) as actual_shares",
    )
    tolerance = f"greatest({double_literal(ABSOLUTE_TOLERANCE)}, {double_literal(RELATIVE_TOLERANCE)} * expected_shares)"
    return level_totals.selectExpr(
        "*",
        "expected_items = actual_items as items_ok",
        f"abs(expected_shares - actual_shares) < {tolerance} as shares_ok",
    )


def require_reconciled(report: DataFrame) -> None:
    """Raise ``ReconciliationError`` if any check in a :func:`reconcile` report failed."""
    for row in report.collect():
        if not row.items_ok:
            raise ReconciliationError(
                f"{row.level} spending totals {row.actual_items}, "
                f"but the baskets hold {row.expected_items} items"
            )
        if not row.shares_ok:
            raise ReconciliationError(
                f"{row.level} shares sum to {row.actual_shares}, "
                f"but {row.expected_shares} customers are active"
            )


def require_same_totals(before: DataFrame, after: DataFrame) -> None:
    """Raise ``ReconciliationError`` if the item totals differ for any customer and level."""
    group_keys = ["customer_id", "level"]
    deltas = before.selectExpr(*group_keys, "-item_count as n").union(
        after.select(*group_keys, "item_count")
    )
    for row in (
        aggregate(deltas, group_keys, "sum(n) as change").where("change != 0").take(1)
    ):
        raise ReconciliationError(
            f"the {row.level} total of customer {row.customer_id} would change by {row.change}"
        )
