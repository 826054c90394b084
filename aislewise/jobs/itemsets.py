"""Publish frequent itemsets of any size and their association rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from aislewise.operators.itemsets import (
    flag_closed_and_maximal,
    mine_itemsets,
    rules_from_itemsets,
    with_improvement,
)
from aislewise.plans.sales import Sales
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import CATEGORY_LEVELS, Thresholds
from aislewise.storage.scratch import scratch_scope
from aislewise.storage.tables import publish


@scratch_scope()
def publish_itemsets(
    sales: Sales,
    folder: str,
    thresholds: Thresholds = Thresholds(),
    levels: Sequence[str] = CATEGORY_LEVELS,
    max_size: int | None = None,
) -> None:
    """Overwrite ``<folder>/itemsets`` and ``<folder>/itemset_rules`` from a single mining run.

    Itemsets are flagged as closed or maximal among those up to ``max_size``, and rules include
    their improvement, so consumers can filter out redundant results. The settings are recorded in
    the notes of both tables.
    """
    itemsets = mine_itemsets(sales.baskets, thresholds.support, levels, max_size)
    rules = with_improvement(
        rules_from_itemsets(itemsets, thresholds.confidence), itemsets
    )
    settings = {**asdict(thresholds), "max_size": max_size or "any"}
    notes = {name: str(value) for name, value in settings.items()}
    run_concurrently(
        rules.sparkSession,
        lambda: publish(
            flag_closed_and_maximal(itemsets.frame), f"{folder}/itemsets", notes
        ),
        lambda: publish(rules, f"{folder}/itemset_rules", notes),
    )
