"""A prefix tree of mined itemsets that supports incremental counting of new baskets.

The tree has a row for every candidate itemset that the search counted. Those that it extended are
*watched* (they have a ``watched_count``); the others form the *negative border* (Thomas et al.,
1997). Traversing the same branches with new baskets gives exact counts for the same itemsets, at a
cost independent of the baskets already counted.

Every itemset outside the tree is a superset of a border itemset and cannot have higher support. So
as long as no border itemset is frequent, the tree contains all frequent itemsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aislewise.functions.sql import aggregate, double_literal, union_by_name
from aislewise.operators.baskets import member_sets_by_level
from aislewise.operators.itemsets import (
    count_extensions,
    project_prefixes,
    prune_tails,
    roots,
)
from aislewise.scaling.sized import SizedFrame, measured, totals
from aislewise.settings import CATEGORY_LEVELS
from aislewise.storage.scratch import materialize

_NODE_KEY = ("level", "prefix", "member")
_ITEMSET_EXPR = "sort_array(array_append(prefix, member)) as itemset"


@dataclass(frozen=True)
class BasketSets:
    """Materialized ``(level, members, weight)`` rows representing ``baskets`` baskets per level."""

    frame: DataFrame
    baskets: int

    @classmethod
    def of(
        cls,
        baskets: DataFrame,
        levels: Sequence[str] = CATEGORY_LEVELS,
        by: Sequence[str] = (),
    ) -> BasketSets:
        """Deduplicate baskets with the same member set and ``by`` values into weighted rows."""
        member_sets = member_sets_by_level(baskets, levels, by)
        weighted = materialize(
            aggregate(member_sets, member_sets.columns, "count(*) as weight")
        )
        return cls(
            weighted,
            totals(weighted, "coalesce(sum(weight), 0) as n")["n"] // len(levels),
        )


@dataclass(frozen=True)
class ItemsetTree:
    """Materialized itemset counts over ``baskets`` baskets.

    ``nodes`` has the columns ``(level, prefix, member, basket_count, watched_count)``.
    ``watched_count`` is null on the negative border. Elsewhere it is the count at search time,
    which fixes the branch order. Itemsets not yet seen in any basket have no row.
    """

    nodes: DataFrame
    baskets: int

    @classmethod
    def search(cls, basket_sets: BasketSets, min_count: float) -> ItemsetTree:
        """Mine the itemsets that occur in at least ``min_count`` baskets and mark them watched."""
        is_watched = f"basket_count >= {double_literal(min_count)}"
        projection = roots(basket_sets.frame.select("level", "members", "weight"))
        counts_by_size = []
        while True:
            counts = measured(count_extensions(projection))
            counts_by_size.append(counts.frame)
            pruned = measured(prune_tails(projection, counts.where(is_watched)))
            if not pruned.rows:
                break
            projection = project_prefixes(pruned.frame)
        watched_count = f"if({is_watched}, basket_count, null) as watched_count"
        return cls(
            union_by_name(*counts_by_size).selectExpr(
                *_NODE_KEY, "basket_count", watched_count
            ),
            basket_sets.baskets,
        )

    def plus(self, basket_sets: BasketSets) -> ItemsetTree:
        """Return a new tree with the counts from ``basket_sets`` added."""
        nodes = aggregate(
            union_by_name(self.nodes, self._walk(basket_sets)),
            _NODE_KEY,
            "sum(basket_count) as basket_count",
            "max(watched_count) as watched_count",
        )
        return ItemsetTree(materialize(nodes), self.baskets + basket_sets.baskets)

    def covers(self, min_support: float) -> bool:
        """Return whether the tree is guaranteed to contain every itemset meeting ``min_support``."""
        return self.nodes.where(
            f"watched_count is null and {self._reaches(min_support)}"
        ).isEmpty()

    def itemsets(self, min_support: float) -> SizedFrame:
        """Return the frequent itemsets as ``(level, itemset, basket_count, support)``.

        The tree must cover ``min_support``; see :meth:`covers`.
        """
        support_expr = f"basket_count / {self.baskets}L as support"
        frequent = self.nodes.where(self._reaches(min_support))
        return measured(
            frequent.selectExpr("level", _ITEMSET_EXPR, "basket_count", support_expr)
        )

    def count_in(self, basket_sets: BasketSets) -> DataFrame:
        """Count itemsets in each group of ``basket_sets``, as ``(level, basket_count, itemset)``.

        Includes all watched and border itemsets that occur in those baskets.
        """
        return self._walk(basket_sets).selectExpr(
            "* except (prefix, member)", _ITEMSET_EXPR
        )

    def _reaches(self, min_support: float) -> str:
        return f"basket_count >= {double_literal(min_support * self.baskets)}"

    def _walk(self, basket_sets: BasketSets) -> DataFrame:
        watched = self.nodes.where("watched_count is not null")
        branches = measured(
            watched.selectExpr(*_NODE_KEY, "watched_count as basket_count")
        )
        projections = [roots(basket_sets.frame)]
        while (pruned := measured(prune_tails(projections[-1], branches))).rows:
            projections.append(project_prefixes(pruned.frame))
        return count_extensions(union_by_name(*projections))
