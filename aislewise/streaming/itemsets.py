"""Maintain exact frequent itemsets and association rules of any length over a receipt stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.itemset_tree import BasketSets, ItemsetTree
from aislewise.operators.itemsets import rules_from_itemsets
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.sales import Sales
from aislewise.settings import Thresholds
from aislewise.storage.scratch import scratch_scope
from aislewise.storage.tables import Batch, KeyedTable, Table
from aislewise.streaming.receipts import ReceiptJob

# Track itemsets down to this fraction of the minimum support so few untracked ones become frequent.
_WATCHED_SUPPORT_RATIO = 0.8
# Floor for the lowered threshold, since a few large baskets can share a huge number of itemsets.
_MIN_WATCHED_COUNT = 20


class ItemsetStream(ReceiptJob):
    """Publishes the class and subclass ``itemsets`` and ``itemset_rules`` of all receipts so far.

    Each batch updates the counts in ``itemset_tree`` without reading earlier baskets. The tree is
    rebuilt only when an untracked itemset becomes frequent. A rebuild mines the stored ``basket_sets``
    rather than the receipts, and records the basket count as ``searched_baskets`` in the tree's
    metadata. Thresholds can therefore change between runs and take effect from the next batch.

    With very few baskets, every subset of a basket is frequent. A running stream therefore waits
    for ``warm_up`` baskets before publishing, whereas :meth:`catch_up` always publishes a result.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        taxonomy: Taxonomy,
        thresholds: Thresholds = Thresholds(),
        warm_up: int = 1000,
    ) -> None:
        super().__init__(spark, output_dir, taxonomy)
        self.thresholds = thresholds
        self.warm_up = warm_up
        self.basket_sets = KeyedTable(
            spark,
            f"{output_dir}/basket_sets",
            ["level", "members"],
            ["sum(weight) as weight"],
        )
        self.tree = Table(spark, f"{output_dir}/itemset_tree")
        self.itemsets = Table(spark, f"{output_dir}/itemsets")
        self.rules = Table(spark, f"{output_dir}/itemset_rules")

    def add(self, sales: Sales, batch: Batch) -> None:
        batch_sets = BasketSets.of(sales.baskets)
        metadata = {
            "baskets": str(_get_basket_count(self.basket_sets) + batch_sets.baskets)
        }
        self.basket_sets.upsert(batch_sets.frame, batch, metadata)
        if self.tree.exists():
            self._count(batch_sets, batch)
        if self.tree.exists() or _get_basket_count(self.basket_sets) >= self.warm_up:
            self._publish(batch)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then publish up-to-date itemsets and rules."""
        super().catch_up(stream)
        for latest_batch in self.basket_sets.batches():
            with scratch_scope():
                self._publish(latest_batch)

    def _count(self, batch_sets: BasketSets, batch: Batch) -> None:
        """Add the batch's counts to the tree, unless the result could miss a frequent itemset."""
        if self.tree.has(batch):
            return
        tree = self._stored_tree().plus(batch_sets)
        if tree.covers(self.thresholds.support):
            self._store(tree, batch, self.tree.notes()["searched_baskets"])

    def _search(self, batch: Batch) -> None:
        history = BasketSets(
            self.basket_sets.unmerged(), _get_basket_count(self.basket_sets)
        )
        min_count = self.thresholds.support * history.baskets
        tree = ItemsetTree.search(
            history,
            min(min_count, max(_WATCHED_SUPPORT_RATIO * min_count, _MIN_WATCHED_COUNT)),
        )
        self._store(tree, batch, str(tree.baskets))

    def _store(self, tree: ItemsetTree, batch: Batch, searched_baskets: str) -> None:
        """Save the tree with its minimum support, as a run with a lower one may resume the batch."""
        metadata = {
            "baskets": str(tree.baskets),
            "support": str(self.thresholds.support),
        }
        self.tree.replace(
            tree.nodes, batch, metadata | {"searched_baskets": searched_baskets}
        )

    def _publish(self, batch: Batch) -> None:
        if self.rules.has(batch):
            return
        if not self.tree.has(batch):
            self._search(batch)
        itemsets = self._stored_tree().itemsets(float(self.tree.notes()["support"]))
        self.itemsets.replace(itemsets.frame, batch)
        self.rules.replace(
            rules_from_itemsets(itemsets, self.thresholds.confidence), batch
        )

    def _stored_tree(self) -> ItemsetTree:
        return ItemsetTree(self.tree.read(), _get_basket_count(self.tree))


def _get_basket_count(table: Table) -> int:
    return int(table.notes().get("baskets", 0))
