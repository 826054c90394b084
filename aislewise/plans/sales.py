"""Baskets matched against a taxonomy: the shared input for profiles and association rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame

from aislewise.operators.affinity import subclass_vectors
from aislewise.operators.baskets import (
    member_sets_by_level,
    match_baskets,
    match_products,
    member_sets,
    explode_item_names,
    packed_member_sets,
    unpack_items,
)
from aislewise.operators.best_sellers import find_best_sellers
from aislewise.operators.checks import basket_totals
from aislewise.operators.profiles import aggregate_spending
from aislewise.operators.rules import (
    LevelThresholds,
    count_pairs,
    rules_from_counts,
    drop_infrequent_members,
)
from aislewise.operators.taxonomy import Taxonomy
from aislewise.scaling.bypass import deduplicate_by_id
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.limits import broadcast_bytes
from aislewise.scaling.sized import SizedFrame, measured, spread
from aislewise.settings import UNKNOWN, Mining, Weights
from aislewise.sources.tables import as_baskets
from aislewise.storage.files import SharedPath
from aislewise.storage.scratch import materialize

# Up to this many distinct members, the full co-occurrence matrix is small, and an extra pass to
# prune infrequent members costs more than it saves.
_SMALL_MEMBER_COUNT = 256


@dataclass(frozen=True)
class Sales:
    """Item and basket views of the same sales, both with basket columns such as ``customer_id``.

    ``items`` has one row per item, with product_id, slot, subclass_id and class_id.
    ``baskets`` has one row per basket, including empty baskets, with its sets of ids.
    ``raw_sizes`` has the ``customer_id`` and ``basket_size`` of each source basket, as an
    independent baseline for reconciling results derived from the views.
    ``rough_sizes`` is the same before deduplication, for size estimates on unmaterialized items.
    """

    taxonomy: Taxonomy
    items: DataFrame
    make_baskets: Callable[[], DataFrame]
    raw_sizes: DataFrame | None = None
    rough_sizes: DataFrame | None = None

    @classmethod
    def from_receipts(
        cls,
        receipts: DataFrame,
        taxonomy: Taxonomy,
        store: bool = False,
        keep: Sequence[str] = (),
    ) -> Sales:
        """Like :meth:`from_baskets`, but for receipts that may contain duplicates.

        ``keep`` lists additional columns or expressions to pass through.
        """
        raw_baskets = as_baskets(receipts, keep, drop_repeats=False)
        return cls.from_baskets(raw_baskets, taxonomy, store, drop_repeats=True)

    @classmethod
    def around(
        cls,
        receipts: DataFrame,
        taxonomy: Taxonomy,
        split_date: date | str,
        store: bool = False,
    ) -> tuple[Sales, Sales]:
        """Split the sales into those before ``split_date`` and those on or after it.

        ``store`` applies only to the earlier split. Receipts without a purchase timestamp are
        excluded from both.
        """
        cutoff = f"timestamp_ntz '{split_date}'"
        return (
            cls.from_receipts(receipts.where(f"bought_at < {cutoff}"), taxonomy, store),
            cls.from_receipts(receipts.where(f"bought_at >= {cutoff}"), taxonomy),
        )

    @classmethod
    def from_baskets(
        cls,
        baskets: DataFrame,
        taxonomy: Taxonomy,
        store: bool = False,
        drop_repeats: bool = False,
    ) -> Sales:
        """Match baskets ``(basket_id, names, ...)`` against the taxonomy.

        Set ``store`` if the result will be read more than once: names are then matched only once,
        and both views read a compact materialized table of ids.

        ``drop_repeats`` deduplicates the baskets, shuffling only those with a duplicate id. If the
        catalog can be broadcast, baskets are matched without a shuffle. A larger catalog is joined
        to the exploded items, which are stored without regrouping. Only the ids whose sets are
        requested are then grouped by basket again.
        """
        rough = baskets.selectExpr(
            "* except (names)", "array_size(names) as basket_size"
        )
        deduped, sizes = (
            _deduplicate_baskets(baskets, rough) if drop_repeats else (baskets, rough)
        )
        catalog = taxonomy.ids_by_name

        if catalog.fits_broadcast:
            if store:
                return cls._stored(match_baskets(deduped, taxonomy), taxonomy, sizes)
            items = match_products(explode_item_names(deduped), taxonomy)
            return cls(
                taxonomy,
                items,
                lambda: taxonomy.name_index.member_sets(deduped),
                sizes,
                rough,
            )

        hot_keys = find_best_sellers(explode_item_names(baskets), catalog)
        if store:
            matched = match_products(
                explode_item_names(deduped, keep_empty=True), taxonomy, hot_keys
            )
            return cls._stored_items(matched, taxonomy, sizes)
        ungrouped = match_products(
            explode_item_names(baskets, keep_empty=True), taxonomy, hot_keys
        )
        items = match_products(explode_item_names(deduped), taxonomy, hot_keys)
        return cls(taxonomy, items, lambda: member_sets(ungrouped), sizes, rough)

    @classmethod
    def _stored(
        cls, packed: DataFrame, taxonomy: Taxonomy, raw_sizes: DataFrame
    ) -> Sales:
        stored = materialize(packed)
        return cls(
            taxonomy,
            unpack_items(stored),
            lambda: packed_member_sets(stored),
            raw_sizes,
        )

    @classmethod
    def _stored_items(
        cls, matched: DataFrame, taxonomy: Taxonomy, raw_sizes: DataFrame
    ) -> Sales:
        # From here on, pos is only needed to identify empty-basket placeholders, where it is null.
        ids = matched.selectExpr("* except (product, pos)", "nvl2(pos, 0, null) as pos")
        stored = materialize(ids, compact=True)
        items = stored.where("pos is not null").drop("pos")
        return cls(taxonomy, items, lambda: member_sets(stored), raw_sizes)

    @classmethod
    def from_items(
        cls, items: DataFrame, buyers: SizedFrame, taxonomy: Taxonomy
    ) -> Sales:
        """Match and materialize ``(basket_id, product)`` rows, with any number per basket.

        ``buyers`` maps each ``basket_id`` to its ``customer_id``, where known.
        """
        matched = match_products(items, taxonomy).drop("product")
        matched = materialize(
            lookup_join(matched, buyers, ["basket_id"], "left", keys_like=items)
        )
        return cls(taxonomy, matched, lambda: member_sets(matched))

    @cached_property
    def baskets(self) -> DataFrame:
        """The basket view, built lazily so that item-only workloads skip indexing the catalog."""
        return self.make_baskets()

    @cached_property
    def raw_totals(self) -> DataFrame:
        """Control totals for reconciling profiles. Jobs compute them while building profiles."""
        return basket_totals(self.raw_sizes)

    def where(self, condition: str) -> Sales:
        """Filter the sales by a condition on basket-level columns."""
        items = self.items.where(condition)
        sizes = self.rough_sizes
        return Sales(
            self.taxonomy,
            items,
            lambda: self.baskets.where(condition),
            rough_sizes=sizes,
        )

    def spending(self, by: Sequence[str] = (), also: Sequence[str] = ()) -> DataFrame:
        """Apply :func:`aggregate_spending` to these items."""
        return aggregate_spending(self.items, by, also, self.rough_sizes)

    def purchases(self) -> DataFrame:
        """Return the items with both a known product and a known customer."""
        return self.items.where(f"customer_id is not null and product_id != {UNKNOWN}")

    def pair_counts(
        self, thresholds: LevelThresholds, by: Sequence[str] = ()
    ) -> SizedFrame:
        """Return the co-occurrence counts needed to mine rules at the per-level ``thresholds``."""
        itemsets = member_sets_by_level(self.baskets, list(thresholds), by)
        if any(
            self.taxonomy.counts[level] > _SMALL_MEMBER_COUNT for level in thresholds
        ):
            itemsets = drop_infrequent_members(itemsets, thresholds, by)
        return measured(count_pairs(itemsets, by))

    def pair_rules(self, mining: Mining = Mining()) -> DataFrame:
        """Mine class and subclass association rules with a single antecedent."""
        return rules_from_counts(self.pair_counts(mining.by_level()), mining.by_level())

    def subclass_vectors(
        self, mining: Mining = Mining(), weights: Weights = Weights()
    ) -> DataFrame:
        """Build vectors ``(subclass_id, dim_id, tier, weight)`` from the mined rules."""
        return subclass_vectors(self.taxonomy, self.pair_rules(mining), weights)


def _deduplicate_baskets(
    baskets: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the baskets and, independently, the sizes used to reconcile them.

    Small inputs must be repartitioned across the cores anyway; deduplication reuses that shuffle.
    """
    if not _is_underpartitioned(baskets):
        row_count = baskets.count()
        deduped = deduplicate_by_id(baskets, "basket_id", row_count)
        return deduped, spread(sizes, ["basket_id"], row_count).distinct()
    cores = baskets.sparkSession.sparkContext.defaultParallelism
    return baskets.repartition(cores, "basket_id").distinct(), sizes.distinct()


def _is_underpartitioned(df: DataFrame) -> bool:
    """Whether the rows lie in fewer files than there are cores, all within the broadcast limit."""
    spark, files = df.sparkSession, df.inputFiles()
    if not 0 < len(files) < spark.sparkContext.defaultParallelism:
        return False
    return sum(
        SharedPath(spark, unquote(file)).size() for file in files
    ) <= broadcast_bytes(spark)
