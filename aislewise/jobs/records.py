"""Store customer data and process erasure requests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.errors import ErasureIncompleteError
from aislewise.functions.sql import aggregate, union_by_name
from aislewise.operators.matching import BOUGHT_MASK_AGG, BITMASK_SLOTS
from aislewise.operators.profiles import PROFILE_KEY, profiles_from_counts
from aislewise.operators.scoring import Scorer
from aislewise.operators.taxonomy import PRODUCT_COLUMNS, Taxonomy
from aislewise.plans.customers import (
    CustomerProfiles,
    customer_ids,
    filter_by_customers,
)
from aislewise.plans.recommender import Recommender
from aislewise.plans.sales import Sales
from aislewise.scaling.joins import lookup_join, lookup_join_distinct
from aislewise.scaling.sized import SizedFrame, local_frame, measure_size, spread
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import SUBCLASS, UNKNOWN, Caps, Mining, Weights
from aislewise.storage.scratch import scratch_scope
from aislewise.storage.tables import Table


class CustomerRecords:
    """The ``profiles``, ``history`` and ``recommendations`` tables in a folder.

    The folder also holds the ``vectors`` and ``taxonomy`` used to build them, which contain no
    customer data, and ``erased_cards``, an append-only suppression list of card ids only. Each of
    the three tables records the length of that list at write time, so after an interrupted
    erasure, the next one can tell which tables are stale.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.profiles = Table(spark, f"{folder}/profiles")
        self.history = Table(spark, f"{folder}/history")
        self.recommendations = Table(spark, f"{folder}/recommendations")
        self.erased_cards = Table(spark, f"{folder}/erased_cards")
        self._vectors = Table(spark, f"{folder}/vectors")
        self._taxonomy = Table(spark, f"{folder}/taxonomy")

    @scratch_scope()
    def build(
        self,
        receipts: DataFrame,
        taxonomy: Taxonomy,
        mining: Mining = Mining(),
        caps: Caps = Caps(),
        weights: Weights = Weights(),
    ) -> None:
        """Rebuild the tables, treating receipts from erased cards as anonymous."""
        erased_ids = self._erased()
        taxonomy = replace(taxonomy, matched_often=True)
        sales = Sales.from_receipts(
            _anonymize_receipts(receipts, erased_ids), taxonomy, store=True
        )
        cap_notes = {name: str(value) for name, value in asdict(caps).items()}
        customers, *_ = run_concurrently(
            self._spark,
            lambda: CustomerProfiles.of(sales, also=[BOUGHT_MASK_AGG]),
            lambda: sales.raw_totals,
            lambda: self._vectors.replace(
                sales.subclass_vectors(mining, weights), notes=cap_notes
            ),
            lambda: self._taxonomy.replace(taxonomy.nodes.frame),
        )
        customers.require_reconciled_with(sales)

        purchases = sales.purchases().select("customer_id", "product_id")
        history = lookup_join_distinct(purchases, taxonomy.products, ["product_id"])
        history = history.select("customer_id", *PRODUCT_COLUMNS)
        recommendations = self._recommend(taxonomy, customers, sales.purchases())
        run_concurrently(
            self._spark,
            lambda: self.profiles.replace(
                customers.profiles(), notes=_erasure_progress(erased_ids)
            ),
            lambda: self.history.replace(history, notes=_erasure_progress(erased_ids)),
            lambda: self.recommendations.replace(
                recommendations, notes=_erasure_progress(erased_ids)
            ),
        )

    @scratch_scope()
    def erase(self, cards: DataFrame) -> None:
        """Erase the given ``customer_id`` values, as if their receipts had always been anonymous.

        Their baskets still contribute to the rules, but the remaining customers are normalized and
        scored without them. No receipts are read. Null, duplicate and unknown cards are ignored,
        and any call completes a previously interrupted erasure.

        Superseded table versions are deleted if they were written through this object. The library
        never deletes files that it did not write in the same run, so if other versions remain, an
        :class:`ErasureIncompleteError` listing them is raised until their owner deletes them.
        """
        matched_profiles = filter_by_customers(
            self.profiles.read(), customer_ids(cards)
        )
        new_ids = customer_ids(_exclude_cards(matched_profiles, self._erased()))
        if new_ids.rows:
            self.erased_cards.append(new_ids.frame)
        erased_ids = self._erased()

        def apply_erasure(table: Table, build_df: Callable[[], DataFrame]) -> None:
            if table.notes() != _erasure_progress(erased_ids):
                table.replace(build_df(), notes=_erasure_progress(erased_ids))
            table.discard_own_history()

        def renormalize_profiles() -> DataFrame:
            counts = self.profiles.read().select(*PROFILE_KEY, "item_count")
            return profiles_from_counts(_exclude_cards(counts, erased_ids))

        run_concurrently(
            self._spark,
            lambda: apply_erasure(self.profiles, renormalize_profiles),
            lambda: apply_erasure(
                self.history, lambda: _exclude_cards(self.history.read(), erased_ids)
            ),
        )
        apply_erasure(self.recommendations, self._rescored)

        tables = self.profiles, self.history, self.recommendations
        if erased_ids.rows and (
            stale_paths := [path for table in tables for path in table.unused_folders()]
        ):
            raise ErasureIncompleteError(
                "the cards are erased from the current tables; delete these replaced versions, "
                f"which another run wrote, to finish: {' '.join(stale_paths)}"
            )

    def summary(self) -> DataFrame:
        """Summarize the stored data per customer; erased cards have zeros and an empty list."""
        spending = self.profiles.read().where(f"level = '{SUBCLASS}'")
        combined_df = union_by_name(
            self._erased().frame.selectExpr("customer_id", "true as listed"),
            spending.select("customer_id", "item_count", "normalized"),
            self.history.read().selectExpr("customer_id", "true as bought"),
        )
        customer_totals = aggregate(
            combined_df,
            ["customer_id"],
            "count(listed) > 0 as is_erased",
            "coalesce(sum(item_count), 0) as item_count",
            "coalesce(sum(normalized), 0) as normalized_sum",
            "count(bought) as history_count",
        )
        ranked_ids_expr = (
            "sort_array(collect_list(struct(rank, string(product_id) as id))).id"
        )
        recommendations = aggregate(
            self.recommendations.read(),
            ["customer_id"],
            f"array_join({ranked_ids_expr}, ',') as product_ids",
            "sum(similarity) as similarity_sum",
        )
        defaults = {"product_ids": "", "similarity_sum": 0.0}
        return customer_totals.join(recommendations, "customer_id", "left").fillna(
            defaults
        )

    def _erased(self) -> SizedFrame:
        if self.erased_cards.exists():
            return measure_size(self.erased_cards.read())
        return SizedFrame(
            local_frame(self._spark, [], "customer_id long"), rows=0, bytes=0
        )

    def _rescored(self) -> DataFrame:
        """Recompute all recommendations from the stored profiles and history, without receipts."""
        taxonomy = Taxonomy.from_nodes(self._taxonomy.read())
        history = self.history.read()
        slots = taxonomy.products.select("product_id", "slot")
        # The spending bitmask only tracks purchases in the first BITMASK_SLOTS slots of a subclass.
        bitmask_purchases = lookup_join(
            history, slots.where(f"slot < {BITMASK_SLOTS}"), ["product_id"]
        )
        counts = self.profiles.read().where(f"level = '{SUBCLASS}'")
        group_cols = ["customer_id", "subclass_id"]
        combined_df = union_by_name(
            counts.selectExpr(
                "customer_id", "category_id as subclass_id", "item_count"
            ),
            bitmask_purchases.select(*group_cols, "slot"),
        )
        combined_df = spread(combined_df, ["customer_id"], combined_df.count())
        spending = aggregate(
            combined_df, group_cols, "sum(item_count) as item_count", BOUGHT_MASK_AGG
        )
        classes = taxonomy.subclasses.select("subclass_id", "class_id")
        spending = lookup_join(spending, classes, ["subclass_id"], "left").fillna(
            UNKNOWN, ["class_id"]
        )
        spending = spending.sortWithinPartitions(*group_cols)
        purchases = lookup_join(history, slots, ["product_id"])
        return self._recommend(
            taxonomy, CustomerProfiles.from_spending(spending), purchases
        )

    def _recommend(
        self, taxonomy: Taxonomy, customers: CustomerProfiles, purchases: DataFrame
    ) -> DataFrame:
        caps = Caps(
            **{name: int(value) for name, value in self._vectors.notes().items()}
        )
        scorer = Scorer.of(self._vectors.read(), taxonomy.counts[SUBCLASS])
        return Recommender(taxonomy, customers, purchases, scorer).recommend_with_names(
            caps
        )


def _erasure_progress(erased_ids: SizedFrame) -> dict[str, str]:
    return {"erased_cards": str(erased_ids.rows)}


def _exclude_cards(df: DataFrame, cards: SizedFrame) -> DataFrame:
    return lookup_join(df, cards, ["customer_id"], "left_anti")


def _anonymize_receipts(receipts: DataFrame, cards: SizedFrame) -> DataFrame:
    erased_ids = cards.select("customer_id", "customer_id as erased_id")
    joined_df = lookup_join(receipts, erased_ids, ["customer_id"], "left")
    return joined_df.withColumn(
        "customer_id", F.nullif("customer_id", "erased_id")
    ).drop("erased_id")
