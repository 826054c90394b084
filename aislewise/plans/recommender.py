"""Batch recommender that scores customer preference vectors against product vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from aislewise.functions.ranking import order_by_score_desc, top_n
from aislewise.operators.affinity import subclass_vectors
from aislewise.operators.matching import (
    BOUGHT_MASK_AGG,
    CandidateIndex,
    rank_recommendations,
)
from aislewise.operators.profiles import taste_vectors
from aislewise.operators.scoring import CLOSED, Scorer
from aislewise.operators.taxonomy import PRODUCT_COLUMNS, Taxonomy
from aislewise.plans.customers import (
    CustomerProfiles,
    customer_ids,
    filter_by_customers,
)
from aislewise.plans.sales import Sales
from aislewise.scaling.joins import lookup_join, prune_dimension
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import SUBCLASS, TIERS, Caps, Mining, Weights
from aislewise.storage.scratch import materialize


def scorer_from_rules(
    taxonomy: Taxonomy, rules: DataFrame, weights: Weights = Weights()
) -> Scorer:
    return Scorer.of(
        subclass_vectors(taxonomy, rules, weights), taxonomy.counts[SUBCLASS]
    )


@dataclass(frozen=True)
class Recommender:
    """A trained recommender.

    ``purchases`` has one or more rows for each product that a customer has bought.
    ``shelves`` is an optional prebuilt candidate index, which recommenders that differ only in
    their scorer can share.
    """

    taxonomy: Taxonomy
    customers: CustomerProfiles
    purchases: DataFrame
    scorer: Scorer
    shelves: CandidateIndex | None = None

    @classmethod
    def train(
        cls, sales: Sales, mining: Mining = Mining(), weights: Weights = Weights()
    ) -> Recommender:
        """Build customer profiles and mine product vectors; ``sales`` should be materialized."""
        customers, scorer, _ = run_concurrently(
            sales.items.sparkSession,
            lambda: CustomerProfiles.of(sales, also=[BOUGHT_MASK_AGG]),
            lambda: scorer_from_rules(
                sales.taxonomy, sales.pair_rules(mining), weights
            ),
            lambda: sales.taxonomy.products,
        )
        return cls(sales.taxonomy, customers, sales.purchases(), scorer)

    def only(self, targets: DataFrame) -> Recommender:
        """Filter to the active customers in ``targets`` without changing their scores."""
        ids = customer_ids(targets)
        purchases = filter_by_customers(self.purchases, ids)
        return replace(self, customers=self.customers.only(ids), purchases=purchases)

    def scores(self) -> DataFrame:
        """Return ``(customer_id, subclass_id, similarity)`` where cosine similarity is positive."""
        return self.scorer.scores(self.customers.taste_vectors(), "customer_id")

    def recommend(self, caps: Caps = Caps()) -> DataFrame:
        """Return ``(customer_id, rank, product_id, subclass_id, class_id, similarity)``.

        Equivalent to a greedy pass over the ranked catalog that skips products already purchased or
        over a cap. Subclasses nest in classes, so capping level by level gives the same result.
        """
        ranked = self._choose(
            self._shelves(caps.per_subclass), "class_id", caps.per_class
        )
        return ranked.selectExpr(
            "customer_id",
            "rank",
            "product_id",
            "subclass_id",
            "pool as class_id",
            "similarity",
        )

    def recommend_with_names(self, caps: Caps = Caps()) -> DataFrame:
        """Return the output of :meth:`recommend` with product, subclass and class names."""
        ranked = self.recommend(caps).drop("subclass_id", "class_id")
        products = self.taxonomy.products
        if not products.fits_broadcast:
            # Few distinct products are recommended, so the pruned dimension can still be broadcast.
            ranked = materialize(ranked)
            products = prune_dimension(products, ranked.select("product_id"))
        with_names = lookup_join(ranked, products, ["product_id"])
        return with_names.selectExpr(
            "customer_id", "rank", *PRODUCT_COLUMNS, "similarity"
        )

    def reasons(self, caps: Caps = Caps()) -> DataFrame:
        """Split each recommendation's similarity into per-tier ``<tier>_part`` contributions."""
        ranked = self._choose(
            self._shelves(caps.per_subclass), "class_id", caps.per_class, TIERS
        )
        return ranked.selectExpr(
            "customer_id",
            "product_id",
            "similarity",
            *(f"{tier}_part" for tier in TIERS),
        )

    def best(self, n: int) -> DataFrame:
        """Return each customer's top ``n`` unpurchased products, without diversity caps."""
        return self._choose(self._shelves(n), "0L", n).selectExpr(
            "customer_id", "rank", "product_id", "subclass_id", "similarity"
        )

    def audiences(self, n: int) -> DataFrame:
        """For each non-empty subclass, return the top ``n`` customers who never bought from it."""
        preferences = self.customers.taste_vectors().selectExpr(
            "*", f"{CLOSED}L as pick"
        )
        candidates = self.taxonomy.first_products().select(
            "subclass_id", "0L pool", "0L pick"
        )
        return self.scorer.best_vectors(preferences, "customer_id", candidates, n)

    def _shelves(self, depth: int) -> CandidateIndex:
        if self.shelves and self.shelves.depth == depth:
            return self.shelves
        return CandidateIndex.take_stock(
            self.taxonomy, self.customers.spending, self.purchases, depth
        )

    def _choose(
        self, index: CandidateIndex, pool: str, n: int, tiers: Sequence[str] = ()
    ) -> DataFrame:
        """Select each customer's top ``n`` products per ``pool``, a SQL grouping expression.

        At most ``index.depth`` products are selected per subclass. They all come from the top ``n``
        subclasses, ranked by their first unpurchased product.
        """
        spending = self.customers.spending.frame
        picks = index.unbought(spending).selectExpr(
            "*", f"nvl(get(products, 0), {CLOSED}) pick"
        )
        candidates = self.taxonomy.first_products()
        candidates = candidates.select(
            "subclass_id", f"{pool} as pool", "product_id as pick"
        )
        preferences = taste_vectors(picks, self.customers.factors)
        ranked = self.scorer.best_subclasses(
            preferences, "customer_id", candidates, n, tiers
        )
        if index.depth == 1:
            return ranked.withColumnRenamed("pick", "product_id")

        join_keys = ["customer_id", "subclass_id"]
        ranked = ranked.join(
            spending.select(*join_keys, "front_bought"), join_keys, "left"
        )
        products = index.unbought(ranked).selectExpr(
            "*", "explode(products) as product_id"
        )
        order = order_by_score_desc("similarity", "product_id")
        return rank_recommendations(top_n(products, ["customer_id", "pool"], order, n))
