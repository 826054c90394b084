"""Streaming jobs that respond to each incoming event once, using previously published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.sql import aggregate
from aislewise.operators.insight import resolve_customers
from aislewise.operators.scoring import CLOSED, Scorer
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.sales import Sales
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import measured
from aislewise.settings import SUBCLASS
from aislewise.storage.tables import Batch, Table
from aislewise.streaming.job import StreamJob
from aislewise.streaming.receipts import ReceiptJob


class CheckoutStream(ReceiptJob):
    """Appends the subclass to print on each receipt's coupon to ``suggestions``.

    Selects the most similar subclass that has products and is not already on the receipt.
    ``vectors_df`` holds the stored subclass vectors ``(subclass_id, dim_id, tier, weight)``.
    """

    keeps_counts = False

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        taxonomy: Taxonomy,
        vectors_df: DataFrame,
    ) -> None:
        super().__init__(spark, base_dir, taxonomy)
        self.scorer = Scorer.of(vectors_df, taxonomy.counts[SUBCLASS])
        first_products_df = self.taxonomy.first_products().frame
        self.options = measured(
            first_products_df.selectExpr("subclass_id", "0L pool", "subclass_id pick")
        )
        self.suggestions = Table(spark, f"{base_dir}/suggestions")

    def add(self, sales: Sales, batch: Batch) -> None:
        items_df = sales.items.selectExpr(
            "basket_id as receipt_id", "subclass_id as dim_id"
        )
        counts_df = aggregate(
            items_df, items_df.columns, "count(*) as weight", f"{CLOSED}L as pick"
        )
        suggestions_df = self.scorer.best_subclasses(
            counts_df, "receipt_id", self.options, 1
        )
        self.suggestions.append(
            suggestions_df.select("receipt_id", "subclass_id", "similarity"), batch
        )


class RequestStream(StreamJob):
    """Appends the published recommendations for each request's customer to ``answers``.

    ``active_customers_df`` lists every customer with a profile, with or without recommendations.
    Requests for other customers get a fallback customer's list and are flagged with ``is_fallback``.
    """

    identity = "request_id"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        recommendations: DataFrame,
        active_customers_df: DataFrame,
    ) -> None:
        super().__init__(spark, base_dir)
        self.lists = recommendations.select(
            "customer_id", "rank", "product_id", "similarity"
        )
        self.active = measured(active_customers_df.select("customer_id"))
        self.answers = Table(spark, f"{base_dir}/answers")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        requests_df = batch_df.select("request_id", "customer_id")
        resolved_requests = measured(resolve_customers(requests_df, self.active))
        # Scan the published table for the requested customers without shuffling it. Keep the requests
        # on the streamed side of the second join to avoid skew from frequently requested customers.
        matched_df = lookup_join(
            self.lists,
            resolved_requests.distinct("customer_id"),
            ["customer_id"],
            "left_semi",
        )
        responses_df = lookup_join(
            resolved_requests.frame, measured(matched_df), ["customer_id"]
        ).selectExpr(
            "request_id",
            "customer_id",
            "is_fallback",
            "rank",
            "product_id",
            "similarity",
        )
        self.answers.append(responses_df, batch)
