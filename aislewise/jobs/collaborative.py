"""Jobs for collaborative filtering: model training, batch scoring and holdout evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from aislewise.operators import collaborative
from aislewise.operators.collaborative import CustomerPurchases
from aislewise.operators.evaluation import compare_recommendation_hits
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.sales import Sales
from aislewise.scaling.sized import SizedFrame, measure_size
from aislewise.sources.tables import as_baskets
from aislewise.storage.scratch import materialize, scratch_scope
from aislewise.storage.tables import Table, publish


@scratch_scope()
def train_and_publish(
    receipts: DataFrame,
    taxonomy: Taxonomy,
    folder: str,
    split_day: date | str,
    list_length: int = 5,
    seed: int = 1,
    leaders: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Train on purchases before ``split_day`` and return recommendations and an evaluation report.

    Overwrites three tables in ``folder``: ``collaborative_model``, its recommendations in
    ``collaborative_lists``, and ``collaborative_report``. The report counts recommended products
    bought on or after ``split_day``, against a baseline of each customer's unpurchased best
    sellers. Receipts without a customer id or purchase timestamp are excluded.
    """
    split_ts = f"timestamp_ntz '{split_day}'"
    taxonomy = taxonomy.stored()
    history_df = _build_purchase_history(
        receipts.where(f"bought_at < {split_ts}"), taxonomy
    )
    model_df, purchases = collaborative.train(history_df, leaders, seed)
    metadata = {
        "split_day": str(split_day),
        "seed": str(seed),
        "leaders": str(purchases.leaders),
    }
    model = measure_size(publish(model_df, f"{folder}/collaborative_model", metadata))

    recommendations_df = _publish_recommendations(model, purchases, folder, list_length)
    baseline_df = collaborative.recommend(model, purchases, list_length, personal=False)
    holdout_df = _extract_purchases(
        receipts.where(f"bought_at >= {split_ts}"), taxonomy
    )
    report_df = compare_recommendation_hits(
        {"model": recommendations_df, "best_sellers": baseline_df}, holdout_df
    )
    return recommendations_df, publish(
        report_df, f"{folder}/collaborative_report", metadata
    )


@scratch_scope()
def refresh_lists(
    receipts: DataFrame, taxonomy: Taxonomy, folder: str, list_length: int = 5
) -> DataFrame:
    """Score ``receipts`` with the saved model and overwrite the recommendations, without retraining.

    New customers are also scored. ``taxonomy`` must preserve the ids the model was trained on.
    """
    model_table = Table(receipts.sparkSession, f"{folder}/collaborative_model")
    model = measure_size(model_table.read())
    history_df = _build_purchase_history(receipts, taxonomy.stored())
    purchases = CustomerPurchases.of(
        history_df, model, int(model_table.notes()["leaders"])
    )
    return _publish_recommendations(model, purchases, folder, list_length)


def _publish_recommendations(
    model: SizedFrame, purchases: CustomerPurchases, folder: str, list_length: int
) -> DataFrame:
    recommendations_df = collaborative.recommend(model, purchases, list_length)
    return publish(recommendations_df, f"{folder}/collaborative_lists")


def _build_purchase_history(receipts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    return materialize(_extract_purchases(receipts, taxonomy).distinct())


def _extract_purchases(receipts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the customer, product and subclass ids of each purchase.

    Purchase frequency is not used, so receipts do not need to be deduplicated.
    """
    sales = Sales.from_baskets(as_baskets(receipts, drop_repeats=False), taxonomy)
    return sales.purchases().select("customer_id", "product_id", "subclass_id")
