"""The main job: generate recommendations for all customers from receipts and a catalog."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.recommender import Recommender
from aislewise.plans.sales import Sales
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import Caps, Mining, Weights
from aislewise.storage.scratch import scratch_scope
from aislewise.storage.tables import publish


@scratch_scope()
def publish_recommendations(
    receipts: DataFrame,
    taxonomy: Taxonomy,
    folder: str,
    mining: Mining = Mining(),
    caps: Caps = Caps(),
    weights: Weights = Weights(),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Replace ``<folder>/recommendations`` and return it.

    Everyone is served, or just the ``customer_id`` values in ``targets``. Nothing is written
    unless the profiles reconcile with the receipts, and readers see the previous result until the
    new one is complete. The table's notes record the thresholds. The matched receipts and other
    intermediate results are released when the job ends, whether or not it succeeds.
    """
    sales = Sales.from_receipts(
        receipts, replace(taxonomy, matched_often=True), store=True
    )
    recommender, _ = run_concurrently(
        receipts.sparkSession,
        lambda: Recommender.train(sales, mining, weights),
        lambda: sales.raw_totals,
    )
    target_recommender = recommender if targets is None else recommender.only(targets)
    recommendations, _ = run_concurrently(
        receipts.sparkSession,
        lambda: target_recommender.recommend_with_names(caps),
        lambda: recommender.customers.require_reconciled_with(sales),
    )
    notes = {
        f"{level}_{metric}": str(value)
        for level, thresholds in mining.by_level().items()
        for metric, value in asdict(thresholds).items()
    }
    return publish(recommendations, f"{folder}/recommendations", notes)


def publish_vectors(
    sales: Sales, folder: str, mining: Mining = Mining(), weights: Weights = Weights()
) -> DataFrame:
    """Overwrite ``<folder>/vectors``, the subclass vectors used to score receipts at checkout."""
    return publish(sales.subclass_vectors(mining, weights), f"{folder}/vectors")
