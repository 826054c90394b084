"""Train a segmentation model and use the saved model to assign new customers to segments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.plans.customers import CustomerProfiles
from aislewise.plans.sales import Sales
from aislewise.plans.segmentation import Segmentation, SegmentModel
from aislewise.settings import Clustering
from aislewise.storage.tables import Table, publish


def publish_segments(
    sales: Sales,
    folder: str,
    clustering: Clustering = Clustering(),
    fixed_start: bool = False,
) -> DataFrame:
    """Save the centroids to ``<folder>/model``, then publish and return ``<folder>/segments``."""
    segmentation = Segmentation.train(
        CustomerProfiles.of(sales), sales.taxonomy, clustering, fixed_start
    )
    segmentation.model().save(sales.items.sparkSession, f"{folder}/model")
    return publish(segmentation.assignments(), f"{folder}/segments")


def assign_new_customers(sales: Sales, folder: str) -> DataFrame:
    """Assign segments to customers in ``sales`` that the model in ``folder`` was not trained on."""
    spark = sales.items.sparkSession
    training_ids = Table(spark, f"{folder}/segments").read().select("customer_id")
    new_customer_spending = sales.spending().join(
        training_ids, "customer_id", "left_anti"
    )
    assignments = SegmentModel.load(spark, f"{folder}/model").place(
        new_customer_spending
    )
    return assignments.where("cluster_id is not null").select(
        "customer_id", "cluster_id", "sq_distance"
    )
