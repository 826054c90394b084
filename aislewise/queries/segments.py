"""Customer segmentation queries using k-means on class-level profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.segments import assign_new_customers, publish_segments
from aislewise.operators import kmeans, segments
from aislewise.plans.customers import CustomerProfiles
from aislewise.plans.sales import Sales
from aislewise.plans.segmentation import Segmentation, customer_points
from aislewise.queries.inputs import Inputs
from aislewise.scaling.sized import measured
from aislewise.settings import CLASS, Clustering
from aislewise.storage.scratch import new_folder

CLUSTERING = Clustering()
MOST_CLUSTERS = 20
FAVOURITES = 100
TRAINING_END_DAY = "2025-06-01"


def _train_deterministic_segments(sales: Sales) -> Segmentation:
    return Segmentation.train(
        CustomerProfiles.of(sales), sales.taxonomy, CLUSTERING, fixed_start=True
    )


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized spend per customer and class, capped at 5 and defaulting to 0."""
    inputs = Inputs(spark, data_dir)
    profiles = CustomerProfiles.of(inputs.sales()).profiles([CLASS])
    num_classes = inputs.taxonomy.counts[CLASS]
    return segments.feature_rows(
        segments.class_features(profiles, num_classes, CLUSTERING.feature_cap)
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train seven segments with seeded initialization and save the centroids and assignments."""
    return publish_segments(
        Inputs(spark, data_dir).sales(), new_folder(spark), CLUSTERING
    )


def cluster_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost for k from 1 to 20, for choosing k by the elbow method."""
    inputs = Inputs(spark, data_dir)
    points = customer_points(
        CustomerProfiles.of(inputs.sales()), inputs.taxonomy, CLUSTERING.feature_cap
    )
    return kmeans.elbow_curve(points, MOST_CLUSTERS, CLUSTERING)


def cluster_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic segments, using the first seven customers as initial centroids."""
    return _train_deterministic_segments(Inputs(spark, data_dir).sales()).assignments()


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deterministic segment's size, with its buyer count and mean feature per class."""
    inputs = Inputs(spark, data_dir)
    members = _train_deterministic_segments(inputs.sales()).members()
    return segments.describe_segments(members, inputs.taxonomy.classes)


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deterministic segment's mean silhouette score over all of its members."""
    return _train_deterministic_segments(Inputs(spark, data_dir).sales()).silhouettes()


def segment_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products by buyer count for each deterministic segment."""
    sales = Inputs(spark, data_dir).sales(store=True)
    labels = _train_deterministic_segments(sales).labels()
    top_products = segments.top_products_by_segment(
        labels, sales.purchases(), FAVOURITES
    )
    return top_products.drop("subclass_id", "class_id")


def recommend_within_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations restricted to the top products of each customer's segment."""
    recommender = Inputs(spark, data_dir).recommender()
    labels = Segmentation.train(
        recommender.customers, recommender.taxonomy, CLUSTERING, fixed_start=True
    ).labels()
    purchases = recommender.purchases
    top_products = measured(
        segments.top_products_by_segment(labels, purchases, FAVOURITES)
    )
    return segments.recommend_from_segments(
        recommender.scores(), labels, top_products, purchases
    )


def segment_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train segments on receipts before June, then assign new customers with the saved model."""
    training_sales, later_sales = Inputs(spark, data_dir).sales_around(TRAINING_END_DAY)
    model_dir = new_folder(spark)
    training_assignments = publish_segments(training_sales, model_dir, CLUSTERING)
    new_assignments = assign_new_customers(later_sales, model_dir)
    return training_assignments.selectExpr(
        "customer_id", "false as is_new", "cluster_id"
    ).union(new_assignments.selectExpr("customer_id", "true", "cluster_id"))
