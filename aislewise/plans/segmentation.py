"""Customer segmentation: features, centroids and a model that can be saved and applied later."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import kmeans
from aislewise.operators.points import Points
from aislewise.operators.profiles import normalize, spending_shares
from aislewise.operators.segments import class_features, silhouettes
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.customers import CustomerProfiles
from aislewise.scaling.sized import SizedFrame, local_frame, measured
from aislewise.settings import CLASS, Clustering
from aislewise.storage.tables import Table

_MODEL_SCHEMA = (
    "centres array<array<double>>, class_factors map<long, double>, feature_cap double"
)


def customer_points(
    customers: CustomerProfiles, taxonomy: Taxonomy, cap: float
) -> Points:
    """Build each customer's capped class features, materialized for the k-means iterations."""
    num_classes = taxonomy.counts[CLASS]
    return Points.store(
        class_features(customers.profiles([CLASS]), num_classes, cap), num_classes
    )


@dataclass(frozen=True)
class SegmentModel:
    """The centroids and feature scaling parameters needed to assign customers to segments."""

    centres: np.ndarray
    class_factors: dict[int, float]
    feature_cap: float

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model as a single-row table, so that it is replaced atomically."""
        row = (self.centres.tolist(), self.class_factors, self.feature_cap)
        Table(spark, location).replace(local_frame(spark, [row], _MODEL_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> SegmentModel:
        [row] = Table(spark, location).read().collect()
        centres = np.array(row.centres) if row.centres else np.empty((0, 0))
        return cls(centres, row.class_factors, row.feature_cap)

    def place(self, spending: DataFrame) -> DataFrame:
        """Assign the customers in ``spending`` to segments, scaling their shares as in training."""
        factors = local_frame(
            spending.sparkSession,
            [(CLASS, *entry) for entry in self.class_factors.items()],
            "level string, category_id long, factor double",
        )
        profiles = normalize(
            spending_shares(spending, [CLASS]), measured(factors.coalesce(1))
        )
        features = class_features(profiles, self.centres.shape[1], self.feature_cap)
        return kmeans.assign(features, self.centres)


@dataclass(frozen=True)
class Segmentation:
    """The result of k-means clustering on customer profiles."""

    customers: CustomerProfiles
    points: Points
    centres: np.ndarray
    clustering: Clustering

    @classmethod
    def train(
        cls,
        customers: CustomerProfiles,
        taxonomy: Taxonomy,
        clustering: Clustering = Clustering(),
        fixed_start: bool = False,
    ) -> Segmentation:
        """Fit k-means; ``fixed_start`` makes the result independent of seed and partitioning."""
        points = customer_points(customers, taxonomy, clustering.feature_cap)
        fit = kmeans.fit_from_first if fixed_start else kmeans.fit
        return cls(customers, points, fit(points, clustering), clustering)

    def members(self) -> DataFrame:
        """Return cluster assignments as ``(customer_id, features, sq_distance, cluster_id)``."""
        return kmeans.assign(self.points.frame, self.centres)

    def assignments(self) -> DataFrame:
        return self.members().selectExpr("customer_id", "cluster_id", "sq_distance")

    def labels(self) -> SizedFrame:
        return measured(self.members().selectExpr("customer_id", "cluster_id"))

    def silhouettes(self) -> DataFrame:
        [sums] = kmeans.cluster_sums(self.points, [self.centres])
        return silhouettes(self.members(), self.centres, sums)

    def model(self) -> SegmentModel:
        factors = self.customers.factors.frame.where(f"level = '{CLASS}'")
        class_factors = dict(factors.select("category_id", "factor").collect())
        return SegmentModel(self.centres, class_factors, self.clustering.feature_cap)
