"""Streaming customer segmentation that updates centroids as customer profiles change."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.dense import matrix_literal
from aislewise.functions.sql import aggregate, double_literal
from aislewise.operators import kmeans
from aislewise.operators.points import Points, densify
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.customers import filter_by_customers
from aislewise.plans.sales import Sales
from aislewise.scaling.sized import SizedFrame, local_frame, measured
from aislewise.settings import CLASS, UNKNOWN, Clustering
from aislewise.storage.tables import Batch, KeyedTable, Table
from aislewise.streaming.receipts import ReceiptJob

_MATRIX_TYPE = "array<array<double>>"
_TOTALS_SCHEMA = f"shares array<double>, sizes array<double>, sums {_MATRIX_TYPE}, poles {_MATRIX_TYPE}"
_VISIT_TYPE = "struct<batch: long, counts: array<double>, features: array<double>, cluster_id: long>"


@dataclass(frozen=True)
class SegmentTotals:
    """Running totals over all customers, used to derive scaling factors and centroids.

    ``shares`` sums the customers' class shares, with the unknown class last. ``sizes`` and ``sums``
    hold each segment's member count and feature sums. ``poles`` holds the centroids used to assign
    the latest batch of customers.
    """

    shares: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    poles: np.ndarray

    @classmethod
    def empty(cls, num_features: int) -> SegmentTotals:
        return cls(
            np.zeros(num_features + 1),
            np.zeros(0),
            np.zeros((0, num_features)),
            np.zeros((0, num_features)),
        )

    def factors(self) -> np.ndarray:
        known_shares = self.shares[:-1]
        return np.divide(
            self.shares.sum(),
            known_shares,
            out=np.ones_like(known_shares),
            where=known_shares > 0,
        )

    def centres(self) -> np.ndarray:
        return kmeans.compute_centroids(self.sums, self.sizes, otherwise=self.poles)

    def after_departure_of(self, customers_df: DataFrame) -> SegmentTotals:
        """Update the customers' class shares and remove the customers from their previous segments."""
        new_shares_sql = _class_shares_sql("counts")
        old_shares_sql = f"nvl({_class_shares_sql('before.counts')}, array())"
        exploded_df = customers_df.selectExpr(
            "before.*",
            f"posexplode(zip_with({new_shares_sql}, {old_shares_sql}, (a, b) -> a - nvl(b, 0))) as (place, change)",
        )
        deltas_df = aggregate(
            exploded_df,
            ["cluster_id", "place"],
            "sum(change)",
            "sum(get(features, place))",
            "count(*)",
        )
        shares = self.shares.copy()
        sizes = self.sizes.copy()
        sums = self.sums.copy()
        for (
            cluster_id,
            class_index,
            share_delta,
            feature_sum,
            count,
        ) in deltas_df.collect():
            shares[class_index] += share_delta
            if cluster_id is not None and class_index == 0:
                sizes[cluster_id] -= count
            if feature_sum is not None:
                sums[cluster_id, class_index] -= feature_sum
        return SegmentTotals(shares, sizes, sums, poles=self.centres())

    def after_arrival_of(self, points: Points, clustering: Clustering) -> SegmentTotals:
        """Add the points to the totals by running k-means with all other assignments fixed."""
        centroids = self.poles
        if len(centroids) < clustering.clusters:
            centroids = kmeans.init_kmeans_parallel(
                points, clustering.clusters, clustering.seed, centroids
            )
        padding = (0, len(centroids) - len(self.poles))
        sizes = np.pad(self.sizes, padding)
        sums = np.pad(self.sums, (padding, (0, 0)))
        for _ in range(clustering.iterations):
            [batch_sums] = kmeans.cluster_sums(points, [centroids])
            updated_totals = replace(
                self,
                sizes=sizes + batch_sums.counts,
                sums=sums + batch_sums.vectors,
                poles=centroids,
            )
            if kmeans.has_converged(centroids, updated_totals.centres()):
                break
            centroids = updated_totals.centres()
        return updated_totals


class SegmentStream(ReceiptJob):
    """Incremental k-means whose cost per batch scales with the number of customers in the batch.

    ``members`` stores each customer's class counts, plus their features and segment as of their
    latest visit. Each batch subtracts its customers' old profiles from the running ``totals`` and
    adds the new ones, so every customer is counted exactly once and no others are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        taxonomy: Taxonomy,
        clustering: Clustering = Clustering(),
    ) -> None:
        super().__init__(spark, base_dir, taxonomy)
        self.clustering = clustering
        self.width = taxonomy.counts[CLASS]
        self.members = KeyedTable(
            spark, f"{base_dir}/members", ["customer_id"], ["max(visit) visit"]
        )
        self._totals = Table(spark, f"{base_dir}/totals")

    def add(self, sales: Sales, batch: Batch) -> None:
        if self.members.has(batch):
            return
        customers, totals = self._shoppers(sales), self.totals()
        # Commit the totals first, because updating them requires the members table before the upsert.
        if customers.rows and not self._totals.has(batch):
            totals = totals.after_departure_of(customers.frame)
            points = Points(
                self._with_features(customers.frame, totals), customers.rows, self.width
            )
            totals = totals.after_arrival_of(points, self.clustering)
            row = [field.tolist() for field in astuple(totals)]
            self._totals.replace(local_frame(self.spark, [row], _TOTALS_SCHEMA), batch)
        assigned_df = kmeans.assign(
            self._with_features(customers.frame, totals), totals.poles
        )
        visit_sql = f"cast(({batch.number}, counts, features, cluster_id) as {_VISIT_TYPE}) as visit"
        self.members.upsert(assigned_df.selectExpr("customer_id", visit_sql), batch)

    def totals(self) -> SegmentTotals:
        if not self._totals.exists():
            return SegmentTotals.empty(self.width)
        return SegmentTotals(*map(np.array, self._totals.read().first()))

    def assignments(self) -> DataFrame:
        """Return ``(customer_id, cluster_id, sq_distance)`` using the current factors and centroids."""
        totals = self.totals()
        counts_df = self.members.read().select("customer_id", "visit.counts")
        features_df = self._with_features(counts_df, totals)
        assigned_df = kmeans.assign(features_df, totals.centres())
        return assigned_df.select("customer_id", "cluster_id", "sq_distance")

    def _shoppers(self, sales: Sales) -> SizedFrame:
        """Return ``(customer_id, counts, before)``: cumulative class counts and any previous visit."""
        items_df = sales.items.where("customer_id is not null")
        batch_counts = aggregate(
            items_df, ["customer_id", "class_id"], "double(count(*)) as n"
        )
        class_index_sql = f"if(class_id = {UNKNOWN}, {self.width}, class_id)"
        batch_counts = measured(
            densify(batch_counts, class_index_sql, "n", self.width + 1)
        )
        if self.members.exists():
            returning_df = filter_by_customers(self.members.read(), batch_counts)
            visits_df = batch_counts.frame.join(returning_df, "customer_id", "left")
        else:
            visits_df = batch_counts.frame.selectExpr(
                "*", f"cast(null as {_VISIT_TYPE}) as visit"
            )
        counts_sql = (
            "nvl(zip_with(features, visit.counts, (a, b) -> a + b), features) as counts"
        )
        return measured(
            visits_df.selectExpr("customer_id", counts_sql, "visit as before")
        )

    def _with_features(
        self, customers_df: DataFrame, totals: SegmentTotals
    ) -> DataFrame:
        shares_sql = f"slice({_class_shares_sql('counts')}, 1, {self.width})"
        factors_sql = f"{matrix_literal(totals.factors()[None])}[0]"
        capped_sql = (
            f"least(share * factor, {double_literal(self.clustering.feature_cap)})"
        )
        features_sql = f"zip_with({shares_sql}, {factors_sql}, (share, factor) -> {capped_sql}) as features"
        return customers_df.selectExpr("customer_id", "counts", features_sql)


def _class_shares_sql(counts_col: str) -> str:
    return f"aggregate({counts_col}, 0D, (sum, n) -> sum + n, sum -> transform({counts_col}, n -> n / sum))"
