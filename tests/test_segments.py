"""Tests comparing k-means without fixed initial centres to a NumPy baseline on the same features."""

import json

import numpy as np
import pytest

from aislewise.jobs.segments import publish_segments
from aislewise.operators import kmeans
from aislewise.operators.points import Points
from aislewise.operators.profiles import aggregate_spending
from aislewise.plans.segmentation import SegmentModel
from aislewise.queries.inputs import Inputs
from aislewise.queries.inputs_sql import from_receipts
from aislewise.queries.segments import cluster_elbow
from aislewise.queries.streams import stream_segment_updates
from aislewise.scaling.sized import local_frame
from aislewise.settings import Clustering
from tests.shops import NEW_YEAR, write_tables
from tests.support import assert_frames_equal, rows

UNFIXED_INIT_QUERIES = (
    "cluster_customers",
    "cluster_elbow",
    "segment_new_customers",
    "stream_segment_updates",
)
DATASETS = ("awkward", "sf0.01")
EARLIER = "bought_at < '2025-06-01'"
LATER = "bought_at >= '2025-06-01'"


@pytest.fixture(scope="module", autouse=True)
def start_queries(runner):
    for query_name in UNFIXED_INIT_QUERIES:
        for dataset in (*DATASETS, "empty", "uncatalogued"):
            runner.start(query_name, dataset)


def get_feature_matrix(runner, dataset, period_filter="true", scaling_filter="true"):
    query = f"""{from_receipts(period_filter)}
        SELECT customer_id, category_id, least(share * coalesce(factor, 1), 5) AS feature
        FROM shares LEFT JOIN ({from_receipts(scaling_filter)} FROM factors) USING (level, category_id)
        WHERE level = 'class'"""
    pivoted_pdf = runner.sql(query, dataset).pivot(
        index="customer_id", columns="category_id"
    )
    return pivoted_pdf["feature"].reindex(columns=range(50)).fillna(0)


def compute_squared_distances(points, centres):
    return np.square(np.asarray(points)[:, None] - np.asarray(centres)).sum(axis=2)


def compute_baseline_kmeans_cost(points, k):
    centres = points[:k].copy()
    for _ in range(20):
        labels = compute_squared_distances(points, centres).round(9).argmin(axis=1)
        for label in set(labels):
            centres[label] = points[labels == label].mean(axis=0)
    return compute_squared_distances(points, centres).min(axis=1).sum()


def assert_good_segments(features, labels) -> float:
    centres = features.groupby(labels).mean()
    sq_distances = compute_squared_distances(features, centres)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), centres.index.get_indexer(labels[features.index])
    ]
    assert sorted(labels.index) == sorted(features.index) and set(labels) <= set(
        range(7)
    )
    assert assigned_sq_distances.sum() <= 1.3 * compute_baseline_kmeans_cost(
        features.to_numpy(), 7
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.9
    return assigned_sq_distances.sum()


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", ["cluster_customers", "stream_segment_updates"])
def test_clustering_cost_is_comparable_to_fixed_init_baseline(runner, name, data):
    segments_pdf = runner.result(name, data).set_index("customer_id")
    cost = assert_good_segments(
        get_feature_matrix(runner, data), segments_pdf.cluster_id
    )
    assert 0.999999 * cost <= segments_pdf.sq_distance.sum() <= 1.1 * cost


@pytest.mark.parametrize("data", DATASETS)
def test_elbow_curve_wssse_matches_reported_centres(runner, data):
    points = get_feature_matrix(runner, data).to_numpy()
    curve_pdf = runner.result("cluster_elbow", data)
    assert list(curve_pdf.k) == list(range(1, 21))
    total_sum_of_squares = points.var(axis=0).sum() * len(points)
    assert (
        curve_pdf.wssse.max()
        == curve_pdf.wssse[0]
        == pytest.approx(total_sum_of_squares)
    )
    for k, wssse, centres_json in curve_pdf.itertuples(index=False):
        centres = np.array(json.loads(centres_json))
        assert len(centres) <= k and wssse <= 1.3 * compute_baseline_kmeans_cost(
            points, k
        )
        min_sq_distances = compute_squared_distances(
            points[:, : centres.shape[1]], centres
        ).min(axis=1)
        assert wssse == pytest.approx(min_sq_distances.sum())


@pytest.mark.parametrize("data", DATASETS)
def test_new_customers_are_assigned_to_nearest_trained_segment(runner, data):
    segments_pdf = runner.result("segment_new_customers", data).set_index("customer_id")
    train_labels = segments_pdf.cluster_id[~segments_pdf.is_new]
    new_labels = segments_pdf.cluster_id[segments_pdf.is_new]
    train_features = get_feature_matrix(runner, data, EARLIER, EARLIER)
    new_features = get_feature_matrix(runner, data, LATER, EARLIER).drop(
        train_features.index, errors="ignore"
    )
    assert_good_segments(train_features, train_labels)
    assert len(new_labels) > 0 and sorted(new_labels.index) == sorted(
        new_features.index
    )

    centres = train_features.groupby(train_labels).mean()
    assigned_sq_distances = np.square(
        new_features.to_numpy() - centres.loc[new_labels[new_features.index]].to_numpy()
    ).sum(axis=1)
    assert np.all(
        assigned_sq_distances
        <= 1.05 * compute_squared_distances(new_features, centres).min(axis=1)
    )


@pytest.mark.parametrize("name", UNFIXED_INIT_QUERIES)
def test_handles_empty_and_uncatalogued_datasets(runner, name):
    assert runner.result(name, "empty").empty
    assert not runner.result(name, "uncatalogued").empty


@pytest.mark.parametrize("fit", [kmeans.fit, kmeans.fit_from_first])
def test_recovers_synthetic_clusters(any_scale, fit):
    noise = np.random.default_rng(1).normal(0, 0.1, (90, 3))
    points = [(n, (5 * np.eye(3)[n % 3] + noise[n]).tolist()) for n in range(90)]
    features_df = local_frame(
        any_scale, points, "customer_id long, features array<double>"
    )
    centres = fit(Points.store(features_df, 3), Clustering(3))
    labels = rows(kmeans.assign(features_df, centres), "customer_id", "cluster_id")
    assert (
        len({(n % 3, label) for n, label in labels})
        == len({label for _, label in labels})
        == 3
    )


@pytest.mark.parametrize("clusters", [1, 4])
def test_saved_model_reproduces_training_assignments(
    spark, data_dirs, tmp_path, clusters
):
    sales = Inputs(spark, data_dirs["awkward"]).sales()
    segments_df = publish_segments(sales, str(tmp_path), Clustering(clusters, seed=5))
    model = SegmentModel.load(spark, str(tmp_path / "model"))
    assert len(model.centres) == clusters
    assert_frames_equal(
        model.place(aggregate_spending(sales.items)).select(*segments_df.columns),
        segments_df,
    )


def test_four_outliers_among_60000_customers_form_singleton_clusters(spark, tmp_path):
    catalog = [(n, f"p{n}, C{n}") for n in range(7)]
    receipts = [
        (n, n, 1, None, NEW_YEAR, [f"p{n if n < 7 else n % 3}"]) for n in range(60_000)
    ]
    write_tables(tmp_path, {"catalog_lines": catalog, "receipts": receipts})
    wssse_by_k = dict(rows(cluster_elbow(spark, str(tmp_path)), "k", "wssse"))
    assert wssse_by_k[6] > 1 and all(wssse_by_k[k] < 1e-9 for k in range(7, 21))

    cluster_by_customer = dict(
        rows(stream_segment_updates(spark, str(tmp_path)), "customer_id", "cluster_id")
    )
    assert len({cluster_by_customer[n] for n in range(7)}) == 7


def test_elbow_curve_matches_between_small_and_large_scale_plans(runner):
    small_pdf, large_pdf = (
        runner.result("cluster_elbow", "awkward", is_large)
        for is_large in (False, True)
    )
    assert large_pdf.wssse.tolist() == pytest.approx(small_pdf.wssse.tolist())
