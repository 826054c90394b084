"""Approximate queries stay within their error bounds of the exact results."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from aislewise.functions.neighbours import partition_into_leaves
from aislewise.operators.lookalikes import find_lookalikes
from aislewise.queries.inputs_sql import FROM_FILES, FROM_RECEIPTS
from aislewise.scaling.sized import local_frame
from tests.support import to_pandas, assert_frames_equal

APPROX_QUERIES = (
    "approx_category_reach",
    "approx_basket_size_quantiles",
    "approx_profile_quantiles",
    "approx_frequent_products",
    "approx_pair_rules",
    "approx_similar_customers",
)
# The larger dataset exceeds the sketch capacity and is big enough to trigger sampling.
DATASETS = ("awkward", "sf0.1")
parametrize_datasets = pytest.mark.parametrize("data", DATASETS)


@pytest.fixture(scope="module", autouse=True)
def start_queries(runner):
    for name in APPROX_QUERIES:
        for data in (*DATASETS, "empty"):
            runner.start(name, data)


def assert_rank_within(values, estimate, permille, tolerance):
    assert np.isclose(values, estimate, rtol=1e-9, atol=0).any()
    assert np.mean(values < estimate * (1 - 1e-9)) <= permille / 1000 + tolerance
    assert np.mean(values <= estimate * (1 + 1e-9)) >= permille / 1000 - tolerance


def compute_recall(result: pd.DataFrame, vectors: pd.DataFrame) -> float:
    """Validate the neighbour rows and return recall@5 against an exact search."""
    matrix = vectors.to_numpy()
    src, dst = (
        vectors.index.get_indexer(result[c]) for c in ("customer_id", "neighbour_id")
    )
    assert np.allclose(
        result.similarity, (matrix[src] * matrix[dst]).sum(axis=1), rtol=1e-9
    )
    assert (src != dst).all() and not result.duplicated(
        ["customer_id", "neighbour_id"]
    ).any()
    ordered = result.assign(key=-result.similarity.round(9)).sort_values(
        ["key", "neighbour_id"]
    )
    assert (ordered.groupby("customer_id").cumcount() + 1 == ordered["rank"]).all()
    assert result["rank"].max() == 5

    top_scores = np.array(
        [np.sort(np.delete(matrix @ v, i))[-5:] for i, v in enumerate(matrix)]
    )
    cutoffs = np.where(top_scores > 0, top_scores, np.inf).min(axis=1)
    return np.sum(result.similarity >= cutoffs[src] - 1e-9) / np.sum(top_scores > 0)


@parametrize_datasets
def test_category_reach(runner, data):
    exact = runner.sql(
        f"""{FROM_RECEIPTS}
        SELECT level, category_id, count(DISTINCT customer_id) AS customer_estimate,
               count(DISTINCT product_id) AS product_estimate
        FROM (SELECT *, unnest(['class', 'subclass']) AS level,
                     unnest([class_id, subclass_id]) AS category_id FROM items)
        WHERE product_id != -1 GROUP BY ALL""",
        data,
    )
    exact, approx = (
        table.set_index(["level", "category_id"]).sort_index()
        for table in (exact, runner.result("approx_category_reach", data))
    )
    assert ((approx - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


@parametrize_datasets
def test_basket_size_quantiles(runner, data):
    sizes = runner.sql(f"{FROM_FILES} SELECT len(names) AS n FROM baskets", data).n
    approx = runner.result("approx_basket_size_quantiles", data)
    assert list(approx.permille) == [500, 900, 990, 999]
    for permille, size in approx.itertuples(index=False):
        assert_rank_within(sizes, size, permille, 0.0005)


@parametrize_datasets
def test_profile_quantiles(runner, data):
    statement = (
        f"{FROM_RECEIPTS} FROM profiles WHERE level = 'class' AND category_id >= 0"
    )
    exact = runner.sql(statement, data)
    approx = runner.result("approx_profile_quantiles", data)
    assert len(approx) == 3 * exact.category_id.nunique()
    for class_id, permille, buyer_count, normalized in approx.itertuples(index=False):
        values = exact.normalized[exact.category_id == class_id]
        assert buyer_count == len(values)
        assert_rank_within(values, normalized, permille, 0.005)


@parametrize_datasets
def test_frequent_products(runner, data):
    exact = runner.sql(
        f"{FROM_RECEIPTS} SELECT name FROM items", data
    ).name.value_counts()
    approx = (
        runner.result("approx_frequent_products", data).set_index("name").item_estimate
    )
    shares = exact / exact.sum()
    required, allowed = (
        set(shares.index[shares >= min_share]) for min_share in (0.002, 0.001)
    )
    assert required <= set(approx.index) <= allowed
    assert (approx - exact[approx.index]).abs().max() <= 0.0005 * exact.sum()


@parametrize_datasets
def test_sampled_rules(runner, data):
    exact = runner.sql(f"{FROM_RECEIPTS} FROM pairs", data)
    pairs = exact.merge(runner.result("approx_pair_rules", data), how="outer")
    found = pairs[pairs.sample_size.notna()]
    missed = pairs[pairs.sample_size.isna()]
    assert not ((missed.support >= 0.05) & (missed.confidence >= 0.35)).any()
    assert ((found.support_estimate - found.support).abs() <= 0.01).all()
    assert ((found.confidence_estimate - found.confidence).abs() <= 0.05).all()
    assert found.sample_size.max() <= min(80_000, found.baskets.max())


@parametrize_datasets
def test_lookalikes(runner, data):
    statement = f"{FROM_RECEIPTS} SELECT *, normalized / taste_length AS x FROM tastes"
    preferences = runner.sql(statement, data)
    vectors = preferences.pivot(
        index="customer_id", columns="dim_id", values="x"
    ).fillna(0)
    assert (
        compute_recall(runner.result("approx_similar_customers", data), vectors) >= 0.9
    )


def test_lookalikes_on_random_vectors_with_duplicates_and_oversized_cells(spark):
    vectors = np.random.default_rng(1).random((900, 20))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    entries = [(row, dim - 1, weight) for (row, dim), weight in np.ndenumerate(vectors)]
    df = local_frame(spark, entries, "customer_id long, dim_id long, weight double")
    neighbours = to_pandas(find_lookalikes(df, 20, block_rows=40))
    assert len(neighbours) == 900 * 5
    assert compute_recall(neighbours, pd.DataFrame(vectors)) >= 0.85


def test_neighbour_refinement_compensates_for_low_tree_recall(any_scale):
    vectors = np.random.default_rng(2).random((1500, 10)) ** 3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    entries = [(row, dim - 1, weight) for (row, dim), weight in np.ndenumerate(vectors)]
    df = local_frame(any_scale, entries, "customer_id long, dim_id long, weight double")

    def measure_recall(target_recall):
        neighbours = find_lookalikes(
            df, 10, recall=target_recall, trees=2, leaf_rows=24
        )
        return compute_recall(to_pandas(neighbours), pd.DataFrame(vectors))

    assert measure_recall(0.0) < 0.8 and measure_recall(0.9) >= 0.88


def test_lookalike_search_across_multiple_tasks_takes_a_single_pass(spark):
    vectors = np.random.default_rng(3).random((3000, 24)) ** 6
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    entries = [(row, dim - 1, weight) for (row, dim), weight in np.ndenumerate(vectors)]
    df = local_frame(spark, entries, "customer_id long, dim_id long, weight double")
    reshuffle_error = AssertionError("the vectors were shuffled again")
    with patch("aislewise.operators.lookalikes._descend", side_effect=reshuffle_error):
        with patch(
            "aislewise.operators.lookalikes._introductions", side_effect=reshuffle_error
        ):
            neighbours = to_pandas(find_lookalikes(df, 24, block_rows=1500))
    assert len(neighbours) == 3000 * 5
    assert compute_recall(neighbours, pd.DataFrame(vectors)) >= 0.9


def test_leaf_size_is_bounded_with_equidistant_pivots():
    for vectors in (np.ones((1000, 3)), np.eye(1000)):
        leaves = list(partition_into_leaves(vectors, 10, seed=1))
        assert max(map(len, leaves)) <= 20
        assert sorted(np.concatenate(leaves)) == list(range(1000))


@pytest.mark.parametrize("name", APPROX_QUERIES)
def test_empty_input_returns_no_rows(runner, name):
    assert runner.result(name, "empty").empty


@pytest.mark.parametrize("name", ["approx_similar_customers", "approx_pair_rules"])
def test_size_limits_do_not_change_estimates(runner, name):
    assert_frames_equal(
        runner.result(name, "awkward", True), runner.result(name, "awkward")
    )
