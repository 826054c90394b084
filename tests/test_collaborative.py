"""Collaborative filtering tests: regression coefficients, recommendations and holdout hits."""

import random

import numpy as np
import pytest

from aislewise.jobs.collaborative import refresh_lists, train_and_publish
from aislewise.operators import collaborative
from aislewise.queries.inputs import Inputs
from aislewise.queries.inputs_sql import from_receipts
from aislewise.scaling.sized import local_frame, measured
from tests.support import to_pandas, assert_frames_equal

EARLIER = "bought_at < '2025-06-01'"
LATER = "bought_at >= '2025-06-01'"


def purchases(runner, dataset, date_filter):
    history_df = runner.sql(f"{from_receipts(date_filter)} FROM history", dataset)
    return set(zip(history_df.customer_id, history_df.product_id))


def assert_valid_recommendations(recs_df, history, top_k):
    """Assert each customer gets ``top_k`` unpurchased products (or all available), ranked by score, then id."""
    purchased = {}
    products = {product for _, product in history}
    for customer, product in history:
        purchased.setdefault(customer, set()).add(product)
    recs_by_customer = {customer: [] for customer in purchased}
    for row in recs_df.sort_values(
        ["score", "product_id"], ascending=[False, True]
    ).itertuples():
        recs_by_customer[row.customer_id].append(row.product_id)
        assert row.rank == len(recs_by_customer[row.customer_id]) and np.isfinite(
            row.score
        )
    for customer, recs in recs_by_customer.items():
        assert len(set(recs) & products - purchased[customer]) == len(recs)
        assert len(recs) == min(top_k, len(products) - len(purchased[customer]))


@pytest.fixture(scope="module")
def two_camps():
    """Return purchases in two clusters by id parity, plus three customers who buy nearly everything."""
    rng = random.Random(1)
    history = {(c, 2 * rng.randrange(15) + c % 2) for c in range(600) for _ in range(5)}
    return history | {(-n, p) for n in (1, 3, 9) for p in range(n - 1, 30)}


def train(spark, history, num_top_products):
    purchase_rows = [(customer, product, product % 2) for customer, product in history]
    schema = "customer_id long, product_id long, subclass_id long"
    model, customers = collaborative.train(
        local_frame(spark, purchase_rows, schema), num_top_products
    )
    return measured(model), customers


def test_coefficients_match_per_product_ridge_regression(spark, two_camps, monkeypatch):
    monkeypatch.setattr(collaborative, "_PENALTIES", (50,))
    model = (
        to_pandas(train(spark, two_camps, 20)[0].frame).set_index("slot").sort_index()
    )
    slots = dict(zip(model.product_id, model.index))
    counts = {customer: np.zeros(22) for customer, _ in two_camps}
    for customer, product in two_camps:
        counts[customer][
            slots[product] if slots[product] < 20 else 20 + product % 2
        ] += 1
    features = np.array(list(counts.values()))
    features[:, 20:] = np.log1p(features[:, 20:])
    centred = features - features.mean(axis=0)

    for slot in range(20):
        predictors = np.where(np.arange(22) == slot, 0, centred)
        augmented = np.vstack([predictors, np.sqrt(50) * np.eye(22)])
        coefficients = np.linalg.lstsq(
            augmented, np.append(centred[:, slot], np.zeros(22))
        )[0]
        assert model.coefficients[slot][:22] == pytest.approx(coefficients, abs=1e-9)
        residuals = features[:, slot] - features @ coefficients
        assert model.intercept[slot] == pytest.approx(residuals.mean())
    assert model.intercept[20:].isna().all()


def test_recommendations_match_preferences_and_backfill_from_long_tail(
    any_scale, two_camps
):
    recs_df = to_pandas(collaborative.recommend(*train(any_scale, two_camps, 20), 4))
    assert_valid_recommendations(recs_df, two_camps, 4)
    regular_recs_df = recs_df[recs_df.customer_id >= 0]
    assert (
        regular_recs_df.customer_id % 2 == regular_recs_df.product_id % 2
    ).mean() > 0.95


@pytest.mark.parametrize("data", ["awkward", "empty", "uncatalogued"])
def test_all_customers_in_training_period_get_recommendations(runner, data):
    recs_df = runner.result("collaborative_recommender", data)
    assert_valid_recommendations(recs_df, purchases(runner, data, EARLIER), 5)


def test_saved_model_beats_best_seller_baseline_on_holdout(
    spark, runner, data_dirs, tmp_path
):
    inputs = Inputs(spark, data_dirs["sf0.1"])
    output_dir = str(tmp_path)
    receipts_df = inputs.table("receipts")
    recs_df, report = train_and_publish(
        receipts_df, inputs.taxonomy, output_dir, "2025-06-01"
    )
    recs_df = to_pandas(recs_df)
    report = report.first()
    train_pairs = purchases(runner, "sf0.1", EARLIER)
    holdout_pairs = purchases(runner, "sf0.1", LATER)

    best_sellers = np.argsort(
        -np.bincount([product for _, product in train_pairs]), kind="stable"
    ).tolist()
    baseline_hits = 0
    for customer in set(recs_df.customer_id):
        candidates = (
            product
            for product in best_sellers
            if (customer, product) not in train_pairs
        )
        baseline_hits += sum(
            (customer, next(candidates)) in holdout_pairs for _ in range(5)
        )
    model_hits = len(holdout_pairs & set(zip(recs_df.customer_id, recs_df.product_id)))
    assert (report.model_hits, report.best_sellers_hits) == (model_hits, baseline_hits)
    assert model_hits >= 1.2 * baseline_hits
    assert_frames_equal(
        refresh_lists(receipts_df.where(EARLIER), inputs.taxonomy, output_dir), recs_df
    )
