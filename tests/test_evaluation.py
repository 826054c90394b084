"""Test recommendation, rule and preference reports against hand-computed values."""

import math
from datetime import date

import numpy as np
import pytest

from aislewise.operators import evaluation
from aislewise.operators.affinity import audit_tiers
from aislewise.operators.categorize import suggest_subclasses
from aislewise.operators.kmeans import ClusterSums
from aislewise.operators.rules import (
    count_pairs,
    local_rules,
    monthly_changes,
    rules_from_counts,
    threshold_sweep,
)
from aislewise.operators.segments import silhouettes
from aislewise.operators.similarity import profile_movement
from aislewise.plans.recommender import Recommender
from aislewise.scaling.sized import local_frame, measured
from aislewise.settings import Thresholds
from tests.support import rows, build_sales, build_taxonomy


@pytest.fixture(scope="module")
def offers(spark):
    data = [
        (1, 1, 10, 0.9),
        (1, 2, 11, 0.5),
        (2, 1, 10, 1.0),
        (2, 2, 12, 0.2),
        (3, 1, 10, 0.7),
    ]
    schema = "customer_id long, rank long, product_id long, similarity double"
    return local_frame(spark, data, schema)


@pytest.fixture(scope="module")
def later_items(spark):
    """Holdout purchases: customer 3 is inactive, 4 has no recommendations, and 5 is new."""
    purchases = [(1, 10), (1, 11), (1, 11), (2, -1), (4, 10), (5, 10), (None, 12)]
    return local_frame(spark, purchases, "customer_id long, product_id long")


def test_backtest(spark, offers, later_items):
    customers = local_frame(spark, [(1,), (2,), (3,), (4,)], "customer_id long")
    assert rows(evaluation.backtest(offers, customers, later_items, [1, 2])) == [
        (1, 3, 2, 1, 1 / 2, 1 / 3),
        (2, 3, 4, 2, 2 / 4, 1 / 3),
    ]


def test_precision_by_score(offers, later_items):
    assert rows(evaluation.precision_by_score(offers, later_items, bands=2)) == [
        (0.0, 1, 0, 0.0, 2 / 4),
        (0.5, 3, 2, 2 / 3, 2 / 3),
    ]


def test_novelty(spark):
    key_schema = "customer_id long, class_id long, subclass_id long"
    data = [(1, 0, 0, 0.5), (2, 0, 0, 0.4), (3, 0, 0, 0.25), (4, 0, 1, 0.75)]
    spending = local_frame(spark, [(1, 0, 0), (2, 0, 1), (3, 1, 2)], key_schema)
    recommendations = local_frame(spark, data, f"{key_schema}, similarity double")
    assert rows(evaluation.novelty_by_class(recommendations, spending)) == [
        (0, "new_class", 2, 0.5),
        (0, "new_product", 1, 0.5),
        (0, "new_subclass", 1, 0.4),
    ]


def test_reasons_decompose_cosine_similarity_by_tier(spark):
    catalog = ["a, X/A", "b, X/B", "c, Y/C", "d, Y/D", "another a, X/A"]
    sales = build_sales(spark, catalog, [(1, ["a", "c"]), (1, ["b"]), (1, ["d"])])
    # The only customer is average in all four subclasses, and A's vector is (1, 0.5, 1, 0.25).
    norm_product = 2 * math.hypot(1, 0.5, 1, 0.25)
    expected = (1, 4, *(weight / norm_product for weight in (2.75, 1, 0.5, 1, 0.25)))
    assert rows(Recommender.train(sales).reasons()) == [pytest.approx(expected)]


def test_drift(spark):
    schema = "customer_id long, subclass_id long, item_count long, normalized double"
    before = local_frame(
        spark, [(1, 0, 2, 3.0), (1, 1, 1, 4.0), (2, 0, 1, 1.0)], schema
    )
    after = local_frame(spark, [(1, 1, 7, 2.0), (2, 1, 1, 1.0), (3, 0, 1, 1.0)], schema)
    assert rows(profile_movement(before, after)) == [(1, 3, 7, 0.8), (2, 1, 1, 0.0)]


def test_rule_changes_compare_only_consecutive_months(spark):
    baskets = [(1, [0, 1]), (2, [0, 1]), (2, [0, 2]), (4, [5, 6])]
    sets = [(date(2025, month, 1), "class", members) for month, members in baskets]
    sets = local_frame(
        spark, sets, "month_start date, level string, members array<long>"
    )
    counts = measured(count_pairs(sets, ["month_start"]))
    changes = monthly_changes(counts, {"class": Thresholds(0.1, 0.6)})
    assert rows(changes.drop("level")) == [
        (date(2025, 2, 1), 0, 1, "lost", 1.0, None),
        (date(2025, 2, 1), 1, 0, "kept", 1.0, 1.0),
        (date(2025, 2, 1), 2, 0, "gained", None, 1.0),
    ]


def test_dimension_in_two_tiers_is_a_collision(spark):
    entries = [(0, 0, "own"), (0, 1, "sibling"), (0, 1, "direct"), (1, 1, "own")]
    audit = audit_tiers(
        local_frame(spark, entries, "subclass_id long, dim_id long, tier string")
    )
    assert rows(audit, "subclass_id", "collisions", "ok") == [
        (0, 1, False),
        (1, 0, True),
    ]


def test_suggests_subclasses_from_name_tokens(spark):
    catalog = [
        "green tea, Drinks/Tea",
        "black tea, Drinks/Tea",
        "green beans, Food/Beans",
    ]
    catalog += ["iced green  tea tea, ?", "green, ?", "Tea, ?"]
    assert rows(suggest_subclasses(build_taxonomy(spark, catalog))) == [
        (3, "iced green  tea tea", 0, "Tea", "Drinks", (0 + 0.5 + 1) / 3),
        (4, "green", 0, "Tea", "Drinks", 0.5),
        (5, "Tea", None, None, None, None),
    ]


@pytest.fixture(scope="module")
def store_sets(spark):
    """Items 1 and 2 co-occur in 2 of 10 baskets, both at store 1; 2 and 3 co-occur in 4."""
    sets = (
        [(1, [1, 2])] * 2
        + [(1, [1])]
        + [(2, [2, 3])] * 3
        + [(None, [2, 3])]
        + [(None, [])] * 3
    )
    df = local_frame(spark, sets, "store_id long, members array<long>")
    return df.selectExpr("*", "'class' as level")


def test_store_rule_is_local_unless_it_holds_globally(store_sets):
    counts = measured(count_pairs(store_sets, ["store_id"]))
    rules = local_rules(counts, {"class": Thresholds(0.25, 0.7)}, "store_id")
    assert rows(
        rules, "store_id", "antecedent", "consequent", "baskets", "is_local"
    ) == [
        (1, 2, 1, 3, True),
        (2, 2, 3, 3, True),
        (2, 3, 2, 3, False),
    ]


def test_sweep_counts_rules_and_antecedents_per_threshold_pair(store_sets):
    all_rules = rules_from_counts(
        measured(count_pairs(store_sets)), {"class": Thresholds(0, 0)}
    )
    assert rows(
        threshold_sweep(all_rules, ["class"], [200, 400, 500], [30, 70]).drop("level")
    ) == [
        (200, 30, 4, 3),
        (200, 70, 1, 1),
        (400, 30, 2, 2),
        (400, 70, 1, 1),
        (500, 30, 0, 0),
        (500, 70, 0, 0),
    ]


def test_exposure_counts_recommendations_top_ranks_and_distinct_buyers(spark, offers):
    purchases = local_frame(
        spark, [(7, 11), (7, 11), (8, 11)], "customer_id long, product_id long"
    )
    result = evaluation.product_exposure(
        offers, purchases, spark.range(10, 14).toDF("product_id")
    )
    assert rows(result) == [
        (10, 3, 3, 0, pytest.approx(2.6 / 3)),
        (11, 1, 0, 2, 0.5),
        (12, 1, 0, 0, 0.2),
        (13, 0, 0, 0, None),
    ]


def test_audience_includes_sibling_subclass_buyers_and_excludes_existing_buyers(spark):
    baskets = [(1, ["a"]), (2, ["a"]), (2, ["c"]), (3, ["b"]), (4, ["c"])]
    sales = build_sales(spark, ["a, X/A", "b, X/B", "c, Y/C"], baskets)
    sibling_score = 0.5 / math.hypot(1, 0.5)
    assert rows(Recommender.train(sales).audiences(5)) == [
        (0, 3, 1, pytest.approx(sibling_score)),
        (1, 1, 1, pytest.approx(sibling_score)),
        (1, 2, 2, pytest.approx(sibling_score / math.sqrt(2))),
    ]


def test_silhouettes_for_two_point_and_singleton_clusters(spark):
    points = [(0, [0.0]), (0, [2.0]), (1, [5.0])]
    members = local_frame(spark, points, "cluster_id long, features array<double>")
    sums = ClusterSums(
        np.array([2.0, 1.0]), np.array([4.0, 0.0]), np.array([[2.0], [5.0]])
    )
    assert rows(silhouettes(members, np.array([[0.0], [5.0]]), sums)) == [
        (0, 2, pytest.approx(((25 - 4) / 25 + (9 - 4) / 9) / 2)),
        (1, 1, 0),
    ]
