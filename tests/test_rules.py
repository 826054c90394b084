"""Tests for association rule thresholds, support pruning, and product vector tiers."""

import random

import pytest
from pyspark.ml.fpm import FPGrowth

from aislewise.operators.baskets import member_sets_by_level
from aislewise.operators.itemsets import mine_itemsets, rules_from_itemsets
from aislewise.operators.rules import (
    count_pairs,
    local_rules,
    rules_from_counts,
    drop_infrequent_members,
)
from aislewise.plans.sales import Sales
from aislewise.queries.inputs import Inputs
from aislewise.scaling.sized import local_frame, measured
from aislewise.settings import Mining, Thresholds
from tests.support import assert_frames_equal, rows, build_sales, build_taxonomy


@pytest.fixture(scope="module")
def hundred_baskets(spark):
    baskets = [["a", "b", "b"]] * 7 + [["a"]] * 21 + [[]] * 72
    return build_sales(
        spark, ["a, X/S", "b, X/T"], [(None, names) for names in baskets]
    )


@pytest.mark.parametrize(
    ("support", "confidence", "expected"),
    [
        (0.06, 0.25, [(0, 1), (1, 0)]),
        (0.06, 0.26, [(1, 0)]),
        # In double precision, 0.07 * 100 is slightly greater than 7.
        (0.07, 0.25, []),
    ],
)
def test_thresholds_are_inclusive_and_empty_baskets_are_counted(
    hundred_baskets, support, confidence, expected
):
    rules_df = hundred_baskets.pair_rules(
        Mining.uniform(Thresholds(support, confidence))
    )
    assert rows(rules_df, "antecedent", "consequent") == expected


def test_pair_rules_match_itemset_mining(spark, data_dirs):
    sales = Inputs(spark, data_dirs["awkward"]).sales(store=True)
    mined_df = rules_from_itemsets(mine_itemsets(sales.baskets, 0.02), 0.2)
    pair_rules_df = sales.pair_rules(Mining.uniform(Thresholds(0.02, 0.2))).drop(
        "baskets"
    )
    expected_df = mined_df.where("size(antecedent) = 1").withColumn(
        "antecedent", mined_df.antecedent[0]
    )
    assert mined_df.count() > pair_rules_df.count() > 0
    assert_frames_equal(pair_rules_df, expected_df)


def test_pruning_large_taxonomy_preserves_all_rules(spark):
    rng = random.Random(1)
    taxonomy = build_taxonomy(spark, [f"p{n}, C{n % 30}/S{n}" for n in range(400)])
    baskets = [
        (
            n,
            store_id,
            [f"p{int(rng.paretovariate(0.7) + 9 * (store_id or 0))}" for _ in range(5)],
        )
        for n, store_id in enumerate(rng.choices([1, 2, None], k=600))
    ]
    baskets.append((600, 1, [f"p{n}" for n in range(400)]))
    baskets_df = local_frame(
        spark, baskets, "basket_id long, store_id long, names array<string>"
    )
    sales = Sales.from_baskets(baskets_df, taxonomy, store=True)
    thresholds = Mining().by_level()

    pruned = sales.pair_counts(thresholds, ["store_id"])
    unpruned = measured(
        count_pairs(
            member_sets_by_level(sales.baskets, keep=["store_id"]), ["store_id"]
        )
    )
    assert pruned.rows * 10 < unpruned.rows
    assert rules_from_counts(unpruned, thresholds, ["store_id"]).count() > 0
    assert_frames_equal(
        *(local_rules(counts, thresholds, "store_id") for counts in (pruned, unpruned))
    )


def test_vector_tier_is_selected_by_precedence_not_weight(spark):
    catalog = ["a, X/A", "b, X/B", "c, Y/C", "d, Y/D", "e, Z/E"]
    vectors_df = build_sales(
        spark, catalog, [(1, ["a", "b", "c", "unlisted"])]
    ).subclass_vectors()
    assert rows(vectors_df.where("subclass_id = 0"), "dim_id", "tier", "weight") == [
        (-1, "direct", 1.0),
        (0, "own", 1.0),
        (1, "sibling", 0.5),
        (2, "direct", 1.0),
        (3, "indirect", 0.25),
    ]


def test_itemsets_of_any_size_match_fp_growth(spark):
    rng = random.Random(2)
    probabilities = [0.95, 0.7, 0.7, 0.6, 0.6, 0.5, 0.3, 0.1, 0.01]
    baskets = [
        ([m for m, p in enumerate(probabilities, -1) if rng.random() < p],)
        for _ in range(500)
    ]
    baskets_df = local_frame(spark, baskets, "class_ids array<long>")
    fp_growth_df = (
        FPGrowth(itemsCol="class_ids", minSupport=0.05).fit(baskets_df).freqItemsets
    )
    mined_rows = rows(
        mine_itemsets(baskets_df, 0.05, ["class"]).frame, "itemset", "basket_count"
    )
    assert mined_rows == rows(fp_growth_df.selectExpr("sort_array(items)", "freq"))
    assert max(len(itemset) for itemset, _ in mined_rows) >= 6


def test_infrequent_members_are_pruned_when_frequent_set_is_large(spark):
    frequent_ids = list(range(60_000))
    member_sets = [
        ("product", [*frequent_ids, 70_000]),
        ("product", frequent_ids),
        ("product", [70_001]),
    ]
    member_sets = local_frame(spark, member_sets, "level string, members array<long>")
    pruned_df = drop_infrequent_members(
        member_sets, {"product": Thresholds(support=0.5)}
    )
    assert rows(pruned_df, "members") == [([],), (frequent_ids,), (frequent_ids,)]
