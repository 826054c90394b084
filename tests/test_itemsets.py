"""Test itemset mining against FP-growth and hand-computed values."""

import random
from unittest.mock import patch

import pytest
from pyspark.ml.fpm import FPGrowth

from aislewise.operators import itemsets
from aislewise.operators.itemsets import (
    flag_closed_and_maximal,
    mine_itemsets,
    missing_subclasses,
    rules_from_itemsets,
    with_cohesion,
    with_improvement,
)
from aislewise.scaling.sized import local_frame, measured
from tests.support import rows

TEN_BASKETS = [[1, 2, 3]] * 3 + [[1, 2]] * 2 + [[1, 3], [1, 4], [1], [3], []]


def create_baskets_df(spark, baskets):
    return local_frame(
        spark, list(enumerate(baskets)), "basket_id long, subclass_ids array<long>"
    )


@pytest.fixture(scope="module")
def mined(spark):
    return mine_itemsets(create_baskets_df(spark, TEN_BASKETS), 0.2, ["subclass"])


def test_closed_and_maximal_itemsets(mined):
    flagged = flag_closed_and_maximal(mined.frame)
    assert rows(flagged, "itemset", "basket_count", "is_closed", "is_maximal") == [
        ([1], 8, True, False),
        ([1, 2], 5, True, False),
        ([1, 2, 3], 3, True, True),
        ([1, 3], 4, True, False),
        ([2], 5, False, False),
        ([2, 3], 3, False, False),
        ([3], 5, True, False),
    ]


def test_lift_and_all_confidence_of_3_itemset(mined):
    triple = with_cohesion(mined).where("size(itemset) = 3")
    assert rows(triple, "lift", "all_confidence") == [pytest.approx((0.3 / 0.2, 3 / 8))]


def test_improvement_is_relative_to_best_subrule_or_base_rate(mined):
    rules = with_improvement(rules_from_itemsets(mined, 0.5), mined).where(
        "consequent > 1"
    )
    assert rows(rules, "consequent", "antecedent", "improvement") == [
        (2, [1], pytest.approx(5 / 8 - 5 / 10)),
        (2, [1, 3], pytest.approx(3 / 4 - 5 / 8)),
        (2, [3], pytest.approx(3 / 5 - 5 / 10)),
        (3, [1], 0),
        (3, [1, 2], 0),
        (3, [2], pytest.approx(3 / 5 - 5 / 10)),
    ]


def test_rules_suggest_subclasses_missing_from_basket(spark, mined):
    baskets = create_baskets_df(spark, [[1, 3], [3], [1, 2, 3], [4]])
    missing = missing_subclasses(baskets, rules_from_itemsets(mined, 0.6))
    assert rows(missing) == [(0, 2, 3, 3 / 4), (1, 1, 1, 4 / 5), (1, 2, 1, 3 / 5)]


def test_infrequent_items_are_pruned_before_dedup_and_each_pass_reads_pruned_baskets(
    spark,
):
    steps = []

    def spy_measured(df):
        steps.append((set(df.inputFiles()), measured(df)))
        return steps[-1][1]

    baskets = [[1, 2, 3, 4, 100 + n] for n in range(500)]
    with patch.object(itemsets, "measured", spy_measured):
        assert (
            mine_itemsets(create_baskets_df(spark, baskets), 0.5, ["subclass"]).rows
            == 15
        )
    pruned = [stored for _, stored in steps[::2]]
    counts = steps[1::2]
    assert [stored.rows for stored in pruned] == [500, 1, 2, 1]
    assert [files for files, _ in counts] == [
        set(stored.frame.inputFiles()) for stored in pruned
    ]


@pytest.mark.parametrize("max_size", [None, 2])
def test_itemsets_match_fp_growth_on_skewed_high_cardinality_baskets(spark, max_size):
    rng = random.Random(3)
    data = [
        sorted({int(rng.paretovariate(0.5)) for _ in range(9)}) for _ in range(3000)
    ]
    baskets = create_baskets_df(spark, [*data, list(range(2000))])
    expected = (
        FPGrowth(itemsCol="subclass_ids", minSupport=0.01).fit(baskets).freqItemsets
    )
    expected = expected.where(f"size(items) <= {max_size or 99}").selectExpr(
        "sort_array(items)", "freq"
    )
    actual = mine_itemsets(baskets, 0.01, ["subclass"], max_size)
    assert rows(actual.frame, "itemset", "basket_count") == rows(expected)
    assert measured(actual.frame).bytes <= actual.bytes
