"""Test support counting with a mined itemset tree: streaming, on holdout data, and per store."""

import random
from collections import Counter
from itertools import combinations

import pytest

from aislewise.operators.contrasts import compare_group_support, backtest_rules
from aislewise.operators.itemset_tree import BasketSets, ItemsetTree
from aislewise.plans.sales import Sales
from aislewise.scaling.sized import local_frame
from aislewise.settings import Thresholds
from aislewise.storage.tables import Batch
from aislewise.streaming.itemsets import ItemsetStream
from tests.support import Outage, fail_on_write, rows, build_taxonomy


def build_basket_sets(spark, baskets):
    df = local_frame(spark, list(zip(baskets)), "subclass_ids array<long>")
    return BasketSets.of(df, ["subclass"])


def brute_force_frequent_itemsets(baskets, min_support):
    subsets = (
        combinations(basket, n + 1) for basket in baskets for n in range(len(basket))
    )
    counts = Counter(itemset for itemsets in subsets for itemset in itemsets)
    return sorted(
        (list(ids), n) for ids, n in counts.items() if n >= min_support * len(baskets)
    )


def test_incremental_update_matches_full_recompute(spark):
    rng = random.Random(5)
    baskets = [
        sorted({int(rng.paretovariate(0.7)) for _ in range(5)}) for _ in range(1500)
    ]
    # The appended baskets reverse the item frequency order and add an item unseen during mining.
    baskets += [[2, 3]] * 900 + [[777]]
    tree = ItemsetTree.search(build_basket_sets(spark, baskets[:1000]), 80)
    tree = tree.plus(build_basket_sets(spark, baskets[1000:]))
    assert tree.covers(0.06) and not tree.covers(0.01)
    assert rows(
        tree.itemsets(0.06).frame, "itemset", "basket_count"
    ) == brute_force_frequent_itemsets(baskets, 0.06)


def test_stream_stays_exact_after_write_failures_and_mines_only_when_needed(
    spark, tmp_path
):
    taxonomy = build_taxonomy(spark, ["tea, Drinks"])
    all_baskets = []

    def process_batch(batch_id, baskets, failing_write=None):
        schema = "class_ids array<long>, subclass_ids array<long>"
        df = local_frame(spark, [([], basket) for basket in baskets], schema)
        job = ItemsetStream(
            spark, str(tmp_path), taxonomy, Thresholds(0.25, 0.9), warm_up=10
        )
        batch_args = Sales(taxonomy, df.limit(0), lambda: df), Batch("till", batch_id)
        if failing_write:
            with fail_on_write(failing_write), pytest.raises(Outage):
                job.add(*batch_args)
        job.add(*batch_args)
        all_baskets.extend(baskets)
        return job

    def verify_and_get_mined_basket_count(job):
        assert rows(
            job.itemsets.read(), "itemset", "basket_count"
        ) == brute_force_frequent_itemsets(all_baskets, 0.25)
        return int(job.tree.notes()["searched_baskets"])

    assert not process_batch(0, [list(range(10, 22))]).itemsets.exists()
    assert (
        verify_and_get_mined_basket_count(
            process_batch(1, [[1, 2]] * 6 + [[1], [3], []])
        )
        == 10
    )
    assert (
        verify_and_get_mined_basket_count(
            process_batch(2, [[1, 2], [2, 3]], failing_write=3)
        )
        == 10
    )
    rebuilt_job = process_batch(3, [[7, 8]] * 4, failing_write=2)
    assert verify_and_get_mined_basket_count(rebuilt_job) == 16
    assert rows(rebuilt_job.rules.read(), "antecedent", "consequent") == [
        ([7], 8),
        ([8], 7),
    ]


def test_rule_backtest_assigns_each_verdict_on_holdout_baskets(spark):
    train = build_basket_sets(spark, [[1, 2], [3, 4], [5, 6]] * 5)
    holdout = build_basket_sets(spark, [[1, 2]] * 2 + [[1]] * 18 + [[3]])
    result = backtest_rules(train, holdout, Thresholds(0.2, 0.5)).drop(
        "level", "confidence"
    )
    assert rows(result) == [
        ([1], 2, 20, 2, 0.1, "broken"),
        ([2], 1, 2, 2, 1.0, "holds"),
        ([3], 4, 1, 0, 0.0, "doubtful"),
        ([4], 3, 0, 0, None, "untested"),
        ([5], 6, 0, 0, None, "untested"),
        ([6], 5, 0, 0, None, "untested"),
    ]


def test_store_support_is_compared_with_all_other_baskets_including_null_stores(spark):
    data = (
        [(1, [1, 2])] * 3
        + [(1, [])]
        + [(2, [1, 2]), (2, [1]), (3, [2]), (None, [1, 2])]
    )
    data += [(None, [9])] * 2
    baskets = local_frame(spark, data, "store_id long, subclass_ids array<long>")
    result = compare_group_support(
        BasketSets.of(baskets, ["subclass"], ["store_id"]), "store_id", 0.5
    )
    std_error = (0.5 * 0.5 * (1 / 4 + 1 / 6)) ** 0.5
    assert rows(result.drop("level")) == [
        (1, [1, 2], 3, 3 / 4, 2 / 6, pytest.approx((3 / 4 - 2 / 6) / std_error)),
        (2, [1, 2], 1, 1 / 2, 4 / 8, 0),
    ]
