"""Tests for receipt deduplication and catalog joins that minimize shuffling of product names."""

import shutil
from unittest.mock import patch

import pytest

from aislewise.operators.best_sellers import find_best_sellers, join_catalog
from aislewise.plans.sales import Sales
from aislewise.queries import matching_sql, rules_sql
from aislewise.queries.matching import recommend
from aislewise.queries.rules import store_rules
from aislewise.scaling.bypass import deduplicate_by_id
from aislewise.scaling.limits import BROADCAST_BYTES
from aislewise.scaling.sized import local_frame, measured
from aislewise.storage.scratch import materialize
from tests.support import (
    assert_frames_equal,
    get_query_plan,
    rows,
    run_sql,
    create_session,
    count_shuffled_rows,
    build_taxonomy,
)

CATALOG = ["milk, Dairy/Milk", "brie, Dairy/Cheese", "rye, Bakery/Bread"]


def build_sales_from_receipts(spark, store):
    receipts = [
        (1, 7, ["milk", " milk", None, "tea"]),
        (2, None, ["rye"]),
        (3, 7, None),
    ] * 40
    schema = "receipt_id long, customer_id long, products array<string>"
    receipts_df = local_frame(spark, receipts, schema).repartition(4)
    return Sales.from_receipts(
        receipts_df, build_taxonomy(spark, CATALOG).stored(), store
    )


@pytest.mark.parametrize("store", [False, True])
def test_deduplicates_receipts_but_keeps_repeated_items(any_scale, store):
    sales = build_sales_from_receipts(any_scale, store)
    assert rows(sales.items, "basket_id", "class_id") == [
        (1, -1),
        (1, -1),
        (1, 0),
        (1, 0),
        (2, 1),
    ]
    assert rows(sales.baskets, "basket_id", "class_ids") == [
        (1, [-1, 0]),
        (2, [1]),
        (3, []),
    ]
    assert rows(sales.raw_sizes, "customer_id", "basket_size") == [
        (None, 1),
        (7, None),
        (7, 4),
    ]


def test_item_and_basket_plans_contain_no_sort(spark):
    sales = build_sales_from_receipts(spark, store=False)
    assert "Sort" not in get_query_plan(sales.items) + get_query_plan(sales.baskets)


def test_category_sets_shuffle_only_duplicate_receipts_and_no_items(spark):
    receipts_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id as receipt_id", "7L as customer_id", "array('milk', 'rye') as products"
    )
    with_duplicates_df = receipts_df.union(receipts_df.where("receipt_id % 100 = 0"))
    baskets_df = Sales.from_receipts(
        with_duplicates_df, build_taxonomy(spark, CATALOG)
    ).baskets
    assert [row.class_ids for row in baskets_df.collect()] == [[0, 1]] * 20_000
    assert (
        count_shuffled_rows(baskets_df, "names")
        == count_shuffled_rows(baskets_df, "customer_id")
        == 400
    )


def test_deduplication_shuffles_only_duplicate_receipts(spark):
    receipts_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "array(string(id)) as names"
    )
    with_duplicates_df = receipts_df.union(receipts_df.where("id % 100 = 0"))
    deduplicated_df = deduplicate_by_id(with_duplicates_df, "id")
    assert rows(deduplicated_df) == rows(receipts_df)
    assert count_shuffled_rows(deduplicated_df, "names") == 400


def test_deduplicates_receipts_across_files(spark, data_dirs, tmp_path):
    source_dir = data_dirs["awkward"]
    duplicated_dir = str(tmp_path / "shop")
    shutil.copytree(
        source_dir, duplicated_dir, ignore=shutil.ignore_patterns("receipts.parquet")
    )
    receipts_df = spark.read.parquet(f"{source_dir}/receipts.parquet")
    num_files = 2 * spark.sparkContext.defaultParallelism
    receipts_df.union(receipts_df).repartition(num_files).write.parquet(
        f"{duplicated_dir}/receipts.parquet"
    )
    assert_frames_equal(
        recommend(spark, duplicated_dir), run_sql(matching_sql.RECOMMEND, source_dir)
    )
    assert_frames_equal(
        store_rules(spark, duplicated_dir), run_sql(rules_sql.STORE_RULES, source_dir)
    )


@pytest.mark.parametrize("limit", [0, 2000, 1 << 20])
def test_best_sellers_fit_broadcast_limit_and_preserve_join_result(spark, limit):
    session = create_session(spark, {BROADCAST_BYTES: str(limit)})
    id_expr = "if(id % 10 = 1, id % 7000, id % 20)"
    name_expr = f"case when id % 3 = 0 then 'unlisted' when id % 50 != 2 then concat('p', {id_expr}) end"
    items_df = session.range(60_000, numPartitions=4).selectExpr(
        "id", f"{name_expr} as product"
    )
    catalog = measured(
        session.range(5000).selectExpr("concat('p', id) product", "id product_id")
    )
    best_sellers_df = find_best_sellers(items_df, catalog)
    assert measured(best_sellers_df).bytes <= limit
    assert_frames_equal(
        join_catalog(items_df, catalog, best_sellers_df),
        items_df.join(catalog.frame, "product", "left"),
    )
    if limit:
        assert (
            items_df.dropna().join(best_sellers_df, "product", "left_anti").count()
            <= 4000
        )


def test_items_joined_to_large_catalog_are_materialized_without_regrouping(large_scale):
    with patch(
        "aislewise.plans.sales.materialize", wraps=materialize
    ) as materialize_spy:
        sales = build_sales_from_receipts(large_scale, store=True)
    assert "collect_" not in get_query_plan(materialize_spy.call_args.args[0])
    plan = get_query_plan(sales.baskets.select("class_ids", "subclass_ids"))
    assert (
        plan.count("partial_collect_set") == 1
        and "product_id" not in plan.split("FileScan")[0]
    )
