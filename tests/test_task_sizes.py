"""Tests that task count, rather than task size, scales with row count without changing results."""

import re
import uuid

import pytest

from aislewise.operators.profiles import aggregate_spending
from aislewise.plans.customers import CustomerProfiles
from aislewise.plans.sales import Sales
from aislewise.queries import profiles
from aislewise.queries.inputs import Inputs
from aislewise.scaling.limits import TASK_ROWS
from aislewise.sources.tables import as_baskets
from aislewise.storage.tables import KeyedTable
from tests.support import (
    to_pandas,
    assert_frames_equal,
    create_lines_df,
    get_query_plan,
    create_session,
    build_taxonomy,
)

CATALOG = ["milk, Dairy/Milk", "brie, Dairy/Cheese", "rye, Bakery/Bread"]
ITEMS, ROWS_PER_TASK = 1200, 60


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write a dataset of two-item receipts for March and April, a third of them for customer 0."""
    data_dir = tmp_path_factory.mktemp("shop")
    timestamp_expr = "make_timestamp_ntz(2025, 3 + int(id % 2), 1, 0, 0, 0)"
    spark.range(ITEMS // 2, numPartitions=1).selectExpr(
        "id as receipt_id",
        "if(id % 3 = 0, 0, id % 199) as customer_id",
        f"{timestamp_expr} as bought_at",
        f"{timestamp_expr} as posted_at",
        "array(if(id % 5 = 0, 'tea', 'milk'), if(id % 7 < 3, 'brie', 'rye')) as products",
    ).write.parquet(f"{data_dir}/receipts.parquet")
    lines_df = create_lines_df(spark, CATALOG).toDF("line_id", "line")
    lines_df.write.parquet(f"{data_dir}/catalog_lines.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def small_tasks(spark):
    return create_session(spark, {TASK_ROWS: str(ROWS_PER_TASK)})


@pytest.fixture
def assert_runs_in_small_tasks(spark, shop):
    def check(query, periods=1):
        session = create_session(spark, {TASK_ROWS: str(ROWS_PER_TASK // periods)})
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            actual_pdf = to_pandas(query(session, shop))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        ]
        assert max(stage.numTasks for stage in stages if stage) >= ITEMS / ROWS_PER_TASK
        assert_frames_equal(actual_pdf, query(spark, shop))

    return check


def test_only_skewed_customer_is_aggregated_across_multiple_tasks(spark):
    items_df = create_session(spark, {TASK_ROWS: "10000"}).range(
        200_000, numPartitions=4
    )
    items_df = items_df.selectExpr(
        "if(id % 3 = 0, 0, id % 2003) customer_id", "id % 50 subclass_id", "0L class_id"
    )
    assignments = aggregate_spending(items_df).selectExpr(
        "customer_id", "spark_partition_id() as task"
    )
    assignments = to_pandas(assignments)
    task_counts = assignments.groupby("customer_id").task.nunique()
    assert (
        assignments.task.nunique() >= 20
        and task_counts[0] > 10
        and set(task_counts.drop(0)) == {1}
    )


def test_profile_drift_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks(profiles.profile_drift, periods=2)


def test_profile_merge_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks(profiles.profile_merge)


def test_keyed_table_merge_on_read_runs_in_small_tasks(small_tasks, tmp_path):
    table = KeyedTable(small_tasks, str(tmp_path), ["id"], ["sum(n) as n"])
    for _ in range(2):
        table.upsert(small_tasks.range(600).selectExpr("id", "1L as n"))
    merged_pdf = to_pandas(table.read().selectExpr("n", "spark_partition_id() as task"))
    assert (
        list(merged_pdf.n) == [2] * 600
        and merged_pdf.task.value_counts().max() <= ROWS_PER_TASK
    )


def test_item_conservation_check_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks(profiles.check_item_conservation)


def test_share_sum_check_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks(profiles.check_share_sums)


def test_normalization_factors_are_computed_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks(profiles.normalization_factors)


def count_shuffle_tasks(df, column):
    """Return the distinct partition counts of shuffles hash-partitioned on this column alone."""
    return {
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({column}#\w+, (\d+)\)", get_query_plan(df)
        )
    }


def create_receipts_with_duplicates(session, count):
    """Create `count` single-item receipts, where the last ten duplicate the first ten."""
    ids_df = session.range(count, numPartitions=2).selectExpr(
        f"id % {count - 10} as receipt_id"
    )
    return ids_df.selectExpr(
        "*", "receipt_id % 7 as customer_id", "array('milk') as products"
    )


@pytest.mark.parametrize("count", [600, 6000])
def test_receipts_are_deduplicated_in_small_tasks(small_tasks, count):
    receipts_df = create_receipts_with_duplicates(small_tasks, count)
    sales = Sales.from_receipts(receipts_df, build_taxonomy(small_tasks, CATALOG))
    for deduplicated_df in (sales.items, as_baskets(receipts_df)):
        assert (
            min(count_shuffle_tasks(deduplicated_df, "basket_id"))
            >= count / ROWS_PER_TASK
        )
        assert sorted(to_pandas(deduplicated_df).basket_id) == list(range(count - 10))


@pytest.mark.parametrize("count", [600, 6000])
def test_raw_sizes_are_deduplicated_in_small_tasks(small_tasks, count):
    sales = Sales.from_receipts(
        create_receipts_with_duplicates(small_tasks, count),
        build_taxonomy(small_tasks, CATALOG),
    )
    sizes_pdf = to_pandas(
        sales.raw_sizes.selectExpr("basket_id", "spark_partition_id() as task")
    )
    assert sizes_pdf.task.value_counts().max() <= 1.5 * ROWS_PER_TASK
    assert sorted(sizes_pdf.basket_id) == list(range(count - 10))


def test_share_shuffles_are_sized_for_both_taxonomy_levels(spark, shop):
    session = create_session(spark, {TASK_ROWS: "20"})
    customers = CustomerProfiles.of(Inputs(session, shop).sales())
    share_sums_df = profiles.check_share_sums(session, shop)
    for shares_df in (share_sums_df, customers.profiles()):
        assert (
            min(count_shuffle_tasks(shares_df, "customer_id"))
            >= 2 * customers.spending.rows / 20
        )
    assert_frames_equal(share_sums_df, profiles.check_share_sums(spark, shop))
