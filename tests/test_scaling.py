"""Tests for broadcast size checks, skewed joins, and distributed row numbering."""

from threading import Event

import pytest
from pyspark.sql import functions as F

from aislewise.functions.ranking import order_by_score_desc, top_n
from aislewise.scaling.bypass import split_by_candidate_keys
from aislewise.scaling.joins import lookup_join, lookup_join_distinct, prune_dimension
from aislewise.scaling.limits import BROADCAST_BYTES, TASK_ROWS
from aislewise.scaling.numbering import number_rows
from aislewise.scaling.sized import with_size_bound, local_frame, measured
from aislewise.scaling.threads import run_concurrently
from tests.support import (
    LARGE_SCALE_CONF,
    to_pandas,
    assert_frames_equal,
    get_query_plan,
    rows,
    create_session,
    count_shuffled_rows,
)

AQE_DISABLED_CONF = {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}


def create_skewed_facts_df(spark):
    key_expr = "case when id % 3 = 0 then 7 when id % 7 = 0 then null else id % 1000 end as key"
    return spark.range(60_000, numPartitions=16).selectExpr(key_expr, "id")


def test_broadcast_depends_on_measured_size(spark):
    session = create_session(spark, {BROADCAST_BYTES: "50000"})
    table = measured(session.range(1000).selectExpr("id", "repeat('x', 100) as text"))
    assert table.rows == 1000 and table.bytes > 100_000
    assert not table.fits_broadcast
    assert not table.where("id >= 10").fits_broadcast
    assert table.where("id < 10").fits_broadcast
    assert prune_dimension(table, session.range(20)).fits_broadcast


def test_measured_size_includes_binary_columns(spark):
    assert (
        measured(spark.range(100).selectExpr("binary(repeat('x', 1000)) b")).bytes
        > 100_000
    )


def test_size_bound_is_used_only_within_broadcast_limit(spark):
    ids_df = create_session(spark, {BROADCAST_BYTES: "50000"}).range(10)
    assert with_size_bound(ids_df, 1000).frame is ids_df
    assert with_size_bound(ids_df, 10**6).rows == 10


@pytest.mark.parametrize(("limit", "most"), [(0, 60_000), (1000, 1800), (1 << 20, 600)])
def test_candidate_split_has_no_false_negatives_and_bounded_false_positives(
    spark, limit, most
):
    df = (
        create_session(spark, {BROADCAST_BYTES: str(limit)}).range(60_000).toDF("block")
    )
    candidates_df, bypassed_df = split_by_candidate_keys(
        df, F.col("block"), df.where("block % 100 = 0")
    )
    assert bypassed_df.where("block % 100 = 0").count() == 0
    assert candidates_df.count() == 60_000 - bypassed_df.count() <= most


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(any_scale, how):
    facts_df = create_skewed_facts_df(any_scale)
    dimension = measured(
        any_scale.range(900).selectExpr("id % 600 as key", "-id as value")
    )
    assert_frames_equal(
        lookup_join(facts_df, dimension, ["key"], how),
        facts_df.join(dimension.frame, "key", how),
    )


@pytest.mark.parametrize("task_rows", [5000, 1_000_000])
def test_lookup_join_distinct_shuffles_facts_once(spark, task_rows):
    session = create_session(spark, {**LARGE_SCALE_CONF, TASK_ROWS: str(task_rows)})
    facts_df = create_skewed_facts_df(session).selectExpr("key", "id % 20000 as buyer")
    dimension = measured(
        session.range(900).selectExpr("id % 600 as key", "-id as value")
    )
    joined_df = lookup_join_distinct(facts_df, dimension, ["key"])
    assert rows(joined_df) == rows(facts_df.distinct().join(dimension.frame, "key"))
    assert count_shuffled_rows(joined_df, "buyer") <= 60_000


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    session = create_session(spark, AQE_DISABLED_CONF)
    facts_df = create_skewed_facts_df(session)
    dimension = measured(session.range(1000).toDF("key"))

    def get_max_partition_fraction(joined_df):
        return (
            max(
                n
                for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            / 60_000
        )

    assert (
        get_max_partition_fraction(facts_df.join(dimension.frame, "key", "left"))
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(lookup_join(facts_df, dimension, ["key"], "left"))
        < 1 / 3
    )


@pytest.mark.parametrize("at_most", [None, 3000])
def test_rows_are_numbered_without_gaps_in_each_group(spark, at_most):
    df = create_session(spark, {"spark.sql.adaptive.enabled": "false"}).range(3000)
    df = df.selectExpr("if(id % 2 = 0, 0, id % 9) as grp", "xxhash64(id) as position")
    numbered_rows = rows(
        number_rows(df, ["position"], "n", ["grp"], at_most), "grp", "position", "n"
    )
    assert len(numbered_rows) == 3000
    for group in range(9):
        row_numbers = [n for grp, _, n in numbered_rows if grp == group]
        assert row_numbers == list(range(len(row_numbers)))


def test_top_n_applies_group_limit_before_shuffle(spark):
    top_df = top_n(
        create_skewed_facts_df(spark), ["key"], order_by_score_desc("id / 3", "id"), 5
    )
    assert "row_number(), 5, Partial" in get_query_plan(top_df)


def test_scores_within_rounding_error_are_tied(spark):
    scores_df = local_frame(
        spark, [(1, 0.3), (2, 0.1 + 0.2), (3, 0.3 + 2e-9)], "id long, x double"
    )
    ranked_df = top_n(scores_df, [], order_by_score_desc("x", "id"), 3)
    assert rows(ranked_df, "rank", "id") == [(1, 3), (2, 1), (3, 2)]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_row_numbering_recovers_from_lost_shuffle_output(spark):
    session = create_session(spark, AQE_DISABLED_CONF)
    finished = Event()
    spark_env = spark.sparkContext._jsc.sc().env()

    def simulate_repeated_executor_loss():
        while not finished.wait(0.4):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def collect_numbered_rows():
        try:
            return to_pandas(number_rows(create_skewed_facts_df(session), ["id"], "n"))
        finally:
            finished.set()

    numbered_pdf, _ = run_concurrently(
        session, collect_numbered_rows, simulate_repeated_executor_loss
    )
    assert sorted(numbered_pdf.n) == list(range(60_000)) and numbered_pdf.n.equals(
        numbered_pdf.id
    )
