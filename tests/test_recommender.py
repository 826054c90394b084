"""Test recommendations against greedy selection over the ranked catalog, and their publish job."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from aislewise.functions.dense import rebatch_by_key
from aislewise.jobs.recommendations import publish_recommendations
from aislewise.operators.scoring import JoinScorer, MatrixScorer
from aislewise.queries.inputs import Inputs
from aislewise.queries.inputs_sql import SIMILARITY_DESC, FROM_RECEIPTS
from aislewise.queries.matching_sql import RECOMMEND
from aislewise.scaling.sized import local_frame
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import Caps, Thresholds, Weights
from aislewise.storage.scratch import materialize
from aislewise.storage.tables import Table
from tests.shops import HOUSE_CARD_ID
from tests.support import (
    Outage,
    assert_frames_equal,
    fail_on_write,
    get_query_plan,
    rows,
    create_session,
)

CAPS = [Caps(1, 3), Caps(2, 3), Caps(3, 2), Caps(4, 99), Caps(70, 80)]


@pytest.fixture(scope="module")
def recommender(any_scale, data_dirs):
    return Inputs(any_scale, data_dirs["awkward"]).recommender()


@pytest.fixture(scope="module")
def lists(recommender, any_scale):
    def recommend(caps):
        return materialize(recommender.recommend_with_names(caps))

    return dict(
        zip(
            CAPS,
            run_concurrently(any_scale, *(partial(recommend, caps) for caps in CAPS)),
        )
    )


@pytest.fixture(scope="module")
def candidates(runner):
    statement = (
        f"{FROM_RECEIPTS} FROM candidates ORDER BY {SIMILARITY_DESC}, product_id"
    )
    return runner.sql(statement, "awkward")


@pytest.mark.parametrize("caps", CAPS, ids=str)
def test_capped_recommendations_match_greedy_selection(lists, candidates, caps):
    counts, expected = Counter(), []
    for row in candidates.itertuples():
        customer_id = row.customer_id
        if (
            counts[customer_id, "subclass", row.subclass_id] < caps.per_subclass
            and counts[customer_id, "class", row.class_id] < caps.per_class
        ):
            counts.update(
                [
                    customer_id,
                    (customer_id, "subclass", row.subclass_id),
                    (customer_id, "class", row.class_id),
                ]
            )
            expected.append((customer_id, counts[customer_id], row.product_id))
    assert rows(lists[caps], "customer_id", "rank", "product_id") == sorted(expected)


def test_finds_products_ranked_low_within_a_subclass(lists):
    milk = lists[Caps(4, 99)].where(
        f"customer_id = {HOUSE_CARD_ID} and subclass = 'Milk'"
    )
    assert {row.product for row in milk.collect()} == {
        "Milk 70",
        "Milk 73",
        "Milk 74",
        "Milk 140",
    }


def test_matrix_scorer_is_used_only_within_size_limit(recommender, spark):
    is_small = recommender.purchases.sparkSession is spark
    assert isinstance(recommender.scorer, MatrixScorer if is_small else JoinScorer)


def test_scoring_all_customers_uses_one_shuffle_and_no_cross_join(spark, data_dirs):
    plan = get_query_plan(Inputs(spark, data_dirs["awkward"]).recommender().recommend())
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("width", [1, 1 << 20, 1 << 30])
def test_groups_are_never_split_between_batches(width):
    keys = np.repeat([-5, 0, 1, 4, 8, 9, 11, 12], [1, 1, 1, 1, 12, 1, 3, 5])
    batches = pa.table({"key": keys}).to_batches(max_chunksize=5)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", width)
    ]
    assert [key for batch in rebatched for key in batch] == keys.tolist()
    assert sum(len(set(batch)) for batch in rebatched) == 8


def test_publish_is_atomic_across_failure_and_rerun(spark, runner, data_dirs, tmp_path):
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    inputs = Inputs(session, data_dirs["awkward"])
    expected = runner.sql(RECOMMEND, "awkward")
    output_table = Table(spark, str(tmp_path / "recommendations"))

    def run(**options):
        publish_recommendations(
            inputs.table("receipts"), inputs.taxonomy, str(tmp_path), **options
        )

    run(
        targets=local_frame(
            session, [(101,), (101,), (None,), (103,)], "customer_id long"
        )
    )
    with fail_on_write(1), pytest.raises(Outage):
        run()
    assert_frames_equal(output_table.read(), expected[expected.customer_id == 101])
    run()
    assert_frames_equal(output_table.read(), expected)


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (Caps, (0, 1)),
        (Thresholds, (1.5, 0.3)),
        (Thresholds, (0.1, float("nan"))),
        (Weights, (0,)),
    ],
)
def test_rejects_invalid_settings(settings, values):
    with pytest.raises(ValueError):
        settings(*values)
