"""Jobs avoid shuffling and storing unnecessary data."""

from unittest.mock import patch

from aislewise.operators.segments import recommend_from_segments
from aislewise.queries.inputs import Inputs
from aislewise.scaling.limits import BROADCAST_BYTES
from aislewise.scaling.sized import measured
from aislewise.sources.streams import replay
from aislewise.streaming.receipts import RecommendationStream
from tests.support import rows, create_session, count_shuffled_rows


def test_receipt_stream_prunes_unused_columns(spark, data_dirs, tmp_path):
    inputs = Inputs(spark, data_dirs["awkward"])
    job = RecommendationStream(spark, str(tmp_path), inputs.taxonomy)
    with patch.object(job, "apply") as mock_apply:
        job.catch_up(replay(inputs.table("receipts"), batches=1))
    assert mock_apply.call_args.args[0].columns == [
        "receipt_id",
        "customer_id",
        "products",
    ]


def test_scores_are_shuffled_once_and_only_for_popular_products(spark):
    session = create_session(spark, {BROADCAST_BYTES: "2000"})
    scores = session.range(5000).selectExpr(
        "id div 10 as customer_id",
        "id % 10 as subclass_id",
        "1 / (1 + id % 10) as similarity",
    )
    members = measured(
        session.range(500).selectExpr("id as customer_id", "0L as cluster_id")
    )
    popular = session.range(2).selectExpr(
        "0L as cluster_id", "id as product_id", "id as subclass_id", "id as class_id"
    )
    purchases = session.range(1).selectExpr("id as customer_id", "id as product_id")
    recommendations = recommend_from_segments(
        scores, members, measured(popular), purchases
    )
    actual = rows(recommendations)
    assert len(actual) == 999 and actual[:2] == [
        (0, 0, 1, 1, 1, 0.5),
        (1, 0, 1, 0, 0, 1.0),
    ]
    assert count_shuffled_rows(recommendations, "similarity") == 1000
