"""Tests for stream recovery after mid-batch failures and handling of redelivered rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aislewise.errors import TaxonomyChangedError
from aislewise.operators.baskets import product_demand
from aislewise.operators.rules import RULE_COLUMNS
from aislewise.queries import profiles_sql, rules_sql, streams_sql
from aislewise.queries.inputs import Inputs
from aislewise.settings import Clustering
from aislewise.sources.streams import TEXT_SCHEMA, read_landing, replay
from aislewise.sources.tables import SCHEMAS
from aislewise.storage.scratch import materialize
from aislewise.storage.tables import Batch
from aislewise.streaming import ingest, receipts, segments, serving
from tests.shops import NEW_YEAR, write_table
from tests.support import assert_frames_equal, fail_on_write, rows, build_taxonomy


@pytest.fixture(scope="module")
def inputs(spark, data_dirs):
    return Inputs(spark, data_dirs["awkward"])


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def run_with_outage(spark, inputs, landing, tmp_path):
    """Stream half a table, then the full table, failing the second batch once at a given write."""

    def run(job_factory, table_name, *job_args, failing_write=1):
        def run_stream():
            job = job_factory(spark, str(tmp_path / "job"), *job_args)
            job.catch_up(
                read_landing(
                    spark, str(landing), SCHEMAS[table_name], files_per_batch=1
                )
            )
            return job

        full_table = pq.read_table(f"{inputs.data_dir}/{table_name}.parquet")
        pq.write_table(full_table[len(full_table) // 2 :], landing / "half.parquet")
        run_stream()
        pq.write_table(full_table, landing / "whole.parquet")
        with fail_on_write(failing_write), pytest.raises(
            StreamingQueryException, match="Outage"
        ):
            run_stream()
        return run_stream()

    return run


def test_profile_stream_recovers_from_failure(run_with_outage, inputs, runner):
    job = run_with_outage(receipts.ProfileStream, "receipts", inputs.taxonomy)
    assert_frames_equal(
        job.profiles(), runner.sql(profiles_sql.CUSTOMER_PROFILES, "awkward")
    )


def test_history_stream_recovers_from_failure(run_with_outage, inputs, runner):
    job = run_with_outage(receipts.HistoryStream, "receipts", inputs.taxonomy)
    assert_frames_equal(
        job.history(), runner.sql(streams_sql.FIRST_PURCHASES, "awkward")
    )


def test_demand_stream_recovers_from_failure(run_with_outage, inputs, runner):
    job = run_with_outage(receipts.DemandStream, "receipts", inputs.taxonomy)
    assert_frames_equal(
        job.daily_demand.read(), runner.sql(streams_sql.DAILY_CLASS_DEMAND, "awkward")
    )


def test_rule_stream_recovers_from_failure_between_count_and_publish(
    run_with_outage, inputs, runner
):
    job = run_with_outage(
        receipts.RuleStream, "receipts", inputs.taxonomy, failing_write=2
    )
    assert_frames_equal(
        job.rules.read().select(*RULE_COLUMNS),
        runner.sql(rules_sql.PAIR_RULES, "awkward"),
    )


def test_recommendation_stream_recovers_from_failure_between_table_writes(
    run_with_outage, inputs, runner
):
    def create_job(spark, job_dir):
        return receipts.RecommendationStream(
            spark, job_dir, inputs.taxonomy, refresh_every=5
        )

    job = run_with_outage(create_job, "receipts", failing_write=2)
    expected_pdf = runner.sql(streams_sql.CURRENT_RECOMMENDATIONS, "awkward")
    assert_frames_equal(job.recommendations.read().drop("subclass_id"), expected_pdf)


def test_checkout_stream_recovers_from_failure(run_with_outage, inputs, runner):
    vectors_df = materialize(inputs.vectors())
    job = run_with_outage(
        serving.CheckoutStream, "receipts", inputs.taxonomy, vectors_df
    )
    assert_frames_equal(
        job.suggestions.read(), runner.sql(streams_sql.CHECKOUT_SUGGESTIONS, "awkward")
    )


def test_request_stream_recovers_from_failure(run_with_outage, inputs, runner):
    recommender = inputs.recommender()
    recommendations_df = materialize(recommender.recommend())
    active_customers_df = recommender.customers.ids().frame
    job = run_with_outage(
        serving.RequestStream, "rec_requests", recommendations_df, active_customers_df
    )
    assert_frames_equal(
        job.answers.read(), runner.sql(streams_sql.REQUEST_ANSWERS, "awkward")
    )


def test_catalog_stream_recovers_from_failure(
    run_with_outage, inputs, runner, spark, tmp_path
):
    ingest.CatalogStream(spark, str(tmp_path / "job")).store.reset(inputs.catalog())
    store = run_with_outage(ingest.CatalogStream, "catalog_updates").store
    products_df = store.products.read()
    expected_pdf = runner.sql(streams_sql.EDITED_PRODUCT_NAMES, "awkward")
    assert_frames_equal(products_df.select(*expected_pdf.columns), expected_pdf)
    assert rows(products_df, "product_id") == [(n,) for n in range(len(expected_pdf))]
    assert rows(store.rejected_edits.read(), "line") == [
        ("broken",),
        ("broken too, /",),
    ]


def test_batch_of_duplicate_edits_does_not_republish_dimensions(
    spark, inputs, tmp_path
):
    job = ingest.CatalogStream(spark, str(tmp_path))
    job.store.reset(inputs.catalog())
    published_dirs = []
    for batch_id in range(2):
        job.apply(inputs.table("catalog_updates"), Batch("edits", batch_id))
        published_dirs += job.store.products.folders()
    assert published_dirs[0] == published_dirs[1]


@pytest.mark.parametrize("data", ["sf0.01", "uncatalogued", "empty"])
def test_catalog_backfill_keeps_ids_stable_and_contiguous(runner, data):
    original_ids = runner.result("build_taxonomy", data).set_index("product").product_id
    updated_pdf = runner.result("stream_catalog_upserts", data)
    expected_pdf = runner.sql(streams_sql.EDITED_PRODUCT_NAMES, data)
    assert_frames_equal(updated_pdf.drop(columns="product_id"), expected_pdf)
    assert sorted(updated_pdf.product_id) == list(range(len(updated_pdf)))
    assert (
        updated_pdf.set_index("product")
        .product_id[original_ids.index]
        .equals(original_ids)
    )


def test_text_files_are_ingested_exactly_once_and_duplicate_lines_are_kept(
    spark, landing, tmp_path
):
    def run_stream():
        job = ingest.BasketIngest(spark, str(tmp_path / "job"), taxonomy)
        job.catch_up(read_landing(spark, str(landing), TEXT_SCHEMA, 1, "text"))
        return job.baskets.read()

    taxonomy = build_taxonomy(spark, ["a, X", "b, X"])
    for filename in ("first.txt", "second.txt"):
        (landing / filename).write_text("a,a,b\n,,\n\na,a,b\n")
    with fail_on_write(2), pytest.raises(StreamingQueryException, match="Outage"):
        run_stream()
    baskets_df = run_stream()
    assert (
        len(set(rows(baskets_df, "batch_id", "basket_id"))) == baskets_df.count() == 8
    )
    assert rows(product_demand(baskets_df)) == [(-1, 2, 2), (0, 8, 4), (1, 4, 4)]


def test_centres_are_updated_when_customer_profiles_drift(spark, landing, tmp_path):
    def write_batch(batch_id, first_group_basket, second_group_basket):
        baskets = [first_group_basket] * 5 + [second_group_basket] * 5
        receipt_rows = [
            (10 * batch_id + n, n, 1, None, NEW_YEAR, names)
            for n, names in enumerate(baskets)
        ]
        write_table(landing / f"{batch_id}.parquet", "receipts", receipt_rows)

    def run_stream():
        job = segments.SegmentStream(
            spark, str(tmp_path / "job"), taxonomy, Clustering(2, 3)
        )
        job.catch_up(read_landing(spark, str(landing), SCHEMAS["receipts"], 1))
        totals = job.totals()
        return sorted(
            zip(totals.centres().tolist(), totals.sizes, range(2), strict=True)
        )

    taxonomy = build_taxonomy(spark, ["a, X", "b, Y", "c, Z"])
    write_batch(0, ["a"], ["b"])
    (stable_centre, _, stable_id), (drifting_centre, _, drifting_id) = run_stream()
    assert (stable_centre, drifting_centre) == ([0, 2, 0], [2, 0, 0])

    write_batch(1, ["c"], [])
    with fail_on_write(2), pytest.raises(StreamingQueryException, match="Outage"):
        run_stream()
    assert run_stream() == [([0, 2, 0], 5, stable_id), ([2, 0, 2], 5, drifting_id)]


def test_restart_with_changed_taxonomy_raises(spark, tmp_path):
    def create_job(*catalog):
        return receipts.ProfileStream(
            spark, str(tmp_path), build_taxonomy(spark, catalog)
        )

    create_job("a, X", "b, Y")
    create_job("a, X", "b, Y", "a, X")
    with pytest.raises(TaxonomyChangedError):
        create_job("a, X", "b, Y", "a, Y")


def test_replay_produces_multiple_micro_batches(spark, inputs, tmp_path):
    job = receipts.DemandStream(spark, str(tmp_path), inputs.taxonomy)
    job.catch_up(replay(inputs.table("receipts"), batches=4))
    assert [batch.number for batch in job.daily_demand.batches()] == [3]


def test_jobs_sharing_directory_process_all_rows_or_fail_on_checkpoint_change(
    spark, landing, tmp_path
):
    def ingest_receipt(job, receipt_id):
        receipt = (receipt_id, 7, 1, NEW_YEAR, NEW_YEAR, ["a"])
        write_table(landing / f"{receipt_id}.parquet", "receipts", [receipt])
        job.catch_up(read_landing(spark, str(landing), SCHEMAS["receipts"], 10))
        return job

    job_args = spark, str(tmp_path / "job"), build_taxonomy(spark, ["a, X"])
    original_conf = spark.conf.getAll
    ingest_receipt(receipts.DemandStream(*job_args), 0)
    second_job = ingest_receipt(receipts.ProfileStream(*job_args), 1)
    assert rows(second_job.spending.read(), "item_count") == [(2,)]
    assert spark.conf.getAll == original_conf

    new_checkpoint_job = receipts.ProfileStream(*job_args)
    new_checkpoint_job.checkpoint = str(tmp_path / "new_checkpoint")
    with pytest.raises(StreamingQueryException, match="cannot be continued"):
        ingest_receipt(new_checkpoint_job, 2)
    assert rows(new_checkpoint_job.spending.read(), "item_count") == [(2,)]
