"""Queries that backfill each streaming job from a stored table in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.sql import to_sorted_csv
from aislewise.jobs.recommendations import publish_vectors
from aislewise.operators.baskets import product_demand
from aislewise.operators.rules import RULE_COLUMNS
from aislewise.queries.inputs import Inputs
from aislewise.scaling.threads import run_concurrently
from aislewise.sources.streams import replay
from aislewise.storage.scratch import new_folder
from aislewise.storage.tables import publish
from aislewise.streaming.ingest import BasketIngest, CatalogStream
from aislewise.streaming.itemsets import ItemsetStream
from aislewise.streaming.job import StreamJob
from aislewise.streaming.receipts import (
    DemandStream,
    HistoryStream,
    ProfileStream,
    RecommendationStream,
    RuleStream,
)
from aislewise.streaming.segments import SegmentStream
from aislewise.streaming.serving import CheckoutStream, RequestStream

Job = TypeVar("Job", bound=StreamJob)


def _backfill(
    create_job: Callable[[str], Job], table: DataFrame, file_format: str = "parquet"
) -> Job:
    """Create a job in a scratch directory and replay all of ``table`` through it."""
    spark = table.sparkSession
    job, stream = run_concurrently(
        spark,
        lambda: create_job(new_folder(spark)),
        lambda: replay(table, file_format=file_format),
    )
    job.catch_up(stream)
    return job


def _backfill_receipts(kind: type[Job], spark: SparkSession, data_dir: str) -> Job:
    inputs = Inputs(spark, data_dir)
    return _backfill(
        lambda job_dir: kind(spark, job_dir, inputs.taxonomy), inputs.table("receipts")
    )


def stream_basket_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files as they arrive, then count the stored baskets' items per product."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("basket_lines").select("line")
    job = _backfill(
        lambda job_dir: BasketIngest(spark, job_dir, inputs.taxonomy), lines, "text"
    )
    return product_demand(job.baskets.read())


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer profiles built from spend that is updated as receipts arrive."""
    return _backfill_receipts(ProfileStream, spark, data_dir).profiles()


def stream_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt count and first receipt for each customer and purchased product."""
    return _backfill_receipts(HistoryStream, spark, data_dir).history()


def stream_daily_class_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and baskets per class and day, attributing late receipts to their event date."""
    return _backfill_receipts(DemandStream, spark, data_dir).daily_demand.read()


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class and subclass rules published after the last micro-batch of receipts."""
    return (
        _backfill_receipts(RuleStream, spark, data_dir)
        .rules.read()
        .selectExpr(*RULE_COLUMNS)
    )


def stream_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact association rules of any antecedent size, maintained across micro-batches."""
    rules = _backfill_receipts(ItemsetStream, spark, data_dir).rules.read()
    return rules.withColumn("antecedent", to_sorted_csv("antecedent"))


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer recommendations published after the last micro-batch of receipts."""
    job = _backfill_receipts(RecommendationStream, spark, data_dir)
    return job.recommendations.read().drop("subclass_id")


def stream_segment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment, using seven centroids updated from the receipt stream."""
    return _backfill_receipts(SegmentStream, spark, data_dir).assignments()


def stream_catalog_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored taxonomy's products after streaming upserts; the latest update wins."""
    inputs = Inputs(spark, data_dir)

    def create_job(job_dir: str) -> CatalogStream:
        job = CatalogStream(spark, job_dir)
        job.store.reset(inputs.catalog())
        return job

    taxonomy = _backfill(create_job, inputs.table("catalog_updates")).store.load()
    return taxonomy.products.frame.selectExpr(
        "product", "product_id", "subclass", "class_name"
    )


def stream_checkout_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incoming receipt, suggest the most similar subclass that it does not contain."""
    inputs = Inputs(spark, data_dir)

    def create_job(job_dir: str) -> CheckoutStream:
        vectors = publish_vectors(inputs.sales(), job_dir)
        return CheckoutStream(spark, job_dir, inputs.taxonomy, vectors)

    return _backfill(create_job, inputs.table("receipts")).suggestions.read()


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each incoming request with the customer's published recommendations or a fallback."""
    inputs = Inputs(spark, data_dir)

    def create_job(job_dir: str) -> RequestStream:
        recommender = inputs.recommender()
        recommendations = publish(recommender.recommend(), f"{job_dir}/recommendations")
        return RequestStream(
            spark, job_dir, recommendations, recommender.customers.ids().frame
        )

    return _backfill(create_job, inputs.table("rec_requests")).answers.read()
