"""Queries that build, validate and update customer profiles, and measure their drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.catalog import TaxonomyStore
from aislewise.jobs.profiles import MonthlySpending, ProfileStore, publish_profiles
from aislewise.jobs.records import CustomerRecords
from aislewise.operators import insight, profiles
from aislewise.operators.baskets import explode_item_names
from aislewise.operators.checks import reconcile
from aislewise.operators.similarity import profile_movement
from aislewise.operators.taxonomy import PRODUCT_COLUMNS
from aislewise.plans.customers import CustomerProfiles
from aislewise.plans.sales import Sales
from aislewise.queries.inputs import Inputs
from aislewise.scaling.sized import measured
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import CATEGORY_LEVELS
from aislewise.sources.tables import as_baskets
from aislewise.storage.scratch import materialize, new_folder

SAMPLE_IDS = 5
DRIFT_SPLIT_DAY = "2025-04-01"


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish item count, share and normalized spending per customer and category."""
    inputs = Inputs(spark, data_dir)
    return publish_profiles(
        inputs.table("receipts"), inputs.taxonomy, new_folder(spark)
    )


def profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge receipts incrementally by posting month and return the resulting spending table."""
    inputs = Inputs(spark, data_dir)
    spending = MonthlySpending(spark, new_folder(spark))
    spending.merge(inputs.table("receipts"), inputs.taxonomy)
    return spending.table.read()


def profile_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored profiles before and after reclassifying purchases with the updated catalog."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_folder(spark)
    taxonomy_store = TaxonomyStore(spark, output_dir)
    profile_store = ProfileStore(spark, output_dir)
    receipts = inputs.table("receipts")
    before = profile_store.build(receipts, taxonomy_store.reset(inputs.catalog()))
    taxonomy_store.merge(inputs.catalog_edits())
    return profiles.compare_profiles(
        before, profile_store.restate(receipts, taxonomy_store.load())
    )


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the target customers' records and summarize the data still stored per customer."""
    inputs = Inputs(spark, data_dir)
    records = CustomerRecords(spark, new_folder(spark))
    records.build(inputs.table("receipts"), inputs.taxonomy)
    records.erase(inputs.table("target_customers"))
    return records.summary()


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's purchased items and distinct categories at each level."""
    return profiles.spending_totals(Inputs(spark, data_dir).sales().spending())


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of customers with a purchase and the five smallest of their IDs."""
    baskets = as_baskets(Inputs(spark, data_dir).table("receipts"), drop_repeats=False)
    active = materialize(profiles.active_customers(baskets))
    smallest_ids = active.orderBy("customer_id").limit(SAMPLE_IDS)
    sample_ids = smallest_ids.selectExpr(
        "array_join(collect_list(string(customer_id)), ',')"
    )
    return active.selectExpr("count(*) as customer_count").withColumn(
        "sample_ids", sample_ids.scalar()
    )


def normalization_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share total and normalization factor (1 / mean share)."""
    spending = _spending_by_customer(Inputs(spark, data_dir).sales())
    return profiles.normalization_factors(spending, count_buyers=True).frame.drop(
        "item_count"
    )


def _spending_by_customer(sales: Sales) -> DataFrame:
    spending = measured(sales.spending(), compact=True)
    return spending.spread("customer_id", fan_out=len(CATEGORY_LEVELS))


def _reconciliation(inputs: Inputs) -> DataFrame:
    sales = inputs.sales()
    shares = profiles.spending_shares(_spending_by_customer(sales))
    return reconcile(sales.raw_sizes, shares)


def check_item_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile profile item counts against the raw receipts at each level."""
    return _reconciliation(Inputs(spark, data_dir)).selectExpr(
        "level",
        "expected_items as expected",
        "actual_items as actual",
        "items_ok as ok",
    )


def check_share_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that shares sum to the number of active customers at each level."""
    return _reconciliation(Inputs(spark, data_dir)).selectExpr(
        "level",
        "expected_shares as expected",
        "actual_shares as actual",
        "shares_ok as ok",
    )


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct catalog products each customer has purchased, with their categories."""
    inputs = Inputs(spark, data_dir)
    items = explode_item_names(as_baskets(inputs.table("receipts"), drop_repeats=False))
    history = insight.purchase_history(items, inputs.taxonomy)
    return history.selectExpr("customer_id", *PRODUCT_COLUMNS)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each profile before and since April 1 by cosine similarity to find stale ones."""
    sales_before, sales_after = Inputs(spark, data_dir).sales_around(DRIFT_SPLIT_DAY)
    before, after = run_concurrently(
        spark,
        lambda: CustomerProfiles.of(sales_before),
        lambda: CustomerProfiles.of(sales_after),
    )
    row_count = before.spending.rows + after.spending.rows
    return profile_movement(before.interest(), after.interest(), row_count)
