"""Approximate queries with known error bounds, based on sketches, sampling and an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import sketches
from aislewise.operators.baskets import (
    count_items_per_line,
    match_products,
    explode_item_names,
)
from aislewise.operators.lookalikes import find_lookalikes
from aislewise.operators.rules import RULE_KEY
from aislewise.plans.customers import CustomerProfiles
from aislewise.plans.sales import Sales
from aislewise.queries.inputs import Inputs
from aislewise.settings import CLASS, SUBCLASS, UNKNOWN
from aislewise.sources.tables import as_baskets

SEED = 1
NEIGHBOURS = 5
SIZE_PERMILLES = (500, 900, 990, 999)
SPENDING_PERMILLES = (500, 900, 990)
SPENDING_RANK_ERROR = 0.001
BEST_SELLER_SHARE = 0.0015
# This sample size keeps the standard error below 0.002 for support and 0.008 for confidence.
RULE_SAMPLE_BASKETS = 65_536


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and products per category."""
    inputs = Inputs(spark, data_dir)
    items = explode_item_names(as_baskets(inputs.table("receipts"), drop_repeats=False))
    return sketches.category_reach(match_products(items, inputs.taxonomy))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of basket size in the transactions file."""
    sizes = count_items_per_line(Inputs(spark, data_dir).table("basket_lines"))
    return sketches.histogram_quantiles(sizes, "basket_size", SIZE_PERMILLES)


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of buyers' normalized spending per class, for choosing a feature cap."""
    profiles = CustomerProfiles.of(Inputs(spark, data_dir).sales()).profiles([CLASS])
    class_profiles = profiles.withColumnRenamed("category_id", "class_id").where(
        f"class_id != {UNKNOWN}"
    )
    quantiles = sketches.quantiles(
        class_profiles,
        "normalized",
        SPENDING_PERMILLES,
        SPENDING_RANK_ERROR,
        by=["class_id"],
    )
    return quantiles.withColumnRenamed("value_count", "buyer_count")


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that make up about 0.15% or more of items, using a fixed-size sketch."""
    items = explode_item_names(as_baskets(Inputs(spark, data_dir).table("receipts")))
    return sketches.frequent_names(items, BEST_SELLER_SHARE)


def approx_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class and subclass association rules from a uniform sample of whole receipts."""
    inputs = Inputs(spark, data_dir)
    receipts = inputs.table("receipts")
    sample = sketches.sample_by_key(receipts, "receipt_id", RULE_SAMPLE_BASKETS, SEED)
    rules = Sales.from_receipts(sample, inputs.taxonomy).pair_rules()
    return rules.selectExpr(
        *RULE_KEY,
        "baskets as sample_size",
        "support as support_estimate",
        "confidence as confidence_estimate",
    )


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per customer, with about 90% recall."""
    inputs = Inputs(spark, data_dir)
    customer_vectors = CustomerProfiles.of(inputs.sales()).taste_vectors()
    return find_lookalikes(
        customer_vectors, inputs.taxonomy.counts[SUBCLASS] + 1, NEIGHBOURS, seed=SEED
    )
