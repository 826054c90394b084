"""Per-customer queries: target resolution, top subclasses and similar customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import insight
from aislewise.operators.profiles import active_customers
from aislewise.operators.similarity import nearest_neighbours
from aislewise.plans.customers import (
    CustomerProfiles,
    customer_ids,
    unbought_favourites,
)
from aislewise.queries.inputs import Inputs
from aislewise.scaling.sized import measured
from aislewise.sources.tables import as_baskets

FAVOURITES = 5
NEIGHBOURS = 5


def resolve_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to the requested customer if active, or else to a flagged fallback."""
    inputs = Inputs(spark, data_dir)
    active = measured(
        active_customers(as_baskets(inputs.table("receipts"), drop_repeats=False))
    )
    requests = (
        inputs.table("rec_requests").select("request_id", "customer_id").distinct()
    )
    return insight.resolve_customers(requests, active)


def open_subclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subclasses in which each customer has purchased some but not all products."""
    inputs = Inputs(spark, data_dir)
    interest = CustomerProfiles.of(
        inputs.sales(), also=[insight.BOUGHT_COUNT]
    ).interest()
    return insight.subclasses_with_unbought_products(
        interest, inputs.taxonomy
    ).selectExpr(
        "customer_id", "subclass_id", "product_count", "bought_count", "normalized"
    )


def top_subclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five subclasses among those with unpurchased products."""
    inputs = Inputs(spark, data_dir)
    interest = CustomerProfiles.of(
        inputs.sales(), also=[insight.BOUGHT_COUNT]
    ).interest()
    return insight.favourite_subclasses(interest, inputs.taxonomy, FAVOURITES)


def unpurchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unpurchased products in each target customer's top five subclasses."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales(store=True)
    profiles = CustomerProfiles.of(sales, also=[insight.BOUGHT_COUNT])
    unpurchased = unbought_favourites(
        sales, profiles, inputs.table("target_customers"), FAVOURITES
    )
    return unpurchased.selectExpr(
        "customer_id", "rank as subclass_rank", "subclass_id", "product_id", "product"
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target customer's five exact nearest neighbours by cosine similarity."""
    inputs = Inputs(spark, data_dir)
    profiles = CustomerProfiles.of(inputs.sales())
    targets = profiles.only(customer_ids(inputs.table("target_customers")))
    return nearest_neighbours(
        targets.taste_vectors(), profiles.taste_vectors(), "customer_id", NEIGHBOURS
    )
