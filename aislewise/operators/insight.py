"""Customer-level queries: id resolution, purchase history, top subclasses and unbought products."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.functions.ranking import order_by_score_desc, top_n
from aislewise.operators.taxonomy import SUBCLASS_COLUMNS, Taxonomy
from aislewise.scaling.joins import lookup_join, prune_dimension
from aislewise.scaling.sized import SizedFrame

# Item aggregate that :func:`subclasses_with_unbought_products` requires in addition to spending.
BOUGHT_COUNT = "count(distinct product_id) as bought_count"


def resolve_customers(requests: DataFrame, active_customers: SizedFrame) -> DataFrame:
    """Resolve each request to a customer who has a profile.

    The request's ``customer_id`` is kept as ``requested_id``. If it is not in ``active_customers``,
    the smallest active id is used instead and ``is_fallback`` is true. The result is empty if there
    are no active customers.
    """
    renamed_requests = requests.withColumnRenamed("customer_id", "requested_id")
    active_ids = prune_dimension(active_customers, requests.select("customer_id"))
    active_ids = active_ids.select("customer_id as requested_id", "true as is_active")
    joined = lookup_join(renamed_requests, active_ids, ["requested_id"], "left")
    joined = joined.withColumn(
        "stand_in", active_customers.frame.selectExpr("min(customer_id)").scalar()
    )
    return joined.where("stand_in is not null").selectExpr(
        *renamed_requests.columns,
        "if(is_active, requested_id, stand_in) as customer_id",
        "is_active is null as is_fallback",
    )


def purchase_history(items: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the distinct catalog products each customer bought, with all taxonomy ids and names."""
    purchases = items.where("customer_id is not null").select("customer_id", "product")
    return lookup_join(
        purchases.distinct(), taxonomy.products, ["product"], keys_like=purchases
    )


def subclasses_with_unbought_products(
    spending: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Filter ``spending`` to rows whose ``bought_count`` is below the subclass's product count."""
    with_sizes = lookup_join(spending, taxonomy.subclass_sizes(), ["subclass_id"])
    return with_sizes.where("bought_count < product_count")


def favourite_subclasses(spending: DataFrame, taxonomy: Taxonomy, n: int) -> DataFrame:
    """Return each customer's top ``n`` subclasses by normalized spending, with ranks and names.

    Only subclasses with products that the customer has not bought are considered.
    """
    order = order_by_score_desc("normalized", "subclass_id")
    top_subclasses = top_n(
        subclasses_with_unbought_products(spending, taxonomy), ["customer_id"], order, n
    )
    with_names = lookup_join(
        top_subclasses.drop("class_id"), taxonomy.subclasses, ["subclass_id"]
    )
    return with_names.selectExpr("customer_id", "rank", *SUBCLASS_COLUMNS, "normalized")


def unbought_products(
    favourites: SizedFrame, purchases: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Expand each favourite subclass to all of its products that the customer has not bought."""
    products = taxonomy.products.frame.select("product_id", "product", "subclass_id")
    join_keys = ["customer_id", "product_id"]
    purchased = purchases.select(*join_keys).distinct()
    return lookup_join(products, favourites, ["subclass_id"]).join(
        purchased, join_keys, "left_anti"
    )
