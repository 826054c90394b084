"""Queries for recommendations, similarity scores and evaluation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.catalog import TaxonomyStore, load_taxonomy
from aislewise.jobs.collaborative import train_and_publish
from aislewise.jobs.recommendations import publish_recommendations
from aislewise.jobs.tuning import tune_and_publish
from aislewise.operators import evaluation
from aislewise.operators.matching import rank_catalog
from aislewise.operators.taxonomy import Taxonomy
from aislewise.plans.recommender import Recommender
from aislewise.plans.sales import Sales
from aislewise.queries.inputs import Inputs
from aislewise.scaling.sized import measured
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import Caps, Mining, Thresholds
from aislewise.sources.orders import order_buyers, order_items, part_entries
from aislewise.storage.scratch import new_folder

BEST_PRODUCTS = 5
AUDIENCE_SIZE = 100
WIDER_CAPS = Caps(per_subclass=1, per_class=2)
BACKTEST_SPLIT_DAY = "2025-06-01"
BACKTEST_CUTOFFS = (1, 3, 5, 10)
SCORE_BANDS = 10
TUNING_GRID = [
    Thresholds(s / 1000, c / 100) for s in (10, 40, 80) for c in (20, 30, 60)
]
# Warehouse orders spread evenly over many subclasses in a few classes, unlike grocery baskets.
ORDER_MINING = Mining(
    classes=Thresholds(0.04, 0.40), subclasses=Thresholds(0.004, 0.07)
)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and publish each customer's top unpurchased product per class."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_folder(spark)
    taxonomy = load_taxonomy(inputs.catalog(), output_dir)
    return publish_recommendations(inputs.table("receipts"), taxonomy, output_dir)


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between customer preference vectors and subclass vectors."""
    return Inputs(spark, data_dir).recommender().scores()


def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full, unfiltered catalog by score for each target customer."""
    inputs = Inputs(spark, data_dir)
    recommender = inputs.recommender().only(inputs.table("target_customers"))
    return rank_catalog(recommender.scores(), recommender.purchases, inputs.taxonomy)


def best_unpurchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five unpurchased products, without diversity caps."""
    return Inputs(spark, data_dir).recommender().best(BEST_PRODUCTS)


def diversify_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend with relaxed diversity caps: one product per subclass and two per class."""
    return Inputs(spark, data_dir).recommender().recommend(WIDER_CAPS)


def recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations per active customer to identify those with few or none."""
    recommender = Inputs(spark, data_dir).recommender()
    return evaluation.count_recommendations(
        recommender.recommend(), recommender.customers.ids().frame
    )


def recommend_from_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender on warehouse tables, with orders as baskets and parts as products."""
    inputs = Inputs(spark, data_dir)
    taxonomy, buyers = run_concurrently(
        spark,
        lambda: Taxonomy.from_entries(part_entries(inputs.table("part"))),
        lambda: measured(order_buyers(inputs.table("orders"))),
    )
    sales = Sales.from_items(order_items(inputs.table("lineitem")), buyers, taxonomy)
    recommender = Recommender.train(sales, ORDER_MINING)
    return recommender.recommend_with_names().selectExpr(
        "customer_id",
        "rank",
        "bigint(product) product_id",
        "subclass",
        "class_name",
        "similarity",
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each recommendation's score by affinity tier of the product's vector."""
    return Inputs(spark, data_dir).recommender().reasons()


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on receipts before June and measure precision and hit rate on later purchases."""
    train_sales, test_sales = Inputs(spark, data_dir).sales_around(
        BACKTEST_SPLIT_DAY, store=True
    )
    recommender = Recommender.train(train_sales)
    customer_ids = recommender.customers.ids().frame
    return evaluation.backtest(
        recommender.recommend(), customer_ids, test_sales.items, BACKTEST_CUTOFFS
    )


def recommender_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine support/confidence pairs and publish recommendations using the best one."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_folder(spark)
    trials = tune_and_publish(
        inputs.table("receipts"),
        inputs.taxonomy,
        output_dir,
        TUNING_GRID,
        BACKTEST_SPLIT_DAY,
    )
    return trials.selectExpr(
        "bigint(rint(1000 * support)) as support_permille",
        "bigint(rint(100 * confidence)) as confidence_percent",
        "* except (support, confidence)",
    )


def collaborative_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer by collaborative filtering on pre-June purchases."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_folder(spark)
    recommendations, _ = train_and_publish(
        inputs.table("receipts"),
        inputs.taxonomy,
        output_dir,
        BACKTEST_SPLIT_DAY,
        BEST_PRODUCTS,
    )
    return recommendations


def recommendation_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest precision per 0.1-wide similarity bucket, for choosing a score threshold."""
    train_sales, test_sales = Inputs(spark, data_dir).sales_around(
        BACKTEST_SPLIT_DAY, store=True
    )
    recommendations = Recommender.train(train_sales).recommend()
    return evaluation.precision_by_score(recommendations, test_sales.items, SCORE_BANDS)


def recommendation_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations per class by what is new to the customer: product, subclass or class."""
    recommender = Inputs(spark, data_dir).recommender()
    return evaluation.novelty_by_class(
        recommender.recommend(), recommender.customers.spending.frame
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers each product is recommended to, along with its existing buyers."""
    recommender = Inputs(spark, data_dir).recommender()
    products = recommender.taxonomy.products.frame
    return evaluation.product_exposure(
        recommender.recommend(), recommender.purchases, products
    )


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations that the pending catalog updates would add or drop."""
    inputs = Inputs(spark, data_dir)
    store = TaxonomyStore(spark, new_folder(spark))
    current_taxonomy = store.reset(inputs.catalog())

    def build_recommendations(taxonomy: Taxonomy) -> DataFrame:
        sales = Sales.from_receipts(inputs.table("receipts"), taxonomy, store=True)
        return Recommender.train(sales).recommend()

    def update_and_recommend() -> DataFrame:
        store.merge(inputs.catalog_edits())
        return build_recommendations(store.load())

    return evaluation.diff_recommendations(
        *run_concurrently(
            spark, lambda: build_recommendations(current_taxonomy), update_and_recommend
        )
    )


def subclass_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a promotion audience for each subclass: its 100 highest-scoring non-buyers."""
    return Inputs(spark, data_dir).recommender().audiences(AUDIENCE_SIZE)
