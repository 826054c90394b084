"""Jobs that read two text files: anonymous baskets and a categorized product list."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.jobs.catalog import load_taxonomy, quarantine_malformed_lines
from aislewise.operators.baskets import parse_baskets, with_assigned_customer
from aislewise.operators.catalog import catalog_entries
from aislewise.operators.insight import BOUGHT_COUNT, resolve_customers
from aislewise.operators.matching import BOUGHT_MASK_AGG
from aislewise.operators.rules import with_category_names
from aislewise.operators.taxonomy import PRODUCT_COLUMNS, Taxonomy
from aislewise.plans.customers import CustomerProfiles, unbought_favourites
from aislewise.plans.recommender import Recommender, scorer_from_rules
from aislewise.plans.sales import Sales
from aislewise.scaling.sized import local_frame, measured
from aislewise.scaling.threads import run_concurrently
from aislewise.settings import Assignment, Mining, Thresholds
from aislewise.sources.text import read_lines, read_lines_unordered
from aislewise.storage.tables import publish

log = logging.getLogger(__name__)

_SAMPLE_IDS = 5


@dataclass(frozen=True)
class FileOptions:
    """Options for the file-based jobs. Rejected lines and results are written under ``output``."""

    transactions: str = "transactions.csv"
    products: str = "products.csv"
    output: str = "aislewise-output"
    target: int = 0
    assignment: Assignment = Assignment()
    thresholds: Thresholds = Thresholds()
    strict: bool = False


@dataclass(frozen=True)
class Target:
    """The requested customer or a fallback; ``customer_id`` is None if all baskets are empty."""

    customer_id: int | None
    is_fallback: bool
    active_customers: int
    # Sample of active customer ids, set only if some customers have no purchases.
    sample_ids: str | None = None


@dataclass(frozen=True)
class Listing:
    """Product results for the target customer, with metadata about the run."""

    options: FileOptions
    target: Target
    subject: str
    rows: DataFrame
    row_count: int

    def summary(self) -> str:
        options, target = self.options, self.target
        lines = [
            f"transactions: {options.transactions}",
            f"products: {options.products}",
            f"support {options.thresholds.support}, confidence {options.thresholds.confidence}",
            f"seed {options.assignment.seed}: {target.active_customers} of "
            f"{options.assignment.customers} customers have purchases",
        ]
        if target.sample_ids:
            lines.append(f"among them: {target.sample_ids}")
        if target.is_fallback:
            lines.append(
                f"target {options.target} has none; serving {target.customer_id} instead"
            )
        return "\n".join([*lines, f"{self.subject}: {self.row_count}"])


def read_basket_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a transactions file as ``(basket_id, names)``, with baskets numbered by line."""
    return parse_baskets(read_lines(spark, path))


def read_catalog_file(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Read catalog entries, quarantining malformed lines in ``<output>/rejected_lines``."""
    lines = read_lines(spark, path)
    quarantine_malformed_lines(lines, output, strict)
    return catalog_entries(lines)


def recommend_for_target(
    spark: SparkSession, options: FileOptions = FileOptions()
) -> Listing:
    """Return the target customer's top unpurchased product in each class, ranked."""
    sales = _read_sales(spark, options)
    mining = Mining.uniform(options.thresholds)
    recommender, _ = run_concurrently(
        spark, lambda: Recommender.train(sales, mining), lambda: sales.raw_totals
    )
    target = _reconcile_and_resolve_target(recommender.customers, sales, options)
    return _build_recommendation_listing(recommender, options, target)


def report_for_target(
    spark: SparkSession, options: FileOptions = FileOptions(), subclasses: int = 5
) -> Listing:
    """List all unpurchased products in the target customer's top subclasses."""
    sales = _read_sales(spark, options)
    customers, _ = run_concurrently(
        spark,
        lambda: CustomerProfiles.of(sales, also=[BOUGHT_COUNT]),
        lambda: sales.raw_totals,
    )
    target = _reconcile_and_resolve_target(customers, sales, options)
    return _build_report_listing(sales, customers, options, target, subclasses)


def report_and_recommend(
    spark: SparkSession, options: FileOptions = FileOptions(), subclasses: int = 5
) -> list[Listing]:
    """Return the target's report and recommendations, reading files and building profiles once."""
    sales = _read_sales(spark, options)
    mining = Mining.uniform(options.thresholds)
    customers, scorer, *_ = run_concurrently(
        spark,
        lambda: CustomerProfiles.of(sales, also=[BOUGHT_MASK_AGG, BOUGHT_COUNT]),
        lambda: scorer_from_rules(sales.taxonomy, sales.pair_rules(mining)),
        lambda: sales.taxonomy.products,
        lambda: sales.raw_totals,
    )
    target = _reconcile_and_resolve_target(customers, sales, options)
    scoring_profiles = replace(
        customers, spending=customers.spending.select("* except (bought_count)")
    )
    recommender = Recommender(
        sales.taxonomy, scoring_profiles, sales.purchases(), scorer
    )
    return run_concurrently(
        spark,
        lambda: _build_report_listing(sales, customers, options, target, subclasses),
        lambda: _build_recommendation_listing(recommender, options, target),
    )


def publish_rules(
    spark: SparkSession, options: FileOptions = FileOptions()
) -> DataFrame:
    """Overwrite ``<output>/rules`` with the named class and subclass rules, and return it."""
    baskets = parse_baskets(read_lines_unordered(spark, options.transactions))
    sales = Sales.from_baskets(baskets, _read_taxonomy(spark, options))
    rules = sales.pair_rules(Mining.uniform(options.thresholds))
    named_rules = with_category_names(rules, sales.taxonomy).selectExpr(
        "level",
        "antecedent",
        "antecedent_name",
        "consequent",
        "consequent_name",
        "basket_count",
        "support",
        "confidence",
    )
    return publish(named_rules, f"{options.output}/rules")


def _read_taxonomy(spark: SparkSession, options: FileOptions) -> Taxonomy:
    return load_taxonomy(
        read_lines(spark, options.products), options.output, options.strict
    )


def _read_sales(spark: SparkSession, options: FileOptions) -> Sales:
    taxonomy, baskets = run_concurrently(
        spark,
        lambda: _read_taxonomy(spark, options),
        lambda: read_basket_file(spark, options.transactions),
    )
    assigned_baskets = with_assigned_customer(baskets, options.assignment)
    return Sales.from_baskets(assigned_baskets, taxonomy, store=True)


def _customer_id_to_df(spark: SparkSession, customer_id: int | None) -> DataFrame:
    return local_frame(spark, [[customer_id]], "customer_id long")


def _reconcile_and_resolve_target(
    customers: CustomerProfiles, sales: Sales, options: FileOptions
) -> Target:
    spark = sales.items.sparkSession

    def resolve_target() -> Target:
        active_ids = measured(customers.ids().frame)
        sample_ids = None
        if active_ids.rows < options.assignment.customers:
            sample_rows = active_ids.frame.orderBy("customer_id").take(_SAMPLE_IDS)
            sample_ids = ", ".join(str(row.customer_id) for row in sample_rows)
        for resolved in resolve_customers(
            _customer_id_to_df(spark, options.target), active_ids
        ).collect():
            return Target(
                resolved.customer_id, resolved.is_fallback, active_ids.rows, sample_ids
            )
        return Target(None, False, 0)

    return run_concurrently(
        spark, resolve_target, lambda: customers.require_reconciled_with(sales)
    )[0]


def _build_recommendation_listing(
    recommender: Recommender, options: FileOptions, target: Target
) -> Listing:
    target_recommender = recommender.only(
        _customer_id_to_df(recommender.purchases.sparkSession, target.customer_id)
    )
    return _build_listing(
        options, target, "recommendations", target_recommender.recommend_with_names()
    )


def _build_report_listing(
    sales: Sales,
    customers: CustomerProfiles,
    options: FileOptions,
    target: Target,
    subclasses: int,
) -> Listing:
    target_df = _customer_id_to_df(sales.items.sparkSession, target.customer_id)
    report_df = unbought_favourites(sales, customers, target_df, subclasses)
    report_df = report_df.selectExpr(
        "customer_id", "rank", "normalized", *PRODUCT_COLUMNS
    )
    return _build_listing(options, target, "unbought products", report_df)


def _build_listing(
    options: FileOptions, target: Target, subject: str, df: DataFrame
) -> Listing:
    flagged_df = df.withColumn("is_fallback", F.lit(target.is_fallback))
    result = measured(
        flagged_df.selectExpr("customer_id", "is_fallback", *df.columns[1:])
    )
    listing = Listing(options, target, subject, result.frame, result.rows)
    log.info("%s", listing.summary())
    return listing
