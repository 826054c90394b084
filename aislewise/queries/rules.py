"""Market basket queries: frequent itemsets and association rules, overall, by store and by time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.sql import to_sorted_csv
from aislewise.operators.contrasts import compare_group_support, backtest_rules
from aislewise.operators.itemset_tree import BasketSets
from aislewise.operators.itemsets import (
    flag_closed_and_maximal,
    mine_itemsets,
    missing_subclasses,
    rules_from_itemsets,
    with_cohesion,
    with_improvement,
)
from aislewise.operators.rules import (
    RULE_COLUMNS,
    local_rules,
    monthly_changes,
    rules_from_counts,
    threshold_sweep,
)
from aislewise.queries.inputs import Inputs
from aislewise.settings import CATEGORY_LEVELS, PRODUCT, SUBCLASS, Mining, Thresholds
from aislewise.storage.scratch import materialize

THRESHOLDS = Thresholds()
# Individual products are far less frequent than categories, so use a tenth of the default support.
PRODUCT_THRESHOLDS = Thresholds(support=0.004)
BUNDLE_SIZE = 3
HOLDOUT_SPLIT_DAY = "2025-06-01"
SWEEP_SUPPORT_PERMILLES = (4, 10, 20, 40, 80)
SWEEP_CONFIDENCE_PERCENTS = (7, 20, 30, 40, 60)


def _mine_rules(baskets: DataFrame, levels: Sequence[str]) -> DataFrame:
    itemsets = mine_itemsets(baskets, THRESHOLDS.support, levels)
    return rules_from_itemsets(itemsets, THRESHOLDS.confidence)


def _format_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr(
        "level",
        "itemset",
        "bigint(size(itemset)) as set_size",
        "* except (level, itemset)",
    ).withColumn("itemset", to_sorted_csv("itemset"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all class-level and subclass-level itemsets with at least 4% support."""
    itemsets = mine_itemsets(
        Inputs(spark, data_dir).sales().baskets, THRESHOLDS.support
    )
    return _format_itemsets(itemsets.frame)


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed frequent itemsets (no superset has equal support), flagging maximal ones."""
    itemsets = mine_itemsets(
        Inputs(spark, data_dir).sales().baskets, THRESHOLDS.support
    )
    return _format_itemsets(
        flag_closed_and_maximal(itemsets.frame).where("is_closed").drop("is_closed")
    )


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product pairs and triples as candidates for bundle offers."""
    baskets = Inputs(spark, data_dir).sales().baskets
    itemsets = mine_itemsets(
        baskets, PRODUCT_THRESHOLDS.support, [PRODUCT], BUNDLE_SIZE
    )
    return _format_itemsets(with_cohesion(itemsets)).drop("level")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class and subclass rules of any antecedent size that meet the minimum confidence."""
    rules = _mine_rules(Inputs(spark, data_dir).sales().baskets, CATEGORY_LEVELS)
    return rules.withColumn("antecedent", to_sorted_csv("antecedent"))


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules whose confidence exceeds that of every proper antecedent subset."""
    itemsets = mine_itemsets(
        Inputs(spark, data_dir).sales().baskets, THRESHOLDS.support
    )
    rules = with_improvement(
        rules_from_itemsets(itemsets, THRESHOLDS.confidence), itemsets
    )
    return rules.where("improvement > 0").withColumn(
        "antecedent", to_sorted_csv("antecedent")
    )


def rule_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from receipts before June and backtest them on receipts from June onward."""
    periods = Inputs(spark, data_dir).sales_around(HOLDOUT_SPLIT_DAY)
    rules = backtest_rules(
        *(BasketSets.of(sales.baskets) for sales in periods), THRESHOLDS
    )
    return rules.withColumn("antecedent", to_sorted_csv("antecedent"))


def store_itemset_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare support for chain-wide frequent category itemsets in each store against the rest."""
    baskets = Inputs(spark, data_dir).sales(keep=["store_id"]).baskets
    basket_sets = BasketSets.of(baskets, by=["store_id"])
    contrasts = compare_group_support(basket_sets, "store_id", THRESHOLDS.support)
    return contrasts.withColumn("itemset", to_sorted_csv("itemset"))


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subclasses predicted by the rules but missing from each receipt."""
    sales = Inputs(spark, data_dir).sales()
    baskets = materialize(sales.baskets.select("basket_id", "subclass_ids"))
    missing = missing_subclasses(baskets, _mine_rules(baskets, [SUBCLASS]))
    return missing.withColumnRenamed("basket_id", "receipt_id")


def pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-antecedent class and subclass rules used to build product vectors."""
    return Inputs(spark, data_dir).sales().pair_rules().selectExpr(*RULE_COLUMNS)


def product_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise association rules between individual products."""
    thresholds = {PRODUCT: PRODUCT_THRESHOLDS}
    counts = Inputs(spark, data_dir).sales().pair_counts(thresholds)
    return rules_from_counts(counts, thresholds).selectExpr(
        "antecedent", "consequent", "basket_count", "confidence", "lift"
    )


def store_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subclass rules per store, flagging those that do not hold chain-wide."""
    thresholds = {SUBCLASS: THRESHOLDS}
    counts = (
        Inputs(spark, data_dir)
        .sales(keep=["store_id"])
        .pair_counts(thresholds, ["store_id"])
    )
    return local_rules(counts, thresholds, "store_id").selectExpr(
        "store_id",
        "antecedent",
        "consequent",
        "baskets as store_baskets",
        "basket_count",
        "confidence",
        "is_local",
    )


def monthly_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subclass rules gained, kept and lost month over month."""
    thresholds = {SUBCLASS: THRESHOLDS}
    sales = Inputs(spark, data_dir).sales(
        keep=["trunc(date(bought_at), 'month') as month_start"]
    )
    counts = sales.where("month_start is not null").pair_counts(
        thresholds, ["month_start"]
    )
    return monthly_changes(counts, thresholds).drop("level")


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rules for each support and confidence combination, computing pair counts only once."""
    min_thresholds = Thresholds(
        min(SWEEP_SUPPORT_PERMILLES) / 1000, min(SWEEP_CONFIDENCE_PERCENTS) / 100
    )
    rules = Inputs(spark, data_dir).sales().pair_rules(Mining.uniform(min_thresholds))
    return threshold_sweep(
        rules, CATEGORY_LEVELS, SWEEP_SUPPORT_PERMILLES, SWEEP_CONFIDENCE_PERCENTS
    )
