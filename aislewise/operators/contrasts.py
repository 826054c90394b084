"""Backtest association rules on later baskets and compare itemset support across basket groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.functions.sql import aggregate, double_literal
from aislewise.operators.itemset_tree import BasketSets, ItemsetTree
from aislewise.operators.itemsets import rules_from_itemsets
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import measured
from aislewise.settings import Thresholds

# The standard normal quantile of a two-sided 95% interval.
Z_95 = 1.96


def backtest_rules(
    train_sets: BasketSets,
    test_sets: BasketSets,
    thresholds: Thresholds = Thresholds(),
    z: float = Z_95,
) -> DataFrame:
    """Mine rules of any length from ``train_sets`` and evaluate them on the later ``test_sets``.

    Each row has the rule's level, antecedent, consequent and confidence. ``later_holders`` counts
    the test baskets containing the antecedent, ``later_count`` those also containing the
    consequent, and ``later_confidence`` is their ratio. The counts are exact however rare the rule
    has become. The ``verdict`` is

    - ``untested`` if no test basket contains the antecedent, so the ratio is null;
    - ``holds`` if the ratio still meets the minimum confidence;
    - ``broken`` if even its Wilson upper bound, at critical value ``z``, is below that minimum;
    - ``doubtful`` if the shortfall is not statistically significant.
    """
    tree = ItemsetTree.search(train_sets, thresholds.support * train_sets.baskets)
    rules = rules_from_itemsets(
        tree.itemsets(thresholds.support), thresholds.confidence
    )
    rules = rules.selectExpr(
        "*", "sort_array(array_append(antecedent, consequent)) as itemset"
    )

    counts = measured(tree.count_in(test_sets))
    antecedent_counts = counts.select(
        "level", "itemset as antecedent", "basket_count as n"
    )
    itemset_counts = counts.select("level", "itemset", "basket_count as hits")
    rules = lookup_join(rules, antecedent_counts, ["level", "antecedent"], "left")
    rules = lookup_join(rules, itemset_counts, ["level", "itemset"], "left").fillna(
        0, ["n", "hits"]
    )

    min_confidence = double_literal(thresholds.confidence)
    z_squared = double_literal(z * z)
    margin = f"{double_literal(z)} * sqrt(hits / n * (n - hits) + {z_squared} / 4)"
    verdict = (
        f"case when n = 0 then 'untested' when hits / n >= {min_confidence} then 'holds' "
        f"when (hits + {z_squared} / 2 + {margin}) / (n + {z_squared}) < {min_confidence} then 'broken' "
        "else 'doubtful' end"
    )
    return rules.selectExpr(
        "level",
        "antecedent",
        "consequent",
        "confidence",
        "n as later_holders",
        "hits as later_count",
        "try_divide(hits, n) as later_confidence",
        f"{verdict} as verdict",
    )


def compare_group_support(
    basket_sets: BasketSets, group_col: str, min_support: float
) -> DataFrame:
    """Compare each globally frequent itemset's support in each group against all other baskets.

    Returns one row per itemset of two or more members and group in which it occurs, with its
    ``basket_count`` and ``support`` in the group and its ``other_support`` in all other baskets.
    ``z_score`` is their difference in standard errors, so that small groups do not stand out by
    chance. It is null if there are no other baskets, or if every basket contains the itemset.
    Baskets with a null ``group_col`` produce no rows, but count towards ``other_support``.
    """
    tree = ItemsetTree.search(basket_sets, min_support * basket_sets.baskets)
    overall = tree.itemsets(min_support).where("size(itemset) > 1")
    overall = overall.select(
        "level", "itemset", "basket_count as everywhere", "support as pooled"
    )
    group_sizes = measured(
        aggregate(basket_sets.frame, [group_col, "level"], "sum(weight) as inside")
    )

    counts = measured(tree.count_in(basket_sets)).frame
    counts = lookup_join(
        lookup_join(counts, overall, ["level", "itemset"]),
        group_sizes,
        [group_col, "level"],
    )
    other_size = f"nullif({basket_sets.baskets}L - inside, 0)"
    group_support = counts.selectExpr(
        group_col,
        "level",
        "itemset",
        "basket_count",
        "basket_count / inside as support",
        f"(everywhere - basket_count) / {other_size} as other_support",
        f"sqrt(pooled * (1 - pooled) * (1 / inside + 1 / {other_size})) as error",
    )
    return group_support.selectExpr(
        "* except (error)", "try_divide(support - other_support, error) as z_score"
    )
