"""Single-antecedent association rules mined from co-occurrence counts.

The recommender only uses such rules, and counting pairs is far cheaper than mining itemsets of all
sizes. The counts are also additive across stores, months and streaming batches.

The input is one row ``(level, members)`` per basket and level, with the members sorted. Functions
that take ``by`` process each group of those additional columns separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import (
    aggregate,
    double_literal,
    long_array_literal,
    case_by_level,
)
from aislewise.operators.taxonomy import Taxonomy
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import SizedFrame, local_frame, measured
from aislewise.settings import PRODUCT, Thresholds
from aislewise.storage.scratch import materialize

PAIR_KEY = ("level", "low", "high")
RULE_KEY = ("level", "antecedent", "consequent")
RULE_COLUMNS = (*RULE_KEY, "basket_count", "support", "confidence")

LevelThresholds = Mapping[str, Thresholds]


def _threshold_expr(thresholds: LevelThresholds, metric: str) -> str:
    return case_by_level(
        {level: double_literal(getattr(t, metric)) for level, t in thresholds.items()}
    )


def drop_infrequent_members(
    itemsets: DataFrame, thresholds: LevelThresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Drop members below the minimum support in every group, as they cannot appear in a rule.

    At most (mean basket size / support) members are frequent in a group, regardless of catalog
    size, which bounds the number of pairs generated by even the largest basket.
    """
    group_cols = [*by, "level"]
    itemsets = materialize(itemsets.withColumn("_set", F.monotonically_increasing_id()))
    members = itemsets.selectExpr(
        "_set", *group_cols, "explode_outer(members) as member"
    )
    counts = aggregate(members, [*group_cols, "member"], "count(*) as n")
    totals = aggregate(itemsets, group_cols, "count(*) as baskets")
    join_key_expr = f"struct({', '.join(group_cols)}) as null_safe_group"
    joined = lookup_join(
        counts.selectExpr(join_key_expr, "level", "member", "n"),
        measured(totals.selectExpr(join_key_expr, "baskets")),
        ["null_safe_group"],
    )
    frequent = joined.where(f"n >= {_threshold_expr(thresholds, 'support')} * baskets")
    frequent = measured(
        frequent.selectExpr("level", "member", "member as frequent").distinct()
    )
    flagged = lookup_join(members, frequent, ["level", "member"], "left")
    pruned = aggregate(
        flagged, ["_set", *group_cols], "sort_array(collect_list(frequent)) as members"
    )
    return pruned.drop("_set")


def count_pairs(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the co-occurrence matrix's upper triangle as ``(level, low, high, basket_count)``.

    The diagonal ``low = high`` counts single members, and the row where both are null counts the
    baskets, so one pass yields all the counts needed for rules. Pairs are aggregated map-side, so
    shuffle size is bounded by the matrix size, not the basket count. To keep the matrix small,
    members must be categories or be pruned with :func:`drop_infrequent_members`.
    """
    exploded = itemsets.selectExpr(
        *by,
        "level",
        "members",
        "posexplode(array_append(members, null)) as (place, low)",
    )
    pairs = exploded.selectExpr(
        *by,
        "level",
        "low",
        "explode_outer(slice(members, place + 1, size(members))) as high",
    )
    return aggregate(pairs, [*by, *PAIR_KEY], "count(*) as basket_count")


def rules_from_counts(
    counts: SizedFrame, thresholds: LevelThresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Return the directed rules that meet their level's support and confidence thresholds.

    Columns: level, antecedent, consequent, basket_count, baskets, support, confidence, lift.
    """
    group_cols = [*by, "level"]
    totals = counts.where("low is null").select(*group_cols, "basket_count as baskets")
    joined = lookup_join(counts.gathered().where("low is not null"), totals, group_cols)
    frequent = joined.where(
        f"basket_count >= {_threshold_expr(thresholds, 'support')} * baskets"
    )
    # The largest count in a row or column of the matrix is the one on the diagonal.
    member_count_exprs = [
        f"max(basket_count) over (partition by {', '.join(group_cols)}, {side}) as {side}s"
        for side in ("low", "high")
    ]
    pairs = frequent.selectExpr("*", *member_count_exprs).where("low < high")
    rules = pairs.selectExpr(
        "*",
        "stack(2, low, high, lows, highs, high, low, highs, lows) "
        "as (antecedent, consequent, antecedents, consequents)",
    )
    return rules.selectExpr(
        *by,
        *RULE_KEY,
        "basket_count",
        "baskets",
        "basket_count / baskets as support",
        "basket_count / antecedents as confidence",
        "basket_count / antecedents / (consequents / baskets) as lift",
    ).where(f"confidence >= {_threshold_expr(thresholds, 'confidence')}")


def with_category_names(rules: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``antecedent_name`` and ``consequent_name``, which are null for the unknown category."""
    names = taxonomy.nodes.where(f"level != '{PRODUCT}'")
    for side in ("antecedent", "consequent"):
        side_names = names.select("level", f"node_id as {side}", f"name as {side}_name")
        rules = lookup_join(rules, side_names, ["level", side], "left")
    return rules


def local_rules(
    counts: SizedFrame, thresholds: LevelThresholds, group_col: str
) -> DataFrame:
    """Return the rules per ``group_col``, flagging those that do not hold globally as ``is_local``.

    Baskets with a null group contribute only to the global counts.
    """
    global_counts = measured(
        aggregate(counts.frame, PAIR_KEY, "sum(basket_count) as basket_count")
    )
    global_rules = measured(rules_from_counts(global_counts, thresholds)).select(
        *RULE_KEY, "true as shared"
    )
    joined = lookup_join(
        rules_from_counts(counts, thresholds, [group_col]),
        global_rules,
        RULE_KEY,
        "left",
    )
    return joined.selectExpr("* except (shared)", "shared is null as is_local")


def monthly_changes(counts: SizedFrame, thresholds: LevelThresholds) -> DataFrame:
    """Label rules as 'gained', 'kept' or 'lost', using counts grouped by ``month_start``.

    Each month is compared with the previous calendar month, provided both have baskets.
    """

    def align_with_previous_month(
        df: DataFrame, keys: Sequence[str], expr: str
    ) -> DataFrame:
        stacked = df.selectExpr(
            *keys,
            f"stack(2, add_months(month_start, 1), {expr}, null, month_start, null, {expr}) "
            "as (month_start, before, after)",
        )
        return aggregate(
            stacked, ["month_start", *keys], "max(before) before", "max(after) after"
        )

    months = align_with_previous_month(counts.frame.where("low is null"), [], "true")
    comparable_months = counts.reduced_to(
        months.where("before and after").select("month_start")
    )
    rules = rules_from_counts(counts, thresholds, ["month_start"])
    changes = align_with_previous_month(rules, RULE_KEY, "confidence")
    return lookup_join(
        changes, comparable_months, ["month_start"], "left_semi"
    ).selectExpr(
        "month_start",
        *RULE_KEY,
        "case when before is null then 'gained' when after is null then 'lost' else 'kept' end "
        "as status",
        "before as confidence_before",
        "after as confidence_after",
    )


def threshold_sweep(
    rules: DataFrame,
    levels: Sequence[str],
    support_permilles: Sequence[int],
    confidence_percents: Sequence[int],
) -> DataFrame:
    """Count how many ``rules``, mined at the lowest thresholds, pass at each point of a grid."""
    grid_cols = ["level", "support_permille", "confidence_percent"]
    passing_rules = (
        rules.selectExpr(
            "*", f"explode({long_array_literal(support_permilles)}) as support_permille"
        )
        .where("basket_count >= support_permille / 1000 * baskets")
        .selectExpr(
            "*",
            f"explode({long_array_literal(confidence_percents)}) as confidence_percent",
        )
        .where("confidence >= confidence_percent / 100")
    )
    grid = local_frame(
        rules.sparkSession,
        list(product(levels, support_permilles, confidence_percents)),
        "level string, support_permille long, confidence_percent long",
    )
    return aggregate(
        grid.unionByName(
            passing_rules.select(*grid_cols, "antecedent"), allowMissingColumns=True
        ),
        grid_cols,
        "count(antecedent) as rule_count",
        "count(distinct antecedent) as antecedent_count",
    )
