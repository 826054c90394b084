"""Frequent itemset mining, association rule generation, and rule matching against baskets.

Itemsets are mined as in FP-growth, but breadth first and on DataFrames. A row ``(prefix, tail,
weight)`` represents ``weight`` baskets that contain the frequent itemset ``prefix`` and the
candidate extensions in ``tail``. Each itemset size takes three steps:

1. *count* the tail members per prefix, which gives the frequent itemsets of that size;
2. *prune* infrequent members from the tails, merge duplicate rows, and materialize the result;
3. *project*: move each member of a tail to the prefix, keeping the members after it.

Each iteration therefore reads only the pruned output of the previous one. Work is partitioned by
row rather than by prefix and pre-aggregated before the shuffle, so common members cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame

from aislewise.functions.sql import aggregate, double_literal
from aislewise.operators.baskets import member_sets_by_level
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.sized import SizedFrame, measured
from aislewise.settings import CATEGORY_LEVELS, SUBCLASS, UNKNOWN

_ITEMSET = ("level", "itemset")
_PREFIX = ("level", "prefix")
_SUPPORT_BYTES = 8


def mine_itemsets(
    baskets: DataFrame,
    support: float,
    levels: Sequence[str] = CATEGORY_LEVELS,
    max_size: int | None = None,
) -> SizedFrame:
    """Return ``(level, itemset, basket_count, support)`` for every frequent itemset.

    ``baskets`` has a column ``<level>_ids`` of distinct members for each level, and is read once.
    Each itemset is a sorted array, with no size limit unless ``max_size`` is set.
    """
    member_sets = measured(member_sets_by_level(baskets, levels))
    num_baskets = member_sets.rows // len(levels)
    by_size = list(
        islice(
            grow_frequent_itemsets(member_sets.frame, support * num_baskets), max_size
        )
    )
    itemsets = reduce(
        DataFrame.union, [frequent.frame for frequent in by_size]
    ).selectExpr(
        "level",
        "sort_array(array_append(prefix, member)) as itemset",
        "basket_count",
        f"basket_count / {num_baskets}L as support",
    )
    rows = sum(frequent.rows for frequent in by_size)
    return SizedFrame(
        itemsets,
        rows,
        sum(frequent.bytes for frequent in by_size) + rows * _SUPPORT_BYTES,
    )


def grow_frequent_itemsets(
    member_sets: DataFrame, min_count: float
) -> Iterator[SizedFrame]:
    """Yield the frequent itemsets ``(level, prefix, member, basket_count)`` by increasing size.

    ``member_sets`` has rows ``(level, members)``. Members may be of any sortable type.
    """
    rows = roots(member_sets.selectExpr("level", "members", "1L as weight"))
    for size in count(1):
        frequent = measured(
            count_extensions(rows).where(f"basket_count >= {double_literal(min_count)}")
        )
        yield frequent
        # An itemset of the next size has size + 1 subsets of this size, which must all be frequent.
        if frequent.rows <= size:
            return
        pruned = measured(prune_tails(rows, frequent))
        if not pruned.rows:
            return
        rows = project_prefixes(pruned.frame)


def roots(member_sets: DataFrame) -> DataFrame:
    """Convert weighted sets ``(level, members, weight)`` to rows with an empty prefix.

    Extra columns are preserved through count, prune and project, and act as grouping keys.
    """
    return member_sets.selectExpr(
        "* except (members)", "slice(members, 1, 0) prefix", "members as tail"
    )


def count_extensions(rows: DataFrame) -> DataFrame:
    """Compute the ``basket_count`` of each prefix extended by each ``member`` of its tails."""
    return _merged(
        rows.selectExpr("* except (tail)", "explode(tail) as member"), "basket_count"
    )


def prune_tails(rows: DataFrame, frequent: SizedFrame) -> DataFrame:
    """Remove infrequent members from each tail, and drop rows with fewer than two left.

    Tails are sorted by ascending frequency, so the most common members get the shortest projections.
    """
    extensions = aggregate(
        frequent.gathered(),
        _PREFIX,
        "sort_array(collect_list(struct(basket_count, member))).member as choices",
    )
    pruned = lookup_join(rows, frequent.reduced_to(extensions), _PREFIX).selectExpr(
        "* except (choices, tail)",
        "explode(array(array_intersect(choices, tail))) as tail",
    )
    return _merged(pruned.where("size(tail) > 1"), "weight")


def project_prefixes(rows: DataFrame) -> DataFrame:
    """Emit a row for each tail member except the last, moving that member to the prefix."""
    exploded = rows.selectExpr(
        "*", "posexplode(slice(tail, 1, size(tail) - 1)) as (place, member)"
    )
    return exploded.selectExpr(
        "* except (prefix, tail, place, member)",
        "array_append(prefix, member) as prefix",
        "slice(tail, place + 2, size(tail)) as tail",
    )


def _merged(rows: DataFrame, total: str) -> DataFrame:
    return aggregate(rows, rows.drop("weight").columns, f"sum(weight) as {total}")


def flag_closed_and_maximal(itemsets: DataFrame) -> DataFrame:
    """Add the ``is_closed`` and ``is_maximal`` flags to each itemset.

    An itemset is maximal if it has no proper superset in the input, and closed if it has none with
    the same count. Maximal itemsets summarize which sets are frequent; closed ones also keep counts.
    """
    subsets = itemsets.selectExpr(
        "*", "explode(array_append(itemset, null)) as dropped"
    )
    subsets = subsets.selectExpr(
        "* except (itemset)",
        "coalesce(array_remove(itemset, dropped), itemset) as itemset",
    )
    with_superset_counts = aggregate(
        subsets.where("size(itemset) > 0"),
        _ITEMSET,
        "max(basket_count) as basket_count",
        "max(support) as support",
        "max(if(dropped is null, 0, basket_count)) as larger_count",
    )
    return with_superset_counts.selectExpr(
        "* except (larger_count)",
        "larger_count < basket_count as is_closed",
        "larger_count = 0 as is_maximal",
    )


def with_cohesion(itemsets: SizedFrame) -> DataFrame:
    """Return the itemsets of two or more members, with ``lift`` and ``all_confidence`` added.

    ``lift`` is the support divided by the support expected under independence. ``all_confidence``
    is the minimum confidence of any rule from the itemset, so a popular member cannot inflate it.
    """
    singletons = itemsets.where("size(itemset) = 1").select(
        "level",
        "get(itemset, 0) as member",
        "basket_count as holders",
        "support as share",
    )
    members = itemsets.frame.where("size(itemset) > 1").selectExpr(
        "*", "explode(itemset) member"
    )
    return aggregate(
        lookup_join(members, singletons, ["level", "member"]),
        [*_ITEMSET, "basket_count", "support"],
        "support / exp(sum(ln(share))) as lift",
        "basket_count / max(holders) as all_confidence",
    )


def rules_from_itemsets(itemsets: SizedFrame, confidence: float) -> DataFrame:
    """Generate the single-consequent association rules that meet the ``confidence`` threshold.

    Columns: level, antecedent (sorted array), consequent, basket_count, support, confidence, lift.
    """
    rules = itemsets.frame.where("size(itemset) > 1").selectExpr(
        "*", "explode(itemset) consequent"
    )
    rules = rules.selectExpr("*", "array_remove(itemset, consequent) as antecedent")
    antecedents = itemsets.select(
        "level", "itemset as antecedent", "basket_count as antecedents"
    )
    consequents = itemsets.where("size(itemset) = 1").select(
        "level", "get(itemset, 0) as consequent", "support as consequent_support"
    )
    rules = lookup_join(rules, antecedents, ["level", "antecedent"])
    rules = lookup_join(rules, consequents, ["level", "consequent"])
    return rules.selectExpr(
        "level",
        "antecedent",
        "consequent",
        "basket_count",
        "support",
        "basket_count / antecedents as confidence",
        "basket_count / antecedents / consequent_support as lift",
    ).where(f"confidence >= {double_literal(confidence)}")


def with_improvement(rules: DataFrame, itemsets: SizedFrame) -> DataFrame:
    """Add ``improvement``: a rule's confidence minus the highest confidence of its sub-rules.

    A sub-rule has the same consequent and a proper, possibly empty, subset of the antecedent.
    A rule is redundant unless its ``improvement`` is positive (Bayardo et al., 1999).
    """
    subsets = rules.selectExpr(
        "*", "explode(sequence(0L, shiftleft(1L, size(antecedent)) - 2)) kept"
    )
    subsets = subsets.selectExpr(
        "*", "filter(antecedent, (_, at) -> getbit(kept, at) = 1) as part"
    )
    subsets = subsets.selectExpr(
        "*", "sort_array(array_append(part, consequent)) as whole"
    )
    joint_counts = itemsets.select(
        "level", "itemset whole", "basket_count wholes", "support base_rate"
    )
    subset_counts = itemsets.select(
        "level", "itemset as part", "basket_count as holders"
    )
    subrules = lookup_join(
        lookup_join(subsets, joint_counts, ["level", "whole"]),
        subset_counts,
        ["level", "part"],
        "left",
    )
    max_confidence = "max(coalesce(wholes / holders, base_rate))"
    return aggregate(
        subrules, rules.columns, f"confidence - {max_confidence} as improvement"
    )


def missing_subclasses(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(basket_id, subclass_id, rule_count, confidence)`` for predicted, absent subclasses.

    A rule matches if the basket contains its whole antecedent but not its consequent. One member
    of the antecedent is the join key, which limits the candidate rules per basket. The highest id
    is used, because catalogs tend to list the most common categories first.
    """
    subclass_rules = rules.where(
        f"level = '{SUBCLASS}' and consequent != {UNKNOWN}"
    ).selectExpr(
        "array_max(antecedent) as trigger",
        "antecedent",
        "consequent as subclass_id",
        "confidence",
    )
    triggers = baskets.selectExpr(
        "basket_id", "subclass_ids", "explode(subclass_ids) as trigger"
    )
    matches = lookup_join(triggers, measured(subclass_rules), ["trigger"]).where(
        "not array_contains(subclass_ids, subclass_id) "
        "and (size(antecedent) = 1 or size(array_except(antecedent, subclass_ids)) = 0)"
    )
    return aggregate(
        matches,
        ["basket_id", "subclass_id"],
        "count(*) as rule_count",
        "max(confidence) as confidence",
    )
