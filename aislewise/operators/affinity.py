"""Product affinity vectors: how strongly a product appeals to the buyers of each subclass.

A product's vector depends only on its subclass, so vectors are built per subclass and expanded to
products only on request. Each dimension is assigned the first matching tier:

* ``own``: the subclass itself;
* ``sibling``: another subclass of the same class;
* ``direct``: the consequent of a subclass rule for this subclass, possibly the unknown subclass;
* ``indirect``: any subclass in the consequent of a class rule for this subclass's class.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from aislewise.functions.sql import aggregate, double_literal, unpivot_levels
from aislewise.operators.rules import RULE_KEY
from aislewise.operators.taxonomy import Taxonomy
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.limits import single_task_rows
from aislewise.scaling.sized import SizedFrame, with_size_bound
from aislewise.settings import CATEGORY_LEVELS, CLASS, SUBCLASS, Weights


def subclass_vectors(
    taxonomy: Taxonomy, pair_rules: DataFrame, weights: Weights = Weights()
) -> DataFrame:
    """Return ``(subclass_id, dim_id, tier, weight)`` for all subclasses, even without products."""
    n_subclasses = taxonomy.counts[SUBCLASS]
    members = taxonomy.subclasses.frame.selectExpr(
        unpivot_levels(CATEGORY_LEVELS, "_id", "category_id"), "subclass_id", "class_id"
    )
    members = with_size_bound(
        members, len(CATEGORY_LEVELS) * n_subclasses, len(SUBCLASS)
    )
    sources = members.select(
        "level", "category_id antecedent", "subclass_id", "class_id"
    )
    targets = members.select(
        "level", "category_id consequent", "subclass_id goal", "class_id home"
    )

    # Add a self-loop for each class to link every subclass to itself and its siblings.
    classes = taxonomy.subclasses.gathered().select("class_id").distinct()
    self_loops = classes.selectExpr(
        f"'{CLASS}' level", "class_id antecedent", "class_id consequent"
    )
    edges = pair_rules.selectExpr(*RULE_KEY).unionByName(self_loops)
    if (n_subclasses + 1) ** 2 <= single_task_rows(edges.sparkSession):
        edges = edges.coalesce(1)
    related = lookup_join(edges, sources, ["level", "antecedent"])
    related = lookup_join(related, targets, ["level", "consequent"], "left").selectExpr(
        "*", f"if(level = '{SUBCLASS}', consequent, goal) as dim_id"
    )
    tier_expr = f"""case
        when level = '{SUBCLASS}' then if(home = class_id, null, 'direct')
        when home = class_id then if(dim_id = subclass_id, 'own', 'sibling')
        when count(*) over (partition by subclass_id, dim_id) = 1 then 'indirect' end"""
    tiers = related.where("dim_id is not null").selectExpr(
        "subclass_id", "dim_id", f"{tier_expr} tier"
    )
    weight_cases = " ".join(
        f"when '{tier}' then {double_literal(w)}" for tier, w in asdict(weights).items()
    )
    return tiers.selectExpr("*", f"case tier {weight_cases} end as weight").where(
        "weight > 0"
    )


def expand_to_products(vectors: SizedFrame, taxonomy: Taxonomy) -> DataFrame:
    """Join each product to its subclass vector, returning ``(product_id, dim_id, weight)``."""
    expanded = lookup_join(taxonomy.products.frame, vectors, ["subclass_id"])
    return expanded.selectExpr("product_id", "dim_id", "weight")


def audit_tiers(vectors: DataFrame) -> DataFrame:
    """Return each subclass's tier sizes and ``collisions`` (dimensions in more than one tier)."""
    tiers = ("sibling", "direct", "indirect")
    dim_counts = aggregate(
        vectors,
        ["subclass_id", "dim_id"],
        "count(*) as tiers",
        *(f"count_if(tier = '{tier}') as {tier}" for tier in tiers),
    )
    return aggregate(
        dim_counts,
        ["subclass_id"],
        *(f"sum({tier}) as {tier}_count" for tier in tiers),
        "count(*) as entries",
        "count_if(tiers > 1) as collisions",
    ).selectExpr("*", "collisions = 0 as ok")
