"""Select product recommendations from each customer's subclass scores.

All products in a subclass have the same score and ties go to the lower id, so only the first few
unpurchased products per subclass are candidates. Generating only those keeps the cost at
customers x subclasses, whereas scoring every product would cost customers x catalog.

Purchases among a subclass's first 64 products (its ``front``) are tracked in a bitmask, aggregated
along with the customer's spending. This covers nearly all customers. When too few of those products
remain unpurchased, the lookup falls back to the purchase history, which is exact at any depth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from aislewise.functions.ranking import order_by_score_desc, with_row_number, top_n
from aislewise.functions.sql import aggregate
from aislewise.operators.taxonomy import Taxonomy
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.numbering import number_rows
from aislewise.scaling.sized import SizedFrame, with_size_bound, measured
from aislewise.settings import SUBCLASS

BITMASK_SLOTS = 64
# Aggregate expressions that build the bitmask from items and merge masks per customer and subclass.
BOUGHT_MASK_AGG = f"bit_or(if(slot between 0 and {BITMASK_SLOTS - 1}, shiftleft(1L, int(slot)), 0L)) front_bought"
BOUGHT_MASK_MERGE = "bit_or(front_bought) as front_bought"

_CUSTOMER_SUBCLASS_KEY = ("customer_id", "subclass_id")
_ID_BYTES = 8


@dataclass(frozen=True)
class CandidateIndex:
    """Lookup tables for each customer's first ``depth`` unpurchased products in each subclass.

    ``fronts``: (subclass_id, front), the sorted ids of the subclass's first products.
    ``behind``: (customer_id, subclass_id, behind), fallback ids where the bitmask yields too few.
    """

    depth: int
    fronts: SizedFrame
    behind: SizedFrame

    @classmethod
    def take_stock(
        cls, taxonomy: Taxonomy, spending: SizedFrame, purchases: DataFrame, depth: int
    ) -> CandidateIndex:
        """Build the index from the catalog and purchase history.

        ``spending`` has ``front_bought``; ``purchases`` has (customer_id, subclass_id, slot).
        """
        products = taxonomy.products
        width = max(BITMASK_SLOTS, depth)
        fronts = aggregate(
            products.gathered().where(f"slot < {width}"),
            ["subclass_id"],
            "sort_array(collect_list(product_id)) as front",
        )
        fallback_keys = spending.where(_too_few_free_slots(depth)).select(
            *_CUSTOMER_SUBCLASS_KEY
        )
        slots = first_free_slots(fallback_keys, purchases, depth)
        join_keys = ["subclass_id", "slot"]
        product_ids = products.select(*join_keys, "product_id")
        if product_ids.fits_one_task:
            candidates = lookup_join(slots, product_ids, join_keys)
        else:
            # The fallback is rare, so use the slots as the lookup side rather than the catalog.
            candidates = lookup_join(product_ids.frame, measured(slots), join_keys)
        fallback = aggregate(
            candidates,
            _CUSTOMER_SUBCLASS_KEY,
            "sort_array(collect_list(product_id)) as behind",
        )
        fronts = with_size_bound(fronts, taxonomy.counts[SUBCLASS], _ID_BYTES * width)
        return cls(depth, fronts, measured(fallback))

    def unbought(self, df: DataFrame) -> DataFrame:
        """Add the unpurchased ``products`` array to rows ``(customer_id, subclass_id, front_bought, ...)``.

        ``front_bought`` is null where the customer has never bought from the subclass.
        """
        joined = lookup_join(df, self.fronts, ["subclass_id"], "left")
        joined = lookup_join(joined, self.behind, _CUSTOMER_SUBCLASS_KEY, "left")
        products_expr = f"""case
            when front_bought is null then front
            when {_too_few_free_slots(self.depth)} then behind
            else filter(slice(front, 1, bit_count(front_bought) + {self.depth}),
                        (id, slot) -> getbit(front_bought, slot) = 0) end"""
        return joined.selectExpr(
            *df.columns, f"slice({products_expr}, 1, {self.depth}) as products"
        )


def _too_few_free_slots(depth: int) -> str:
    """Build a SQL predicate that is true when the bitmask has fewer than ``depth`` unset bits."""
    return f"bit_count(front_bought) + {depth} > {BITMASK_SLOTS}"


def first_free_slots(groups: SizedFrame, purchases: DataFrame, depth: int) -> DataFrame:
    """Return the ``depth`` lowest unpurchased slots for each key in ``groups``.

    ``purchases`` has the columns of ``groups`` and a ``slot``. Each result is at most ``depth``
    past a purchased slot or the sentinel slot -1. Candidates can therefore be generated per
    purchase, and no task needs a customer's whole history.
    """
    key_cols = groups.frame.columns
    purchased = lookup_join(
        purchases.selectExpr(*key_cols, "slot"), groups, key_cols, "left_semi"
    )
    occupied = purchased.unionByName(groups.frame.selectExpr(*key_cols, "-1L as slot"))
    offsets = occupied.selectExpr("*", f"explode(sequence(0, {depth})) as step")
    candidates = offsets.selectExpr(*key_cols, "slot + step as slot", "step")
    free_slots = aggregate(candidates, [*key_cols, "slot"], "min(step) as gap").where(
        "gap > 0"
    )
    return top_n(free_slots, key_cols, ["slot"], depth).selectExpr(*key_cols, "slot")


def rank_recommendations(products: DataFrame) -> DataFrame:
    """Rank each customer's recommended products by descending similarity, starting at 1."""
    return with_row_number(
        products, ["customer_id"], order_by_score_desc("similarity", "product_id")
    )


def rank_catalog(
    scores: DataFrame, purchases: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return ``(customer_id, product_id, rank, similarity, purchased)`` for every scored product.

    Each ranking can span the catalog, so row numbering is distributed. Intended for a few customers.
    """
    products = taxonomy.products.frame.select("product_id", "subclass_id")
    scored = lookup_join(
        products,
        measured(scores.select(*_CUSTOMER_SUBCLASS_KEY, "similarity")),
        ["subclass_id"],
    )
    ranked = number_rows(
        scored,
        order_by_score_desc("similarity", "product_id"),
        "place",
        ["customer_id"],
    )
    purchased = purchases.selectExpr(
        "customer_id", "product_id", "true as owned"
    ).distinct()
    return ranked.join(purchased, ["customer_id", "product_id"], "left").selectExpr(
        "customer_id",
        "product_id",
        "place + 1 as rank",
        "similarity",
        "owned is not null as purchased",
    )
