"""The product > subclass > class hierarchy, with stable ids.

The hierarchy is represented as a table of *nodes* ``(name, level, node_id, parent, edit_no)``. The
first occurrence of a name determines its id, and the last occurrence determines its parent.
``edit_no`` is the edit that last set the parent, or null if it comes from the original catalog.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aislewise.functions.sql import aggregate
from aislewise.operators.catalog import explode_entry_levels
from aislewise.operators.name_index import NameIndex
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.numbering import number_rows
from aislewise.scaling.sized import SizedFrame, measured
from aislewise.settings import CLASS, PRODUCT, SUBCLASS

SUBCLASS_COLUMNS = ("subclass_id", "subclass", "class_id", "class_name")
PRODUCT_COLUMNS = ("product_id", "product", *SUBCLASS_COLUMNS)
ITEM_IDS = ("product_id", "slot", "subclass_id", "class_id")

NODE_KEY = ("name", "level")
# Aggregates that merge versions of a node: the id is immutable and the latest edit sets the parent.
NODE_MERGE = (
    "min(node_id) as node_id",
    "max_by(parent, struct(edit_no)) as parent",
    "max(edit_no) as edit_no",
)


@dataclass(frozen=True)
class Taxonomy:
    """The ``nodes`` table, its row counts per level, and the dimension tables derived from it.

    ``products`` is materialized on first use, as is ``subclasses`` if the catalog is large.
    Categories that no longer have any members are retained.
    """

    nodes: SizedFrame
    counts: Mapping[str, int]
    matched_often: bool = False

    @classmethod
    def from_entries(cls, entries: DataFrame) -> Taxonomy:
        """Build a taxonomy from a full catalog, with 0-based ids per level in first-seen order."""
        names, counts = _measure_per_level(_aggregate_names(entries))
        nodes = number_rows(
            names.frame, ["first_line"], "node_id", ["level"], names.rows
        )
        nodes = nodes.selectExpr(
            *NODE_KEY, "node_id", "parent", "bigint(null) as edit_no"
        )
        return cls(names.reduced_to(nodes), counts)

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> Taxonomy:
        return cls(*_measure_per_level(nodes))

    @cached_property
    def classes(self) -> SizedFrame:
        """The class dimension: ``(class_id, class_name)``."""
        return self._level(CLASS).select("node_id as class_id", "name as class_name")

    @cached_property
    def subclasses(self) -> SizedFrame:
        """The subclass dimension: ``(subclass_id, subclass, class_id, class_name)``."""
        rows = self.subclass_rows()
        return (
            self.nodes.reduced_to(rows) if self.nodes.fits_one_task else measured(rows)
        )

    @cached_property
    def products(self) -> SizedFrame:
        """The product dimension: ``PRODUCT_COLUMNS`` plus ``slot``.

        ``slot`` is the product's 0-based position within its subclass, ordered by id.
        """
        return measured(self.product_rows())

    @cached_property
    def ids_by_name(self) -> SizedFrame:
        """A lookup table from ``product`` name to its ``ITEM_IDS``.

        For a small catalog that is matched once, computing it inline is cheaper than
        materializing it.
        """
        if self.nodes.fits_one_task and not self.matched_often:
            return self.nodes.reduced_to(
                self.product_rows().selectExpr("product", *ITEM_IDS)
            )
        return self.products.select("product", *ITEM_IDS)

    @cached_property
    def name_index(self) -> NameIndex:
        """:attr:`ids_by_name` for matching whole baskets, if it fits the broadcast limit."""
        return NameIndex.of(self.ids_by_name)

    def stored(self) -> Taxonomy:
        """Return a copy with eagerly materialized tables that outlive any streaming micro-batch."""
        taxonomy = replace(self, matched_often=True)
        _ = taxonomy.subclasses, taxonomy.products
        return taxonomy

    def subclass_rows(self) -> DataFrame:
        """Return the rows of :attr:`subclasses` without materializing them."""
        categories = (
            self.nodes.gathered()
            .where(f"level != '{PRODUCT}'")
            .selectExpr(
                "level",
                "node_id as subclass_id",
                "name as subclass",
                "nvl(parent, name) as class_name",
            )
        )
        class_id = f"max(if(level = '{CLASS}', subclass_id, null)) over (partition by class_name)"
        with_class_id = categories.selectExpr("*", f"{class_id} as class_id")
        return with_class_id.where(f"level = '{SUBCLASS}'").selectExpr(
            *SUBCLASS_COLUMNS
        )

    def product_rows(self) -> DataFrame:
        """Return the rows of :attr:`products` without materializing them."""
        products = self._level(PRODUCT).frame.selectExpr(
            "node_id as product_id", "name as product", "parent as subclass"
        )
        products = number_rows(
            products, ["product_id"], "slot", ["subclass"], self.counts[PRODUCT]
        )
        with_categories = lookup_join(products, self.subclasses, ["subclass"])
        return with_categories.selectExpr(*PRODUCT_COLUMNS, "slot")

    def fingerprint(self) -> str:
        """Return a hash that changes whenever the mapping from product names to ids changes."""
        hash_expr = f"coalesce(bit_xor(xxhash64(product, {', '.join(ITEM_IDS)})), 0)"
        return self.ids_by_name.frame.selectExpr(f"hex({hash_expr})").first()[0]

    def first_products(self) -> SizedFrame:
        """Return the first product of each non-empty subclass."""
        return self.products.where("slot = 0")

    def subclass_sizes(self) -> SizedFrame:
        """Return ``(subclass_id, product_count)`` for each non-empty subclass."""
        sizes = aggregate(
            self.ids_by_name.frame, ["subclass_id"], "count(*) as product_count"
        )
        return self.ids_by_name.reduced_to(sizes)

    def _level(self, level: str) -> SizedFrame:
        return self.nodes.where(f"level = '{level}'")


def _aggregate_names(entries: DataFrame) -> DataFrame:
    return aggregate(
        explode_entry_levels(entries),
        NODE_KEY,
        "min(line_no) as first_line",
        "max(line_no) as last_line",
        "max_by(parent, line_no) as parent",
    )


def _measure_per_level(names: DataFrame) -> tuple[SizedFrame, dict[str, int]]:
    counts = Observation()
    metrics = (
        F.expr(f"count_if(level = '{lvl}') as {lvl}")
        for lvl in (PRODUCT, SUBCLASS, CLASS)
    )
    return measured(names.observe(counts, *metrics)), counts.get


def node_changes(nodes: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the nodes that ``edits`` insert or update, to upsert into ``nodes`` by ``NODE_MERGE``.

    ``edits`` are catalog entries whose ``line_no`` is their sequence number. New names get the next
    available ids. Edits no newer than a node's ``edit_no`` are ignored, so duplicate and
    out-of-order edits are safe. ``nodes`` may hold several versions of a node; it is scanned, but
    not shuffled as long as there are few edits.
    """
    edited = measured(_aggregate_names(edits))
    versions = lookup_join(nodes, edited.select(*NODE_KEY), NODE_KEY, "left_semi")
    existing = aggregate(versions, NODE_KEY, *NODE_MERGE).drop("parent")
    joined = measured(edited.frame.join(existing, list(NODE_KEY), "left"))

    updates = joined.frame.where(
        "node_id is not null and (edit_no < last_line) is not false"
    )
    next_ids = measured(aggregate(nodes, ["level"], "max(node_id) + 1 as free_id"))
    inserts = joined.frame.where("node_id is null")
    inserts = number_rows(inserts, ["first_line"], "arrival", ["level"], joined.rows)
    inserts = lookup_join(inserts, next_ids, ["level"], "left")

    edit_columns = ["parent", "last_line as edit_no"]
    return updates.selectExpr(*NODE_KEY, "node_id", *edit_columns).unionByName(
        inserts.selectExpr(
            *NODE_KEY, "coalesce(free_id, 0) + arrival as node_id", *edit_columns
        )
    )


def union_taxonomy_levels(taxonomy: Taxonomy) -> DataFrame:
    """Return all three levels as one table ``(level, node_id, name, parent_id)``."""
    parents = taxonomy.nodes.where(f"level != '{PRODUCT}'").select(
        f"if(level = '{CLASS}', '{SUBCLASS}', '{PRODUCT}') as level",
        "name as parent",
        "node_id as parent_id",
    )
    with_parent_id = lookup_join(
        taxonomy.nodes.frame, parents, ["level", "parent"], "left"
    )
    return with_parent_id.selectExpr("level", "node_id", "name", "parent_id")


def diff_product_categories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the products in ``after`` with ``status`` 'new', 'moved' (recategorized) or 'same'."""
    previous = before.selectExpr("product_id", "(subclass_id, class_id) as old_place")
    return after.join(previous, "product_id", "left").selectExpr(
        *PRODUCT_COLUMNS,
        "case when old_place is null then 'new' "
        "when old_place = (subclass_id, class_id) then 'same' else 'moved' end as status",
    )
