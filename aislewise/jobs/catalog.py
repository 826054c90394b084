"""Jobs for ingesting catalog lines and maintaining the stored taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.sql import aggregate
from aislewise.operators.baskets import unknown_items
from aislewise.operators.catalog import (
    catalog_entries,
    malformed_lines,
    require_well_formed,
)
from aislewise.operators.categorize import suggest_subclasses
from aislewise.operators.misspellings import nearest_products
from aislewise.operators.taxonomy import NODE_KEY, NODE_MERGE, Taxonomy, node_changes
from aislewise.plans.sales import Sales
from aislewise.scaling.sized import measured
from aislewise.scaling.threads import run_concurrently
from aislewise.storage.scratch import scratch_scope
from aislewise.storage.tables import KeyedTable, Table, publish


def quarantine_malformed_lines(
    lines_df: DataFrame, folder: str, strict: bool = False
) -> None:
    """Write malformed catalog lines to ``<folder>/rejected_lines``.

    In ``strict`` mode, raise an error that quotes a malformed line instead.
    """
    if strict:
        require_well_formed(lines_df)
    Table(lines_df.sparkSession, f"{folder}/rejected_lines").replace(
        malformed_lines(lines_df)
    )


def load_taxonomy(lines_df: DataFrame, folder: str, strict: bool = False) -> Taxonomy:
    """Build a taxonomy from catalog lines, validated by :func:`quarantine_malformed_lines`."""
    _, taxonomy = run_concurrently(
        lines_df.sparkSession,
        lambda: quarantine_malformed_lines(lines_df, folder, strict),
        lambda: Taxonomy.from_entries(catalog_entries(lines_df)),
    )
    return taxonomy


def publish_category_suggestions(taxonomy: Taxonomy, folder: str) -> DataFrame:
    """Overwrite ``<folder>/category_suggestions`` for review. The taxonomy is not modified."""
    return publish(suggest_subclasses(taxonomy), f"{folder}/category_suggestions")


@scratch_scope()
def publish_name_matches(
    receipts: DataFrame, taxonomy: Taxonomy, folder: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match unknown names to products and overwrite ``<folder>/name_matches`` for review.

    The taxonomy is not modified.
    """
    taxonomy = taxonomy.stored()
    unmatched_df = unknown_items(Sales.from_receipts(receipts, taxonomy).items)
    name_counts_df = aggregate(
        unmatched_df.selectExpr("product as name"), ["name"], "count(*) as item_count"
    )
    return publish(
        nearest_products(name_counts_df, taxonomy, max_distance),
        f"{folder}/name_matches",
    )


class TaxonomyStore:
    """A taxonomy persisted as tables in a folder.

    The ``nodes`` table is the source of truth, and edits are merged into it. ``products``,
    ``subclasses`` and ``classes`` are denormalized copies for downstream consumers, refreshed by
    :meth:`publish`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.nodes = KeyedTable(spark, f"{folder}/nodes", NODE_KEY, NODE_MERGE)
        self.products = Table(spark, f"{folder}/products")
        self.subclasses = Table(spark, f"{folder}/subclasses")
        self.classes = Table(spark, f"{folder}/classes")
        self.rejected_edits = KeyedTable(
            spark,
            f"{folder}/rejected_edits",
            ["line_no", "line"],
            ["min(reason) as reason"],
        )

    def build(self, lines_df: DataFrame, strict: bool = False) -> None:
        """Rebuild the taxonomy from a full catalog and publish it."""
        self._publish(self.reset(lines_df, strict))

    def reset(self, lines_df: DataFrame, strict: bool = False) -> Taxonomy:
        """Overwrite ``nodes`` from a full catalog, reassigning all ids."""
        taxonomy = load_taxonomy(lines_df, self._folder, strict)
        self.nodes.replace(taxonomy.nodes.frame)
        return taxonomy

    def merge(self, edits_df: DataFrame, strict: bool = False) -> int:
        """Upsert edits ``(line_no, line)`` into ``nodes`` and return the number of affected nodes.

        The merge is idempotent.
        """
        if strict:
            require_well_formed(edits_df)

        def upsert_nodes() -> int:
            changes = measured(
                node_changes(self.nodes.unmerged(), catalog_entries(edits_df))
            )
            if changes.rows:
                self.nodes.upsert(changes.frame)
            return changes.rows

        def quarantine_malformed_edits() -> None:
            self.rejected_edits.upsert(malformed_lines(edits_df).distinct())

        return run_concurrently(self._spark, upsert_nodes, quarantine_malformed_edits)[
            0
        ]

    def load(self) -> Taxonomy:
        return Taxonomy.from_nodes(self.nodes.read())

    def publish(self) -> None:
        """Write the three dimension tables from the current ``nodes`` table."""
        self._publish(self.load())

    def _publish(self, taxonomy: Taxonomy) -> None:
        run_concurrently(
            self._spark,
            lambda: self.products.replace(taxonomy.product_rows().drop("slot")),
            lambda: self.subclasses.replace(taxonomy.subclass_rows()),
            lambda: self.classes.replace(taxonomy.classes.frame),
        )
