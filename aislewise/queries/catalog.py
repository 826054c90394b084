"""Queries on catalog data quality and the taxonomy built from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.catalog import TaxonomyStore, publish_category_suggestions
from aislewise.operators.catalog import (
    catalog_entries,
    find_parent_conflicts,
    malformed_lines,
)
from aislewise.operators.children import child_lists, child_pages
from aislewise.operators.taxonomy import union_taxonomy_levels, diff_product_categories
from aislewise.queries.inputs import Inputs
from aislewise.scaling.numbering import number_rows
from aislewise.scaling.sized import measured
from aislewise.storage.scratch import new_folder
from aislewise.storage.tables import publish

PREVIEW_ROWS = 5
PAGE_SIZE = 100


def build_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the taxonomy, and return each product with its subclass and class."""
    store = TaxonomyStore(spark, new_folder(spark))
    store.build(Inputs(spark, data_dir).catalog())
    return store.products.read()


def taxonomy_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert catalog edits into the stored taxonomy, and return each product's change status."""
    inputs = Inputs(spark, data_dir)
    store = TaxonomyStore(spark, new_folder(spark))
    store.build(inputs.catalog())
    before = store.products.read()
    store.merge(inputs.catalog_edits())
    store.publish()
    return diff_product_categories(before, store.products.read())


def categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a subclass for each product under '?' from words shared with categorized products."""
    return publish_category_suggestions(
        Inputs(spark, data_dir).taxonomy, new_folder(spark)
    )


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the catalog and its edit feed."""
    inputs = Inputs(spark, data_dir)
    bad_lines = malformed_lines(inputs.catalog()).selectExpr("'catalog_lines'", "*")
    bad_edits = (
        malformed_lines(inputs.catalog_edits())
        .distinct()
        .selectExpr("'catalog_updates'", "*")
    )
    rejects = bad_lines.union(bad_edits).toDF("source", "row_id", "line", "reason")
    return publish(rejects, f"{new_folder(spark)}/quarantine")


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and subclasses with conflicting parents, where the last is silently used."""
    return find_parent_conflicts(catalog_entries(Inputs(spark, data_dir).catalog()))


def taxonomy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and parent of every name at each level, including empty categories."""
    return union_taxonomy_levels(Inputs(spark, data_dir).taxonomy)


def taxonomy_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products of each subclass and the subclasses of each class."""
    return child_lists(Inputs(spark, data_dir).taxonomy)


def taxonomy_child_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child lists in numbered pages of 100 ids, to keep row size bounded."""
    return child_pages(Inputs(spark, data_dir).taxonomy, PAGE_SIZE)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five catalog entries and the total entry count."""
    lines = Inputs(spark, data_dir).catalog()
    entries = catalog_entries(lines).select("line_no")
    # Malformed lines count towards line numbers, so number every line up to the last one previewed.
    cutoff = (
        entries.orderBy("line_no")
        .limit(PREVIEW_ROWS)
        .selectExpr("max(line_no)")
        .scalar()
    )
    head = measured(
        lines.where(lines.line_no <= cutoff).withColumnRenamed("line_no", "line_id")
    )
    preview = catalog_entries(
        number_rows(head.frame, ["line_id"], "line_no", at_most=head.rows)
    )
    preview = preview.selectExpr(
        "line_no", "product", "array_join(path, ', ') as categories"
    )
    return preview.withColumn("entry_count", entries.selectExpr("count(*)").scalar())
