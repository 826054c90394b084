"""Tests for ID assignment, parent resolution, and merging edits into a stored taxonomy."""

import pytest

from aislewise.errors import MalformedCatalogError, RowTooLargeError
from aislewise.jobs.catalog import TaxonomyStore
from aislewise.operators.children import child_lists, child_pages
from aislewise.operators.taxonomy import union_taxonomy_levels
from aislewise.storage.tables import Table
from tests.support import assert_frames_equal, create_lines_df, rows, build_taxonomy

CATALOG = ["a, X/S", "b, X/T", "broken", "a, Y/U", "c, Z/T/deeper", "d, W"]
CATALOG_EDITS = ["e, V/R", "b, X/S", "also broken", "f, X/U", "e, X/S"]


def test_first_occurrence_sets_id_and_last_occurrence_sets_parent(any_scale):
    taxonomy = build_taxonomy(any_scale, CATALOG)
    assert rows(taxonomy.products.frame) == [
        (0, "a", 2, "U", 1, "Y", 0),
        (1, "b", 1, "T", 2, "Z", 0),
        (2, "c", 1, "T", 2, "Z", 1),
        (3, "d", 3, "W", 3, "W", 0),
    ]
    assert (0, "S", 0, "X") in rows(taxonomy.subclasses.frame)


def test_build_writes_all_dimensions_and_rejected_lines(spark, tmp_path):
    TaxonomyStore(spark, str(tmp_path)).build(
        create_lines_df(spark, [*CATALOG, "g, Y/S"])
    )
    rows_by_table = {
        path.name: rows(Table(spark, str(path)).read()) for path in tmp_path.iterdir()
    }
    assert rows_by_table["classes"] == [(0, "X"), (1, "Y"), (2, "Z"), (3, "W")]
    assert rows_by_table["rejected_lines"] == [(2, "broken", "no_category")]
    assert (len(rows_by_table["products"]), len(rows_by_table["subclasses"])) == (5, 4)


def test_strict_build_writes_nothing_for_malformed_catalog(spark, tmp_path):
    with pytest.raises(MalformedCatalogError, match="'broken'"):
        TaxonomyStore(spark, str(tmp_path)).build(
            create_lines_df(spark, CATALOG), strict=True
        )
    assert not list(tmp_path.iterdir())


def test_merge_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    TaxonomyStore(spark, str(tmp_path)).reset(create_lines_df(spark, CATALOG))
    rebuilt_df = union_taxonomy_levels(build_taxonomy(spark, CATALOG + CATALOG_EDITS))
    for _ in range(2):
        store = TaxonomyStore(spark, str(tmp_path))
        store.merge(create_lines_df(spark, CATALOG_EDITS, first=-3))
        assert_frames_equal(union_taxonomy_levels(store.load()), rebuilt_df)
        assert rows(store.rejected_edits.read()) == [(-1, "also broken", "no_category")]


def test_late_arriving_edit_does_not_overwrite_newer_edit(spark, tmp_path):
    store = TaxonomyStore(spark, str(tmp_path))
    store.reset(create_lines_df(spark, ["a, X/S"]))
    store.merge(create_lines_df(spark, ["a, New/T"], first=9))
    store.merge(create_lines_df(spark, ["a, X/S", "b, Old/T"], first=1))
    products = rows(
        store.load().products.frame, "product_id", "product", "subclass", "class_name"
    )
    assert products == [(0, "a", "T", "New"), (1, "b", "T", "New")]


def test_child_pages_are_full_ordered_and_cover_all_children(any_scale):
    taxonomy = build_taxonomy(
        any_scale, [f"p{n}, X/{'Big' if n % 3 else n % 2}" for n in range(3000)]
    )
    child_ids = [n for n in range(3000) if n % 3]
    pages_df = child_pages(taxonomy, 300).where("level = 'subclass' and parent_id = 1")
    expected_pages = [
        child_ids[offset : offset + 300] for offset in range(0, len(child_ids), 300)
    ]
    assert rows(pages_df.drop("level", "parent_id")) == [
        (page, len(ids), ids[0], ids[-1], ",".join(map(str, ids)))
        for page, ids in enumerate(expected_pages)
    ]
    assert ("subclass", 1, 2000, ",".join(map(str, child_ids))) in rows(
        child_lists(taxonomy)
    )


def test_oversized_child_list_raises_instead_of_truncating(spark):
    taxonomy = build_taxonomy(spark, [f"p{n}, X/S" for n in range(11)])
    assert rows(child_lists(taxonomy, 22), "child_ids") == [
        ("0",),
        ("0,1,2,3,4,5,6,7,8,9,10",),
    ]
    with pytest.raises(RowTooLargeError, match="subclass 0 take 22 bytes"):
        child_lists(taxonomy, 21)
