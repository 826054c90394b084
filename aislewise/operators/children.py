"""List the children of taxonomy nodes: products per subclass and subclasses per class."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.errors import RowTooLargeError
from aislewise.functions.sql import aggregate, to_sorted_csv
from aislewise.operators.taxonomy import Taxonomy, union_taxonomy_levels
from aislewise.scaling.numbering import number_rows
from aislewise.settings import CLASS, PRODUCT, SUBCLASS

# Spark limits a row to just under 2 GiB.
MAX_STRING_BYTES = (1 << 31) - (1 << 20)

_PARENT_KEY = ("level", "parent_id")
_IDS_PER_CHUNK = 65_536


def child_pages(taxonomy: Taxonomy, page_size: int) -> DataFrame:
    """Paginate each parent's child ids, for a catalog of any size.

    The output columns are ``(level, parent_id, page, child_count, first_id, last_id, child_ids)``.

    Children are ordered by id, pages start at 0, and only a parent's last page can be partial.
    Row numbering is distributed, so nothing larger than a page is ever collected. New products
    get higher ids, so adding them only changes a parent's last page or appends new pages.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one child")
    edges = number_rows(
        _parent_child_edges(taxonomy),
        ["child_id"],
        "place",
        _PARENT_KEY,
        taxonomy.nodes.rows,
    )
    return _format_child_ids(
        edges.selectExpr("*", f"place div {int(page_size)} as page")
    )


def child_lists(taxonomy: Taxonomy, max_bytes: int = MAX_STRING_BYTES) -> DataFrame:
    """Return ``(level, parent_id, child_count, child_ids)`` per parent, with comma-separated ids.

    The ids are sorted and formatted in parallel chunks, but a single task has to concatenate each
    parent's chunks. Lists are never truncated: if one would exceed ``max_bytes``,
    ``RowTooLargeError`` is raised before it is built. :func:`child_pages` has no such limit.
    """
    edges = _parent_child_edges(taxonomy)
    node_count = taxonomy.nodes.rows
    if node_count * (len(str(node_count)) + 1) > max_bytes:
        _require_lists_within_limit(edges, max_bytes)
    return aggregate(
        _format_child_ids(
            edges.selectExpr("*", f"child_id div {_IDS_PER_CHUNK} as page")
        ),
        _PARENT_KEY,
        "sum(child_count) as child_count",
        "array_join(sort_array(collect_list(struct(page, child_ids))).child_ids, ',') as child_ids",
    )


def _parent_child_edges(taxonomy: Taxonomy) -> DataFrame:
    return (
        union_taxonomy_levels(taxonomy)
        .where("parent_id is not null")
        .selectExpr(
            f"if(level = '{PRODUCT}', '{SUBCLASS}', '{CLASS}') level",
            "parent_id",
            "node_id child_id",
        )
    )


def _format_child_ids(edges: DataFrame) -> DataFrame:
    pages = aggregate(
        edges,
        [*_PARENT_KEY, "page"],
        "count(*) as child_count",
        "min(child_id) as first_id",
        "max(child_id) as last_id",
        "collect_list(child_id) as child_ids",
    )
    return pages.withColumn("child_ids", to_sorted_csv("child_ids"))


def _require_lists_within_limit(edges: DataFrame, max_bytes: int) -> None:
    sizes = aggregate(
        edges, _PARENT_KEY, "sum(length(string(child_id)) + 1) - 1 as bytes"
    )
    for parent in (
        sizes.where(sizes.bytes > max_bytes).orderBy(sizes.bytes.desc()).take(1)
    ):
        raise RowTooLargeError(
            f"the children of {parent.level} {parent.parent_id} take {parent.bytes} bytes, "
            f"but one list may have {max_bytes}; list them in pages instead"
        )
