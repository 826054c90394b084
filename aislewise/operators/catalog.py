"""Parse and validate catalog lines of the form ``name, Class[/Subclass[/deeper levels]]``.

Input rows are ``(line_no, line)``, where ``line_no`` is unique and defines the line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislewise.errors import MalformedCatalogError
from aislewise.functions.sql import aggregate
from aislewise.functions.text import (
    PADDING_PATTERN,
    trim_elements,
    split_trimmed,
    trim_padding,
)

# The first comma must be followed by something other than trailing commas and padding.
_HAS_CATEGORY = rf"\A[^,]*+,(?!,*+{PADDING_PATTERN}\z)"
# The field after that comma must not consist only of slashes.
_WELL_FORMED = rf"{_HAS_CATEGORY}(?!{PADDING_PATTERN}/++{PADDING_PATTERN}(?:,|\z))"


def catalog_entries(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``(line_no, product, path, class_name, subclass)``.

    A single-segment path is used as both class and subclass. Fields after the path are ignored.
    """
    valid_lines = lines.where(f"line rlike r'{_WELL_FORMED}'")
    fields = valid_lines.selectExpr("line_no", "split(line, ',', 3) as fields")
    parsed = fields.selectExpr(
        "line_no",
        f"{trim_padding('fields[0]')} as product",
        f"{split_trimmed('get(fields, 1)', '/')} as segments",
    )
    return parsed.selectExpr(
        "line_no",
        "product",
        f"{trim_elements('segments')} as path",
        f"{trim_padding('segments[0]')} as class_name",
        f"{trim_padding('coalesce(get(segments, 1), segments[0])')} as subclass",
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`catalog_entries` rejects, as ``(line_no, line, reason)``."""
    return lines.where(f"line not rlike r'{_WELL_FORMED}'").selectExpr(
        "line_no",
        "line",
        f"if(line rlike r'{_HAS_CATEGORY}', 'empty_path', 'no_category') reason",
    )


def require_well_formed(lines: DataFrame) -> None:
    """Raise ``MalformedCatalogError`` quoting the first malformed line, if there is one."""
    for row in malformed_lines(lines).orderBy("line_no").take(1):
        raise MalformedCatalogError(
            f"catalog line {row.line_no} ({row.reason}): {row.line!r}"
        )


def explode_entry_levels(entries: DataFrame) -> DataFrame:
    """Unpivot each entry into one ``(line_no, level, name, parent)`` row per taxonomy level."""
    return entries.selectExpr(
        "line_no",
        "stack(3, 'product', product, subclass, 'subclass', subclass, class_name, "
        "'class', class_name, null) as (level, name, parent)",
    )


def find_parent_conflicts(entries: DataFrame) -> DataFrame:
    """Return the products and subclasses that are assigned to more than one parent."""
    parent_assignments = aggregate(
        explode_entry_levels(entries).where("parent is not null"),
        ["level", "name", "parent"],
        "count(*) as line_count",
        "min(line_no) as first_line",
        "max(line_no) as last_line",
    )
    return aggregate(
        parent_assignments,
        ["level", "name"],
        "sum(line_count) as line_count",
        "count(*) as parent_count",
        "min_by(parent, first_line) as first_parent",
        "max_by(parent, last_line) as final_parent",
    ).where("parent_count > 1")
