"""Helpers for array columns of half-open spans. All are subquadratic in the number of spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of ``(start, end)``.

    Starts and ends can be sorted independently: a gap occurs wherever a start exceeds the
    previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            has_gap = F.get(bounds.start, index + 1) > F.get(bounds.end, index)
            return F.coalesce(has_gap, F.lit(True))

        return F.zip_with(
            F.filter(bounds.start, lambda _, index: has_gap_after(index - 1)),
            F.filter(bounds.end, lambda _, index: has_gap_after(index)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(starts).alias("start"), F.sort_array(ends).alias("end")
    )
    return bind_once(bounds, merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the merged spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(elements: Column, spans: Column) -> Column:
    """Return the array elements outside the merged spans."""
    return F.flatten(split_around_spans(elements, spans))


def split_around_spans(elements: Column, spans: Column) -> Column:
    """Return the array slices before, between and after the merged spans."""

    def slice_gaps(array: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans.getField("end").cast("array<int>"))
        ends = F.concat(
            spans.getField("start").cast("array<int>"), F.array(F.array_size(array))
        )
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    return bind_once(elements, slice_gaps)
