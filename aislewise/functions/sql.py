"""Small aids for writing expressions as SQL text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_literal(value: float) -> str:
    """A literal of type double. A bare ``0.07`` is a decimal and compares differently."""
    return f"{float(value)!r}D"


def long_array_literal(numbers: Iterable[int]) -> str:
    """A literal of type ``array<bigint>``."""
    return f"array({', '.join(f'{int(number)}L' for number in numbers)})"


def case_by_level(expressions: Mapping[str, str]) -> str:
    """Choose an expression by the row's ``level`` column."""
    branches = " ".join(
        f"when '{level}' then {value}" for level, value in expressions.items()
    )
    return f"case level {branches} end"


def unpivot_levels(levels: Sequence[str], suffix: str, name: str) -> str:
    """Turn the columns ``<level><suffix>`` into one row ``(level, <name>)`` for each level."""
    cells = ", ".join(f"'{level}', {level}{suffix}" for level in levels)
    return f"stack({len(levels)}, {cells}) as (level, {name})"


def to_sorted_csv(ids: str) -> Column:
    """An array of numbers as text, in ascending order and joined by commas."""
    return F.expr(f"array_join(cast(sort_array({ids}) as array<string>), ',')")


def aggregate(frame: DataFrame, by: Sequence[str], *measures: str) -> DataFrame:
    """``groupBy(by).agg(...)`` with the aggregates given as text, as in ``selectExpr``."""
    return frame.groupBy(*by).agg(*map(F.expr, measures))


def union_by_name(*sides: DataFrame) -> DataFrame:
    """The rows of all the frames, with null in the columns that a frame lacks."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
