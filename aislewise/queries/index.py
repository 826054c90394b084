"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislewise.queries import (
    affinity,
    baskets,
    catalog,
    estimates,
    files,
    insight,
    matching,
    profiles,
    rules,
    segments,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    catalog,
    baskets,
    profiles,
    rules,
    affinity,
    insight,
    matching,
    segments,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
