"""Discovers the built-in queries and indexes them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brimline.queries import (
    cleaning,
    estimates,
    features,
    ingestion,
    learning,
    operations,
    quality,
    reports,
    surroundings,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    quality,
    cleaning,
    surroundings,
    features,
    estimates,
    learning,
    reports,
    operations,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
