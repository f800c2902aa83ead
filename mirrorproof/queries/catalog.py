"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.queries import (
    differences,
    estimates,
    learning,
    locating,
    reading,
    rows,
    streams,
    upkeep,
    verification,
)

QUERY_MODULES = (
    verification,
    rows,
    reading,
    differences,
    locating,
    upkeep,
    streams,
    estimates,
    learning,
)


@dataclass(frozen=True)
class Query:
    """A query function with its description and optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None

    @property
    def saves_tables(self) -> bool:
        """Whether ``run`` accepts an ``out`` directory for its output tables."""
        return "out" in inspect.signature(self.run).parameters


QUERIES = {
    name: Query(
        function, inspect.getdoc(function), getattr(module, f"{name.upper()}_SQL", None)
    )
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
