"""Look up the built-in queries and their SQL equivalents by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "collection",
    "landed",
    "cleaning",
    "joins",
    "tables",
    "health",
    "reporting",
    "conditions",
    "modelling",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name, in pipeline order."""
    modules = (import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's DuckDB SQL equivalent, or None if it cannot be expressed in SQL."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
