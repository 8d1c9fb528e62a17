"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonesift.queries import (
    dns,
    domains,
    estimates,
    feed,
    hosting,
    lookups,
    mail,
    names,
    pages,
    scans,
    storage,
    threats,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    storage,
    names,
    dns,
    lookups,
    domains,
    scans,
    mail,
    hosting,
    threats,
    pages,
    estimates,
)


def get_all_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
