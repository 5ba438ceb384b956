"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import (
    exports,
    graph,
    log_intake,
    outages,
    prices,
    sessions,
    text,
    traffic,
    visits,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        text,
        log_intake,
        traffic,
        visits,
        sessions,
        outages,
        prices,
        graph,
        exports,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def duckdb_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
