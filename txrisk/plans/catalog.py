"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txrisk.plans import (
    casework,
    detection,
    insight,
    landing,
    messages,
    models,
    reconciliation,
    rules,
    streams,
    tuning,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    detection,
    landing,
    reconciliation,
    warehouse,
    messages,
    rules,
    tuning,
    insight,
    casework,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: value
    for module in _MODULES
    for name, value in vars(module).items()
    if inspect.isfunction(value)
    and value.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
