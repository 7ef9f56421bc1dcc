"""Registry of predefined queries by name, with a lookup for their reference SQL."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    ingest,
    insights,
    learning,
    merges,
    monitoring,
    scoring,
    selections,
    streams,
    wide_table,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        selections,
        merges,
        scoring,
        wide_table,
        monitoring,
        insights,
        streams,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def get_expected_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if the query is approximate or uses a fitted model."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )
