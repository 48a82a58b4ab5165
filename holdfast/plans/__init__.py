"""Predefined queries over a warehouse directory with one ``<table>.parquet`` per table.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job
write its output to a new directory in the session's scratch storage. Where a query can be expressed
in plain SQL, the matching ``_sql`` module holds reference SQL (DuckDB dialect) that the tests
validate the query against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.plans import (
    evaluation,
    exchange,
    preparation,
    profiling,
    reports,
    scoring,
    streams,
)

_QUERY_MODULES = (
    profiling,
    preparation,
    evaluation,
    scoring,
    streams,
    reports,
    exchange,
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
