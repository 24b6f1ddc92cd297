"""Built-in queries: functions that take a SparkSession and a folder of input tables.

A query that wraps a job runs it against a scratch store and returns its output. Input tables are
never modified. Queries that can be expressed in plain SQL have a DuckDB reference implementation
in a file of the same name, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from firstsight.queries import (
    compression,
    detection,
    golden,
    health,
    intake,
    mining,
    patterns,
    rules,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in this package's query modules, keyed by name."""
    modules = (
        intake,
        rules,
        detection,
        compression,
        golden,
        patterns,
        mining,
        streams,
        health,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def duckdb_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query."""
    return files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
