"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the tables defined in ``quillprint.sources.tables``. Queries that write output
use a new path under the shared working directory.

Where a query can be expressed in SQL, a ``*_SQL`` constant follows it. That reference SQL runs on
DuckDB, over views named after the tables, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "corpus",
    "features",
    "statistics",
    "components",
    "coefficients",
    "trees",
    "jobs",
    "streams",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{submodule}") for submodule in _QUERY_MODULES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
