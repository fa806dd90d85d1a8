"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that persist data write it to a `Workspace` and return the result read back from there.
Jobs that accept a `store` can be rerun on the same directory to resume where they stopped.
`sql/<job>.sql` holds the equivalent DuckDB query, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "ingest",
    "recovery",
    "catalog",
    "messages",
    "upkeep",
    "streams",
    "reports",
    "models",
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's job modules, keyed by name."""
    return {
        name: job
        for module in (import_module(f"{__name__}.{name}") for name in _MODULES)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
