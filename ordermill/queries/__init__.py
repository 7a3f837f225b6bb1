"""Named queries that run against a data directory, each taking ``(spark, data_dir)``.

Queries compose the library's plans and jobs for ad-hoc use. See ``sources.datasets`` for the data
directory layout. Queries that write tables use a new directory in the shared scratch space.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import (
    dashboard,
    estimates,
    exploration,
    incremental,
    marts,
    orders,
    products,
    quality,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    orders,
    marts,
    warehouse,
    quality,
    exploration,
    dashboard,
    products,
    incremental,
    estimates,
)


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
