"""Discovery of named queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gustline.plans import ingest, messages, models, readings, streams, tables, traffic

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def get_named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return discover_queries(
        ingest, streams, tables, messages, traffic, readings, models
    )
