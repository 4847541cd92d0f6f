"""Query discovery and lookup by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import Parameter, getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from candlewick import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the package's public functions that take ``data_dir``, keyed by name."""
    modules = iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in getmembers(import_module(module.name), isfunction)
        if not name.startswith("_") and "data_dir" in signature(function).parameters
    }


def options_of(query: Query) -> list[Parameter]:
    """Return a query's parameters after ``spark`` and ``data_dir``. Each has a default."""
    return list(signature(query).parameters.values())[2:]
