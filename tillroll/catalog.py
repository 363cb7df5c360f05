"""Discovery of named queries: public functions that take a SparkSession and a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "reports", "monitoring", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries = {}
    for package in (importlib.import_module(f"tillroll.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by function name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a query's or job's docstring."""
    return inspect.getdoc(function).partition("\n")[0]
