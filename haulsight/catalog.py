"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans.feed",
    "plans.pages",
    "plans.registry",
    "plans.weather",
    "plans.vendors",
    "plans.tracking",
    "plans.network",
    "plans.overview",
    "jobs",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, excluding input loaders."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"haulsight.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith(
                ("_", "load_")
            ):
                queries[name] = function
    return queries
