"""Registry of built-in queries: the public functions in each package's ``queries`` module that return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "profiling",
    "cleaning",
    "matching",
    "customers",
    "products",
    "reports",
    "models",
    "plans",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the queries of one package, keyed by name, in definition order."""
    module = import_module(f"tillroll.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
