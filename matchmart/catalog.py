"""The ready-made queries by name. Each takes a session and a folder of extracts."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "quality",
    "reports",
    "people",
    "models",
    "plans",
    "streaming",
    "learning",
)


def get_all_queries() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"matchmart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
