"""The ready-made queries: the public functions of every package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "plans",
    "warehouse",
    "quality",
    "reports",
    "spatial",
    "streaming",
    "models",
)


class Query(NamedTuple):
    """A function of a session and a folder of input tables, and the package that it belongs to."""

    package: str
    run: Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Every query by name."""
    found = {}
    for package in PACKAGES:
        module = import_module(f"lodgewind.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = Query(package, function)
    return found
