"""Query registry: every public function taking ``(spark, data_dir)`` in a ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "reports", "incremental", "streaming", "mining", "models")


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in definition order."""
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"shoptrail.{package}.queries")
        for name, member in vars(module).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_local_function
                and not name.startswith("_")
                and "data_dir" in member.__annotations__
            ):
                queries[name] = member
    return queries
