"""Query registry. A query is a public function in a `queries` module taking (spark, data_dir)."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "friends",
    "keyed",
    "text",
    "hashtags",
    "network",
    "models",
    "plans",
    "streaming",
)


def get_queries(subpackage: str) -> dict[str, Query]:
    """Return the queries defined in a subpackage, keyed by name."""
    module = import_module(f"tweetloom.{subpackage}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all subpackages, keyed by name."""
    return {
        name: query
        for subpackage in AREAS
        for name, query in get_queries(subpackage).items()
    }
