"""Predefined queries over a directory of the shop's source tables.

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that run a job point it at scratch directories and return its published output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.queries import batch, cleaning, live, predictions, sales, streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (cleaning, batch, sales, live, streams, predictions)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
