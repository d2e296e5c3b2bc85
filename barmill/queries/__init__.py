"""Predefined queries over a dataset folder, each a function of ``(spark, data_dir)``.

A query applies operators and jobs to the folder's tables and never modifies the folder. Jobs that
write use a new stage or a copy of the table in the shared scratch space, and the query returns the
data read back from there. Dates default to those in :mod:`barmill.queries.defaults`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barmill.queries import ingest, loads, market, quality, runs, stage, streams, table

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, stage, loads, table, quality, runs, streams, market)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
