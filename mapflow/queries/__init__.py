"""Predefined jobs and reports for a share register migration.

Each takes ``(spark, folder)`` and returns a DataFrame. The folder is either a warehouse or a directory
of ``<name>.parquet`` tables. It is never modified: jobs write to a sandbox that exists for the
lifetime of the Spark application. Reference SQL for DuckDB is in ``sql/``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mapflow.frames import create_local_df
from mapflow.queries import (
    cells,
    ingestion,
    loading,
    mappings,
    matching,
    production,
    profiles,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            mappings,
            cells,
            profiles,
            matching,
            loading,
            production,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries(spark: SparkSession) -> DataFrame:
    """Return each query's name and the first line of its docstring."""
    summaries = (
        {"query": name, "answers": query.__doc__.splitlines()[0]}
        for name, query in all_queries().items()
    )
    return create_local_df(spark, summaries, "query string, answers string")
