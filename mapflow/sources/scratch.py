"""Intermediate tables in the cluster's shared checkpoint folder.

DataFrames that a job reads more than once are materialized there instead of being cached. The data
survives executor loss, later passes benefit from column pruning, and size statistics are available
when a join strategy is chosen.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from mapflow.session import Result
from mapflow.sources.storage import (
    FileSystem,
    TemporaryFolder,
    WriteResult,
    get_file_system,
    unique_name,
    write_parquet,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _Scope(NamedTuple):
    folder: str
    on_exit: ExitStack


_scope: ContextVar[_Scope | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that lasts for the active :func:`scratch_scope`, or for the application if there is none."""
    scope = _scope.get()
    return (
        f"{scope.folder}/{unique_name()}" if scope else application_scratch_path(spark)
    )


def application_scratch_path(spark: SparkSession) -> str:
    """Return a :func:`scratch_path` that lasts for the application, regardless of the active scope."""
    return f"{_application_folder(spark.sparkContext, _shared_folder(spark))}/{unique_name()}"


def materialize(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Write ``rows`` to scratch storage to truncate lineage, collecting ``metrics`` in the same pass."""
    return write_parquet(rows, scratch_path(rows.sparkSession), **metrics)


def scoped_folder(fs: FileSystem, prefix: str) -> TemporaryFolder:
    """Create a folder outside scratch storage with the lifetime of a :func:`scratch_path`, unless explicitly kept."""
    folder = fs.temporary_folder(prefix)
    if scope := _scope.get():
        scope.on_exit.callback(folder.release)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's intermediate tables on exit, so they don't accumulate in long-running applications."""
    shared = _shared_folder(spark)
    folder = get_file_system(spark, shared).temporary_folder(f"{shared}/mapflow-")
    with ExitStack() as on_exit:
        on_exit.callback(folder.release)
        on_exit.callback(_scope.reset, _scope.set(_Scope(folder.path, on_exit)))
        yield


def frees_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap ``job(warehouse, ...)`` in its own scratch scope. Any data it returns must be stored in the warehouse."""

    @wraps(job)
    def wrapper(warehouse, *args, **kwargs) -> Result:
        with scratch_scope(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


@cache
def _application_folder(context: SparkContext, shared: str) -> str:
    return FileSystem(context, shared).temporary_folder(f"{shared}/mapflow-").path
