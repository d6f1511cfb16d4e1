"""Helpers for configuring the Spark session and running jobs concurrently."""

from __future__ import annotations

import contextvars
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Mappings build many expressions, and capturing a Python call site for each one is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SETTINGS_LOCK = threading.Lock()


def build_session(
    name: str = "mapflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure the master and resources via ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(fn)
            )
            for fn in actions
        ]
        return [future.result() for future in futures]
