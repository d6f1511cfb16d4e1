"""Memoization of results that multiple mappings in a job compute from the same table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from mapflow.session import Result


class _PlanKey:
    """Cache key that compares DataFrames by column names and query plan semantics."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def __hash__(self) -> int:
        return self.rows.semanticHash()

    def __eq__(self, other: _PlanKey) -> bool:
        return self.rows.columns == other.rows.columns and self.rows.sameSemantics(
            other.rows
        )


class _CacheScope(NamedTuple):
    context: Context
    lock: threading.Lock
    results: dict


_cache_scope: ContextVar[_CacheScope | None] = ContextVar(
    "shared_results", default=None
)


@contextmanager
def shared_results() -> Iterator[None]:
    """Cache :func:`compute_once` results until the block exits. Nested blocks share the outer cache."""
    token = _cache_scope.set(
        _cache_scope.get() or _CacheScope(copy_context(), threading.Lock(), {})
    )
    try:
        yield
    finally:
        _cache_scope.reset(token)


def compute_once(
    action: Callable[..., Result], rows: DataFrame, *args: Hashable
) -> Result:
    """Return ``action(rows, *args)``, memoized within the active :func:`shared_results` block, if any.

    Concurrent callers wait for the first to finish. DataFrames are compared by query plan, so different
    versions of a table never share a result. Data written by the action belongs to the scratch scope
    enclosing the block, so it outlives the step that first requested it.
    """
    if (scope := _cache_scope.get()) is None:
        return action(rows, *args)
    compute = cache(partial(scope.context.copy().run, action, rows, *args))
    with scope.lock:
        entry_lock, get_result = scope.results.setdefault(
            (action, _PlanKey(rows), args), (threading.Lock(), compute)
        )
    with entry_lock:
        return get_result()
