"""Additions to ``pyspark.sql.functions`` for plans whose columns come from metadata."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import lru_cache, reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, named_struct, when


def quote_identifier(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=4096)
def col(name: str) -> Column:
    """``F.col`` for a name that is taken literally, dots and backticks included."""
    return F.col(quote_identifier(name))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def alias_columns(values: Mapping[str, Any]) -> list[Column]:
    """Arguments for ``select`` or ``agg``, from names and their columns or plain values."""
    return [lit(value).alias(name) for name, value in values.items()]


def null(data_type: str) -> Column:
    return lit(None).cast(data_type)


def text_literal(text: str | None) -> Column:
    """A literal that has the string type even if it is ``None``."""
    return null("string") if text is None else lit(text)


def text_array(texts: Iterable[str | None]) -> Column:
    """A literal that is an array of strings even if it is empty."""
    return lit(list(texts)).cast("array<string>")


def case_when(branches: Iterable[tuple[Column, Any]], otherwise: Column) -> Column:
    """A chain of ``when`` over (condition, result) branches, of which there may be none."""
    chain = None
    for condition, result in branches:
        chain = (
            when(condition, result) if chain is None else chain.when(condition, result)
        )
    return otherwise if chain is None else chain.otherwise(otherwise)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def struct_of(fields: Mapping[str, Any]) -> Column:
    """A struct from field names and their columns or plain values."""
    return named_struct(*(lit(part) for field in fields.items() for part in field))


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """A generator that turns each input row into the given rows, which share their field names.

    If the fields are aggregates, the whole table becomes those rows, in one scan.
    """
    return inline(array(*map(struct_of, rows)))


def isolate_codegen(value: Column) -> Column:
    """The same value, computed in a generated method of its own.

    Whole-stage code generation puts a row's entire work in one method, and the JVM only interprets a
    method above 8,000 bytes. An expression that occurs twice is evaluated once, in a separate method.
    """
    return coalesce(value, value)
