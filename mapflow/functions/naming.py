"""Sanitize raw headers into valid, unique column and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    substring,
    transform,
    when,
)

from mapflow.functions.columns import text_array

MAX_NAME_LENGTH = 63

# Meaningful header symbols are replaced with words instead of being stripped.
SYMBOL_WORDS = {"$": "amount", "%": "pct", "#": "num", "&": "and", "@": "at"}

# SQL keywords that cannot be used as unquoted column names.
RESERVED_WORDS = """
    all analyse analyze and any array as asc both case cast check collate column constraint create
    current_date current_time current_timestamp current_user default deferrable desc distinct do else
    end except false for foreign from grant group having in initially intersect into lateral leading
    limit localtime localtimestamp not null offset on only or order placing primary references
    returning select session_user some symmetric table then to trailing true union unique user using
    variadic when where window with
""".split()

_REWRITES = (
    ("[^a-z0-9]+", "_"),
    ("^_|_$", ""),
    ("^$", "unnamed_column"),
    ("^(?=[0-9])", "col_"),
    (f"^({'|'.join(RESERVED_WORDS)})$", "$1_col"),
)


def safe_name(text: Column) -> Column:
    """Convert text to a snake_case identifier that needs no quoting: ``$ perUnit`` becomes ``amount_per_unit``."""
    name = coalesce(text, lit(""))
    for symbol, word in SYMBOL_WORDS.items():
        name = replace(name, lit(symbol), lit(f" {word} "))
    name = lower(regexp_replace(name, "(?<=[a-z0-9])(?=[A-Z])", "_"))
    for pattern, replacement in _REWRITES:
        name = regexp_replace(name, pattern, replacement)
    return substring(name, 1, MAX_NAME_LENGTH)


def column_names(header: Column) -> Column:
    """Sanitize an array of header cells into unique column names without dropping any column.

    A name that collides with an earlier one gets the lowest available suffix (``_2``, ``_3``, ...) and is
    truncated so that the suffix fits.
    """
    return aggregate(transform(header, safe_name), text_array([]), _append_unique_name)


def _append_unique_name(taken: Column, name: Column) -> Column:
    def add_suffix(number: Column) -> Column:
        suffix = concat(lit("_"), number.cast("string"))
        return concat(substring(name, 1, MAX_NAME_LENGTH - length(suffix)), suffix)

    candidates = transform(sequence(lit(2), size(taken) + 2), add_suffix)
    unique_name = when(
        array_contains(taken, name), array_except(candidates, taken)[0]
    ).otherwise(name)
    return concat(taken, array(unique_name))
