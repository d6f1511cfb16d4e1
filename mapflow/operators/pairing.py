"""Multiset reconciliation of expected rows against target rows, and reporting of the differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    count_if,
    first,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType

from mapflow.frames import union_all
from mapflow.functions.columns import (
    any_of,
    col,
    cols,
    alias_columns,
    struct_of,
    explode_rows,
)
from mapflow.functions.rendering import render_value, render_key
from mapflow.functions.text import folded
from mapflow.operators.ordering import number_by_id
from mapflow.operators.partitioning import HotKeys, KeySkewBound
from mapflow.plans.mapping import ROW_NO
from mapflow.sources.scratch import materialize

_SIDES = ("expected", "actual")
_CELLS_TYPE = "array<struct<column_name string, expected string, actual string>>"


def pair_rows(
    expected: DataFrame,
    actual: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    id_column: str,
    bounds: Sequence[KeySkewBound] = (),
) -> DataFrame:
    """Within each key, pair the nth expected row by ``row_no`` with the nth actual row by its id.

    Keys need not be unique, and matching is null-safe. Every input row appears exactly once in the output, which
    has ``key`` (a struct), ``occurrence``, ``row_no``, ``target_id``, and the ``values`` of each side in
    the structs ``expected`` and ``actual``, which are null where that side has no row.

    A single shuffle of both sides by key is reused for numbering and pairing. Rows with hot keys
    are materialized separately, numbered block by block, and then shuffled by occurrence.
    Passing the skew ``bounds`` of both sides, if known, can skip hot key detection.
    """
    keys = {f"_key_{i}": col(name) for i, name in enumerate(key)}

    def prepare_side(rows: DataFrame, name: str, order_column: str) -> DataFrame:
        row_id = col(order_column).cast("bigint").alias("_id")
        is_actual = lit(name == "actual").alias("_is_actual")
        return rows.select(
            *alias_columns(keys),
            is_actual,
            row_id,
            struct(row_id, *cols(values)).alias(name),
        )

    def pair_by_occurrence(numbered: DataFrame) -> DataFrame:
        sides = {name: first(name, ignorenulls=True) for name in _SIDES}
        return numbered.groupBy(*keys, "occurrence").agg(*alias_columns(sides))

    rows = union_all(
        [
            prepare_side(expected, "expected", ROW_NO),
            prepare_side(actual, "actual", id_column),
        ]
    )
    hot_keys = HotKeys.measure(rows, list(keys), bounds)
    # The id is also in each side's struct, so drop it to avoid shuffling it twice.
    shuffled = (
        (rows.filter(~hot_keys.is_hot) if hot_keys else rows)
        .drop("_id")
        .repartition(*keys)
    )
    non_hot_rows = shuffled.withColumn(
        "_id", coalesce(*(col(name)["_id"] for name in _SIDES))
    )
    occurrence = row_number().over(
        Window.partitionBy(*keys, "_is_actual").orderBy("_id")
    )
    pairs = pair_by_occurrence(
        non_hot_rows.withColumn("occurrence", occurrence.cast("bigint"))
    )
    if hot_keys:
        skewed = materialize(
            rows.filter(hot_keys.is_hot), low=F.min("_id"), high=F.max("_id")
        )
        span = skewed.metrics["low"], skewed.metrics["high"]
        numbered = number_by_id(
            skewed.rows, "_id", "occurrence", within=[*keys, "_is_actual"], span=span
        )
        pairs = pairs.unionByName(pair_by_occurrence(numbered))
    return pairs.select(
        struct_of(dict(zip(key, cols(keys)))).alias("key"),
        "occurrence",
        col("expected")["_id"].alias(ROW_NO),
        col("actual")["_id"].alias("target_id"),
        *_SIDES,
    )


def is_paired() -> Column:
    """Return whether a row from :func:`pair_rows` has both sides."""
    return col(ROW_NO).isNotNull() & col("target_id").isNotNull()


def outcome(pairs: DataFrame) -> Column:
    """Classify a row from :func:`pair_rows` as missing, orphan, mismatched or matched."""
    return (
        _unpaired_kind()
        .when(any_of(map(_differs, _compared_columns(pairs))), "mismatched")
        .otherwise("matched")
    )


def list_findings(pairs: DataFrame) -> DataFrame:
    """Return one row per missing row, orphan and mismatched cell, with keys and values rendered as text.

    ``cell_no`` is the 0-based index among a pair's mismatched cells, in column order.
    """
    empty_cells = array().cast(_CELLS_TYPE)

    def diff_column(name: str) -> Column:
        rendered = {
            side: render_value(col(side)[name], _field_type(pairs, side, name))
            for side in _SIDES
        }
        return when(
            _differs(name), array(struct_of({"column_name": name, **rendered}))
        ).otherwise(empty_cells)

    cell_diffs = when(
        is_paired(), concat(*map(diff_column, _compared_columns(pairs)), empty_cells)
    )
    findings = pairs.filter(outcome(pairs) != "matched").select(
        "*", posexplode_outer(cell_diffs).alias("cell_no", "cell")
    )
    return findings.select(
        _unpaired_kind().otherwise("mismatch").alias("finding"),
        "key",
        render_key(col("key"), pairs.schema["key"].dataType).alias("key_text"),
        "occurrence",
        ROW_NO,
        "target_id",
        "cell_no",
        "cell.*",
    )


def finding_counts() -> dict[str, Column]:
    """Return aggregate expressions that summarize the output of :func:`list_findings`."""
    return {
        "missing_rows": count_if(col("finding") == "missing"),
        "orphan_rows": count_if(col("finding") == "orphan"),
        "mismatched_values": count_if(col("finding") == "mismatch"),
        "mismatched_rows": count_if(col("cell_no") == 0),
    }


def list_duplicates(findings: DataFrame) -> DataFrame:
    """List keys that are expected at least once but occur in the target more often than expected.

    A key's orphans are exactly its excess occurrences, so both counts can be derived from them.
    """
    return (
        findings.filter("finding = 'orphan'")
        .groupBy("key", "key_text")
        .agg(
            (F.min("occurrence") - 1).alias("expected_count"),
            F.max("occurrence").alias("actual_count"),
        )
        .filter("expected_count > 0")
    )


def drift_by_column(pairs: DataFrame) -> DataFrame:
    """Count mismatches per compared column, and how many are null on one side or equal after text normalization."""

    def build_metrics(name: str) -> dict[str, Column | str]:
        expected = col("expected")[name]
        actual = col("actual")[name]
        is_string = all(
            isinstance(_field_type(pairs, side, name), StringType) for side in _SIDES
        )
        is_cosmetic = (
            (expected != actual) & folded(expected).eqNullSafe(folded(actual))
            if is_string
            else lit(False)
        )
        return {
            "column_name": name,
            "pairs": count("*"),
            "mismatches": count_if(_differs(name)),
            "lost_values": count_if(expected.isNotNull() & actual.isNull()),
            "added_values": count_if(expected.isNull() & actual.isNotNull()),
            "cosmetic_values": count_if(is_cosmetic),
        }

    return pairs.filter(is_paired()).select(
        explode_rows(map(build_metrics, _compared_columns(pairs)))
    )


def _compared_columns(pairs: DataFrame) -> list[str]:
    return [name for name in pairs.schema["expected"].dataType.names if name != "_id"]


def _field_type(pairs: DataFrame, side: str, name: str) -> DataType:
    return pairs.schema[side].dataType[name].dataType


def _differs(name: str) -> Column:
    return ~col("expected")[name].eqNullSafe(col("actual")[name])


def _unpaired_kind() -> Column:
    return when(col("target_id").isNull(), "missing").when(
        col(ROW_NO).isNull(), "orphan"
    )
