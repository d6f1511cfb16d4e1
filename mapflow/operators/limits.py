"""Row-level validation of the target's constraints before writing.

Parquet enforces no length, range, NOT NULL or unique constraints, and a failed write would not identify the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    collect_list,
    concat,
    count,
    get,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
)

from mapflow.frames import create_empty_df, union_all
from mapflow.functions.casts import cast_to_storage_type, plain_text
from mapflow.functions.columns import (
    col,
    cols,
    isolate_codegen,
    case_when,
    alias_columns,
    null,
    text_array,
    explode_rows,
)
from mapflow.operators.clusters import connected_components
from mapflow.operators.partitioning import filter_without_pushdown, join_lookup
from mapflow.operators.rules import COMPILED_MAPPINGS, is_valid
from mapflow.plans.mapping import ROW_NO, Mapping, TargetColumn
from mapflow.sources.scratch import materialize

CONSTRAINT_ERROR_COLUMN = "(database)"
# Struct column added when the mapping has unique columns. Holds a duplicate's first ``conflict_column`` and the
# ``conflict_row_no`` of the row it conflicts with, which is null if the value already exists in the target.
CONFLICT = "_conflict"
VIOLATION_SCHEMA = "row_no bigint, column_name string, violation string"

# Key for uniqueness checks. A row has one entry for each of its non-null values in a unique column.
_UNIQUE_VALUE_KEY = ["column_name", "value"]
_EXACT_PREFIX = "_exact_"


class _Constraint(NamedTuple):
    column: str
    kind: str
    is_broken: Column
    reason: str


def apply_constraints(
    derived: DataFrame,
    mapping: Mapping,
    target: DataFrame,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Cast rule results to their storage types and flag rows that violate the target's constraints.

    Rule failures take precedence, followed by the first length, overflow or NOT NULL violation,
    then by a unique value already present in the target or an earlier valid row. Failed rows keep
    any values that could be computed.
    """
    first_violation, columns = _compile_constraints(mapping)
    validated = derived.withColumn("_broken_limit", first_violation).select(
        *cols([ROW_NO, *passthrough]), *columns
    )
    unique_columns = _unique_columns(mapping)
    return (
        _fail_duplicates(materialize(validated).rows, unique_columns, target)
        if unique_columns
        else validated
    )


def unrounded_copies(
    derived: DataFrame, mapping: Mapping, target: DataFrame
) -> dict[str, Column]:
    """Return copies of the rule results whose type differs from the target's, since casting may change them."""
    to_cast = (
        name
        for name in mapping.mapped_columns
        if derived.schema[name].dataType != target.schema[name].dataType
    )
    return {_EXACT_PREFIX + name: col(name) for name in to_cast}


def unrounded_column_name(rows: DataFrame, name: str) -> str:
    """Return the name of the column's copy from :func:`unrounded_copies`, or ``name`` if it has none."""
    return _EXACT_PREFIX + name if _EXACT_PREFIX + name in rows.columns else name


def list_violations(
    derived: DataFrame, mapping: Mapping, target: DataFrame
) -> DataFrame:
    """List all constraint violations in rows with no rule failure, checking each constraint independently.

    A unique value is reported as ``repeated`` if an earlier such row has it, and ``exists`` if the target does.
    """
    expected = filter_without_pushdown(derived, is_valid()).select(
        ROW_NO, *cols(mapping.mapped_columns)
    )
    violations = [create_empty_df(derived.sparkSession, VIOLATION_SCHEMA)]

    def find_violations(
        rows: DataFrame, checks: Iterable[tuple[Column | str, str, Column]]
    ) -> DataFrame:
        cases = (
            {"name": name, "violation": when(is_violated, kind)}
            for name, kind, is_violated in checks
        )
        return (
            rows.select(ROW_NO, explode_rows(cases))
            .dropna(subset="violation")
            .withColumnRenamed("name", "column_name")
        )

    if unique_columns := _unique_columns(mapping):
        expected = materialize(expected).rows
        unique_checks = {"repeated": _is_later_occurrence(), "exists": col("in_target")}
        conflicts = _find_unique_conflicts(expected, unique_columns, target)
        violations.append(
            find_violations(
                conflicts,
                ((col("column_name"), *check) for check in unique_checks.items()),
            )
        )
    if constraints := list(_row_constraints(mapping)):
        violations.append(
            find_violations(
                expected, ((c.column, c.kind, c.is_broken) for c in constraints)
            )
        )
    return union_all(violations)


@lru_cache(COMPILED_MAPPINGS)
def _compile_constraints(mapping: Mapping) -> tuple[Column, list[Column]]:
    """Build expressions for the index of a row's first violated constraint and for its value and error columns."""
    constraints = list(_row_constraints(mapping))
    first_violation = case_when(
        ((c.is_broken, i) for i, c in enumerate(constraints)), null("int")
    )

    def get_violation_text(texts: Iterable[str]) -> Column:
        return get(text_array(texts), col("_broken_limit"))

    stored_values = {
        column.column_name: cast_to_storage_type(
            _column_value(column, mapping), column.type
        )
        for column in mapping.value_columns
    }
    error_fields = {
        "error_column": coalesce(
            "error_column",
            get_violation_text(CONSTRAINT_ERROR_COLUMN for _ in constraints),
        ),
        "error_kind": coalesce(
            "error_kind", get_violation_text(c.kind for c in constraints)
        ),
        "error_value": col("error_value"),
        "error_reason": coalesce(
            "error_reason", get_violation_text(c.reason for c in constraints)
        ),
    }
    return isolate_codegen(first_violation), alias_columns(stored_values | error_fields)


def _column_value(column: TargetColumn, mapping: Mapping) -> Column:
    return (
        col(column.column_name)
        if mapping.rule(column.column_name)
        else null(column.type.stored)
    )


def _row_constraints(mapping: Mapping) -> Iterator[_Constraint]:
    """Yield the constraints that can be checked on a single row, in target column order."""
    for column in mapping.value_columns:
        name = column.column_name
        declared_type = column.type
        value = _column_value(column, mapping)
        if declared_type.max_length is not None:
            too_long = length(value) > declared_type.max_length
            yield _Constraint(
                name, "too_long", too_long, f"{name} is too long for {column.sql_type}"
            )
        if declared_type.is_numeric:
            overflows = (
                value.isNotNull() & cast_to_storage_type(value, declared_type).isNull()
            )
            yield _Constraint(
                name,
                "overflow",
                overflows,
                f"{name} is too large for {column.sql_type}",
            )
        if column.is_required:
            yield _Constraint(
                name, "required", value.isNull(), f"{name} must have a value"
            )


def _unique_columns(mapping: Mapping) -> list[TargetColumn]:
    return [
        column
        for column in mapping.value_columns
        if column.is_unique and mapping.rule(column.column_name)
    ]


def _is_later_occurrence() -> Column:
    return col(ROW_NO) > col("first_row")


def _find_unique_conflicts(
    rows: DataFrame, unique_columns: list[TargetColumn], target: DataFrame
) -> DataFrame:
    """Find each row's unique-column values that also occur in the target or another row, with their first row."""
    values = explode_rows(
        {
            "column_name": column.column_name,
            "value": plain_text(
                cast_to_storage_type(col(column.column_name), column.type)
            ),
        }
        for column in unique_columns
    )
    entries = rows.select(ROW_NO, values).dropna(subset="value")
    duplicate_values = (
        union_all([entries, target.select(values).dropna(subset="value")])
        .groupBy(*_UNIQUE_VALUE_KEY)
        .agg(
            F.min(ROW_NO).alias("first_row"),
            bool_or(col(ROW_NO).isNull()).alias("in_target"),
            count("*").alias("holders"),
        )
        .filter("holders > 1 AND first_row IS NOT NULL")
    )
    return join_lookup(
        entries, materialize(duplicate_values).rows, _UNIQUE_VALUE_KEY, ROW_NO, "inner"
    )


def _fail_duplicates(
    validated: DataFrame, unique_columns: list[TargetColumn], target: DataFrame
) -> DataFrame:
    conflicts = _find_unique_conflicts(
        validated.filter(is_valid()), unique_columns, target
    )
    if len(unique_columns) > 1:
        # A rejected row's other values stay available, so a value's first occurrence may not be the one accepted.
        conflicts = materialize(conflicts.drop("first_row", "holders")).rows
        conflicts = join_lookup(
            conflicts,
            materialize(
                _resolve_conflicts(conflicts).toDF("first_row", *_UNIQUE_VALUE_KEY)
            ).rows,
            _UNIQUE_VALUE_KEY,
            ROW_NO,
        )
    conflict_struct = struct(
        array_position(
            text_array(column.column_name for column in unique_columns),
            col("column_name"),
        ),
        col("column_name").alias("conflict_column"),
        when(~col("in_target"), col("first_row")).alias("conflict_row_no"),
    )
    rejected = (
        conflicts.filter(col("in_target") | _is_later_occurrence())
        .groupBy(ROW_NO)
        .agg(F.min(conflict_struct).alias(CONFLICT))
    )
    error_fields = {
        "error_column": CONSTRAINT_ERROR_COLUMN,
        "error_kind": "duplicate",
        "error_reason": concat(
            col(CONFLICT)["conflict_column"], lit(" must be unique")
        ),
    }
    is_rejected = col(CONFLICT).isNotNull()
    error_updates = {
        name: when(is_rejected, value).otherwise(col(name))
        for name, value in error_fields.items()
    }
    return validated.join(rejected, ROW_NO, "left").withColumns(error_updates)


def _resolve_conflicts(conflicts: DataFrame) -> DataFrame:
    """Return the unique-value entries of the rows that would be accepted if inserted one at a time.

    A row with the first occurrence of all its values is accepted and conflicting rows are rejected, which handles
    hot values. The remaining rows form dependency chains, which are resolved in row order within each
    connected component, so the number of passes does not grow with chain length.
    """
    target_conflicts = conflicts.filter("in_target").select(ROW_NO)
    entries = conflicts.select(ROW_NO, *_UNIQUE_VALUE_KEY).join(
        target_conflicts, ROW_NO, "left_anti"
    )
    first_rows = materialize(
        entries.groupBy(*_UNIQUE_VALUE_KEY).agg(F.min(ROW_NO).alias("first_row"))
    ).rows
    ranked = materialize(
        join_lookup(entries, first_rows, _UNIQUE_VALUE_KEY, ROW_NO)
    ).rows
    accepted = materialize(
        ranked.join(
            ranked.filter(_is_later_occurrence()).select(ROW_NO), ROW_NO, "left_anti"
        )
    ).rows
    resolved = join_lookup(
        ranked,
        accepted.select(*_UNIQUE_VALUE_KEY),
        _UNIQUE_VALUE_KEY,
        ROW_NO,
        "left_semi",
    ).select(ROW_NO)
    pending = materialize(ranked.join(resolved, ROW_NO, "left_anti"), claims=count("*"))
    all_accepted = [
        accepted,
        *(
            [_resolve_conflicts_sequentially(pending.rows)]
            if pending.metrics["claims"]
            else []
        ),
    ]
    return union_all(rows.select(ROW_NO, *_UNIQUE_VALUE_KEY) for rows in all_accepted)


def _resolve_conflicts_sequentially(entries: DataFrame) -> DataFrame:
    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, accepted_keys = None, set()
        for batch in batches:
            accept_mask = []
            for component, values in zip(
                batch["label"].to_pylist(), batch["claims"].to_pylist()
            ):
                if component != current_component:
                    current_component = component
                    accepted_keys = set()
                row_keys = [tuple(value.values()) for value in values]
                accept_mask.append(accepted_keys.isdisjoint(row_keys))
                accepted_keys.update(row_keys if accept_mask[-1] else ())
            yield batch.filter(accept_mask)

    # Delivered records use their position as the row number, so serialize node ids as JSON to support any type.
    node, neighbor = (to_json(array(name)) for name in (ROW_NO, "first_row"))
    components = connected_components(
        entries.select(node.alias("node"), neighbor.alias("other"))
    )
    rows = entries.groupBy(ROW_NO).agg(
        collect_list(struct(*_UNIQUE_VALUE_KEY)).alias("claims")
    )
    labeled = (
        rows.withColumn("node", node)
        .join(components, "node")
        .select("label", ROW_NO, "claims")
    )
    sorted_rows = labeled.repartition("label").sortWithinPartitions("label", ROW_NO)
    return sorted_rows.mapInArrow(filter_accepted, labeled.schema).select(
        ROW_NO, inline("claims")
    )
