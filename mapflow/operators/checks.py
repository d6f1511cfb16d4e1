"""Aggregate checks that compare two table-level metrics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, try_divide, try_sum, when
from pyspark.sql.types import NumericType, StringType

from mapflow.frames import create_local_df, union_all
from mapflow.functions import casts
from mapflow.functions.columns import col, alias_columns, null, struct_of, explode_rows
from mapflow.functions.text import trimmed
from mapflow.operators.limits import unrounded_column_name
from mapflow.operators.partitioning import KeySkewBound
from mapflow.operators.rules import is_rule_failure
from mapflow.plans.mapping import Check, Figure, Mapping
from mapflow.plans.preflight import find_key_problems
from mapflow.status import pass_fail_status

# One digit below Spark's maximum precision, so the difference of two metrics keeps all eight decimal places.
_METRIC_TYPE = "decimal(37,8)"
_DEFINITION_SCHEMA = f"""
    check_no int, mapping_name string, check_label string, left_label string, right_label string,
    allowed_variance decimal(20,4), left_value {_METRIC_TYPE}, right_value {_METRIC_TYPE}
"""

MetricValues = dict[Figure, Decimal | None]


def _exact_sum(value: Column) -> Column:
    """Sum values cast to eight decimal places, returning null if any value or the sum overflows."""
    decimal_value = value.try_cast("decimal(38,8)")
    return when(count(decimal_value) == count(value), try_sum(decimal_value))


# Aggregate functions available to metrics. TOTAL is a SUM that returns 0 when there are no non-null values.
_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "SUM": _exact_sum,
    "TOTAL": lambda value: when(count(value) == 0, 0).otherwise(_exact_sum(value)),
    "AVG": lambda value: try_divide(_exact_sum(value), count(value)),
    "MIN": F.min,
    "MAX": F.max,
    "VALUE": lambda value: when(count("*") == 1, F.max(value)),
}


def expected_table_name(mapping: Mapping) -> str:
    """Return the table name that derived checks use for a mapping's expected rows."""
    return f"expected({mapping.name})"


def derive_checks(mapping: Mapping) -> list[Check]:
    """Build the checks that need no configuration: the row count and the total of each copied numeric column."""
    tables = (expected_table_name(mapping), mapping.target_table)
    check_specs = [
        ("row count", "COUNT", None),
        *((f"sum of {name}", "TOTAL", name) for name in mapping.measures),
    ]
    return [
        Check(label, *(Figure(function, table, column) for table in tables))
        for label, function, column in check_specs
    ]


def expected_metric_specs(mapping: Mapping) -> dict[str, Figure]:
    """Return the derived checks' metric specs for the expected rows, keyed as in :func:`expected_metrics`."""
    return {f"figure_{i}": check.left for i, check in enumerate(derive_checks(mapping))}


def expected_metrics(mapped_df: DataFrame, mapping: Mapping) -> dict[str, Column]:
    """Build the validation aggregates for mapped rows. Rows that only violate a limit still count as expected."""
    metrics = {
        "source_rows": count("*"),
        "derivation_errors": count_if(is_rule_failure()),
    }
    for name, spec in expected_metric_specs(mapping).items():
        unrounded_spec = replace(
            spec, column=spec.column and unrounded_column_name(mapped_df, spec.column)
        )
        metrics[name] = aggregate_of(unrounded_spec, mapped_df, ~is_rule_failure())
    if not find_key_problems(mapping):
        metrics |= KeySkewBound.metrics(
            [unrounded_column_name(mapped_df, name) for name in mapping.key],
            ~is_rule_failure(),
        )
    return metrics


class Measurements(NamedTuple):
    figures: MetricValues
    key_bounds: dict[tuple[str, ...], KeySkewBound]


def measure_table(
    table: DataFrame, figures: Sequence[Figure], keys: Sequence[tuple[str, ...]]
) -> Measurements:
    """Compute the given metrics and key skew bounds in a single table scan."""
    skew_bounds = (struct_of(KeySkewBound.metrics(key)) for key in keys)
    metrics = [*(aggregate_of(spec, table) for spec in figures), *skew_bounds]
    values = table.agg(
        *(metric.alias(f"_{i}") for i, metric in enumerate(metrics))
    ).first()
    results = dict(zip([*figures, *keys], values))
    return Measurements(
        {spec: results[spec] for spec in figures},
        {key: KeySkewBound(*results[key]) for key in keys},
    )


def evaluate_checks(
    spark: SparkSession,
    checks: Sequence[tuple[str, Check]],
    find_table: Callable[[str], DataFrame | None],
    known: MetricValues | None = None,
) -> DataFrame:
    """Return one row per (mapping name, check) with both metric values, their variance and the status.

    Each table is scanned once for all its metrics. A metric is null if its table or column is missing,
    if any value is non-numeric, or on overflow. A null metric fails its check.
    Precomputed metrics in ``known`` are reused without a scan.
    """
    definitions = []
    operands_by_table = defaultdict(list)
    for check_no, (mapping_name, check) in enumerate(checks, 1):
        labels = {
            "check_label": check.label,
            "left_label": check.left.label,
            "right_label": check.right.label,
        }
        definitions.append(
            {
                "check_no": check_no,
                "mapping_name": mapping_name,
                "allowed_variance": check.tolerance,
                **labels,
            }
        )
        for side, spec in (("left_value", check.left), ("right_value", check.right)):
            if known and spec in known:
                definitions[-1][side] = known[spec]
            else:
                operands_by_table[spec.table].append((check_no, side, spec))

    # Emit each check's definition and its two metrics as sparse rows, then merge them by aggregation.
    partial_dfs = [create_local_df(spark, definitions, _DEFINITION_SCHEMA)]
    null_values = dict.fromkeys(("left_value", "right_value"), null(_METRIC_TYPE))
    for name, operands in operands_by_table.items():
        if (table := find_table(name)) is not None:
            rows = (
                {"check_no": number, **null_values, side: aggregate_of(spec, table)}
                for number, side, spec in operands
            )
            partial_dfs.append(table.select(explode_rows(rows)))
    sparse_df = (
        union_all(partial_dfs) if len(partial_dfs) > 1 else partial_dfs[0].coalesce(1)
    )
    merged_df = sparse_df.groupBy("check_no").agg(
        *alias_columns({name: F.max(name) for name in partial_dfs[0].columns[1:]})
    )

    variance = col("left_value") - col("right_value")
    return merged_df.select(
        "mapping_name",
        "check_no",
        "check_label",
        "left_label",
        col("left_value").cast("decimal(38,8)"),
        "right_label",
        col("right_value").cast("decimal(38,8)"),
        variance.alias("variance"),
        "allowed_variance",
        pass_fail_status(F.abs(variance) <= col("allowed_variance")).alias("status"),
    )


def aggregate_of(spec: Figure, table: DataFrame, where: Column | None = None) -> Column:
    """Build the aggregate expression for a metric, optionally restricted to rows matching ``where``.

    Numeric columns are used as is and string columns are parsed with ``casts.number``; other types yield null.
    """
    row_filter = lit(True) if where is None else where
    if spec.function == "COUNT":
        return count(when(row_filter, 1)).cast(_METRIC_TYPE)
    data_type = (
        table.schema[spec.column].dataType if spec.column in table.columns else None
    )
    if spec.function not in _FUNCTIONS or not isinstance(
        data_type, (NumericType, StringType)
    ):
        return F.max(null(_METRIC_TYPE))
    raw_value = value = when(row_filter, col(spec.column))
    if isinstance(data_type, StringType):
        raw_value, value = trimmed(raw_value), casts.number(trimmed(raw_value))
    return when(
        count(value) == count(raw_value), _FUNCTIONS[spec.function](value)
    ).try_cast(_METRIC_TYPE)
