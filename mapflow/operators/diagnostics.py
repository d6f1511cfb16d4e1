"""Dry-run diagnostics that preview a mapping's results and help prioritize fixes. No data is loaded."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    count,
    count_if,
    inline,
    struct,
    when,
)

from mapflow.frames import create_empty_df, add_label_columns, create_local_df
from mapflow.functions.columns import col, cols, struct_of, text_literal, explode_rows
from mapflow.functions.rendering import render_value
from mapflow.functions.text import coded
from mapflow.operators.partitioning import filter_without_pushdown
from mapflow.operators.rules import (
    FAILURE_COLUMNS,
    Lookups,
    apply_rules,
    fault_of,
    is_failed,
    raw_column,
    failure_reason,
    is_unmatched,
)
from mapflow.plans.mapping import ROW_NO, Mapping, Rule, TargetColumn
from mapflow.sources.scratch import materialize

REPORT_LINES = 25

_FAILURE_POSITION_SCHEMA = "row_no bigint, scan_position bigint, failed_rows bigint, would_insert bigint, more_rows bigint"
_IMPACT_SCHEMA = """
    target_column string, source_value string, result_before string, result_after string,
    row_count bigint, first_row_no bigint
"""


def rule_outcomes(derived_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Count the rows each rule would populate, leave null or fail, independently of the other rules."""
    source_count = count("*")

    def build_counts(rule: Rule) -> dict[str, Any]:
        filled_count = count(col(rule.target_column))
        failed_count = count(fault_of(rule))
        return {
            "mapping_name": mapping.name,
            "target_column": rule.target_column,
            "rule_type": rule.rule_type,
            "filled_rows": filled_count,
            "null_rows": source_count - filled_count - failed_count,
            "failed_rows": failed_count,
        }

    return derived_df.select(explode_rows(map(build_counts, mapping.rules)))


def with_all_failures(
    source_df: DataFrame, mapping: Mapping, lookups: Lookups
) -> DataFrame:
    """Return the source rows that fail any rule, adding a ``failures`` array with one entry per failed rule."""

    def build_failure_struct(rule: Rule) -> Column:
        fields = {
            "target_column": rule.target_column,
            "source_column": text_literal(rule.source_column),
            "sql_type": text_literal(mapping.column(rule.target_column).sql_type),
            "error_kind": fault_of(rule),
            "raw_value": raw_column(rule),
            "reason": failure_reason(rule, mapping),
        }
        return when(fault_of(rule).isNotNull(), struct_of(fields))

    packed_df = source_df.withColumn("_source", struct(*cols(source_df.columns)))
    failed_df = filter_without_pushdown(
        apply_rules(packed_df, mapping, lookups, keep=["_source"]), is_failed()
    )
    return failed_df.select(
        "_source.*",
        array_compact(array(*map(build_failure_struct, mapping.rules))).alias(
            "failures"
        ),
    )


def first_failures(
    source_df: DataFrame, assessed_df: DataFrame, limit: int = REPORT_LINES
) -> DataFrame:
    """Return the first ``limit`` failed rows, each with its ``scan_position`` in the source and overall counts."""
    failures = materialize(
        filter_without_pushdown(
            assessed_df.select(ROW_NO, *FAILURE_COLUMNS), is_failed()
        ),
        failed=count("*"),
    )
    failed_count = failures.metrics["failed"]
    sample_df = failures.rows.orderBy(ROW_NO).limit(limit)

    # For a small sample, counting the preceding rows is cheaper than numbering the whole source.
    row_nos = [row[ROW_NO] for row in sample_df.select(ROW_NO).collect()]
    source_count, *positions = source_df.agg(
        count("*"), *(count_if(col(ROW_NO) <= row_no) for row_no in row_nos)
    ).first()
    totals = {
        "failed_rows": failed_count,
        "would_insert": source_count - failed_count,
        "more_rows": max(failed_count - limit, 0),
    }
    position_records = (
        {ROW_NO: row_no, "scan_position": position, **totals}
        for row_no, position in zip(row_nos, positions)
    )
    return sample_df.join(
        create_local_df(
            source_df.sparkSession, position_records, _FAILURE_POSITION_SCHEMA
        ),
        ROW_NO,
    )


def failure_groups(assessed_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Summarize failed rows by the column and error kind of their first failure."""
    groups = assessed_df.groupBy("error_column", "error_kind").agg(
        count("*").alias("failed_rows"), *_row_range_aggregates()
    )
    # Collecting is safe with only a few groups per rule. Valid rows form one group and count towards the total.
    collected_df = groups.agg(
        collect_list(when(is_failed(), struct(*groups.columns))).alias("failures"),
        F.sum("failed_rows").alias("source_rows"),
    )
    failure_rate = (col("failed_rows") / col("source_rows")).alias("share_of_source")
    failures = collected_df.select(inline("failures"), "source_rows").select(
        *groups.columns, failure_rate
    )
    return add_label_columns(failures, mapping_name=mapping.name)


def unmatched_codes(derived_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the codes that each value map or lookup cannot match, even if the rule has a fallback."""

    def build_unmatched_row(rule: Rule) -> dict[str, Any]:
        raw_value = when(is_unmatched(rule), raw_column(rule))
        return {
            "target_column": rule.target_column,
            "rule_type": rule.rule_type,
            "raw": raw_value,
        }

    matching_rules = [
        rule for rule in mapping.rules if rule.matches_cells
    ] or mapping.rules
    return (
        derived_df.select(
            ROW_NO, explode_rows(map(build_unmatched_row, matching_rules))
        )
        .filter("raw IS NOT NULL")
        .groupBy("target_column", coded(col("raw")).alias("code"), "rule_type")
        .agg(count("*").alias("row_count"), *_row_range_aggregates())
    )


def change_impact(
    source_df: DataFrame, before: Mapping, after: Mapping, lookups: Lookups
) -> DataFrame:
    """Return the source values whose results differ between two versions of a mapping, with row counts.

    Each column's rule is evaluated independently. Results are rendered as strings, or ``(error)`` if
    the rule fails. Only changed columns are evaluated, with both versions computed in a single pass.
    """
    column_names = dict.fromkeys([*before.mapped_columns, *after.mapped_columns])
    changed_columns = [
        name
        for name in column_names
        if _definition(before, name, name) != _definition(after, name, name)
    ]
    if not changed_columns:
        return create_empty_df(source_df.sparkSession, _IMPACT_SCHEMA)
    definitions = [
        _definition(before, name, f"{name} before") for name in changed_columns
    ]
    definitions += [
        _definition(after, name, f"{name} after") for name in changed_columns
    ]
    rules, columns = zip(*definitions)
    combined_mapping = replace(before, rules=rules, columns=columns)
    derived_df = apply_rules(source_df, combined_mapping, lookups)

    def render_result(rule: Rule) -> Column:
        value = render_value(
            col(rule.target_column), derived_df.schema[rule.target_column].dataType
        )
        return when(fault_of(rule).isNull(), value).otherwise("(error)")

    def build_comparison_row(name: str) -> dict[str, Any]:
        old_rule = combined_mapping.rule(f"{name} before")
        new_rule = combined_mapping.rule(f"{name} after")
        raw_value = coalesce(raw_column(old_rule), raw_column(new_rule))
        return {
            "target_column": name,
            "raw": raw_value,
            "result_before": render_result(old_rule),
            "result_after": render_result(new_rule),
        }

    return (
        derived_df.select(
            ROW_NO, explode_rows(map(build_comparison_row, changed_columns))
        )
        .filter("result_before != result_after")
        .groupBy(
            "target_column",
            coded(col("raw")).alias("source_value"),
            "result_before",
            "result_after",
        )
        .agg(count("*").alias("row_count"), F.min(ROW_NO).alias("first_row_no"))
    )


def _definition(mapping: Mapping, name: str, alias: str) -> tuple[Rule, TargetColumn]:
    """Return a target column's rule and definition renamed to ``alias``. Unmapped columns default to a null string."""
    rule = mapping.rule(name) or Rule.null(name)
    column = mapping.column(name) or TargetColumn(name)
    return replace(rule, target_column=alias), replace(column, column_name=alias)


def _row_range_aggregates() -> list[Column]:
    return [F.min(ROW_NO).alias("first_row_no"), F.max(ROW_NO).alias("last_row_no")]
