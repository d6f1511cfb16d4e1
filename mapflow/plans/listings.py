"""Human-readable registry reports for sign-off. Each report takes the registry table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_sort,
    coalesce,
    concat,
    flatten,
    get,
    ifnull,
    inline,
    inline_outer,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from mapflow.functions.columns import col, case_when, null
from mapflow.plans.mapping import RuleType


def list_mappings(registry_df: DataFrame) -> DataFrame:
    """Return one row per mapping with its tables, filter, key, value map entries and discarded columns."""
    pairs = flatten(array_compact("column_rules.value_map"))
    formatted_pairs = transform(
        pairs,
        lambda pair: _concat_text(
            pair["source_value"], "=", ifnull(pair["target_value"], lit(""))
        ),
    )
    return registry_df.select(
        "mapping_name",
        "source_table",
        "target_table",
        coalesce("row_filter", lit("(all rows)")).alias("row_filter"),
        size("column_rules").alias("rule_count"),
        array_sort(formatted_pairs).alias("value_pairs"),
        "validation_key",
        size("aggregate_checks").alias("check_count"),
        (
            "discarded"
            if "discarded" in registry_df.columns
            else null("array<string>").alias("discarded")
        ),
    )


def list_rules(registry_df: DataFrame) -> DataFrame:
    """Return one row per rule and value map entry, or a single row for a rule with no entries."""
    source_label = _concat_text("from ", col("source_column"))
    lookup_key = _concat_text(col("lookup_table"), ".", col("lookup_match_column"))
    details_by_type = {
        RuleType.DIRECT: source_label,
        RuleType.VALUE_MAP: _concat_text(source_label, " via value map"),
        RuleType.LOOKUP: _concat_text(
            source_label, " via ", lookup_key, " -> ", col("lookup_return_column")
        ),
        RuleType.CONSTANT: _concat_text("= ", col("constant_value")),
        RuleType.EXPRESSION: _concat_text("= ", col("expression_template")),
        RuleType.NULL: "(deliberately empty)",
    }
    detail = case_when(
        (
            (col("rule_type") == rule_type, text)
            for rule_type, text in details_by_type.items()
        ),
        null("string"),
    )
    fallback = _concat_text("fallback: ", coalesce("unmapped_default", lit("NULL")))
    unmapped_behaviour = when(col("allow_unmapped"), fallback).otherwise(
        "no fallback (unmapped values fail the row)"
    )
    rules_df = registry_df.select(
        "mapping_name", posexplode("column_rules").alias("place", "rule")
    ).select("*", "rule.*")
    return rules_df.select(
        "mapping_name",
        (col("place") + 1).alias("rule_no"),
        "target_column",
        "rule_type",
        detail.alias("detail"),
        unmapped_behaviour.alias("unmapped_behaviour"),
        inline_outer("value_map"),
    )


def list_checks(registry_df: DataFrame) -> DataFrame:
    """Return one row per aggregate check."""
    return registry_df.select("mapping_name", inline("aggregate_checks"))


def list_coverage(registry_df: DataFrame) -> DataFrame:
    """Return the validation coverage of each target column so that any gaps are explicit."""
    column_name = F.col("target.column_name")
    rule = get(
        F.filter(
            "column_rules", lambda candidate: candidate["target_column"] == column_name
        ),
        0,
    )
    coverage = (
        when(F.col("target.is_identity"), "no validation required")
        .when(rule.isNull(), "not validated")
        .when(array_contains("validation_key", column_name), "identifying key")
        .otherwise("compared")
    )
    return registry_df.select(
        "*", posexplode("target_columns").alias("place", "target")
    ).select(
        "mapping_name",
        (col("place") + 1).alias("column_no"),
        "target.column_name",
        "target.sql_type",
        rule["rule_type"].alias("rule_type"),
        coverage.alias("coverage"),
    )


def _concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any part is null."""
    return concat(*map(lit, parts))
