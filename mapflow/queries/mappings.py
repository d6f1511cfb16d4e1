"""Queries for reviewing mappings: rule listings, preflight checks and dry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, size

from mapflow.frames import (
    create_empty_df,
    create_local_df,
    get_string_columns,
    union_all,
)
from mapflow.functions.columns import col, cols
from mapflow.jobs.load import quarantine_invalid_rows
from mapflow.operators import diagnostics, drift
from mapflow.operators.limits import list_violations
from mapflow.operators.profiling import profile_filling
from mapflow.plans.binding import bind, bind_runnable
from mapflow.plans.dependencies import plan_load_steps
from mapflow.plans.listings import list_coverage, list_rules
from mapflow.plans.preflight import find_rule_problems
from mapflow.plans.registry import Registry, read_registry_table
from mapflow.queries.register import bind_main_plans
from mapflow.session import run_concurrently
from mapflow.sources.warehouse import STAGING_AREAS, Warehouse

_PROBLEM_SCHEMA = "mapping_name string, problem_no int, problem string, target_column string, detail string"
_DISCARD_SCHEMA = """
    mapping_name string, source_column string, source_rows bigint, filled_rows bigint, distinct_values bigint
"""


def mapping_rule_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List every registered rule and value map entry in readable form."""
    return list_rules(read_registry_table(Warehouse(spark, folder)))


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether validation covers each target column of each mapping."""
    return list_coverage(read_registry_table(Warehouse(spark, folder)))


def mapping_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Check each mapping against the current staging and target schemas and list all problems."""
    warehouse = Warehouse(spark, folder)
    mappings = Registry(warehouse).mappings()
    source_dfs = {
        name: warehouse.find(name, STAGING_AREAS)
        for name in {mapping.source_table for mapping in mappings}
    }
    columns = {
        name: get_string_columns(df)
        for name, df in source_dfs.items()
        if df is not None
    }
    problems = (
        {"mapping_name": mapping.name, "problem_no": problem_no, **problem._asdict()}
        for mapping in mappings
        for problem_no, problem in enumerate(
            find_rule_problems(mapping, columns.get(mapping.source_table)), 1
        )
    )
    return create_local_df(spark, problems, _PROBLEM_SCHEMA)


def mapping_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """The wave in which each mapping can load, derived from its lookups, and any dependency cycles."""
    steps = plan_load_steps(Registry(Warehouse(spark, folder)).mappings())
    schema = "mapping_name string, depends_on array<string>, upstream_count int, load_wave int, on_cycle boolean"
    return create_local_df(spark, (step._asdict() for step in steps), schema)


def discarded_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the populated rows and distinct values in the staged columns each runnable mapping discards."""
    warehouse = Warehouse(spark, folder)
    discarded_by_mapping = {}
    for plan in bind_runnable(warehouse, Registry(warehouse).mappings()):
        if discarded_columns := plan.mapping.discarded(get_string_columns(plan.staged)):
            discarded_by_mapping[plan.mapping.name] = plan.source.select(
                *cols(discarded_columns)
            )
    empty_df = create_empty_df(spark, _DISCARD_SCHEMA)
    return (
        profile_filling(discarded_by_mapping).toDF(*empty_df.columns)
        if discarded_by_mapping
        else empty_df
    )


def value_map_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the codes in each stored value map with those in the current batch."""
    warehouse = Warehouse(spark, folder)
    mappings = [
        mapping for mapping in Registry(warehouse).mappings() if mapping.value_maps
    ]
    return drift.value_map_drift(
        spark,
        [(plan.mapping, plan.source) for plan in bind_runnable(warehouse, mappings)],
    )


def mapping_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """List the holder values that would change under the lenient mapping, with affected row counts."""
    warehouse = Warehouse(spark, folder)
    registry = Registry(warehouse)
    before, after = (
        bind(warehouse, registry[name])
        for name in ("shareholders_to_prod", "shareholders_lenient")
    )
    return diagnostics.change_impact(
        before.staged, before.mapping, after.mapping, before.lookups | after.lookups
    )


def rule_precheck(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the main mappings and count the rows each rule would populate, leave null or fail."""
    plans = bind_main_plans(Warehouse(spark, folder))
    derived_dfs = run_concurrently(spark, (plan.derived for plan in plans))
    return union_all(
        diagnostics.rule_outcomes(df, plan.mapping)
        for plan, df in zip(plans, derived_dfs)
    )


def failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Group the main mappings' failed rows by column and error kind, to help prioritize fixes."""
    plans = bind_main_plans(Warehouse(spark, folder))
    validated_dfs = run_concurrently(spark, (plan.assessed for plan in plans))
    return union_all(
        diagnostics.failure_groups(df, plan.mapping)
        for plan, df in zip(plans, validated_dfs)
    )


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operator's error report for a holdings load: the first 25 failed rows and a count of the rest."""
    plan = bind(Warehouse(spark, folder), "holdings_to_prod")
    return diagnostics.first_failures(plan.source, plan.assessed()).select(
        "row_no",
        "scan_position",
        "error_column",
        "error_kind",
        col("error_value").alias("raw_value"),
        "failed_rows",
        "would_insert",
        "more_rows",
    )


def rule_failure_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failed transactions and list every invalid value so the sender can fix them in one pass."""
    quarantined_df = quarantine_invalid_rows(
        Warehouse(spark, folder).sandbox(), "transactions_to_prod"
    )
    error_count = size("failures").alias("row_errors")
    errors_df = quarantined_df.select(
        "row_no", error_count, posexplode("failures").alias("place", "failure")
    )
    return errors_df.select(
        "row_no", "failure.*", (col("place") == 0).alias("is_first"), "row_errors"
    ).drop("reason")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List all violations of a stricter ledger schema that requires a holder, a date and a unique source id."""
    plan = bind(Warehouse(spark, folder), "transactions_to_prod")
    strict = plan.mapping.redefined(
        "shareholder_id", "source_transaction_id", "transaction_date", is_required=True
    )
    return list_violations(
        plan.derived(),
        strict.redefined("source_transaction_id", is_unique=True),
        plan.target,
    )
