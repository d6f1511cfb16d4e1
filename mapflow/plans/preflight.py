"""Preflight checks of a mapping against the current schemas. They report all problems without reading any rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mapflow.errors import Problem, raise_if_problems
from mapflow.frames import create_empty_df
from mapflow.plans.mapping import ROW_NO, Mapping, Rule, RuleType
from mapflow.sources.warehouse import STAGING_AREAS, split_name

# Metadata columns kept alongside the target columns while rows are mapped.
RESERVED_COLUMNS = (ROW_NO, "error_column", "error_kind", "error_value", "error_reason")


def find_rule_problems(
    mapping: Mapping, source_columns: Collection[str] | None
) -> list[Problem]:
    """Validate the rules against the source's string columns. ``None`` means the source table is missing."""
    if source_columns is None:
        return [Problem("no_source_table", detail=mapping.source_table)]
    if not mapping.rules:
        return [Problem("no_rules")]
    return [
        Problem(problem, rule.target_column, detail)
        for rule in mapping.rules
        for problem, detail in _check_rule(rule, mapping, source_columns)
    ]


def _check_rule(
    rule: Rule, mapping: Mapping, source_columns: Collection[str]
) -> Iterator[tuple[str, str | None]]:
    if mapping.column(rule.target_column) is None:
        yield "unknown_target_column", None
    if rule.reads_source_column and not rule.source_column:
        yield "no_source_column", None
    error_code = (
        "unknown_source_column" if rule.reads_source_column else "unknown_token"
    )
    yield from (
        (error_code, name) for name in rule.needed_columns if name not in source_columns
    )


def find_definition_problems(
    mapping: Mapping, lookups: dict[str, DataFrame | None]
) -> Iterator[Problem]:
    """Yield problems that do not depend on the source. A missing lookup table is treated as empty, not as an error."""
    if split_name(mapping.target_table)[0] == STAGING_AREAS:
        yield Problem("target_in_staging", detail=mapping.target_table)
    for column in mapping.columns:
        if (
            column.column_name.lower() in RESERVED_COLUMNS
            or column.column_name.startswith("_")
        ):
            yield Problem("reserved_column_name", column.column_name)
    for rule in mapping.rules:
        if rule.rule_type not in list(RuleType):
            yield Problem("unknown_rule_type", rule.target_column, rule.rule_type)
        if mapping.rule(rule.target_column) is not rule:
            yield Problem("second_rule", rule.target_column)
    for rule in mapping.lookups:
        lookup_df = lookups.get(rule.lookup_table)
        for name in (rule.lookup_match_column, rule.lookup_return_column):
            if lookup_df is not None and name not in lookup_df.columns:
                yield Problem(
                    "unknown_lookup_column",
                    rule.target_column,
                    f"{rule.lookup_table}.{name}",
                )


def find_target_problems(
    mapping: Mapping, target_schema: StructType
) -> Iterator[Problem]:
    """Yield mismatches between declared and actual target types, which constraint checks would not guard against."""
    for field in target_schema:
        column = mapping.column(field.name)
        actual_type = field.dataType.simpleString()
        # A timestamp_ntz value can be stored losslessly in a timezone-aware column.
        if column and actual_type not in (
            column.type.stored,
            column.type.stored.removesuffix("_ntz"),
        ):
            yield Problem(
                "target_type_differs",
                field.name,
                f"declared {column.sql_type}, held as {actual_type}",
            )


def require_columns(
    subject: str, required: Iterable[str], available: Collection[str]
) -> None:
    """Raise ``Rejected`` if any required column is missing."""
    raise_if_problems(
        subject,
        (
            Problem("unknown_column", detail=name)
            for name in required
            if name not in available
        ),
    )


def find_key_problems(mapping: Mapping) -> list[Problem]:
    """Check that the mapping has a validation key and that a rule populates each key column."""
    if not mapping.key:
        return [Problem("no_validation_key")]
    return [
        Problem("key_column_without_rule", name)
        for name in mapping.key
        if name not in mapping.mapped_columns
    ]


def find_filter_problems(df: DataFrame, row_filter: str | None) -> list[Problem]:
    """Check that a row filter is a deterministic predicate on the row's own columns.

    Spark's analyzer rejects invalid syntax, unknown columns, aggregates and window functions. Subqueries and
    nondeterministic functions are also rejected because a load and its validation must see the same rows.
    """
    if not row_filter:
        return []
    try:
        filtered_df = create_empty_df(df.sparkSession, df.schema).filter(row_filter)
        analyzed_plan = filtered_df._jdf.queryExecution().analyzed()
    except AnalysisException as error:
        return [Problem("invalid_filter", detail=str(error).strip().splitlines()[0])]
    if not analyzed_plan.subqueriesAll().isEmpty():
        return [Problem("invalid_filter", detail="subqueries are not allowed")]
    if not analyzed_plan.deterministic():
        return [Problem("invalid_filter", detail="the condition must be deterministic")]
    return []


def filter_rows(df: DataFrame, row_filter: str | None) -> DataFrame:
    """Validate and apply a SQL filter expression. Return all rows if no filter is given."""
    raise_if_problems(f"filter {row_filter!r}", find_filter_problems(df, row_filter))
    return df.filter(row_filter) if row_filter else df
