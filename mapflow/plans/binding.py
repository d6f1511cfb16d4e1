"""Bind a mapping that has passed preflight checks to its source, lookup and target tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from mapflow.errors import Problem, Rejected, raise_if_problems
from mapflow.frames import as_schema, get_string_columns
from mapflow.functions.columns import col, cols, alias_columns
from mapflow.operators.limits import apply_constraints, unrounded_copies
from mapflow.operators.partitioning import repartition_if_small
from mapflow.operators.rules import Lookups, apply_rules
from mapflow.plans import preflight
from mapflow.plans.mapping import ROW_NO, Mapping, Rule
from mapflow.plans.registry import Registry
from mapflow.session import Result, run_concurrently
from mapflow.sources.storage import WriteResult
from mapflow.sources.tables import Snapshot, Table
from mapflow.sources.warehouse import DATA_AREAS, LOADED_AREAS, STAGING_AREAS, Warehouse


@dataclass(frozen=True)
class Plan:
    """Everything a job needs to run a mapping. All tables are pinned to their version at bind time."""

    warehouse: Warehouse
    mapping: Mapping
    staged: DataFrame
    lookups: Lookups
    target_table: Table
    target_snapshot: Snapshot

    @cached_property
    def source(self) -> DataFrame:
        """The staged rows that pass the mapping's filter."""
        return (
            self.staged.filter(self.mapping.row_filter)
            if self.mapping.row_filter
            else self.staged
        )

    @cached_property
    def spread_source(self) -> DataFrame:
        """The source, repartitioned for parallel rule evaluation if it is small and unfiltered."""
        return (
            self.source
            if self.mapping.row_filter
            else repartition_if_small(self.source, ROW_NO)
        )

    @cached_property
    def target(self) -> DataFrame:
        """The target rows, or an empty DataFrame if the table does not exist yet."""
        return self.target_snapshot.read(self.warehouse.spark)

    def derived(self, *keep: str) -> DataFrame:
        """Apply the rules and return each source row's results and first rule failure."""
        return apply_rules(self.spread_source, self.mapping, self.lookups, keep)

    def assessed(self, *keep: str) -> DataFrame:
        """Return each source row as it would be stored, with its first rule or constraint failure."""
        return apply_constraints(self.derived(*keep), self.mapping, self.target, keep)

    def assessed_with_exact_values(self) -> DataFrame:
        """Return the result of :meth:`assessed` plus the unrounded rule results used for validation."""
        derived_df = self.derived()
        unrounded = unrounded_copies(derived_df, self.mapping, self.target)
        return apply_constraints(
            derived_df.select("*", *alias_columns(unrounded)),
            self.mapping,
            self.target,
            list(unrounded),
        )

    def derives_like(self, other: Plan) -> bool:
        """Return whether both plans apply the same mapping to the same source and lookup table versions."""

        def same_semantics(left: DataFrame | None, right: DataFrame | None) -> bool:
            return (
                left is right
                if left is None or right is None
                else left.sameSemantics(right)
            )

        return (
            self.mapping == other.mapping
            and same_semantics(self.staged, other.staged)
            and all(
                same_semantics(lookup_df, other.lookups[name])
                for name, lookup_df in self.lookups.items()
            )
        )

    def as_target(self, rows: DataFrame, *kept: str, **extra_columns: Any) -> DataFrame:
        """Conform rows to the target schema, then append the ``kept`` columns and ``extra_columns``."""
        target_columns = {
            field.name: (
                col(field.name) if field.name in rows.columns else lit(None)
            ).cast(field.dataType)
            for field in self.target_snapshot.schema
        }
        return rows.select(
            *alias_columns(target_columns),
            *cols(name for name in kept if name not in target_columns),
            *alias_columns(extra_columns),
        )

    def publish(self, *parts: WriteResult, **options: Any) -> None:
        """Commit rows to the target, provided its version has not changed since bind time."""
        snapshot = self.target_snapshot
        self.target_table.publish(
            *parts, **{"schema": snapshot.schema, **options}, based_on=snapshot.version
        )


def bind(
    warehouse: Warehouse,
    mapping: Mapping | str,
    *,
    staged: DataFrame | None = None,
    keyed: bool = False,
) -> Plan:
    """Validate a mapping against the current schemas and return its plan. Raise ``Rejected`` if it cannot run.

    ``mapping`` may be a registered name. ``staged`` overrides the mapping's source table.
    ``keyed`` also requires a usable validation key.
    """
    if isinstance(mapping, str):
        mapping = Registry(warehouse)[mapping]
    if staged is None:
        staged = warehouse.find(mapping.source_table, STAGING_AREAS)
    lookups = {
        name: warehouse.find(name, LOADED_AREAS) for name in mapping.lookup_tables
    }
    table = warehouse.locate(mapping.target_table, LOADED_AREAS)
    snapshot = table.snapshot()

    problems = preflight.find_rule_problems(
        mapping, None if staged is None else get_string_columns(staged)
    )
    problems += preflight.find_definition_problems(mapping, lookups)
    if staged is not None:
        problems += preflight.find_filter_problems(staged, mapping.row_filter)
        if ROW_NO not in staged.columns:
            problems.append(Problem("unknown_source_column", detail=ROW_NO))
    if snapshot:
        problems += preflight.find_target_problems(mapping, snapshot.schema)
    if keyed:
        problems += preflight.find_key_problems(mapping)
    raise_if_problems(f"mapping {mapping.name!r}", problems)
    return Plan(
        warehouse,
        mapping,
        staged,
        lookups,
        table,
        _with_defined_columns(snapshot, mapping),
    )


def make_table_resolver(
    warehouse: Warehouse, mappings: Sequence[Mapping]
) -> Callable[[str], DataFrame | None]:
    """Return a table resolver for aggregate checks. Unqualified target and lookup names never resolve to staging."""
    loaded_tables = {
        name
        for mapping in mappings
        for name in (mapping.target_table, *mapping.lookup_tables)
    }
    return lambda name: warehouse.find(
        name, LOADED_AREAS if name in loaded_tables else DATA_AREAS
    )


def try_each_mapping(
    warehouse: Warehouse, mappings: Sequence[Mapping], job: Callable[[Mapping], Result]
) -> dict[str, Result | Rejected]:
    """Run a job for each mapping concurrently. A rejected mapping does not stop the others."""

    def try_job(mapping: Mapping) -> Result | Rejected:
        try:
            return job(mapping)
        except Rejected as error:
            return error

    results = run_concurrently(
        warehouse.spark, (partial(try_job, mapping) for mapping in mappings)
    )
    return {mapping.name: result for mapping, result in zip(mappings, results)}


def bind_runnable(warehouse: Warehouse, mappings: Sequence[Mapping]) -> list[Plan]:
    """Return plans for the mappings that pass preflight checks."""
    results = try_each_mapping(warehouse, mappings, partial(bind, warehouse))
    return [result for result in results.values() if isinstance(result, Plan)]


def preview_rules(
    warehouse: Warehouse,
    source_table: str,
    rules: dict[Rule, str],
    row_filter: str | None = None,
) -> DataFrame:
    """Apply rules to a staging table without registering them. ``rules`` maps each rule to its SQL result type."""
    return bind(
        warehouse,
        Mapping.of("trial", source_table, "trial", rules, row_filter=row_filter),
    ).derived()


def _with_defined_columns(snapshot: Snapshot | None, mapping: Mapping) -> Snapshot:
    """Add any missing mapping columns to the snapshot's schema. New columns read as null in existing rows."""
    declared_schema = as_schema(mapping.target_schema)
    if snapshot is None:
        return Snapshot(declared_schema)
    new_fields = [
        field for field in declared_schema if field.name not in snapshot.schema.names
    ]
    return replace(snapshot, schema=StructType([*snapshot.schema, *new_fields]))
