"""Validate that a target table matches the expected output of its staged source rows.

Validation has three layers and never writes to production. Row-level reconciliation recomputes the
expected rows and compares them with the target on a business key. Derived checks compare counts and
totals. Declared checks compare metrics across tables; only they can detect an incorrect mapping,
because they don't depend on it.
A dry run reuses the rows it has just derived and compares them with the targets it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, monotonically_increasing_id, when
from pyspark.sql.types import IntegralType

from mapflow.errors import Rejected
from mapflow.frames import add_label_columns, create_local_df
from mapflow.functions.columns import col, cols, alias_columns
from mapflow.jobs.evidence import (
    FINDING_SETS,
    FINDINGS,
    Evidence,
    get_evidence_set_path,
)
from mapflow.jobs.load import LoadResult
from mapflow.jobs.logs import VALIDATION_LOG, new_run_id, now
from mapflow.operators import pairing
from mapflow.operators.checks import (
    MetricValues,
    Measurements,
    derive_checks,
    evaluate_checks,
    expected_metric_specs,
    expected_metrics,
    measure_table,
)
from mapflow.operators.limits import unrounded_column_name
from mapflow.operators.partitioning import KeySkewBound, compact_partitions
from mapflow.operators.rules import FAILURE_COLUMNS, is_rule_failure
from mapflow.plans.binding import (
    Plan,
    try_each_mapping,
    bind,
    bind_runnable,
    make_table_resolver,
)
from mapflow.plans.listings import list_coverage
from mapflow.plans.mapping import ROW_NO, Check, Mapping
from mapflow.plans.preflight import filter_rows, find_key_problems
from mapflow.plans.registry import REGISTRY_SCHEMA, Registry
from mapflow.session import run_concurrently
from mapflow.sources.scratch import materialize, scratch_scope
from mapflow.sources.sharing import compute_once, shared_results
from mapflow.sources.storage import (
    WriteResult,
    write_parquet,
    write_parts,
    write_records,
)
from mapflow.sources.warehouse import LOADED_AREAS, Area, Warehouse
from mapflow.status import FAIL, PASS

# A validation fails if any of these metrics is nonzero.
ROW_ERROR_METRICS = (
    "missing_rows",
    "orphan_rows",
    "duplicate_keys",
    "mismatched_values",
    "derivation_errors",
)
_ERROR_METRICS = (*ROW_ERROR_METRICS, "aggregates_failed")


@dataclass(frozen=True)
class ExpectedDataset:
    """The result of applying a mapping's rules to its source rows once, without rounding or limits.

    ``figures`` holds the metrics needed by derived checks. They are collected while the expected rows are written,
    as is ``key_bound`` if the mapping has a usable key. ``suspects`` is a superset of the rows that fail a rule.
    """

    plan: Plan
    derived: WriteResult
    figures: MetricValues
    key_bound: KeySkewBound | None
    suspects: DataFrame

    @classmethod
    def derive(cls, plan: Plan, loaded: LoadResult | None = None) -> ExpectedDataset:
        """Apply the rules, or reuse the results saved in ``loaded`` by a dry run over the same tables."""
        if (
            loaded
            and loaded.quarantined is not None
            and loaded.run.plan.derives_like(plan)
        ):
            written, error_candidates_df = loaded.run.assessed, loaded.quarantined
        else:
            derived_df = plan.derived().select(
                *cols([ROW_NO, *plan.mapping.mapped_columns, *FAILURE_COLUMNS])
            )
            written = materialize(
                derived_df, **expected_metrics(derived_df, plan.mapping)
            )
            error_candidates_df = written.rows
        counts = {
            name: written.metrics[name] for name in ("source_rows", "derivation_errors")
        }
        metric_values = {
            spec: written.metrics[name]
            for name, spec in expected_metric_specs(plan.mapping).items()
        }
        skew_bound = (
            None
            if find_key_problems(plan.mapping)
            else KeySkewBound(*(written.metrics[name] for name in KeySkewBound._fields))
        )
        return cls(
            plan,
            replace(written, metrics=counts),
            metric_values,
            skew_bound,
            error_candidates_df,
        )

    @property
    def rows(self) -> DataFrame:
        derived_df = self.derived.rows
        unrounded_columns = {
            name: col(unrounded_column_name(derived_df, name))
            for name in self.plan.mapping.mapped_columns
        }
        return derived_df.filter(~is_rule_failure()).select(
            ROW_NO, *alias_columns(unrounded_columns)
        )

    @property
    def errors(self) -> DataFrame:
        return self.suspects.filter(is_rule_failure()).select(ROW_NO, *FAILURE_COLUMNS)

    def pairs(
        self,
        target: DataFrame | None = None,
        key: Sequence[str] = (),
        bounds: Sequence[KeySkewBound] = (),
    ) -> DataFrame:
        """Pair the expected rows with the target, or a subset of it, on ``key`` (default: the mapping's key)."""
        mapping = self.plan.mapping
        key = key or mapping.key
        actual_df, id_column = _with_row_id(
            self.plan.target if target is None else target, mapping
        )
        value_columns = [name for name in mapping.mapped_columns if name not in key]
        return pairing.pair_rows(
            self.rows, actual_df, key, value_columns, id_column, bounds
        )


@dataclass(frozen=True)
class ValidationResult:
    """The result of a validation, including its log record (``summary``) and the evidence it wrote."""

    expectation: ExpectedDataset
    summary: dict
    evidence: Evidence

    @property
    def status(self) -> str:
        return self.summary["status"]


def validate(
    warehouse: Warehouse,
    mapping: Mapping | str,
    target_filter: str | None = None,
    *,
    loaded: LoadResult | None = None,
    among: Sequence[Mapping] = (),
) -> ValidationResult:
    """Validate a mapping, write the evidence and log the result.

    The whole target is compared unless ``target_filter`` restricts it to the rows that the mapping owns.
    Raises ``Rejected`` if the mapping cannot run or has no usable key.
    ``loaded`` is a dry-run load of the mapping, whose rule results are reused if they are still current.
    ``among`` lists all mappings validated in a ``shared_results`` block, so their metrics share one scan per table.
    """
    return validate_scopes(
        warehouse, mapping, [target_filter], loaded=loaded, among=among
    )[0]


def validate_scopes(
    warehouse: Warehouse,
    mapping: Mapping | str,
    target_filters: Sequence[str | None],
    *,
    loaded: LoadResult | None = None,
    among: Sequence[Mapping] = (),
) -> list[ValidationResult]:
    """Run :func:`validate` for each target filter, deriving the expected rows only once."""
    started_at = now()
    plan = bind(warehouse, mapping, keyed=True)
    targets = [
        filter_rows(plan.target, target_filter) for target_filter in target_filters
    ]
    expectation = ExpectedDataset.derive(plan, loaded)
    among = among if plan.mapping in among else [plan.mapping]
    steps = (
        partial(_run_validation, expectation, *scope, among, started_at)
        for scope in zip(targets, target_filters)
    )
    with shared_results():
        return run_concurrently(warehouse.spark, steps)


def validate_all_mappings(warehouse: Warehouse) -> dict[str, dict | Rejected]:
    """Validate every registered mapping against its whole target, and return the summaries.

    Each validation's intermediate data is released as soon as its evidence is written.
    """
    mappings = Registry(warehouse).mappings()
    keyed_mappings = [mapping for mapping in mappings if not find_key_problems(mapping)]
    runnable_mappings = [
        plan.mapping for plan in bind_runnable(warehouse, keyed_mappings)
    ]

    def validate_mapping(mapping: Mapping) -> dict:
        with scratch_scope(warehouse.spark):
            return validate(warehouse, mapping, among=runnable_mappings).summary

    with scratch_scope(warehouse.spark), shared_results():
        return try_each_mapping(warehouse, mappings, validate_mapping)


def run_declared_checks(
    warehouse: Warehouse, names: Collection[str] | None = None
) -> DataFrame:
    """Evaluate the declared checks registered for the named mappings, or for all mappings by default."""
    mappings = Registry(warehouse).mappings()
    checks = [
        (m.name, check)
        for m in mappings
        if names is None or m.name in names
        for check in m.checks
    ]
    return evaluate_checks(
        warehouse.spark, checks, make_table_resolver(warehouse, mappings)
    )


class KeyDecision(NamedTuple):
    outcome: str
    repeated_keys: int | None
    measured_columns: list[str]


def validate_and_save_key(
    warehouse: Warehouse,
    mapping_name: str,
    key: Sequence[str],
    checks: Sequence[Check] | None = None,
) -> KeyDecision:
    """Check whether a key is unique in the target, and save it with the mapping.

    A key with a generated or unknown column is ``refused`` and nothing is saved. Otherwise it is
    saved with the outcome ``verified``, or ``warning`` if it has duplicate values. Measure columns
    in the key are reported, because they make a value mismatch appear as a missing row and an orphan.
    Existing declared checks are kept unless ``checks`` is given.
    """
    registry = Registry(warehouse)
    mapping = registry[mapping_name]
    measure_columns = [column for column in key if column in mapping.measures]
    if not key or any(
        mapping.column(column) is None or mapping.column(column).is_identity
        for column in key
    ):
        return KeyDecision("refused", None, measure_columns)

    target = warehouse.find(mapping.target_table, LOADED_AREAS)
    duplicate_key_count = 0
    if target is not None:
        duplicate_key_count = (
            target.groupBy(*cols(key))
            .agg(count("*").alias("_rows"))
            .filter("_rows > 1")
            .count()
        )
    registry.update(
        replace(
            mapping,
            key=tuple(key),
            checks=mapping.checks if checks is None else tuple(checks),
        )
    )
    return KeyDecision(
        "warning" if duplicate_key_count else "verified",
        duplicate_key_count,
        measure_columns,
    )


def _run_validation(
    expectation: ExpectedDataset,
    target: DataFrame,
    target_filter: str | None,
    among: Sequence[Mapping],
    started_at: datetime,
) -> ValidationResult:
    """Write all evidence sets concurrently, and determine the status from their write metrics."""
    warehouse = expectation.plan.warehouse
    mapping = expectation.plan.mapping
    spark, run_id = warehouse.spark, new_run_id()
    folder = warehouse.path(Area.EVIDENCE, mapping.name, run_id)
    mapping_df = create_local_df(spark, [mapping.to_record()], REGISTRY_SCHEMA)
    steps = (
        lambda: _compare_rows(expectation, target, among, folder),
        lambda: _check_aggregates(expectation, target, among, folder),
        lambda: _write_evidence_set(
            folder, "derivation_errors", compact_partitions(expectation.errors)
        ),
        lambda: _write_evidence_set(folder, "coverage", list_coverage(mapping_df)),
    )
    evidence = {
        name: written
        for results in run_concurrently(spark, steps)
        for name, written in results.items()
    }
    counts = {
        name: value
        for written in (expectation.derived, *evidence.values())
        for name, value in written.metrics.items()
    }
    unmatched_count = (
        counts["derivation_errors"]
        + counts["missing_rows"]
        + counts.pop("mismatched_rows")
    )
    summary = {
        "run_id": run_id,
        "mapping_name": mapping.name,
        "source_table": mapping.source_table,
        "target_table": mapping.target_table,
        "row_filter": mapping.row_filter,
        "target_filter": target_filter,
        "validation_key": list(mapping.key),
        "status": FAIL if any(counts[metric] for metric in _ERROR_METRICS) else PASS,
        "matched_rows": counts["source_rows"] - unmatched_count,
        **counts,
        "evidence_path": folder,
        "started_at": started_at,
        "finished_at": now(),
    }
    evidence["summary"] = write_records(
        spark,
        [summary],
        VALIDATION_LOG.schema,
        get_evidence_set_path(folder, "summary"),
    )
    VALIDATION_LOG.record(warehouse, **summary)
    return ValidationResult(expectation, summary, Evidence(evidence))


def _compute_table_metrics(
    df: DataFrame, table_name: str, mappings: Sequence[Mapping]
) -> Measurements:
    """Compute all of the table's metrics needed to validate the given mappings, in one shared scan."""
    checks = (
        check
        for mapping in mappings
        for check in (*derive_checks(mapping), *mapping.checks)
    )
    metric_specs = (
        spec
        for check in checks
        for spec in (check.left, check.right)
        if spec.table == table_name
    )
    keys = (
        m.key
        for m in mappings
        if m.target_table == table_name and set(m.key) <= set(df.columns)
    )
    return compute_once(
        measure_table,
        df,
        tuple(dict.fromkeys(metric_specs)),
        tuple(dict.fromkeys(keys)),
    )


def _compare_rows(
    expectation: ExpectedDataset,
    target: DataFrame,
    among: Sequence[Mapping],
    folder: str,
) -> dict[str, WriteResult]:
    mapping = expectation.plan.mapping
    bounds = (
        expectation.key_bound,
        _compute_table_metrics(target, mapping.target_table, among).key_bounds[
            mapping.key
        ],
    )
    findings_df = pairing.list_findings(expectation.pairs(target, bounds=bounds))
    predicates = {
        name: col("finding") == finding_type
        for name, finding_type in FINDING_SETS.items()
    }
    results = write_parts(
        findings_df,
        get_evidence_set_path(folder, FINDINGS),
        predicates,
        **pairing.finding_counts(),
    )
    duplicates_df = pairing.list_duplicates(results["orphans"].rows)
    return results | _write_evidence_set(
        folder, "duplicates", duplicates_df, duplicate_keys=count("*")
    )


def _check_aggregates(
    expectation: ExpectedDataset,
    target: DataFrame,
    among: Sequence[Mapping],
    folder: str,
) -> dict[str, WriteResult]:
    """Run derived checks on the filtered target and declared checks on whole tables.

    If the target is unfiltered, both layers share one scan of it.
    """
    warehouse = expectation.plan.warehouse
    mapping = expectation.plan.mapping
    scoped_tables = {mapping.target_table: target}
    resolve_full_table = make_table_resolver(warehouse, [mapping])

    def run_checks(
        checks: list[tuple[str, Check]],
        resolve_table: Callable[[str], DataFrame | None],
    ) -> DataFrame:
        metric_values = expectation.figures
        for spec in (spec for _, check in checks for spec in (check.left, check.right)):
            if (
                spec not in metric_values
                and (table_df := resolve_table(spec.table)) is not None
            ):
                metric_values = (
                    _compute_table_metrics(table_df, spec.table, among).figures
                    | metric_values
                )
        return evaluate_checks(warehouse.spark, checks, resolve_table, metric_values)

    derived_checks = [(mapping.name, check) for check in derive_checks(mapping)]
    declared_checks = [(mapping.name, check) for check in mapping.checks]
    if target is expectation.plan.target or not declared_checks:
        results_df = run_checks(
            derived_checks + declared_checks,
            lambda name: scoped_tables.get(name) or resolve_full_table(name),
        )
    else:
        declared_df = run_checks(declared_checks, resolve_full_table).withColumn(
            "check_no", col("check_no") + len(derived_checks)
        )
        results_df = run_checks(derived_checks, scoped_tables.get).unionByName(
            declared_df
        )
    is_derived = col("check_no") <= len(derived_checks)
    labeled_df = add_label_columns(
        results_df, layer=when(is_derived, "derived").otherwise("declared")
    )
    labeled_df = labeled_df.withColumn(
        "check_no", col("check_no") - when(is_derived, 0).otherwise(len(derived_checks))
    )
    is_row_count = (col("layer") == "derived") & (col("check_no") == 1)
    return _write_evidence_set(
        folder,
        "aggregates",
        labeled_df,
        aggregates_run=count("*"),
        aggregates_failed=count_if(col("status") == FAIL),
        target_rows=F.max(when(is_row_count, col("right_value"))).cast("bigint"),
    )


def _write_evidence_set(
    folder: str, name: str, df: DataFrame, **metrics: Column
) -> dict[str, WriteResult]:
    return {name: write_parquet(df, get_evidence_set_path(folder, name), **metrics)}


def _with_row_id(target: DataFrame, mapping: Mapping) -> tuple[DataFrame, str]:
    """Return the target and its row ID column. Without an integer identity column, generate IDs in storage order."""
    if mapping.identity and isinstance(
        target.schema[mapping.identity].dataType, IntegralType
    ):
        return target, mapping.identity
    return (
        materialize(
            target.withColumn("_stored_at", monotonically_increasing_id())
        ).rows,
        "_stored_at",
    )
