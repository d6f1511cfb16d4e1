"""Load source rows into a target table atomically, so that a failure never leaves it partially migrated."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from mapflow.errors import Rejected
from mapflow.frames import get_string_columns
from mapflow.functions.columns import col, alias_columns, null
from mapflow.jobs.runs import Run, quarantine_table
from mapflow.operators.diagnostics import (
    REPORT_LINES,
    first_failures,
    with_all_failures,
)
from mapflow.operators.limits import CONFLICT
from mapflow.operators.rules import is_valid
from mapflow.plans.binding import try_each_mapping, bind
from mapflow.plans.mapping import ROW_NO, Mapping
from mapflow.plans.registry import Registry
from mapflow.session import run_concurrently
from mapflow.sources.scratch import scratch_scope
from mapflow.sources.sharing import shared_results
from mapflow.sources.storage import WriteResult
from mapflow.sources.tables import Mark
from mapflow.sources.warehouse import Warehouse
from mapflow.status import FAIL, PASS


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: its run log ``record`` and the published rows, if any.

    If the load published rows and ran with ``for_validation``, ``quarantined`` holds a snapshot of its failed rows.
    """

    run: Run
    record: dict
    published: WriteResult | None
    quarantined: DataFrame | None = None

    @property
    def status(self) -> str:
        return self.record["status"]

    def total(self, column: str) -> Decimal | float | None:
        """Return a column's sum over the published rows, scanning them only if no observed metric is available."""
        if self.published is None:
            return None
        observed = self.run.observed_total(column)
        return (
            self.published.rows.agg(F.sum(col(column))).first()[0]
            if observed is None
            else observed
        )

    def report(self, conflicts: bool = False) -> DataFrame:
        """Return every source row with its stored values or its first failure. Ids are populated only on PASS.

        The load status is in ``status``, or in ``load_status`` if the target has its own ``status`` column.
        With ``conflicts``, duplicates also include the violated unique column and the conflicting row number.
        """
        mapping = self.run.plan.mapping
        if self.status == PASS:
            df = self.published.rows
            columns = {
                column.column_name: col(column.column_name)
                for column in mapping.columns
            }
            columns |= dict.fromkeys(("error_column", "error_kind"), null("string"))
        else:
            df = self.run.rows
            columns = {
                column.column_name: null(column.type.stored)
                for column in mapping.columns
            }
            columns |= {
                name: when(is_valid(), col(name)) for name in mapping.mapped_columns
            }
            columns |= {name: col(name) for name in ("error_column", "error_kind")}
        if conflicts:
            null_conflict = null(
                "struct<conflict_column: string, conflict_row_no: bigint>"
            )
            conflict = col(CONFLICT) if CONFLICT in df.columns else null_conflict
            columns |= {
                name: conflict[name] for name in ("conflict_column", "conflict_row_no")
            }
        columns["load_status" if "status" in columns else "status"] = self.status
        return df.select(ROW_NO, *alias_columns(columns))

    @property
    def discarded_columns(self) -> list[str]:
        return self.run.plan.mapping.discarded(get_string_columns(self.run.plan.staged))

    def first_failures(self, limit: int = REPORT_LINES) -> DataFrame:
        return first_failures(self.run.rows, self.run.rows, limit)


def load(
    warehouse: Warehouse,
    mapping: Mapping | str,
    *,
    set_aside: bool = False,
    mark: Mark | None = None,
    for_validation: bool = False,
) -> LoadResult:
    """Append a mapping's source rows to its target if all of them are valid.

    Failed rows are quarantined with the failing column and reason, and the run is logged either way.
    An invalid mapping raises ``Rejected`` before any row is read. With ``set_aside``, as in a
    dry run, valid rows are loaded even if others fail. ``mark`` is committed with the rows.
    ``for_validation`` retains the results that validation needs to avoid mapping the source again.
    """
    job = "rehearsal" if set_aside else "load"
    run = Run.begin_append(job, bind(warehouse, mapping), for_validation=for_validation)
    if run.failed_rows and not set_aside:
        run.quarantine()
        return LoadResult(
            run, run.log(FAIL, f"rolled back; {run.failed_rows} row(s) failed", 0), None
        )

    part, _ = run_concurrently(warehouse.spark, (run.prepare_good_rows, run.quarantine))
    run.plan.publish(part, mark=mark, extent=run.extent_with_good_rows)
    status, message = (
        (FAIL, f"{run.failed_rows} row(s) set aside")
        if run.failed_rows
        else (PASS, "all rows inserted")
    )
    quarantined_df = (
        quarantine_table(warehouse, run.plan.mapping.name).read()
        if for_validation
        else None
    )
    return LoadResult(
        run, run.log(status, message, run.good_rows), part, quarantined_df
    )


def load_each_in_branch(
    warehouse: Warehouse, branch_prefix: str
) -> dict[str, dict | Rejected]:
    """Load every registered mapping from the same initial state, each in its own ``<branch_prefix>/<mapping>`` branch.

    Returns their log records. Each load's intermediate data is released as soon as it finishes. Shared lookups,
    sources and targets, along with their statistics, are computed once and cached until the last load finishes.
    """

    def load_in_branch(mapping: Mapping) -> dict:
        with scratch_scope(warehouse.spark):
            return load(warehouse.branch(branch_prefix, mapping.name), mapping).record

    with scratch_scope(warehouse.spark), shared_results():
        return try_each_mapping(
            warehouse, Registry(warehouse).mappings(), load_in_branch
        )


def quarantine_invalid_rows(warehouse: Warehouse, mapping: Mapping | str) -> DataFrame:
    """Quarantine source rows that fail a rule, unchanged and with all their ``failures``, for the sender to review."""
    plan = bind(warehouse, mapping)
    invalid_df = with_all_failures(plan.spread_source, plan.mapping, plan.lookups)
    return (
        quarantine_table(warehouse, plan.mapping.name, "source_rows")
        .replace(invalid_df)
        .rows
    )
