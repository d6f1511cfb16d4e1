"""Shared steps for jobs that modify a target: evaluate the source once, assign ids, quarantine failures and log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, try_sum, when, zeroifnull
from pyspark.sql.types import LongType, StructField

from mapflow.frames import Record, add_label_columns
from mapflow.functions.columns import col, alias_columns
from mapflow.jobs.logs import RUN_LOG, new_run_id, now
from mapflow.operators.checks import expected_metrics
from mapflow.operators.ordering import number_by_bitmap
from mapflow.operators.partitioning import compact_partitions
from mapflow.operators.rules import FAILURE_COLUMNS, is_failed, is_valid
from mapflow.plans.binding import Plan
from mapflow.plans.mapping import ROW_NO
from mapflow.session import run_concurrently
from mapflow.sources.scratch import materialize
from mapflow.sources.sharing import compute_once
from mapflow.sources.storage import WriteResult
from mapflow.sources.tables import Extent, Mark, Table
from mapflow.sources.warehouse import Area, Warehouse

# Target files store the staged row number for lineage, although it is not part of the target schema.
LINEAGE_FIELDS = [StructField(ROW_NO, LongType())]


class RowRange(NamedTuple):
    """The count and the minimum and maximum row numbers of the rows that need new ids."""

    new_rows: int
    first_new: int
    last_new: int

    @classmethod
    def metrics(cls, is_new: Column | None = None) -> dict[str, Column]:
        """Return the aggregates that compute the range over all rows, or over those matching ``is_new``."""
        row_no = col(ROW_NO) if is_new is None else when(is_new, col(ROW_NO))
        return dict(zip(cls._fields, (count(row_no), F.min(row_no), F.max(row_no))))

    @classmethod
    def from_metrics(cls, metrics: Record) -> RowRange:
        return cls(*(metrics[name] or 0 for name in cls._fields))

    @classmethod
    def measure(cls, rows: DataFrame) -> RowRange:
        return cls.from_metrics(rows.agg(*alias_columns(cls.metrics())).first())

    @property
    def has_gaps(self) -> bool:
        return 0 < self.new_rows <= self.last_new - self.first_new

    def with_ids(self, rows: DataFrame, identity: str | None, after: int) -> DataFrame:
        """Assign sequential ids from ``after + 1`` in ``row_no`` order. Only a range with gaps requires a count."""
        if identity is None:
            return rows
        if not self.has_gaps:
            return rows.withColumn(identity, col(ROW_NO) - self.first_new + (after + 1))
        numbered_df = number_by_bitmap(
            rows, ROW_NO, "_place", (self.first_new, self.last_new)
        )
        return numbered_df.withColumn(identity, col("_place") + after).drop("_place")


def get_target_stats(plan: Plan) -> Extent:
    """Return the target's row count and highest id from snapshot metadata, falling back to a table scan."""
    snapshot = plan.target_snapshot
    if snapshot.extent or not snapshot.parts:
        return snapshot.extent or Extent(0, 0)
    return compute_once(_scan_extent, plan.target, plan.mapping.identity)


def _scan_extent(target: DataFrame, identity: str | None) -> Extent:
    ids = col(identity) if identity else lit(0)
    return Extent(
        *target.agg(count("*"), zeroifnull(F.max(ids)).cast("bigint")).first()
    )


def quarantine_table(
    warehouse: Warehouse, mapping_name: str, kind: str = "failures"
) -> Table:
    """Return the table that stores a mapping's rejected rows. Each batch run publishes a new version."""
    return warehouse.table(Area.QUARANTINE, kind, mapping_name)


@dataclass(frozen=True)
class Run:
    """A job in progress whose source rows have been mapped and validated but not yet published."""

    job: str
    plan: Plan
    run_id: str
    started_at: datetime
    assessed: WriteResult
    target: Extent
    # Whether ``assessed`` was written to the target's directory with ids, ready to publish if no row fails.
    is_in_place: bool = False

    @classmethod
    def begin(cls, job: str, plan: Plan, *, for_validation: bool = False) -> Run:
        """Map and validate the source rows, and materialize them in scratch space."""

        def materialize_evaluated_rows() -> WriteResult:
            evaluated_df, metrics = _evaluate_source_rows(plan, for_validation)
            return materialize(evaluated_df, **metrics)

        run_id, started_at = new_run_id(), now()
        steps = (materialize_evaluated_rows, lambda: get_target_stats(plan))
        return cls(
            job,
            plan,
            run_id,
            started_at,
            *run_concurrently(plan.warehouse.spark, steps),
        )

    @classmethod
    def begin_append(cls, job: str, plan: Plan, *, for_validation: bool = False) -> Run:
        """Start a run like :meth:`begin`, optimized for a job that appends the valid rows.

        When row numbers are contiguous, as in any full extract, the ids of a run without failures are
        known in advance. Such a run reads its source once and writes its rows once, directly to the target.
        With ``for_validation``, the same pass retains the unrounded values and computes the totals.
        """
        if plan.mapping.row_filter:
            return cls.begin(job, plan, for_validation=for_validation)
        run_id, started_at = new_run_id(), now()
        steps = (
            lambda: _evaluate_source_rows(plan, for_validation),
            lambda: compute_once(RowRange.measure, plan.source),
            lambda: get_target_stats(plan),
        )
        (evaluated_df, metrics), row_range, target_stats = run_concurrently(
            plan.warehouse.spark, steps
        )
        if row_range.has_gaps:
            return cls(
                job,
                plan,
                run_id,
                started_at,
                materialize(evaluated_df, **metrics),
                target_stats,
            )
        numbered_df = row_range.with_ids(
            evaluated_df, plan.mapping.identity, target_stats.highest_id
        )
        part = plan.target_table.prepare(
            plan.as_target(numbered_df, *evaluated_df.columns), **metrics
        )
        return cls(job, plan, run_id, started_at, part, target_stats, is_in_place=True)

    @property
    def rows(self) -> DataFrame:
        return self.assessed.rows

    @property
    def source_rows(self) -> int:
        return self.assessed.metrics["source_rows"]

    @property
    def failed_rows(self) -> int:
        return self.assessed.metrics["failed_rows"]

    @property
    def good_rows(self) -> int:
        return self.source_rows - self.failed_rows

    @property
    def extent_with_good_rows(self) -> Extent | None:
        updated_stats = Extent(
            self.target.rows + self.good_rows, self.target.highest_id + self.good_rows
        )
        return updated_stats if self.plan.mapping.identity else None

    def observed_total(self, column: str) -> Decimal | float | None:
        """Return a column's sum over the valid rows as observed during the write, or None if unavailable."""
        return self.assessed.metrics.get(f"total_{column}")

    def with_new_ids(
        self, write_result: WriteResult, is_new: Column | None = None
    ) -> DataFrame:
        """Return the rows matching ``is_new`` with the target's next ids. The write must include ``RowRange.metrics``."""
        df = write_result.rows if is_new is None else write_result.rows.filter(is_new)
        return RowRange.from_metrics(write_result.metrics).with_ids(
            df, self.plan.mapping.identity, self.target.highest_id
        )

    def prepare_good_rows(self) -> WriteResult:
        """Write the valid rows with new ids, without publishing them. The files retain ``row_no`` for lineage."""
        if self.is_in_place and not self.failed_rows:
            return self.assessed
        return self.plan.target_table.prepare(
            self.plan.as_target(self.with_new_ids(self.assessed, is_valid()), ROW_NO)
        )

    def failures(self, has_key: Column | None = None) -> DataFrame:
        """Return failed rows with their column and reason. Valid rows that fail ``has_key`` are marked ``no_key``."""
        rejected_df = self.rows.filter(
            is_failed() if has_key is None else is_failed() | ~has_key
        )
        failures_df = rejected_df.select(ROW_NO, *FAILURE_COLUMNS).fillna(
            {"error_kind": "no_key"}
        )
        return compact_partitions(add_label_columns(failures_df, run_id=self.run_id))

    def quarantine(self, has_key: Column | None = None) -> int:
        """Publish :meth:`failures` as the current version of the mapping's quarantine, and return the row count."""
        table = quarantine_table(self.plan.warehouse, self.plan.mapping.name)
        failures_df = self.failures(has_key)
        if self.failed_rows or has_key is not None:
            return table.replace(failures_df, set_aside=count("*")).metrics["set_aside"]
        table.publish(replace=True, schema=failures_df.schema)
        return 0

    def log(
        self,
        status: str,
        message: str,
        inserted_rows: int,
        deleted_rows: int = 0,
        mark: Mark | None = None,
    ) -> dict:
        """Append the run's record to the run log, and return it."""
        record = {
            "run_id": self.run_id,
            "job": self.job,
            "mapping_name": self.plan.mapping.name,
            "source": self.plan.mapping.source_table,
            "status": status,
            "source_rows": self.source_rows,
            "inserted_rows": inserted_rows,
            "failed_rows": self.failed_rows,
            "lookup_failures": self.assessed.metrics["lookup_failures"],
            "target_rows": self.target.rows + inserted_rows - deleted_rows,
            "message": message,
            "started_at": self.started_at,
            "finished_at": now(),
        }
        RUN_LOG.record(self.plan.warehouse, mark, **record)
        return record


def _evaluate_source_rows(
    plan: Plan, for_validation: bool
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the mapped source rows with their validation results, and the metrics to observe during the write."""
    if not for_validation:
        return plan.assessed(), _run_metrics()
    evaluated_df = plan.assessed_with_exact_values()
    totals = {
        f"total_{name}": try_sum(when(is_valid(), col(name)))
        for name in plan.mapping.measures
    }
    return (
        evaluated_df,
        _run_metrics() | expected_metrics(evaluated_df, plan.mapping) | totals,
    )


def _run_metrics() -> dict[str, Column]:
    return {
        "source_rows": count("*"),
        "failed_rows": count("error_kind"),
        "lookup_failures": count_if(col("error_kind") == "lookup"),
        **RowRange.metrics(is_valid()),
    }
