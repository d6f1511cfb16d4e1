"""Multi-pass loading of an extract: failed rows are quarantined and retried on later passes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mapflow.jobs.runs import Run, quarantine_table
from mapflow.operators.partitioning import compact_partitions, join_lookup
from mapflow.operators.rules import FAILURE_COLUMNS, is_failed
from mapflow.plans.binding import bind
from mapflow.plans.mapping import ROW_NO, Mapping
from mapflow.session import run_concurrently
from mapflow.sources.scratch import frees_scratch, materialize
from mapflow.sources.storage import WriteResult
from mapflow.sources.tables import Mark
from mapflow.sources.warehouse import LOADED_AREAS, Warehouse
from mapflow.status import FAIL, PASS


@frees_scratch
def replay(warehouse: Warehouse, mapping: Mapping, name: str) -> DataFrame:
    """Run the next pass of the named load, and return the rows that remain quarantined.

    The first pass reads the staged rows. Each later pass retries the rows quarantined by the previous one, using the
    current mapping and lookup tables. Valid rows are appended with new ids. Failed rows are quarantined with
    their raw values and first failure, and the pass is logged as FAIL if there are any.

    Every row is either loaded or quarantined, exactly once: a pass persists its failed rows before it publishes to
    the target, so a pass that is interrupted partway is completed by the next call.
    """
    retry_table, pending_table = (
        quarantine_table(warehouse, mapping.name, f"{state} {name}")
        for state in ("held", "to hold")
    )
    completed_passes = retry_table.version()
    mark = Mark(f"replay {name}: {mapping.name}", completed_passes)
    if not warehouse.locate(mapping.target_table, LOADED_AREAS).has(mark):
        retry_df = (
            retry_table.read(completed_passes).drop(*FAILURE_COLUMNS)
            if completed_passes
            else None
        )
        run = Run.begin("replay", bind(warehouse, mapping, staged=retry_df))
        part, _ = run_concurrently(
            warehouse.spark,
            (
                run.prepare_good_rows,
                lambda: pending_table.replace(_get_failed_rows(run)),
            ),
        )
        message = f"pass {completed_passes + 1}; {run.failed_rows} row(s) held"
        run.plan.publish(part, mark=mark, extent=run.extent_with_good_rows)
        run.log(FAIL if run.failed_rows else PASS, message, run.good_rows)
    pending_snapshot = pending_table.snapshot()
    retry_table.publish(
        *(
            WriteResult(warehouse.spark, path, pending_snapshot.schema)
            for path in pending_snapshot.parts
        ),
        replace=True,
        based_on=completed_passes,
    )
    return retry_table.read()


def _get_failed_rows(run: Run) -> DataFrame:
    failures_df = materialize(
        run.rows.filter(is_failed()).select(ROW_NO, *FAILURE_COLUMNS)
    ).rows
    return compact_partitions(
        join_lookup(
            run.plan.source.drop(*FAILURE_COLUMNS),
            failures_df,
            [ROW_NO],
            ROW_NO,
            "inner",
        )
    )
