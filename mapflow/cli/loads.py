"""Commands for loading production tables and dry-running those loads."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Iterable, Sequence

from mapflow.cli.common import Argument, CommandGroup, print_fields, show
from mapflow.functions.columns import col
from mapflow.jobs import merge
from mapflow.jobs.chain import rehearse, run_chain
from mapflow.jobs.deliveries import load_deliveries
from mapflow.jobs.load import LoadResult, load
from mapflow.jobs.logs import RUN_LOG
from mapflow.jobs.replay import replay
from mapflow.plans.dependencies import sort_by_dependencies
from mapflow.plans.mapping import ROW_NO, Mapping
from mapflow.plans.registry import Registry
from mapflow.sources.landing import read_landing_folder
from mapflow.sources.warehouse import Warehouse
from mapflow.status import FAIL, PASS

MERGE_STRATEGIES = {
    "upsert": merge.upsert,
    "insert-missing": merge.insert_missing,
    "repair": merge.repair,
}

_LOAD_SUMMARY = "{mapping_name}: {status}; {inserted_rows} of {source_rows} row(s) inserted; {message}"

commands = CommandGroup()


@commands.add("load", "mapping")
def load_mapping(warehouse: Warehouse, args: Namespace) -> str:
    """Atomically load a mapping's staged rows into its target."""
    return _report_loads([load(warehouse, args.mapping)], args)


@commands.add("load-files", "mapping", "folder")
def load_files(warehouse: Warehouse, args: Namespace) -> str:
    """Load a folder's CSV files through a mapping. Each file is loaded atomically."""
    mapping = Registry(warehouse)[args.mapping]
    files_df = read_landing_folder(
        warehouse.spark, args.folder, {"": mapping.source_table}
    )
    outcomes_df = load_deliveries(warehouse, files_df, mapping)
    show(outcomes_df.orderBy("modified_at", "file_path"), args)
    return PASS if outcomes_df.filter(col("outcome") != PASS).isEmpty() else FAIL


@commands.add(
    "chain",
    Argument("mappings", nargs="+"),
    Argument("--name", help="a chain with a name can be resumed"),
)
def chain(warehouse: Warehouse, args: Namespace) -> str:
    """Load mappings in lookup dependency order."""
    steps = run_chain(
        warehouse, _get_ordered_mappings(warehouse, args.mappings), args.name
    )
    if already_published := [name for name, step in steps.items() if step is None]:
        print("already published:", ", ".join(already_published))
    return _report_loads(filter(None, steps.values()), args)


@commands.add("rehearse", Argument("mappings", nargs="+"))
def rehearse_chain(warehouse: Warehouse, args: Namespace) -> str:
    """Load mappings into empty dry-run targets, quarantining invalid rows, and validate the results."""
    dry_run = rehearse(warehouse, _get_ordered_mappings(warehouse, args.mappings))
    statuses = [_report_loads(dry_run.loads.values(), args)]
    for name, validation in dry_run.validations.items():
        statuses.append(validation.status)
        print(
            f"{name}: validation {validation.status}; evidence in {validation.summary['evidence_path']}"
        )
    return FAIL if FAIL in statuses else PASS


@commands.add(
    "merge", "mapping", Argument("--how", choices=MERGE_STRATEGIES, required=True)
)
def merge_by_key(warehouse: Warehouse, args: Namespace) -> str:
    """Merge staged rows into a loaded target on the mapping's key, quarantining invalid rows."""
    MERGE_STRATEGIES[args.how](warehouse, args.mapping)
    return _report_last_run(warehouse, args.mapping)


@commands.add(
    "replace",
    "mapping",
    Argument("parent", help="the target column that names a row's parent"),
)
def replace_by_parent(warehouse: Warehouse, args: Namespace) -> str:
    """Replace the target rows for each parent key whose staged rows are all valid."""
    merge.replace_by_parent(warehouse, args.mapping, args.parent)
    return _report_last_run(warehouse, args.mapping)


@commands.add(
    "replay",
    "mapping",
    Argument("--name", required=True, help="the load that this pass belongs to"),
)
def replay_held_rows(warehouse: Warehouse, args: Namespace) -> str:
    """Load a mapping's valid rows and quarantine the rest. Subsequent calls retry the quarantined rows."""
    quarantined_df = replay(warehouse, Registry(warehouse)[args.mapping], args.name)
    show(
        quarantined_df.select(ROW_NO, "error_column", "error_reason").orderBy(ROW_NO),
        args,
    )
    return PASS if quarantined_df.isEmpty() else FAIL


def _get_ordered_mappings(warehouse: Warehouse, names: Sequence[str]) -> list[Mapping]:
    registry = Registry(warehouse)
    return sort_by_dependencies([registry[name] for name in dict.fromkeys(names)])


def _report_loads(results: Iterable[LoadResult], args: Namespace) -> str:
    status = PASS
    for result in results:
        print(_LOAD_SUMMARY.format(**result.record))
        print("discarded columns:", ", ".join(result.discarded_columns) or "none")
        if result.status == FAIL:
            status = FAIL
            if result.published is None:
                print(f"{result.run.good_rows} row(s) would have been inserted")
            failures_df = result.first_failures(args.rows).orderBy(ROW_NO)
            show(
                failures_df.select(
                    ROW_NO, "scan_position", "error_column", "error_reason"
                ),
                args,
            )
            if result.run.failed_rows > args.rows:
                print(f"and {result.run.failed_rows - args.rows} more")
    return status


def _report_last_run(warehouse: Warehouse, mapping_name: str) -> str:
    record = (
        RUN_LOG.newest_first(warehouse)
        .filter(col("mapping_name") == mapping_name)
        .first()
    )
    print_fields(record.asDict())
    return record.status
