"""Commands for setting up and inspecting a warehouse."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from mapflow import share_register
from mapflow.cli.common import FORMAT, FORMAT_OPTIONS, Argument, CommandGroup, show
from mapflow.errors import Problem, Rejected
from mapflow.jobs import logs
from mapflow.jobs.setup import register_external_tables, truncate_targets, set_up
from mapflow.operators.counts import table_sizes
from mapflow.plans import listings
from mapflow.plans.preflight import filter_rows
from mapflow.plans.registry import read_registry_table
from mapflow.queries import all_queries, list_queries
from mapflow.sources.warehouse import Warehouse

LIST_QUERIES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "tables": lambda warehouse: table_sizes(
        warehouse.spark,
        {name: warehouse.read(name) for name in warehouse.table_names()},
    ),
    "mappings": lambda warehouse: listings.list_mappings(
        read_registry_table(warehouse)
    ),
    "rules": lambda warehouse: listings.list_rules(read_registry_table(warehouse)),
    "checks": lambda warehouse: listings.list_checks(read_registry_table(warehouse)),
    "coverage": lambda warehouse: listings.list_coverage(
        read_registry_table(warehouse)
    ),
    "ingestions": logs.INGESTION_LOG.newest_first,
    "runs": logs.RUN_LOG.newest_first,
    "latest-runs": lambda warehouse: logs.get_latest_per_mapping(
        logs.RUN_LOG.read(warehouse)
    ),
    "validations": logs.VALIDATION_LOG.newest_first,
    "queries": lambda warehouse: list_queries(warehouse.spark),
}

commands = CommandGroup()


@commands.add(
    "setup",
    Argument(
        "--from",
        dest="origin",
        metavar="FOLDER",
        help="start from the tables in this folder",
    ),
    Argument(
        "--share-register",
        action="store_true",
        help="register the five mappings of a share register",
    ),
)
def set_up_warehouse(warehouse: Warehouse, args: Namespace) -> None:
    """Create the warehouse's areas, logs and target tables, and seed the code lists. Idempotent."""
    if args.origin:
        print(
            "taken over:",
            ", ".join(register_external_tables(warehouse, args.origin)) or "nothing",
        )
    added_codes = set_up(
        warehouse, mappings=share_register.MAPPINGS if args.share_register else ()
    )
    print(f"{warehouse.root} is set up; {len(added_codes)} code(s) added")


@commands.add(
    "reset", Argument("--yes", action="store_true", required=True, help="confirm it")
)
def reset(warehouse: Warehouse, args: Namespace) -> None:
    """Truncate all registered target tables. Earlier versions remain readable."""
    print("emptied:", ", ".join(truncate_targets(warehouse)))


@commands.add("list", Argument("what", choices=LIST_QUERIES))
def show_list(warehouse: Warehouse, args: Namespace) -> None:
    """List warehouse tables, registry contents, log entries or available queries."""
    show(LIST_QUERIES[args.what](warehouse), args)


@commands.add(
    "view",
    "table",
    Argument("--where", metavar="CONDITION"),
    Argument("--version", type=int, help="an earlier version of the table"),
)
def view(warehouse: Warehouse, args: Namespace) -> None:
    """Show rows of a staging, production or reference table."""
    show(filter_rows(warehouse.locate(args.table).read(args.version), args.where), args)


@commands.add("unload", "table", "path", FORMAT, FORMAT_OPTIONS)
def unload(warehouse: Warehouse, args: Namespace) -> None:
    """Export a table's current rows to a new folder for a downstream system."""
    warehouse.read(args.table).write.options(**dict(args.option)).save(
        args.path, args.format
    )


@commands.add(
    "query",
    "name",
    Argument("--output", metavar="FOLDER", help="write the result here, as Parquet"),
)
def run_query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined share register query without modifying the warehouse."""
    queries = all_queries()
    if args.name not in queries:
        raise Rejected(
            f"query {args.name!r}",
            [Problem("not_one_of", detail=", ".join(sorted(queries)))],
        )
    result_df = queries[args.name](warehouse.spark, warehouse.root)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show(result_df, args)
