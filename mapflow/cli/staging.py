"""Commands for staging and profiling source data."""

from __future__ import annotations

from argparse import Namespace

from mapflow.cli.common import (
    FORMAT,
    FORMAT_OPTIONS,
    TABLE_OVERRIDES,
    Argument,
    CommandGroup,
    show,
)
from mapflow.errors import Problem, raise_if_problems
from mapflow.frames import select_string_columns
from mapflow.functions.columns import cols
from mapflow.jobs import ingest
from mapflow.operators.profiling import profile_text, value_frequencies
from mapflow.sources.landing import list_extracts, read_landing_folder
from mapflow.sources.warehouse import Warehouse
from mapflow.sources.workbooks import list_sheets
from mapflow.status import FAIL, PASS

commands = CommandGroup()


@commands.add("inventory", "folder")
def show_inventory(warehouse: Warehouse, args: Namespace) -> None:
    """List the extracts in a landing folder."""
    show(
        list_extracts(read_landing_folder(warehouse.spark, args.folder)).orderBy(
            "folder", "list_no"
        ),
        args,
    )


@commands.add("sheets", "path")
def show_sheets(warehouse: Warehouse, args: Namespace) -> None:
    """List the sheets of a workbook, or of all workbooks in a folder."""
    show(
        list_sheets(read_landing_folder(warehouse.spark, args.path)).orderBy(
            "file_path", "sheet_no"
        ),
        args,
    )


@commands.add(
    "ingest",
    "path",
    Argument(
        "--table", help="the staging table; by default it is named after the file"
    ),
    Argument(
        "--sheet",
        help="the name or number of the workbook's sheet; by default the first",
    ),
)
def ingest_extract(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a staging table from a CSV file, a folder of numbered CSV part files, or a workbook."""
    record = ingest.ingest_extract(warehouse, args.path, args.table, args.sheet)
    for position, (raw_header, name) in enumerate(
        zip(record["raw_headers"], record["column_names"]), 1
    ):
        if name != (raw_header or "").strip().lower():
            print(f"column {position}: {raw_header!r} is staged as {name}")
    print(
        "{status}: {loaded_rows} row(s) in {stage_name}, {expected_rows} expected".format(
            **record
        )
    )


@commands.add("ingest-folder", "folder", TABLE_OVERRIDES)
def ingest_folder(warehouse: Warehouse, args: Namespace) -> str:
    """Ingest every extract in a landing folder. Each --table is loaded from its latest matching file."""
    files_df = ingest.ingest_folder(warehouse, args.folder, dict(args.table))
    show(files_df.groupBy("status", "reason").count(), args)
    for name in sorted({name for _, name in args.table}):
        print(f"{name} now holds {ingest.promote_latest(warehouse, name).source_file}")
    return PASS if files_df.filter("reason IS NOT NULL").isEmpty() else FAIL


@commands.add("stage", "path", "table", FORMAT, FORMAT_OPTIONS)
def stage(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a staging table from a typed source, such as Parquet, ORC or JSON, casting values to strings."""
    source_df = warehouse.spark.read.options(**dict(args.option)).load(
        args.path, args.format
    )
    write_result = ingest.stage_dataframe(warehouse, source_df, args.table, args.path)
    print(f"{write_result.metrics['loaded_rows']} row(s) in {args.table}")


@commands.add("profile", "table")
def profile(warehouse: Warehouse, args: Namespace) -> None:
    """Profile the string columns of a table."""
    show(
        profile_text({args.table: select_string_columns(warehouse.read(args.table))}),
        args,
    )


@commands.add("values", "table", Argument("columns", nargs="+"))
def count_values(warehouse: Warehouse, args: Namespace) -> None:
    """Show raw value frequencies for the given string columns, to help build value maps."""
    strings_df = select_string_columns(warehouse.read(args.table))
    problems = (
        Problem("unknown_text_column", detail=name)
        for name in args.columns
        if name not in strings_df.columns
    )
    raise_if_problems(f"table {args.table!r}", problems)
    show(
        value_frequencies(strings_df.select(*cols(args.columns))).orderBy(
            "value_rank", "column_name"
        ),
        args,
    )
