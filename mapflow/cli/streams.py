"""Streaming commands that process new data since their last run, or run continuously with ``--every``.

``watch`` reads CSV files from a landing folder. The other commands read staged rows from a folder of
Parquet files, which must include ``row_no``.
"""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from mapflow.cli.common import TABLE_OVERRIDES, Argument, CommandGroup, show
from mapflow.sources.warehouse import Warehouse
from mapflow.streaming import landing, mapped
from mapflow.streaming.feeds import Feed, read_parquet_stream

_TRIGGER_ARGS = (
    Argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' for example",
    ),
    Argument(
        "--poll",
        metavar="SECONDS",
        type=int,
        default=300,
        help="how often to look for empty and hidden files",
    ),
)
_INPUT_FOLDER_ARG = Argument(
    "folder", help="where the staged rows arrive, as Parquet files"
)

commands = CommandGroup()


@commands.add("watch", "folder", TABLE_OVERRIDES, *_TRIGGER_ARGS)
def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest each new CSV file in a landing folder once."""
    _run_stream(landing.folder_feed(warehouse, args.folder, dict(args.table)), args)


@commands.add(
    "stream-stage",
    _INPUT_FOLDER_ARG,
    "table",
    Argument("--id", required=True, help="the sender's id column"),
    *_TRIGGER_ARGS,
)
def stream_stage(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate incoming rows and append them to a staging table."""
    _run_stream(
        landing.deduplication_feed(
            warehouse, _read_input_stream(warehouse, args), args.id, args.table
        ),
        args,
    )


@commands.add("stream-load", "mapping", _INPUT_FOLDER_ARG, *_TRIGGER_ARGS)
def stream_load(warehouse: Warehouse, args: Namespace) -> None:
    """Append valid incoming rows to a mapping's target and quarantine the rest."""
    _run_stream(
        mapped.load_feed(warehouse, args.mapping, _read_input_stream(warehouse, args)),
        args,
    )


@commands.add(
    "stream-upsert",
    "mapping",
    _INPUT_FOLDER_ARG,
    Argument("--as-of", required=True, help="the column that dates a row"),
    *_TRIGGER_ARGS,
)
def stream_upsert(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert incoming rows, keeping the latest record for each mapping key."""
    _run_stream(
        mapped.current_state_feed(
            warehouse, args.mapping, _read_input_stream(warehouse, args), args.as_of
        ),
        args,
    )


@commands.add(
    "stream-verdicts",
    "mapping",
    _INPUT_FOLDER_ARG,
    Argument(
        "--delivery", default="batch_id", help="the column that names a row's delivery"
    ),
    Argument(
        "--landed", default="landed_at", help="the column with its time of arrival"
    ),
    *_TRIGGER_ARGS,
)
def stream_verdicts(warehouse: Warehouse, args: Namespace) -> None:
    """Track the status of each delivery. A single invalid row fails the whole delivery."""
    _run_stream(
        mapped.delivery_status_feed(
            warehouse,
            args.mapping,
            _read_input_stream(warehouse, args),
            args.delivery,
            args.landed,
        ),
        args,
    )


@commands.add("stream-codes", "mapping", _INPUT_FOLDER_ARG, *_TRIGGER_ARGS)
def stream_codes(warehouse: Warehouse, args: Namespace) -> None:
    """Track incoming codes that a mapping cannot match."""
    _run_stream(
        mapped.unknown_code_feed(
            warehouse, args.mapping, _read_input_stream(warehouse, args)
        ),
        args,
    )


def _read_input_stream(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return read_parquet_stream(warehouse.spark, args.folder)


def _run_stream(feed: Feed, args: Namespace) -> None:
    if args.every:
        feed.keep_running(args.every, args.poll)
    else:
        show(feed.catch_up(), args)
