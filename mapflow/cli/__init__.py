"""Migrate extracts into typed tables. Commands exit with 0 on PASS, 1 on FAIL, and 2 on REJECTED."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from mapflow.cli import admin, loads, mappings, staging, streams, validation
from mapflow.cli.common import pairs
from mapflow.errors import ConcurrentModificationError, Rejected
from mapflow.operators.diagnostics import REPORT_LINES
from mapflow.session import build_session
from mapflow.sources.warehouse import Warehouse
from mapflow.status import EXIT_CODES, PASS, REJECTED

# Spark error classes that indicate an invalid input or output path.
_PATH_ERROR_CLASSES = (
    "PATH_NOT_FOUND",
    "PATH_ALREADY_EXISTS",
    "UNABLE_TO_INFER_SCHEMA",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("mapflow").setLevel(logging.INFO)
    try:
        status = args.run(
            Warehouse(build_session(settings=dict(args.conf)), args.warehouse), args
        )
    except (
        Rejected,
        ConcurrentModificationError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERROR_CLASSES
        ):
            raise
        print(error, file=sys.stderr)
        status = REJECTED
    return EXIT_CODES[status or PASS]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mapflow", description=__doc__)
    parser.add_argument(
        "-w",
        "--warehouse",
        required=True,
        help="the folder that holds the migration's tables",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=REPORT_LINES,
        help="how many rows of a list to print",
    )
    pairs("--conf", "a Spark setting").add_to(parser)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (admin, staging, mappings, loads, validation, streams):
        for command in module.commands:
            summary = command.run.__doc__
            subparser = subparsers.add_parser(
                command.name, help=summary, description=summary
            )
            subparser.set_defaults(run=command.run)
            for argument in command.arguments:
                argument.add_to(subparser)
    return parser
