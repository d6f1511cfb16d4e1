"""Helpers for registering commands and printing their results."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from mapflow.frames import Record
from mapflow.sources.warehouse import Warehouse

# A handler returns its status, or None, which is treated as PASS.
Handler = Callable[[Warehouse, Namespace], str | None]


class Argument:
    """Arguments for a deferred ``ArgumentParser.add_argument`` call."""

    def __init__(self, name: str, **options: Any):
        self._name, self._options = name, options

    def add_to(self, parser: ArgumentParser) -> None:
        parser.add_argument(self._name, **self._options)


class Command(NamedTuple):
    name: str
    arguments: list[Argument]
    run: Handler


class CommandGroup(list[Command]):
    """The commands registered by one module."""

    def add(
        self, name: str, *arguments: Argument | str
    ) -> Callable[[Handler], Handler]:
        """Register a function as a command, using its docstring as help. Strings become positional arguments."""

        def decorator(handler: Handler) -> Handler:
            self.append(
                Command(
                    name,
                    [
                        Argument(arg) if isinstance(arg, str) else arg
                        for arg in arguments
                    ],
                    handler,
                )
            )
            return handler

        return decorator


def pairs(
    flag: str,
    help_text: str,
    metavar: str = "KEY=VALUE",
    splitter: Callable = str.partition,
) -> Argument:
    """Build a repeatable option that is parsed into a list of (key, value) pairs."""

    def parse_pair(text: str) -> tuple[str, str]:
        key, separator, value = splitter(text, "=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}")
        return key, value

    return Argument(
        flag,
        type=parse_pair,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


TABLE_OVERRIDES = pairs(
    "--table",
    "the staging table of files whose path matches",
    "PATTERN=NAME",
    str.rpartition,
)
FORMAT = Argument(
    "--format",
    default="parquet",
    help="any format that Spark knows; by default Parquet",
)
FORMAT_OPTIONS = pairs("--option", "an option of that format")


def show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def print_fields(record: Record) -> None:
    for name, value in record.items():
        print(f"{name.replace('_', ' '):<20}{value}")
