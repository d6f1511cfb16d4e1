"""Commands for drafting, registering and testing mappings."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Callable
from pathlib import Path

from mapflow.cli.common import Argument, CommandGroup, print_fields, show
from mapflow.errors import Problem, Rejected
from mapflow.jobs.validate import run_declared_checks, validate_and_save_key
from mapflow.operators.diagnostics import rule_outcomes, unmatched_codes
from mapflow.plans.binding import try_each_mapping, bind
from mapflow.plans.drafting import draft_mapping
from mapflow.plans.mapping import Check, Mapping
from mapflow.plans.registry import Registry
from mapflow.session import Result
from mapflow.sources.scratch import materialize
from mapflow.sources.warehouse import Warehouse
from mapflow.status import FAIL, PASS, REJECTED

commands = CommandGroup()


@commands.add("draft", "source", "target")
def draft(warehouse: Warehouse, args: Namespace) -> None:
    """Print a draft mapping between two tables as JSON, to be completed and registered."""
    _print_mapping(draft_mapping(warehouse, args.source, args.target))


@commands.add("register", "file")
def register(warehouse: Warehouse, args: Namespace) -> str:
    """Register one or more mappings from a JSON file."""
    definitions = _read_definitions(args.file, Mapping.from_record)
    registry, outcomes = Registry(warehouse), []
    for mapping in definitions:
        outcomes.append(registry.save(mapping))
        print(f"{mapping.name}: {outcomes[-1]}")
    return REJECTED if "refused" in outcomes else PASS


@commands.add("export", "mapping")
def export(warehouse: Warehouse, args: Namespace) -> None:
    """Print a mapping as JSON so it can be edited and registered again."""
    _print_mapping(Registry(warehouse)[args.mapping])


@commands.add("key", "mapping", Argument("columns", nargs="+"))
def set_key(warehouse: Warehouse, args: Namespace) -> str:
    """Check a validation key against the target's rows and save it."""
    decision = validate_and_save_key(warehouse, args.mapping, args.columns)
    print_fields(decision._asdict())
    return REJECTED if decision.outcome == "refused" else PASS


@commands.add(
    "checks",
    "mapping",
    Argument("--add", metavar="FILE", help="a check, or a list of checks, in JSON"),
    Argument(
        "--clear",
        action="store_true",
        help="drop the checks that are on record; with --add, replace them",
    ),
)
def revise_checks(warehouse: Warehouse, args: Namespace) -> str:
    """Optionally extend, replace or clear a mapping's declared checks, then run the resulting checks."""
    new_checks = _read_definitions(args.add, Check.from_record) if args.add else []
    if (
        Registry(warehouse).revise_checks(args.mapping, new_checks, keep=not args.clear)
        == "refused"
    ):
        raise Rejected(args.add, [Problem("repeated_check_label")])
    results_df = materialize(run_declared_checks(warehouse, [args.mapping])).rows
    show(results_df.orderBy("check_no"), args)
    return PASS if results_df.filter(results_df.status == FAIL).isEmpty() else FAIL


@commands.add("preflight")
def preflight(warehouse: Warehouse, args: Namespace) -> str:
    """Check every registered mapping against the live schemas."""
    outcomes = try_each_mapping(
        warehouse,
        Registry(warehouse).mappings(),
        lambda mapping: bind(warehouse, mapping),
    )
    for name, outcome in outcomes.items():
        print(outcome if isinstance(outcome, Rejected) else f"mapping {name!r} can run")
    return (
        REJECTED
        if any(isinstance(outcome, Rejected) for outcome in outcomes.values())
        else PASS
    )


@commands.add("precheck", "mapping")
def precheck(warehouse: Warehouse, args: Namespace) -> None:
    """Dry-run a mapping and show per-rule outcomes and the most frequent unmatched values."""
    plan = bind(warehouse, args.mapping)
    derived_df = plan.derived()
    show(rule_outcomes(derived_df, plan.mapping), args)
    show(
        unmatched_codes(derived_df, plan.mapping).orderBy("row_count", ascending=False),
        args,
    )


def _read_definitions(path: str, from_record: Callable[[dict], Result]) -> list[Result]:
    try:
        content = json.loads(Path(path).read_text("utf-8"))
        return [
            from_record(record)
            for record in (content if isinstance(content, list) else [content])
        ]
    except (KeyError, TypeError, ValueError) as error:
        raise Rejected(
            path, [Problem("malformed_definition", detail=repr(error))]
        ) from error


def _print_mapping(mapping: Mapping) -> None:
    print(json.dumps(mapping.to_record(), indent=2, default=str))
