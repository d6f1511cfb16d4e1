"""Run a chain of loads in order, so that later loads can look up the ids generated by earlier ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from mapflow.jobs.load import LoadResult, load
from mapflow.jobs.logs import new_run_id
from mapflow.jobs.validate import ValidationResult, validate
from mapflow.plans.binding import bind
from mapflow.plans.dependencies import independent_groups
from mapflow.plans.mapping import Mapping
from mapflow.plans.preflight import find_key_problems
from mapflow.session import run_concurrently
from mapflow.sources.sharing import shared_results
from mapflow.sources.tables import Mark
from mapflow.sources.warehouse import LOADED_AREAS, Warehouse


def run_chain(
    warehouse: Warehouse,
    mappings: Sequence[Mapping],
    name: str | None = None,
    *,
    set_aside: bool = False,
    for_validation: bool = False,
) -> dict[str, LoadResult | None]:
    """Load the mappings in order, each atomically. Independent steps run concurrently.

    A failed step doesn't stop the chain: rows that depend on its target are reported as lookup failures.

    A chain with a ``name`` can be resumed after an interruption. Each step's completion marker is committed in
    the same table version as its rows, so a completed step is skipped and keeps its ids; its
    result is ``None``.
    """
    marks = {
        mapping.name: Mark(f"chain {name}: {mapping.name}") if name else None
        for mapping in mappings
    }
    pending = [
        m
        for m in mappings
        if not warehouse.locate(m.target_table, LOADED_AREAS).has(marks[m.name])
    ]
    # Fail fast: an invalid mapping rejects the whole chain before any step runs.
    run_concurrently(
        warehouse.spark, (partial(bind, warehouse, mapping) for mapping in pending)
    )

    def run_step(mapping: Mapping) -> LoadResult:
        return load(
            warehouse,
            mapping,
            set_aside=set_aside,
            mark=marks[mapping.name],
            for_validation=for_validation,
        )

    results: dict[str, LoadResult | None] = dict.fromkeys(marks)
    for group in independent_groups(pending):
        loads = run_concurrently(
            warehouse.spark, (partial(run_step, mapping) for mapping in group)
        )
        results |= {mapping.name: result for mapping, result in zip(group, loads)}
    return results


class DryRunResult(NamedTuple):
    warehouse: Warehouse
    loads: dict[str, LoadResult]
    validations: dict[str, ValidationResult]


def rehearse(warehouse: Warehouse, mappings: Sequence[Mapping]) -> DryRunResult:
    """Dry-run a chain against empty targets in a branch, quarantining invalid rows and validating the loaded data.

    Each source is mapped once, unless one of its lookup tables is populated after its load starts.
    """
    branch = warehouse.branch(
        "rehearsal",
        new_run_id(),
        without={mapping.target_table for mapping in mappings},
    )
    keyed_mappings = [mapping for mapping in mappings if not find_key_problems(mapping)]
    with shared_results():
        loads = run_chain(branch, mappings, set_aside=True, for_validation=True)
        tasks = (
            partial(validate, branch, m, loaded=loads[m.name], among=keyed_mappings)
            for m in keyed_mappings
        )
        validations = run_concurrently(warehouse.spark, tasks)
    return DryRunResult(
        branch,
        loads,
        {mapping.name: result for mapping, result in zip(keyed_mappings, validations)},
    )
