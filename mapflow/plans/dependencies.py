"""Determine the execution order of mappings from their lookup dependencies."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from mapflow.errors import Problem, raise_if_problems
from mapflow.plans.mapping import Mapping
from mapflow.sources.warehouse import STAGING_AREAS, split_name


class LoadStep(NamedTuple):
    mapping_name: str
    depends_on: list[str]
    upstream_count: int
    load_wave: int | None
    on_cycle: bool


def plan_load_steps(mappings: Sequence[Mapping]) -> list[LoadStep]:
    """Schedule each mapping after all other mappings that write to its lookup tables.

    Wave 1 has no dependencies. A mapping in a cycle, or downstream of one, is not assigned a wave.
    """
    dependencies = {
        mapping.name: {
            other.name
            for other in mappings
            if _writes_to_any(other, mapping.lookup_tables)
        }
        - {mapping.name}
        for mapping in mappings
    }
    waves: dict[str, int] = {}
    for wave in range(1, len(dependencies) + 1):
        waves |= {
            name: wave
            for name in dependencies.keys() - waves.keys()
            if dependencies[name] <= waves.keys()
        }

    def build_step(name: str) -> LoadStep:
        upstream, frontier = set(), dependencies[name]
        while frontier:
            upstream |= frontier
            frontier = (
                set().union(*(dependencies[other] for other in frontier)) - upstream
            )
        return LoadStep(
            name,
            sorted(dependencies[name]),
            len(upstream - {name}),
            waves.get(name),
            name in upstream,
        )

    return [build_step(name) for name in dependencies]


def sort_by_dependencies(mappings: Sequence[Mapping]) -> list[Mapping]:
    """Sort mappings topologically by load wave. Raise ``Rejected`` if there is a dependency cycle."""
    steps = {step.mapping_name: step for step in plan_load_steps(mappings)}
    cycle_problems = (
        Problem("dependency_cycle", detail=name)
        for name, step in steps.items()
        if step.on_cycle
    )
    raise_if_problems("the chain", cycle_problems)
    return sorted(mappings, key=lambda mapping: steps[mapping.name].load_wave)


def independent_groups(mappings: Sequence[Mapping]) -> list[list[Mapping]]:
    """Group consecutive mappings that can run concurrently without changing the result."""

    def affects(writer: Mapping, reader: Mapping) -> bool:
        return _writes_to_any(writer, {reader.target_table, *reader.lookup_tables})

    groups: list[list[Mapping]] = []
    for mapping in mappings:
        if not groups or any(
            affects(mapping, other) or affects(other, mapping) for other in groups[-1]
        ):
            groups.append([])
        groups[-1].append(mapping)
    return groups


def _writes_to_any(mapping: Mapping, tables: set[str]) -> bool:
    """Return whether the mapping targets any of the given production or reference tables, ignoring qualifiers."""
    return split_name(mapping.target_table)[1] in {
        name for areas, name in map(split_name, tables) if areas != STAGING_AREAS
    }
