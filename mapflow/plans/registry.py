"""The mapping registry. It stores one record per mapping so the same runner and validator work for any table pair."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from mapflow.errors import Problem, Rejected
from mapflow.frames import create_empty_df, get_string_columns
from mapflow.plans.mapping import Check, Mapping
from mapflow.sources.warehouse import STAGING_AREAS, Area, Warehouse

REGISTRY_TABLE = "mapping_registry"
REGISTRY_SCHEMA = """
    mapping_name string, source_table string, target_table string, row_filter string,
    target_columns array<struct<
        column_name string, sql_type string, is_identity boolean, is_required boolean, is_unique boolean>>,
    column_rules array<struct<
        target_column string, rule_type string, source_column string, constant_value string,
        expression_template string, lookup_table string, lookup_match_column string,
        lookup_return_column string, unmapped_default string, allow_unmapped boolean,
        value_map array<struct<source_value string, target_value string>>>>,
    validation_key array<string>,
    aggregate_checks array<struct<
        check_label string, left_function string, left_table string, left_column string,
        right_function string, right_table string, right_column string, tolerance decimal(20,4)>>,
    discarded array<string>
"""


class Registry:
    """A snapshot of a warehouse's mappings taken at initialization, plus changes made through this instance.

    Mappings are cached in memory because they are small, hand-written configuration (one record per
    table pair) and are needed to build plans.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.table(Area.REGISTRY, REGISTRY_TABLE)
        snapshot = self._table.snapshot()
        self._version = snapshot.version if snapshot else 0
        records = snapshot.read(warehouse.spark).collect() if snapshot else []
        mappings = (
            Mapping.from_record(record.asDict(recursive=True)) for record in records
        )
        self._mappings = {mapping.name: mapping for mapping in mappings}

    def __contains__(self, name: str) -> bool:
        return name in self._mappings

    def __getitem__(self, name: str) -> Mapping:
        if name not in self:
            raise Rejected(f"mapping {name!r}", [Problem("not_registered")])
        return self._mappings[name]

    def mappings(
        self, source_table: str | None = None, target_table: str | None = None
    ) -> list[Mapping]:
        """Return mappings sorted by name, optionally filtered by source or target table."""
        return [
            mapping
            for _, mapping in sorted(self._mappings.items())
            if source_table in (None, mapping.source_table)
            and target_table in (None, mapping.target_table)
        ]

    def save(self, definition: Mapping) -> str:
        """Atomically upsert a mapping definition and return the status.

        ``created``: the name was not registered.
        ``replaced``: the name was registered for the same table pair. The rules and filter are
        overwritten; the key and checks are preserved unless the definition provides its own.
        ``refused``: the name is registered for a different table pair, so nothing changes.

        A definition without target columns inherits those already registered for its target.
        """
        existing = self._mappings.get(definition.name)
        if existing and (existing.source_table, existing.target_table) != (
            definition.source_table,
            definition.target_table,
        ):
            return "refused"
        fallback = existing or definition
        candidates = (
            definition,
            fallback,
            *self.mappings(target_table=definition.target_table),
        )
        self.update(
            replace(
                definition,
                columns=next(
                    (mapping.columns for mapping in candidates if mapping.columns), ()
                ),
                rules=tuple(rule.with_pairs() for rule in definition.rules),
                key=definition.key or fallback.key,
                checks=definition.checks or fallback.checks,
            )
        )
        return "replaced" if existing else "created"

    def revise_checks(
        self, name: str, checks: Iterable[Check] = (), *, keep: bool = True
    ) -> str:
        """Append to a mapping's aggregate checks, or replace or clear them if ``keep`` is false.

        Other fields are unchanged. Return ``saved``, or ``refused`` if the checks would have duplicate labels.
        """
        updated_checks = (*(self[name].checks if keep else ()), *checks)
        if len({check.label for check in updated_checks}) < len(updated_checks):
            return "refused"
        if updated_checks != self[name].checks:
            self.update(replace(self[name], checks=updated_checks))
        return "saved"

    def update(self, *updates: Mapping) -> None:
        """Upsert the mappings exactly as given and publish a new registry version.

        Each record also lists its mapping's unused source columns so that discarded columns
        are auditable.
        """
        mappings = {**self._mappings, **{mapping.name: mapping for mapping in updates}}
        source_dfs = {
            name: self._warehouse.find(name, STAGING_AREAS)
            for name in {m.source_table for m in mappings.values()}
        }

        def build_record(mapping: Mapping) -> dict:
            source_df = source_dfs[mapping.source_table]
            discarded = (
                None
                if source_df is None
                else mapping.discarded(get_string_columns(source_df))
            )
            return {**mapping.to_record(), "discarded": discarded}

        write_result = self._table.prepare_records(
            map(build_record, mappings.values()), REGISTRY_SCHEMA
        )
        self._table.publish(write_result, replace=True, based_on=self._version)
        self._mappings, self._version = mappings, self._version + 1


def read_registry_table(warehouse: Warehouse) -> DataFrame:
    """Read the registry table, or return an empty DataFrame if it does not exist."""
    snapshot = warehouse.table(Area.REGISTRY, REGISTRY_TABLE).snapshot()
    return (
        snapshot.read(warehouse.spark)
        if snapshot
        else create_empty_df(warehouse.spark, REGISTRY_SCHEMA)
    )
