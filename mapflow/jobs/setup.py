"""Warehouse setup. Setup is idempotent and leaves existing data unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, zeroifnull

from mapflow.functions.columns import col
from mapflow.jobs.logs import LOGS
from mapflow.plans.mapping import Mapping
from mapflow.plans.registry import REGISTRY_SCHEMA, REGISTRY_TABLE, Registry
from mapflow.sources.storage import WriteResult
from mapflow.sources.warehouse import LOADED_AREAS, STAGING_AREAS, Area, Warehouse

CODES_TABLE = "ref_codes"
CODES_SCHEMA = (
    "code_id bigint, currency_code string, country_code string, code_name string"
)

_AREA_SEARCH_ORDER = (Area.REFERENCE, Area.PRODUCTION)

# Default currencies and countries seeded into a new warehouse.
CURRENCIES = {
    "AUD": "Australian Dollar",
    "NZD": "New Zealand Dollar",
    "SGD": "Singapore Dollar",
    "GBP": "Pound Sterling",
    "USD": "United States Dollar",
    "EUR": "Euro",
    "HKD": "Hong Kong Dollar",
    "JPY": "Japanese Yen",
}
COUNTRIES = {
    "AU": "Australia",
    "NZ": "New Zealand",
    "SG": "Singapore",
    "UK": "United Kingdom",
    "US": "United States",
    "HK": "Hong Kong",
    "JP": "Japan",
    "IE": "Ireland",
}


class Seed(NamedTuple):
    """A reference code to insert into the column named by ``code_list``."""

    code_list: str
    code: str
    name: str | None = None


DEFAULT_SEEDS = (
    *(Seed("currency_code", *entry) for entry in CURRENCIES.items()),
    *(Seed("country_code", *entry) for entry in COUNTRIES.items()),
)


def set_up(
    warehouse: Warehouse,
    seeds: Sequence[Seed] = DEFAULT_SEEDS,
    mappings: Sequence[Mapping] = (),
) -> list[int]:
    """Create the areas, the registry, the logs and all registered targets, and seed the code lists.

    Any ``mappings`` whose names are not yet in the registry are registered first. Returns the inserted code ids.
    """
    for area in Area:
        warehouse.fs.make_folder(warehouse.path(area))
    warehouse.table(Area.REGISTRY, REGISTRY_TABLE).create(REGISTRY_SCHEMA)
    for log in LOGS:
        log.table(warehouse).create(log.schema)
    registry = Registry(warehouse)
    if new_mappings := [
        mapping for mapping in mappings if mapping.name not in registry
    ]:
        registry.update(*new_mappings)
    for mapping in registry.mappings():
        if mapping.columns:
            warehouse.locate(mapping.target_table, LOADED_AREAS).create(
                mapping.target_schema
            )
    return seed_codes(warehouse, seeds)


def seed_codes(warehouse: Warehouse, seeds: Iterable[Seed]) -> list[int]:
    """Insert missing seeds in order, keeping the first for each code list and code. Returns the new ids."""
    table = warehouse.locate(CODES_TABLE, _AREA_SEARCH_ORDER)
    table.create(CODES_SCHEMA)
    snapshot = table.snapshot()
    names_by_key: dict[tuple[str, str], str | None] = {}
    for code_list, code, name in seeds:
        names_by_key.setdefault((code_list, code), name)

    exists_exprs = (bool_or(col(code_list) == code) for code_list, code in names_by_key)
    max_id, *exists_flags = (
        snapshot.read(warehouse.spark)
        .agg(zeroifnull(F.max("code_id")), *exists_exprs)
        .first()
    )
    missing_keys = (
        key for key, exists in zip(names_by_key, exists_flags) if not exists
    )
    records = [
        {
            "code_id": code_id,
            code_list: code,
            "code_name": names_by_key[code_list, code],
        }
        for code_id, (code_list, code) in enumerate(missing_keys, max_id + 1)
    ]
    if records:
        table.publish(
            table.prepare_records(records, snapshot.schema), based_on=snapshot.version
        )
    return [record["code_id"] for record in records]


def truncate_targets(warehouse: Warehouse) -> list[str]:
    """Truncate every registered target to restart the migration. Previous versions remain readable."""
    targets = sorted(
        {mapping.target_table for mapping in Registry(warehouse).mappings()}
    )
    for name in targets:
        warehouse.locate(name, LOADED_AREAS).clear()
    return targets


def register_external_tables(warehouse: Warehouse, folder: str) -> list[str]:
    """Register another folder's registry and the tables it references, without copying their data.

    Tables that already exist in the warehouse are skipped. Returns the names of the newly registered tables.
    """
    external_warehouse = Warehouse(warehouse.spark, folder)
    mappings = Registry(external_warehouse).mappings()
    table_areas = [
        (REGISTRY_TABLE, (Area.REGISTRY,)),
        *((mapping.source_table, STAGING_AREAS) for mapping in mappings),
        *((mapping.target_table, LOADED_AREAS) for mapping in mappings),
        *(
            (name, _AREA_SEARCH_ORDER)
            for mapping in mappings
            for name in mapping.lookup_tables
        ),
    ]

    registered_names = []
    for name, areas in dict.fromkeys(table_areas):
        external_table = external_warehouse.locate(name, areas)
        local_table = warehouse.locate(name, areas)
        if (snapshot := external_table.snapshot()) and not local_table.exists():
            parts = (
                WriteResult(warehouse.spark, path, snapshot.schema)
                for path in snapshot.parts
            )
            local_table.publish(*parts, schema=snapshot.schema)
            registered_names.append(name)
    return sorted(registered_names)
