"""Share register table names, mapping names and helpers used by the queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from mapflow.operators.partitioning import repartition_if_small
from mapflow.plans.binding import Plan, bind
from mapflow.plans.mapping import ROW_NO
from mapflow.plans.registry import Registry
from mapflow.session import run_concurrently
from mapflow.share_register import LEDGER, MAPPINGS
from mapflow.sources.warehouse import Warehouse

LANDING_FILES = "landing_files"
EXTRACTS = tuple(mapping.source_table for mapping in MAPPINGS)
PRODUCTION_TABLES = ("company_master", "shareholder_master", LEDGER, "holdings")
MEASURES = ("units", "shares_outstanding")
MAIN_MAPPINGS = tuple(mapping.name for mapping in MAPPINGS)


def bind_main_plans(warehouse: Warehouse) -> list[Plan]:
    registry = Registry(warehouse)
    return run_concurrently(
        warehouse.spark,
        (partial(bind, warehouse, registry[name]) for name in MAIN_MAPPINGS),
    )


def staged(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a staged extract, repartitioning it if small to parallelize per-row processing."""
    return repartition_if_small(warehouse.read(name), ROW_NO)
