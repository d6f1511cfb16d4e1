"""Load staged extracts atomically into typed tables on Spark, and validate the result."""

from mapflow.errors import Rejected
from mapflow.jobs.chain import rehearse, run_chain
from mapflow.jobs.ingest import ingest_extract, ingest_folder
from mapflow.jobs.load import load
from mapflow.jobs.setup import set_up
from mapflow.jobs.validate import validate
from mapflow.plans.mapping import Check, Figure, Mapping, Rule, TargetColumn
from mapflow.plans.registry import Registry
from mapflow.sources.warehouse import Warehouse

__all__ = [
    "Check",
    "Figure",
    "Mapping",
    "Registry",
    "Rejected",
    "Rule",
    "TargetColumn",
    "Warehouse",
    "ingest_extract",
    "ingest_folder",
    "load",
    "rehearse",
    "run_chain",
    "set_up",
    "validate",
]
