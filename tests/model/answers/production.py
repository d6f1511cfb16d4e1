"""Expected results for the queries in ``mapflow.queries.production``."""

import math

from tests.model import cells, migration
from tests.model.cells import fold, round_decimal, total, trim
from tests.model.migration import group_by, sort_by_id
from tests.model.register import LEDGER_TABLE


def corporate_actions_resolved(tables):
    tables = {**tables, "corporate_actions": []}
    migration.run_load(
        tables,
        migration.get_mapping(tables, "corporate_actions_to_prod"),
        set_aside=True,
    )
    company_names = {
        row["company_id"]: row["company_name"] for row in tables["company_master"]
    }
    return (
        {**row, "company_name": company_names.get(row["company_id"])}
        for row in tables["corporate_actions"]
    )


def stage_vs_target_counts(tables):
    for mapping in tables["mapping_registry"]:
        counts = dict.fromkeys(("staging_rows", "filtered_rows", "variance"))
        target_count = len(tables.get(mapping["target_table"], []))
        if mapping["source_table"] in tables:
            filtered_count = len(migration.source_rows(tables, mapping))
            counts = {
                "staging_rows": len(tables[mapping["source_table"]]),
                "filtered_rows": filtered_count,
                "variance": filtered_count - target_count,
            }
        yield {**mapping, **counts, "production_rows": target_count}


def extract_control_totals(tables):
    issuers = group_by(tables["stg_companies"], lambda row: fold(row["isin"]))
    extracts = [
        group_by(tables[name], lambda row: fold(row["identifier"]))
        for name in ("stg_transactions", "stg_holdings")
    ]
    for key in {*issuers, *extracts[0], *extracts[1]} - {None}:
        outstanding = (
            round_decimal(cells.number(issuers[key][0]["shares_outstanding"]), 8)
            if len(issuers[key]) == 1
            else None
        )
        ledger_units, snapshot_units = (
            total(round_decimal(cells.number(row["units"]), 8) for row in extract[key])
            for extract in extracts
        )
        invalid_count = sum(
            bool(trim(row["units"])) and cells.number(row["units"]) is None
            for extract in extracts
            for row in extract[key]
        )
        totals = {
            "outstanding": outstanding,
            "ledger_units": ledger_units,
            "snapshot_units": snapshot_units,
            "invalid_cells": invalid_count,
        }
        yield {
            "security_key": key,
            **totals,
            "status": (
                "PASS"
                if outstanding is not None
                and outstanding == ledger_units == snapshot_units
                else "FAIL"
            ),
        }


def split_adjusted_units(tables):
    company_id_by_isin = {
        fold(row["isin"]): row["company_id"]
        for row in sort_by_id(tables["company_master"])
        if fold(row["isin"])
    }
    splits = {}
    for row in sort_by_id(tables["stg_corporate_actions"]):
        split_date, ratio = cells.day(row["effective_date"]), cells.number(
            row["stock_split_ratio"]
        )
        if (
            row["action_type"] == "SPLIT"
            and split_date
            and ratio
            and ratio > 0
            and fold(row["identifier"]) in company_id_by_isin
        ):
            splits.setdefault(company_id_by_isin[fold(row["identifier"])], {})[
                split_date
            ] = float(ratio)
    for row in tables[LEDGER_TABLE]:
        trade_date = row["transaction_date"]
        ratios = [
            ratio
            for split_date, ratio in splits.get(row["company_id"], {}).items()
            if trade_date and split_date > trade_date
        ]
        factor = math.prod(ratios, start=1.0)
        adjusted_units = None if row["units"] is None else float(row["units"]) * factor
        yield {
            **row,
            "splits_applied": len(ratios),
            "split_factor": factor,
            "adjusted_units": adjusted_units,
        }
