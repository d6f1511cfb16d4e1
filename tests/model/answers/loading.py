"""Expected results for the queries in ``mapflow.queries.loading``."""

from copy import deepcopy
from itertools import count

from tests.model import migration
from tests.model.cells import fold, trim
from tests.model.migration import (
    group_by,
    highest_id,
    sort_by_id,
    get_mapping,
    run_load,
)
from tests.model.register import (
    LEDGER_TABLE,
    MAIN_MAPPINGS,
    good_rows,
    mapped_rows,
    find_mapping_errors,
    with_empty_targets,
)


def _build_load_report(tables, name):
    mapping = get_mapping(tables, name)
    result = run_load(dict(tables), mapping)
    for new_id, row in enumerate(
        result["rows"], highest_id(tables.get(mapping["target_table"], [])) + 1
    ):
        identity = {
            mapping["target_columns"][0]["column_name"]: (
                new_id if result["status"] == "PASS" else None
            )
        }
        yield {
            **row.reported,
            **identity,
            "status": result["status"],
            "mapping_name": name,
        }


def load_companies(tables):
    return _build_load_report(tables, "company_to_prod")


def load_shareholders(tables):
    return _build_load_report(tables, "shareholders_to_prod")


def load_corporate_actions(tables):
    return _build_load_report(tables, "corporate_actions_to_prod")


def load_transactions(tables):
    return _build_load_report(tables, "transactions_to_prod")


def load_holdings(tables):
    return _build_load_report(tables, "holdings_to_prod")


def load_filtered_append(tables):
    updated_tables = dict(tables)
    run_load(updated_tables, get_mapping(tables, "drp_to_prod"))
    return (
        {**row, "is_new": index >= len(tables[LEDGER_TABLE])}
        for index, row in enumerate(updated_tables[LEDGER_TABLE])
    )


def fanout_actions(tables):
    null_fields = dict.fromkeys(
        ("payment_date", "amount_per_unit", "effective_date", "split_ratio")
    )
    return (
        {**null_fields, **row}
        for name in ("dividends_to_prod", "splits_to_prod")
        for row in _build_load_report(tables, name)
    )


def run_registered_mappings(tables):
    for mapping in tables["mapping_registry"]:
        if find_mapping_errors(mapping):
            null_fields = dict.fromkeys(
                ("source_rows", "inserted_rows", "failed_rows", "message")
            )
            yield {**mapping, **null_fields, "status": "REJECTED", "exit_code": 2}
        elif (result := run_load(dict(tables), mapping))["failed_rows"]:
            yield {
                **result,
                "exit_code": 1,
                "message": f"rolled back; {result['failed_rows']} row(s) failed",
            }
        else:
            yield {**result, "exit_code": 0, "message": "all rows inserted"}


def chain_load(tables):
    tables = with_empty_targets(tables)
    for step_no, name in enumerate(
        (MAIN_MAPPINGS[0], "shareholders_lenient", *MAIN_MAPPINGS[2:]), 1
    ):
        yield {"step_no": step_no, **run_load(tables, get_mapping(tables, name))}


def upsert_shareholders(tables):
    merge_key = "holder_reference_number"
    master = [
        {**row, "merge_action": "kept"}
        for row in sort_by_id(tables["shareholder_master"])
    ]
    latest_by_key = {row[merge_key]: row for row in master}
    new_ids = count(highest_id(master) + 1)
    incoming = {
        row.stored[merge_key]: row
        for row in good_rows(tables, "shareholders_to_prod")
        if row.stored[merge_key]
    }
    for row in sorted(incoming.values(), key=lambda row: row.row_no):
        if existing := latest_by_key.get(row.stored[merge_key]):
            existing.update(
                row.stored,
                merge_action=(
                    "unchanged" if {**existing, **row.stored} == existing else "updated"
                ),
            )
        else:
            master.append(
                {
                    "shareholder_id": next(new_ids),
                    **row.stored,
                    "merge_action": "inserted",
                }
            )
    return master


def replace_holdings_by_company(tables):
    rows = mapped_rows(tables, "holdings_to_prod")
    by_company = group_by(rows, lambda row: row.values["company_id"])
    replaced_companies = {
        company
        for company, group in by_company.items()
        if not any(row.error_kind for row in group)
    } - {None}
    yield from (
        {**row, "is_new": False}
        for row in tables["holdings"]
        if row["company_id"] not in replaced_companies
    )
    inserts = enumerate(
        (row for row in rows if row.values["company_id"] in replaced_companies),
        highest_id(tables["holdings"]) + 1,
    )
    yield from (
        {"holding_id": new_id, **row.stored, "is_new": True} for new_id, row in inserts
    )


def insert_new_transactions(tables):
    seen_keys = {None, *(row["source_transaction_id"] for row in tables[LEDGER_TABLE])}
    new_ids = count(highest_id(tables[LEDGER_TABLE]) + 1)
    for row in good_rows(tables, "transactions_to_prod"):
        if row.stored["source_transaction_id"] not in seen_keys:
            seen_keys.add(row.stored["source_transaction_id"])
            yield {"transaction_id": next(new_ids), **row.reported}


def repair_ledger(tables):
    rows = mapped_rows(tables, "transactions_to_prod")
    excluded_keys = {
        None,
        *(trim(row.source["txn_id"]) for row in rows if row.error_kind),
    }
    valid_rows = [row for row in rows if not row.error_kind]
    inserts = []
    for (key,), _, staged, loaded in migration.pair_rows(
        valid_rows, tables[LEDGER_TABLE], ["source_transaction_id"]
    ):
        if key in excluded_keys:
            continue
        if loaded is None:
            inserts.append(staged)
        elif staged is None:
            yield {**loaded, "change_kind": "delete", "row_no": None}
        elif {**loaded, **staged.stored} != loaded:
            yield {**loaded, **staged.reported, "change_kind": "update"}
    for new_id, row in enumerate(
        sorted(inserts, key=lambda row: row.row_no),
        highest_id(tables[LEDGER_TABLE]) + 1,
    ):
        yield {"transaction_id": new_id, **row.reported, "change_kind": "insert"}


def load_with_unique_columns(tables):
    mapping = deepcopy(get_mapping(tables, "shareholders_to_prod"))
    unconstrained = dict.fromkeys(("is_identity", "is_required", "is_unique"), False)
    mapping["target_columns"].append(
        {"column_name": "legacy_code", "sql_type": "varchar(20)", **unconstrained}
    )
    direct_rule = {
        "target_column": "legacy_code",
        "rule_type": "DIRECT",
        "source_column": "holder_id",
    }
    mapping["column_rules"].append(
        dict.fromkeys(mapping["column_rules"][0]) | direct_rule
    )
    unique_columns, row_no_by_key, report_rows = (
        ("shareholder_name", "holder_reference_number", "legacy_code"),
        {},
        [],
    )
    for row in migration.apply_mapping(tables, mapping):
        unique_keys = [
            (name, row.stored[name])
            for name in unique_columns
            if row.stored[name] and not row.error_kind
        ]
        conflict_column, conflict_row_no = next(
            (
                (key[0], row_no_by_key[key])
                for key in unique_keys
                if key in row_no_by_key
            ),
            (None, None),
        )
        if conflict_column:
            row.error_column, row.error_kind = "(database)", "duplicate"
        else:
            row_no_by_key |= dict.fromkeys(unique_keys, row.row_no)
        report_rows.append(
            {
                **row.reported,
                "conflict_column": conflict_column,
                "conflict_row_no": conflict_row_no,
            }
        )
    status = "FAIL" if any(row["error_kind"] for row in report_rows) else "PASS"
    return ({**row, "status": status} for row in report_rows)


def replay_quarantine(tables):
    tables, txn_mapping = {**tables, LEDGER_TABLE: []}, get_mapping(
        tables, "transactions_to_prod"
    )
    quarantined = [
        row
        for row in run_load(tables, txn_mapping, set_aside=True)["rows"]
        if row.error_kind
    ]
    for name, key_column in (
        ("company_to_prod", "isin"),
        ("shareholders_to_prod", "shareholder_name"),
    ):
        target = get_mapping(tables, name)["target_table"]
        master = tables[target] = list(tables[target])
        for row in good_rows(tables, name):
            if fold(row.stored[key_column]) not in {
                None,
                *(fold(existing[key_column]) for existing in master),
            }:
                master.append(
                    {next(iter(master[0])): highest_id(master) + 1, **row.stored}
                )
    new_ids = count(len(tables[LEDGER_TABLE]) + 1)
    for original, row in zip(
        quarantined,
        migration.apply_mapping(
            tables, txn_mapping, [row.source for row in quarantined]
        ),
    ):
        yield {
            **row.reported,
            "outcome": "held" if row.error_kind else "released",
            "transaction_id": None if row.error_kind else next(new_ids),
            "original_column": original.error_column,
            "original_kind": original.error_kind,
        }
