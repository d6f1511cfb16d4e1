"""Expected results for the queries in ``mapflow.queries.validation``."""

from collections import Counter

from tests.model import migration
from tests.model.cells import fold, format_value, total
from tests.model.migration import group_by, get_mapping, run_load, run_validation
from tests.model.register import (
    LEDGER_TABLE,
    MAIN_MAPPINGS,
    expected_rows,
    find_mapping_errors,
    with_empty_targets,
)


def validate_transactions(tables):
    yield run_validation(tables, get_mapping(tables, "transactions_to_prod"))


def _get_discrepancies(tables, name):
    return [
        finding
        for finding in migration.list_findings(tables, get_mapping(tables, name))
        if finding["finding"] != "matched"
    ]


def validate_holdings(tables):
    return (
        {**finding, "holding_id": finding["target_id"]}
        for finding in _get_discrepancies(tables, "holdings_to_prod")
    )


def ledger_value_mismatches(tables):
    findings = _get_discrepancies(tables, "transactions_to_prod")
    return (
        {**finding, "transaction_id": finding["target_id"]}
        for finding in findings
        if finding["finding"] == "mismatch"
    )


def validate_registered_mappings(tables):
    null_fields = dict.fromkeys(
        run_validation(tables, get_mapping(tables, "company_to_prod"))
    )
    for mapping in tables["mapping_registry"]:
        key_columns = set(mapping["validation_key"])
        mapped_columns = {rule["target_column"] for rule in mapping["column_rules"]}
        can_validate = (
            key_columns
            and key_columns <= mapped_columns
            and not find_mapping_errors(mapping)
        )
        yield (
            run_validation(tables, mapping)
            if can_validate
            else {**null_fields, **mapping, "status": "REJECTED"}
        )


def validation_report(tables):
    for section, findings in group_by(
        _get_discrepancies(tables, "shareholders_to_prod"),
        lambda finding: finding["finding"],
    ).items():
        for line_no, finding in enumerate(
            sorted(findings, key=lambda finding: finding["row_ref"])[:25], 1
        ):
            yield {
                **finding,
                "section": section,
                "line_no": line_no,
                "section_total": len(findings),
                "more_rows": max(len(findings) - 25, 0),
            }


def validate_filtered_load(tables):
    mapping = get_mapping(tables, "drp_to_prod")
    filtered_tables = {
        **tables,
        LEDGER_TABLE: [
            row for row in tables[LEDGER_TABLE] if row["transaction_type"] == "DRP"
        ],
    }
    for scope, scoped_tables in (("whole", tables), ("filtered", filtered_tables)):
        variance = migration.run_derived_checks(scoped_tables, mapping)[1]["variance"]
        yield {
            **run_validation(scoped_tables, mapping),
            "target_scope": scope,
            "units_variance": variance,
        }


def migration_rehearsal(tables):
    tables, mappings = with_empty_targets(tables), [
        get_mapping(tables, name) for name in MAIN_MAPPINGS
    ]
    for mapping, result in [
        (mapping, run_load(tables, mapping, set_aside=True)) for mapping in mappings
    ]:
        units = total(
            row.get("units", row.get("shares_outstanding"))
            for row in tables[mapping["target_table"]]
        )
        load_metrics = {
            "loaded_rows": result["inserted_rows"],
            "quarantined_rows": result["failed_rows"],
            "loaded_units": units,
        }
        yield {**run_validation(tables, mapping), **load_metrics}


def evidence_diff(tables):
    before, after = (
        Counter(
            (finding["key"][0], finding["finding"], finding["column_name"])
            for finding in _get_discrepancies(tables, name)
            if finding["key"]
        )
        for name in ("shareholders_to_prod", "shareholders_lenient")
    )
    for key in before.keys() | after.keys():
        if before[key] != after[key]:
            change_type = (
                "new" if not before[key] else "changed" if after[key] else "resolved"
            )
            diff = {
                "count_before": before[key],
                "count_after": after[key],
                "movement": change_type,
            }
            yield dict(
                zip(("holder_reference_number", "finding", "column_name"), key), **diff
            )


def derived_aggregates(tables):
    return (
        check
        for name in MAIN_MAPPINGS
        for check in migration.run_derived_checks(tables, get_mapping(tables, name))
    )


def declared_invariants(tables):
    return (
        check
        for mapping in tables["mapping_registry"]
        for check in migration.run_declared_checks(tables, mapping)
    )


def mismatch_by_column(tables):
    for name in MAIN_MAPPINGS[:2]:
        mapping = get_mapping(tables, name)
        row_pairs = list(
            migration.pair_rows(
                expected_rows(tables, name),
                tables[mapping["target_table"]],
                mapping["validation_key"],
            )
        )
        for column in {rule["target_column"] for rule in mapping["column_rules"]} - set(
            mapping["validation_key"]
        ):
            value_pairs = [
                (expected.values[column], actual[column])
                for _, _, expected, actual in row_pairs
                if expected and actual
            ]
            mismatches = [
                (expected, actual)
                for expected, actual in value_pairs
                if expected != actual
            ]
            string_mismatches = [
                pair
                for pair in mismatches
                if all(isinstance(value, str) for value in pair)
            ]
            yield {
                "mapping_name": name,
                "column_name": column,
                "pairs": len(value_pairs),
                "mismatches": len(mismatches),
                "lost_values": sum(actual is None for _, actual in mismatches),
                "added_values": sum(expected is None for expected, _ in mismatches),
                "cosmetic_values": sum(
                    fold(expected) == fold(actual)
                    for expected, actual in string_mismatches
                ),
            }


def row_pairing(tables):
    key_columns = ("company_id", "shareholder_id", "transaction_date")
    for key_values, occurrence, expected, actual in migration.pair_rows(
        expected_rows(tables, "transactions_to_prod"), tables[LEDGER_TABLE], key_columns
    ):
        if expected and actual:
            outcome = (
                "matched" if {**actual, **expected.values} == actual else "mismatched"
            )
        else:
            outcome = "missing" if expected else "orphan"
        ids = {
            "row_no": expected and expected.row_no,
            "transaction_id": actual and actual["transaction_id"],
        }
        yield dict(
            zip(key_columns, key_values), occurrence=occurrence, outcome=outcome, **ids
        )


def validation_signoff(tables):
    mapping = {
        **get_mapping(tables, "corporate_actions_to_prod"),
        "target_table": "prod_corporate_actions",
    }
    rows_by_number = {
        row.row_no: row for row in migration.apply_mapping(tables, mapping)
    }
    source_by_target = {
        rule["target_column"]: rule["source_column"] for rule in mapping["column_rules"]
    }
    null_fields = dict.fromkeys(
        (
            "item",
            "key_text",
            "row_no",
            "corporate_action_id",
            "expected",
            "actual",
            "note",
        )
    )
    for finding in migration.list_findings(tables, mapping):
        report_row = {
            **null_fields,
            **finding,
            "section": finding["finding"],
            "item": finding["column_name"],
        }
        if finding["finding"] == "error":
            row = rows_by_number[finding["row_no"]]
            yield {
                **report_row,
                "note": row.error_kind,
                "actual": row.source[source_by_target[row.error_column]],
            }
        elif finding["finding"] != "matched":
            yield {**report_row, "corporate_action_id": finding["target_id"]}
    for check in migration.run_derived_checks(tables, mapping):
        check_values = {
            "expected": format_value(check["left_value"]),
            "actual": format_value(check["right_value"]),
        }
        yield {
            **null_fields,
            **check_values,
            "section": "aggregate",
            "item": check["check_label"],
            "note": check["status"],
        }
    coverage = dict.fromkeys(source_by_target, "compared")
    coverage |= {
        "corporate_action_id": "no validation required",
        "action_code": "identifying key",
    }
    yield from (
        {**null_fields, "section": "coverage", "item": name, "note": note}
        for name, note in coverage.items()
    )
    yield {
        **null_fields,
        "section": "verdict",
        "note": run_validation(tables, mapping)["status"],
    }
