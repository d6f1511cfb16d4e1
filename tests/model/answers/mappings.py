"""Expected results for the queries in ``mapflow.queries.mappings``."""

from tests.model import migration
from tests.model.cells import code, format_value, trim
from tests.model.migration import apply_mapping, group_by, get_mapping
from tests.model.register import (
    LEDGER_TABLE,
    MAIN_MAPPINGS,
    TEXT_COLUMNS,
    expected_rows,
    mapped_rows,
    find_mapping_errors,
    summarize_row_range,
    get_runnable_mappings,
)


def mapping_preflight(tables):
    for mapping in tables["mapping_registry"]:
        for problem_no, problem in enumerate(find_mapping_errors(mapping), 1):
            yield dict(
                zip(("problem", "target_column", "detail"), problem),
                mapping_name=mapping["mapping_name"],
                problem_no=problem_no,
            )


def discarded_column_audit(tables):
    for mapping in get_runnable_mappings(tables):
        rows = migration.source_rows(tables, mapping)
        referenced_columns = {
            name
            for rule in mapping["column_rules"]
            for name in migration.needed_columns(rule)
        }
        for column in set(TEXT_COLUMNS[mapping["source_table"]]) - referenced_columns:
            non_blank = [trim(row[column]) for row in rows if trim(row[column])]
            counts = {
                "source_rows": len(rows),
                "filled_rows": len(non_blank),
                "distinct_values": len(set(non_blank)),
            }
            yield {**mapping, "source_column": column, **counts}


def value_map_drift(tables):
    for mapping in get_runnable_mappings(tables):
        for rule in (
            rule for rule in mapping["column_rules"] if rule["rule_type"] == "VALUE_MAP"
        ):
            value_map = {
                code(pair["source_value"]): pair["target_value"]
                for pair in rule["value_map"]
            }
            observed = group_by(
                (
                    row[rule["source_column"]]
                    for row in migration.source_rows(tables, mapping)
                ),
                code,
            )
            for key in (value_map.keys() | observed.keys()) - {None}:
                state = (
                    "new"
                    if key not in value_map
                    else "kept" if observed[key] else "carried"
                )
                counts = {
                    "row_count": len(observed[key]),
                    "spellings": len(set(observed[key])),
                }
                yield {
                    **mapping,
                    **rule,
                    "code": key,
                    "state": state,
                    "target_value": value_map.get(key),
                    **counts,
                }


def mapping_change_impact(tables):
    row_pairs = list(
        zip(
            mapped_rows(tables, "shareholders_to_prod"),
            mapped_rows(tables, "shareholders_lenient"),
        )
    )
    for rule in get_mapping(tables, "shareholders_to_prod")["column_rules"]:
        column = rule["target_column"]

        def get_group_key(pair):
            results = (
                "(error)" if column in row.faults else format_value(row.values[column])
                for row in pair
            )
            return code(pair[0].source.get(rule["source_column"])), *results

        for (value, before, after), group in group_by(row_pairs, get_group_key).items():
            if before != after:
                yield {
                    **rule,
                    "source_value": value,
                    "result_before": before,
                    "result_after": after,
                    **summarize_row_range([pair[0] for pair in group]),
                }


def rule_precheck(tables):
    for name in MAIN_MAPPINGS:
        rows = mapped_rows(tables, name)
        for rule in get_mapping(tables, name)["column_rules"]:
            non_null_count = sum(
                row.values[rule["target_column"]] is not None for row in rows
            )
            failed_count = sum(rule["target_column"] in row.faults for row in rows)
            yield {
                **rule,
                "mapping_name": name,
                "filled_rows": non_null_count,
                "failed_rows": failed_count,
                "null_rows": len(rows) - non_null_count - failed_count,
            }


def failure_profile(tables):
    for name in MAIN_MAPPINGS:
        rows = mapped_rows(tables, name)
        for (column, kind), group in group_by(
            rows, lambda row: (row.error_column, row.error_kind)
        ).items():
            if kind:
                counts = {
                    **summarize_row_range(group),
                    "failed_rows": len(group),
                    "share_of_source": len(group) / len(rows),
                }
                yield {
                    "mapping_name": name,
                    "error_column": column,
                    "error_kind": kind,
                    **counts,
                }


def failure_report(tables):
    source_by_target = {
        rule["target_column"]: rule["source_column"]
        for rule in get_mapping(tables, "holdings_to_prod")["column_rules"]
    }
    rows = mapped_rows(tables, "holdings_to_prod")
    failures = [
        (position, row) for position, row in enumerate(rows, 1) if row.error_kind
    ]
    totals = {
        "failed_rows": len(failures),
        "would_insert": len(rows) - len(failures),
        "more_rows": max(len(failures) - 25, 0),
    }
    for position, row in failures[:25]:
        yield {
            **row.reported,
            "scan_position": position,
            "raw_value": row.source.get(source_by_target.get(row.error_column)),
            **totals,
        }


def rule_failure_quarantine(tables):
    mapping = get_mapping(tables, "transactions_to_prod")
    sql_types = {
        column["column_name"]: column["sql_type"]
        for column in mapping["target_columns"]
    }
    for row in apply_mapping(tables, mapping):
        for rule in mapping["column_rules"]:
            if kind := row.faults.get(column := rule["target_column"]):
                error_details = {
                    "sql_type": sql_types[column],
                    "error_kind": kind,
                    "raw_value": row.source[rule["source_column"]],
                }
                yield {
                    **rule,
                    "row_no": row.row_no,
                    **error_details,
                    "is_first": column == row.error_column,
                    "row_errors": len(row.faults),
                }


def constraint_violations(tables):
    required = ("shareholder_id", "source_transaction_id", "transaction_date")
    seen_keys = {
        "exists": {row["source_transaction_id"] for row in tables[LEDGER_TABLE]},
        "repeated": set(),
    }
    for row in expected_rows(tables, "transactions_to_prod"):
        for column in get_mapping(tables, "transactions_to_prod")["target_columns"][1:]:
            name = column["column_name"]
            if violation := migration.coerce_to_column(
                row.values[name], {**column, "is_required": name in required}
            )[1]:
                yield {
                    "row_no": row.row_no,
                    "column_name": name,
                    "violation": violation,
                }
        if key := row.values["source_transaction_id"]:
            violations = [
                violation for violation in seen_keys if key in seen_keys[violation]
            ]
            yield from (
                {
                    "row_no": row.row_no,
                    "column_name": "source_transaction_id",
                    "violation": violation,
                }
                for violation in violations
            )
            seen_keys["repeated"].add(key)
