"""Row-by-row reference model of loading and validation. Tables are lists of dicts; mappings are registry records."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import zip_longest

from tests.model.cells import (
    EXACT_CONTEXT,
    cast,
    code,
    fold,
    subtract_exact,
    format_value,
    round_decimal,
    total,
    trim,
)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def row_id(row):
    return next(iter(row.values()))


def sort_by_id(rows):
    return sorted(rows, key=row_id)


def highest_id(rows):
    return max(map(row_id, rows), default=0)


def get_mapping(tables, name):
    return next(
        mapping
        for mapping in tables["mapping_registry"]
        if mapping["mapping_name"] == name
    )


def needed_columns(rule):
    if rule["rule_type"] == "EXPRESSION":
        return re.findall(r"\{(\w+)\}", rule["expression_template"], re.ASCII)
    return (
        [rule["source_column"]]
        if rule["rule_type"] in ("DIRECT", "VALUE_MAP", "LOOKUP")
        else []
    )


def source_rows(tables, mapping):
    rows = sort_by_id(tables[mapping["source_table"]])
    if not mapping["row_filter"]:
        return rows
    column, value = re.fullmatch(r"(\w+) = '(\w+)'", mapping["row_filter"]).groups()
    return [row for row in rows if row[column] == value]


@dataclass
class MappedRow:
    source: dict
    values: dict = field(default_factory=dict)
    faults: dict = field(default_factory=dict)
    stored: dict = field(default_factory=dict)
    error_column: str | None = None
    error_kind: str | None = None

    @property
    def row_no(self):
        return self.source["row_no"]

    @property
    def reported(self):
        values = dict.fromkeys(self.stored) if self.error_kind else self.stored
        return {
            "row_no": self.row_no,
            **values,
            "error_column": self.error_column,
            "error_kind": self.error_kind,
        }


def apply_mapping(tables, mapping, rows=None):
    columns = {
        column["column_name"]: column
        for column in mapping["target_columns"]
        if not column["is_identity"]
    }
    rules = [(rule, _build_lookup(tables, rule)) for rule in mapping["column_rules"]]
    target = tables.get(mapping["target_table"], [])
    seen_values = {
        name: {row[name] for row in target}
        for name, column in columns.items()
        if column["is_unique"]
    }
    result = []
    for row in map(MappedRow, source_rows(tables, mapping) if rows is None else rows):
        for rule, lookup in rules:
            name = rule["target_column"]
            text, rule_error = _evaluate_rule(rule, lookup, row.source)
            row.values[name] = cast(text, columns[name]["sql_type"])
            if rule_error or trim(text) and row.values[name] is None:
                row.faults[name] = rule_error or "cast"
        violations = []
        for name, column in columns.items():
            row.stored[name], violation = coerce_to_column(row.values.get(name), column)
            violations += [violation] if violation else []
        if any(
            row.stored[name] in values - {None} for name, values in seen_values.items()
        ):
            violations.append("duplicate")
        errors = [
            *row.faults.items(),
            *(("(database)", violation) for violation in violations),
            (None, None),
        ]
        row.error_column, row.error_kind = errors[0]
        for name in () if row.error_kind else seen_values:
            seen_values[name].add(row.stored[name])
        result.append(row)
    return result


def coerce_to_column(value, column):
    """Return the value as the column would store it and the constraint it violates, if any."""
    base_type, *type_params = re.findall(r"\w+", column["sql_type"])
    if value is None:
        return None, "required" if column["is_required"] else None
    if base_type == "numeric":
        value = round_decimal(value, int(type_params[1]))
        return value, (
            "overflow"
            if value.copy_abs() >= 10 ** (int(type_params[0]) - int(type_params[1]))
            else None
        )
    if base_type == "bigint":
        return value, None if -(2**63) <= value < 2**63 else "overflow"
    return value, (
        "too_long"
        if base_type == "varchar" and len(value) > int(type_params[0])
        else None
    )


def _build_lookup(tables, rule):
    if rule["rule_type"] == "VALUE_MAP":
        return {
            code(pair["source_value"]): pair["target_value"]
            for pair in rule["value_map"]
        }
    rows = sort_by_id(tables.get(rule["lookup_table"], []))
    return {
        fold(row[rule["lookup_match_column"]]): row[rule["lookup_return_column"]]
        for row in rows
    }


def _evaluate_rule(rule, lookup, row):
    rule_type = rule["rule_type"]
    source_value = row.get(rule["source_column"])
    if rule_type == "EXPRESSION":
        return (
            re.sub(
                r"\{(\w+)\}",
                lambda match: row[match[1]] or "",
                rule["expression_template"],
            ),
            None,
        )
    if rule_type not in ("VALUE_MAP", "LOOKUP"):
        return {
            "DIRECT": source_value,
            "CONSTANT": rule["constant_value"],
            "NULL": None,
        }[rule_type], None
    key = code(source_value) if rule_type == "VALUE_MAP" else fold(source_value)
    if key is None or key in lookup:
        return None if key is None or lookup[key] is None else str(lookup[key]), None
    return (
        (rule["unmapped_default"], None)
        if rule["allow_unmapped"]
        else (None, "lookup" if rule_type == "LOOKUP" else "unmapped")
    )


def run_load(tables, mapping, set_aside=False):
    """Load the mapping into ``tables`` in place and return the load metrics and mapped rows."""
    rows = apply_mapping(tables, mapping)
    valid_rows = [row for row in rows if not row.error_kind]
    rows_to_insert = valid_rows if set_aside or len(valid_rows) == len(rows) else []
    target = tables.get(mapping["target_table"], [])
    id_column = mapping["target_columns"][0]["column_name"]
    new_rows = [
        {id_column: new_id, **row.stored}
        for new_id, row in enumerate(rows_to_insert, highest_id(target) + 1)
    ]
    tables[mapping["target_table"]] = target + new_rows
    return {
        "mapping_name": mapping["mapping_name"],
        "status": "PASS" if len(valid_rows) == len(rows) else "FAIL",
        "source_rows": len(rows),
        "inserted_rows": len(new_rows),
        "failed_rows": len(rows) - len(valid_rows),
        "lookup_failures": sum(row.error_kind == "lookup" for row in rows),
        "target_rows": len(target) + len(new_rows),
        "rows": rows,
    }


def pair_rows(expected, actual, key_columns, values=lambda row: row.values):
    """Yield (key, occurrence, expected row, actual row), with ``None`` for the missing side of an unmatched row."""
    expected_by_key = group_by(
        expected, lambda row: tuple(values(row)[name] for name in key_columns)
    )
    actual_by_key = group_by(
        sort_by_id(actual), lambda row: tuple(row[name] for name in key_columns)
    )
    for key in expected_by_key.keys() | actual_by_key.keys():
        for occurrence, pair in enumerate(
            zip_longest(expected_by_key.get(key, []), actual_by_key.get(key, [])), 1
        ):
            yield key, occurrence, *pair


def list_findings(tables, mapping):
    key_columns = mapping["validation_key"]
    rows = apply_mapping(tables, mapping)
    defaults = dict.fromkeys(
        ("key", "key_text", "row_no", "target_id", "column_name", "expected", "actual")
    )
    findings = [
        {
            **defaults,
            "finding": "error",
            "row_no": row.row_no,
            "column_name": row.error_column,
            "row_ref": row.row_no,
        }
        for row in rows
        if row.faults
    ]
    pairs = pair_rows(
        [row for row in rows if not row.faults],
        tables.get(mapping["target_table"], []),
        key_columns,
    )
    for key_values, group in group_by(pairs, lambda pair: pair[0]).items():
        key_fields = {
            **defaults,
            "key": key_values,
            "key_text": " | ".join(
                f"{name}={format_value(value)}"
                for name, value in zip(key_columns, key_values)
            ),
        }
        expected_count, actual_count = (
            sum(pair[side] is not None for pair in group) for side in (2, 3)
        )
        if 0 < expected_count < actual_count:
            counts = {"expected": str(expected_count), "actual": str(actual_count)}
            findings.append(
                {
                    **key_fields,
                    "finding": "duplicate",
                    **counts,
                    "row_ref": group[0][2].row_no,
                }
            )
        for _, _, expected, actual in group:
            row_fields = {
                **key_fields,
                "row_no": expected and expected.row_no,
                "target_id": actual and row_id(actual),
            }
            row_fields["row_ref"] = (
                row_fields["row_no"] if expected else row_fields["target_id"]
            )
            if not (expected and actual):
                findings.append(
                    {**row_fields, "finding": "missing" if expected else "orphan"}
                )
                continue
            mismatches = [
                {
                    **row_fields,
                    "finding": "mismatch",
                    "column_name": name,
                    "expected": format_value(value),
                    "actual": format_value(actual[name]),
                }
                for name, value in expected.values.items()
                if value != actual[name]
            ]
            findings += mismatches or [{**row_fields, "finding": "matched"}]
    return findings


def _build_check_result(mapping, label, left, right, tolerance=0):
    variance = subtract_exact(left, right)
    status = (
        "PASS" if variance is not None and variance.copy_abs() <= tolerance else "FAIL"
    )
    metrics = {
        "left_value": left,
        "right_value": right,
        "variance": variance,
        "allowed_variance": tolerance,
    }
    return {
        "mapping_name": mapping["mapping_name"],
        "check_label": label,
        **metrics,
        "status": status,
    }


def run_derived_checks(tables, mapping):
    expected = [row.values for row in apply_mapping(tables, mapping) if not row.faults]
    sides = expected, tables.get(mapping["target_table"], [])
    numeric_columns = {
        c["column_name"]
        for c in mapping["target_columns"]
        if c["sql_type"].startswith(("numeric", "bigint"))
    }
    sum_columns = [
        r["target_column"]
        for r in mapping["column_rules"]
        if r["rule_type"] == "DIRECT" and r["target_column"] in numeric_columns
    ]
    return [_build_check_result(mapping, "row count", *map(len, sides))] + [
        _build_check_result(
            mapping,
            f"sum of {name}",
            *(
                total((round_decimal(row[name], 8) for row in side), 0)
                for side in sides
            ),
        )
        for name in sum_columns
    ]


def run_declared_checks(tables, mapping):
    def compute_aggregate(function, table, column):
        rows = tables[table]
        if function == "COUNT":
            return f"COUNT(*) of {table}", len(rows)
        if function == "VALUE":
            return f"{table}.{column}", rows[0][column] if len(rows) == 1 else None
        values = [row[column] for row in rows if row[column] is not None]
        aggregators = {
            "SUM": total,
            "MIN": min,
            "MAX": max,
            "AVG": lambda v: round_decimal(EXACT_CONTEXT.divide(total(v), len(v)), 8),
        }
        return f"{function}({table}.{column})", (
            aggregators[function](values) if values else None
        )

    checks = []
    for check in mapping["aggregate_checks"]:
        (left_label, left), (right_label, right) = (
            compute_aggregate(
                *(check[f"{side}_{part}"] for part in ("function", "table", "column"))
            )
            for side in ("left", "right")
        )
        labels = {"left_label": left_label, "right_label": right_label}
        checks.append(
            _build_check_result(
                mapping, check["check_label"], left, right, check["tolerance"]
            )
            | labels
        )
    return checks


def run_validation(tables, mapping):
    findings_by_type = group_by(
        list_findings(tables, mapping), lambda finding: finding["finding"]
    )
    checks = run_derived_checks(tables, mapping) + run_declared_checks(tables, mapping)
    failure_counts = {
        "missing_rows": len(findings_by_type["missing"]),
        "orphan_rows": len(findings_by_type["orphan"]),
        "duplicate_keys": len(findings_by_type["duplicate"]),
        "mismatched_values": len(findings_by_type["mismatch"]),
        "derivation_errors": len(findings_by_type["error"]),
        "aggregates_failed": sum(check["status"] == "FAIL" for check in checks),
    }
    return {
        "mapping_name": mapping["mapping_name"],
        "status": "FAIL" if any(failure_counts.values()) else "PASS",
        "source_rows": len(source_rows(tables, mapping)),
        "target_rows": len(tables.get(mapping["target_table"], [])),
        "matched_rows": len(findings_by_type["matched"]),
        "aggregates_run": len(checks),
        **failure_counts,
    }
