"""Share register tables and mapping helpers used by the reference model to compute expected results."""

from tests.model import files, migration
from tests.model.migration import apply_mapping, get_mapping

LEDGER_TABLE = "share_registry_transactions"
MAIN_MAPPINGS = (
    "company_to_prod",
    "shareholders_to_prod",
    "corporate_actions_to_prod",
    "transactions_to_prod",
    "holdings_to_prod",
)
TEXT_COLUMNS = {
    "stg_companies": """internal_identifier company_name currency ticker exchange isin shares_outstanding status
        listing_date""",
    "stg_shareholders": """holder_id holder_type holder_name residency_country currency holder_status drp_flag
        holder_reference_type holder_reference_number communication_preference holder_category
        initial_allocation_flag holder_id_2""",
    "stg_corporate_actions": """action_id identifier action_type ex_date record_date payment_date effective_date
        drp_price amount_per_unit stock_split_ratio""",
    "stg_transactions": "txn_id identifier holder txn_type units txn_date description",
    "stg_holdings": "holder_id holder identifier units as_of_date",
}
TEXT_COLUMNS = {table: names.split() for table, names in TEXT_COLUMNS.items()}


def csv_deliveries(tables):
    for file in sorted(
        tables["landing_files"],
        key=lambda file: (file["modified_at"], file["file_path"]),
    ):
        if files.split_path(file["file_path"])[3] == "csv":
            yield file, files.read_csv(file["file_bytes"])


def mapped_rows(tables, mapping_name):
    return apply_mapping(tables, get_mapping(tables, mapping_name))


def good_rows(tables, mapping_name):
    return [row for row in mapped_rows(tables, mapping_name) if not row.error_kind]


def expected_rows(tables, mapping_name):
    return [row for row in mapped_rows(tables, mapping_name) if not row.faults]


def with_empty_targets(tables):
    return {
        **tables,
        **dict.fromkeys(
            ("company_master", "shareholder_master", LEDGER_TABLE, "holdings"), []
        ),
    }


def find_mapping_errors(mapping):
    if mapping["source_table"] not in TEXT_COLUMNS:
        return [("no_source_table", None, mapping["source_table"])]
    errors = [] if mapping["column_rules"] else [("no_rules", None, None)]
    for rule in mapping["column_rules"]:
        target_column = rule["target_column"]
        if target_column not in [
            column["column_name"] for column in mapping["target_columns"]
        ]:
            errors.append(("unknown_target_column", target_column, None))
        for name in migration.needed_columns(rule):
            if name not in TEXT_COLUMNS[mapping["source_table"]]:
                error_kind = (
                    "unknown_token"
                    if rule["rule_type"] == "EXPRESSION"
                    else "unknown_source_column"
                )
                errors.append(
                    (error_kind, target_column, name)
                    if name
                    else ("no_source_column", target_column, None)
                )
    return errors


def get_runnable_mappings(tables):
    return [
        mapping
        for mapping in tables["mapping_registry"]
        if not find_mapping_errors(mapping)
    ]


def summarize_row_range(rows):
    row_nos = [row.row_no for row in rows]
    return {
        "row_count": len(rows),
        "first_row_no": min(row_nos),
        "last_row_no": max(row_nos),
    }
