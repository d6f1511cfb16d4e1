"""Expected results for the queries in ``mapflow.queries.streams``."""

from tests.model import cells
from tests.model.cells import code, total, trim
from tests.model.migration import group_by, sort_by_id, get_mapping
from tests.model.register import (
    TEXT_COLUMNS,
    csv_deliveries,
    good_rows,
    mapped_rows,
    summarize_row_range,
)


def stream_landing_ingest(tables):
    deliveries = group_by(
        csv_deliveries(tables),
        lambda delivery: (
            delivery[0]["stage_table"],
            delivery[0]["modified_at"].date(),
        ),
    )
    for (table, landing_date), group in deliveries.items():
        loaded = [csv for _, csv in group if not csv.reason]
        yield {
            "stage_table": table,
            "landing_date": landing_date,
            "files_loaded": len(loaded),
            "files_rejected": len(group) - len(loaded),
            "files_warned": sum(csv.filled < len(csv.records) for csv in loaded),
            "rows_loaded": sum(len(csv.records) for csv in loaded),
        }


def stream_drop_resent(tables):
    seen_keys = set()
    for row in sort_by_id(tables["stg_transactions"]):
        dedup_key = tuple(row[name] for name in TEXT_COLUMNS["stg_transactions"])
        if dedup_key not in seen_keys or not trim(row["txn_id"]):
            seen_keys.add(dedup_key)
            yield row


def stream_load_transactions(tables):
    rows = mapped_rows(tables, "transactions_to_prod")
    return (
        {**row.reported, "destination": "quarantine" if row.error_kind else "target"}
        for row in rows
    )


def stream_batch_verdicts(tables):
    for batch_id, rows in group_by(
        mapped_rows(tables, "transactions_to_prod"), lambda row: row.source["batch_id"]
    ).items():
        failed_row_numbers = [row.row_no for row in rows if row.error_kind]
        yield {
            "batch_id": batch_id,
            "landed_at": max(row.source["landed_at"] for row in rows),
            "source_rows": len(rows),
            "failed_rows": len(failed_row_numbers),
            "first_failed_row": min(failed_row_numbers, default=None),
            "releasable_rows": 0 if failed_row_numbers else len(rows),
            "status": "FAIL" if failed_row_numbers else "PASS",
        }


def stream_upsert_holdings(tables):
    positions = group_by(
        good_rows(tables, "holdings_to_prod"),
        lambda row: (row.stored["company_id"], row.stored["shareholder_id"]),
    )
    for key, rows in positions.items():
        if None not in key:
            latest = max(
                rows, key=lambda row: (str(row.stored["as_of_date"] or ""), row.row_no)
            )
            yield {**latest.reported, "rows_seen": len(rows)}


def stream_unmapped_codes(tables):
    rows = mapped_rows(tables, "shareholders_to_prod")
    for rule in get_mapping(tables, "shareholders_to_prod")["column_rules"]:
        unmapped_rows = (
            row
            for row in rows
            if row.faults.get(rule["target_column"]) in ("unmapped", "lookup")
        )
        for unmapped_code, group in group_by(
            unmapped_rows, lambda row: code(row.source[rule["source_column"]])
        ).items():
            yield {**rule, "code": unmapped_code, **summarize_row_range(group)}


def stream_control_totals(tables):
    for trade_date, rows in group_by(
        tables["stg_transactions"], lambda row: cells.day(row["txn_date"])
    ).items():
        units = [cells.ledger_units(row["units"]) for row in rows if trim(row["units"])]
        late_count = (
            sum((row["landed_at"].date() - trade_date).days > 2 for row in rows)
            if trade_date
            else 0
        )
        yield {
            "trade_date": trade_date,
            "row_count": len(rows),
            "total_units": total(units, 0),
            "bad_units": units.count(None),
            "late_rows": late_count,
        }
