"""Expected results for the queries in ``mapflow.queries.ingestion``."""

from tests.model import cells, files, migration
from tests.model.cells import fold, total
from tests.model.migration import apply_mapping, group_by, highest_id, get_mapping
from tests.model.register import (
    LEDGER_TABLE,
    TEXT_COLUMNS,
    csv_deliveries,
    get_runnable_mappings,
)


def source_inventory(tables):
    entries = [
        (*files.split_path(file["file_path"]), file) for file in tables["landing_files"]
    ]
    workbooks = {
        (folder, stem) for folder, _, stem, suffix, _ in entries if suffix == "xlsx"
    }
    sources = [
        e
        for e in entries
        if e[3] == "xlsx" or e[3] == "csv" and (e[0], e[2]) not in workbooks
    ]
    for group in group_by(sources, lambda entry: entry[0]).values():
        for list_no, (folder, name, stem, suffix, file) in enumerate(
            sorted(group, key=lambda e: (e[1].lower(), e[1])), 1
        ):
            metadata = {
                "folder": folder,
                "file_name": name,
                "list_no": list_no,
                "default_table": files.safe_name(stem),
            }
            yield {
                **file,
                **metadata,
                "size_bytes": len(file["file_bytes"]),
                "needs_conversion": suffix == "xlsx",
            }


def header_normalization(tables):
    for file, csv in csv_deliveries(tables):
        for column_no, (raw, name) in enumerate(zip(csv.header, csv.names), 1):
            note = (
                "duplicate"
                if name != files.safe_name(raw)
                else None if name == fold(raw) else "normalized"
            )
            yield {
                **file,
                "column_no": column_no,
                "raw_header": raw or "",
                "column_name": name,
                "change_note": note,
            }


def landing_schema_drift(tables):
    for file, csv in csv_deliveries(tables):
        if not csv.reason and (
            expected_columns := TEXT_COLUMNS.get(file["stage_table"])
        ):
            missing_columns = [
                name for name in expected_columns if name not in csv.names
            ]
            common_columns = [name for name in csv.names if name in expected_columns]
            yield {
                **file,
                "missing_columns": missing_columns,
                "extra_columns": [
                    name for name in csv.names if name not in expected_columns
                ],
                "is_reordered": common_columns
                != sorted(common_columns, key=expected_columns.index),
                "broken_mappings": sorted(
                    mapping["mapping_name"]
                    for mapping in get_runnable_mappings(tables)
                    if mapping["source_table"] == file["stage_table"]
                    and any(
                        set(migration.needed_columns(rule)) & set(missing_columns)
                        for rule in mapping["column_rules"]
                    )
                ),
            }


def ingest_landing_folder(tables):
    for file, csv in csv_deliveries(tables):
        counts = {
            "column_count": len(csv.header),
            "expected_rows": csv.filled,
            "loaded_rows": len(csv.records),
        }
        status = (
            "REJECTED"
            if csv.reason
            else "COMPLETE" if csv.filled == len(csv.records) else "WARNING"
        )
        stage_name = (
            files.safe_name(files.split_path(file["file_path"])[2])
            if file["stage_table"] is None
            else file["stage_table"]
        )
        yield {
            **file,
            "stage_name": stage_name,
            "status": status,
            "reason": csv.reason,
            **(dict.fromkeys(counts) if csv.reason else counts),
        }


def ingest_csv_rows(tables):
    for file, csv in csv_deliveries(tables):
        columns = csv.names
        yield from (
            {**file, "record_no": record_no, "column_names": columns, "cells": row}
            for record_no, row in enumerate(csv.records, 1)
        )


def ingest_workbook_rows(tables):
    for file in tables["landing_files"]:
        if files.split_path(file["file_path"])[3] == "xlsx":
            yield from (
                {**file, "sheet_row": row_no, "cells": row}
                for row_no, row in enumerate(files.read_workbook(file["file_bytes"]), 1)
            )


def ingestion_history(tables):
    for file in source_inventory(tables):
        if file["needs_conversion"]:
            rows = files.read_workbook(file["file_bytes"])
        else:
            csv = files.read_csv(file["file_bytes"])
            rows = [] if csv.reason else [csv.header, *csv.records]
        if rows:
            lineage = {
                "source_file": file["file_path"],
                "stage_name": file["stage_table"] or file["default_table"],
            }
            yield {
                **lineage,
                "was_converted": file["needs_conversion"],
                "column_count": len(rows[0]),
                "loaded_rows": len(rows) - 1,
            }


def restage_later_batches(tables):
    deliveries = group_by(
        csv_deliveries(tables),
        lambda delivery: (
            files.split_path(delivery[0]["file_path"])[0],
            delivery[0]["stage_table"],
        ),
    )
    for (folder, table), group in deliveries.items():
        if table is not None and (
            loaded := [(file, csv) for file, csv in group if not csv.reason]
        ):
            file, csv = loaded[-1]
            file_counts = {
                "files_loaded": len(loaded),
                "files_rejected": len(group) - len(loaded),
            }
            total_rows_loaded = sum(len(loaded_csv.records) for _, loaded_csv in loaded)
            yield {
                **file,
                "folder": folder,
                "column_names": csv.names,
                "row_count": len(csv.records),
                **file_counts,
                "rows_ever_loaded": total_rows_loaded,
            }


def stage_typed_table(tables):
    return (
        {name: cells.staged_text(value) for name, value in row.items()}
        for row in tables["events"]
    )


def files_to_production(tables):
    next_id = highest_id(tables[LEDGER_TABLE]) + 1
    for file, csv in csv_deliveries(tables):
        if file["stage_table"] != "stg_transactions":
            continue
        result = {
            **file,
            "source_rows": None,
            "failed_rows": None,
            "inserted_rows": 0,
            "inserted_units": 0,
            "first_transaction_id": None,
        }
        if csv.reason or set(TEXT_COLUMNS["stg_transactions"]) - set(csv.names):
            yield {**result, "outcome": "BAD_FILE" if csv.reason else "BAD_SCHEMA"}
            continue
        columns = csv.names
        rows = apply_mapping(
            tables,
            get_mapping(tables, "transactions_to_prod"),
            [dict(zip(columns, row)) for row in csv.records],
        )
        failed_count = sum(bool(row.error_kind) for row in rows)
        result |= {
            "outcome": "FAIL" if failed_count else "PASS",
            "source_rows": len(rows),
            "failed_rows": failed_count,
        }
        if rows and not failed_count:
            units = total((row.stored["units"] for row in rows), 0)
            result |= {
                "inserted_rows": len(rows),
                "inserted_units": units,
                "first_transaction_id": next_id,
            }
            next_id += len(rows)
        yield result


def workbook_sheets(tables):
    for file in (
        file
        for file in tables["landing_files"]
        if files.split_path(file["file_path"])[3] == "xlsx"
    ):
        sheet_names = files.sheet_names(file["file_bytes"])
        if not sheet_names:
            null_fields = dict.fromkeys(("sheet_name", "column_names", "data_rows"))
            yield {**file, **null_fields, "sheet_no": 0, "status": "unreadable"}
        for index, name in enumerate(sheet_names):
            rows = files.read_workbook(file["file_bytes"], index)
            header, *data_rows = (
                rows[list(map(any, rows)).index(True) :] if rows else [[]]
            )
            metadata = {
                "column_names": files.deduplicate_column_names(header),
                "data_rows": len(data_rows),
            }
            yield {
                **file,
                **metadata,
                "sheet_no": index + 1,
                "sheet_name": name,
                "status": "ok" if rows else "empty",
            }
