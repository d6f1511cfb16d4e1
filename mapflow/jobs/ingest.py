"""Ingest delivered files into string-typed staging tables and log every loaded file.

Values are staged as strings so that an extract always loads in full. Mappings apply types later, when
a cast failure can be traced to a specific row and column.

Records from multiple files share one table, each with its file path, position and column names.
A mapping reads a *named* staging table: ``row_no``, followed by one string column per header cell.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    get,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from mapflow.errors import Problem, Rejected
from mapflow.frames import Record, add_label_columns, create_local_df, union_all
from mapflow.functions.columns import col, alias_columns
from mapflow.functions.csv_text import has_content
from mapflow.functions.naming import column_names
from mapflow.functions.paths import get_parent_path, get_file_stem
from mapflow.functions.rendering import render_cell
from mapflow.jobs.logs import INGESTION_LOG, new_run_id, now
from mapflow.operators.ordering import number_in_partition_order, deduplicate_by_key
from mapflow.operators.partitioning import compact_partitions, join_lookup
from mapflow.plans.mapping import ROW_NO
from mapflow.session import run_concurrently
from mapflow.sources import landing
from mapflow.sources.csv_files import parse_csv_files, read_extract
from mapflow.sources.scratch import frees_scratch, materialize
from mapflow.sources.storage import WriteResult, write_parts
from mapflow.sources.tables import Mark
from mapflow.sources.warehouse import STAGING_AREAS, Area, Warehouse
from mapflow.sources.workbooks import parse_workbooks, read_workbook, write_conversions

CSV_RECORDS = "csv_records"
WORKBOOK_RECORDS = "workbook_records"
CURRENT_DELIVERIES = "current_deliveries"
REJECTED_FILES = "rejected_files"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """The output of an ingestion run: a :func:`~mapflow.sources.landing.file_report` and the staged records."""

    run_id: str
    files: DataFrame
    records: DataFrame


def ingest_folder(
    warehouse: Warehouse, folder: str, stage_tables: dict[str, str] | None = None
) -> DataFrame:
    """Ingest the extracts in a landing folder and return a per-file report."""
    return ingest_listed(
        warehouse, landing.read_landing_folder(warehouse.spark, folder, stage_tables)
    )


@frees_scratch
def ingest_listed(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Ingest the workbooks and CSV files in ``files``, skipping CSV conversions of those workbooks."""
    paths_df = files.withColumns(
        {
            "folder": get_parent_path(col("file_path")),
            "stem": get_file_stem(col("file_path")),
        }
    )
    workbooks_df = materialize(
        landing.filter_by_suffix(paths_df, "xlsx").select("folder", "stem").distinct()
    ).rows
    originals_df = join_lookup(
        paths_df, workbooks_df, ["folder", "stem"], "file_path", "left_anti"
    )
    tasks = (
        lambda: ingest_csv_files(warehouse, originals_df),
        lambda: ingest_workbooks(warehouse, files),
    )
    return union_all(
        ingestion.files for ingestion in run_concurrently(warehouse.spark, tasks)
    )


def ingest_csv_files(
    warehouse: Warehouse, files: DataFrame, mark: Mark | None = None
) -> IngestionResult:
    """Stage the CSV files in ``files``. A rejected file stages no records and does not block the others.

    The records overwrite those of the previous ingestion, unless ``mark`` identifies a streaming micro-batch.
    """
    return _stage(warehouse, parse_csv_files(files), CSV_RECORDS, new_run_id(), mark)


def ingest_workbooks(
    warehouse: Warehouse, files: DataFrame, sheet: str | int | None = None
) -> IngestionResult:
    """Stage the workbooks in ``files`` and write a CSV conversion of each under ``converted``."""
    parsed_df = parse_workbooks(files, sheet)
    run_id = new_run_id()
    tasks = (
        lambda: _stage(warehouse, parsed_df, WORKBOOK_RECORDS, run_id),
        lambda: write_conversions(parsed_df, warehouse.path("converted", run_id)),
    )
    return run_concurrently(warehouse.spark, tasks)[0]


@frees_scratch
def ingest_extract(
    warehouse: Warehouse,
    path: str,
    table: str | None = None,
    sheet: str | int | None = None,
) -> dict:
    """Overwrite a named staging table with one extract and return the ingestion log record.

    The extract is a workbook, a CSV file of any size, or a folder of numbered CSV part files. The table
    is named after the file unless ``table`` is given. A rejected extract leaves the table unchanged.
    """
    spark = warehouse.spark
    source_path = PurePosixPath(path)
    is_workbook = source_path.suffix.lower() == ".xlsx"
    header, records_df = (
        read_workbook(spark, path, sheet) if is_workbook else read_extract(spark, path)
    )
    names = _sanitize_column_names(spark, header)
    stage_name = table or _sanitize_column_names(spark, [source_path.stem])[0]

    staging_table = warehouse.table(Area.STAGING, stage_name)
    quality_flags = {
        "_has_content": has_content(col("cells")),
        "_is_ragged": size("cells") != len(header),
    }
    part = staging_table.prepare(
        _expand_cells_to_columns(records_df, names, *alias_columns(quality_flags)),
        loaded_rows=count("*"),
        expected_rows=count_if("_has_content"),
        first_ragged=F.min(when(col("_is_ragged"), col(ROW_NO))),
    )
    if record_no := part.metrics["first_ragged"]:
        raise Rejected(
            f"extract {path}", [Problem("ragged", detail=f"record {record_no}")]
        )
    staging_table.publish(part, replace=True, schema=part.schema[: -len(quality_flags)])
    return _log_staged(
        warehouse,
        str(path),
        stage_name,
        header,
        names,
        part.metrics,
        was_converted=is_workbook,
    )


def promote_latest(warehouse: Warehouse, stage_name: str) -> Row:
    """Promote the latest ingested file for ``stage_name`` to the named staging table that mappings read."""
    log_df = (
        INGESTION_LOG.read(warehouse)
        .filter(col("stage_name") == stage_name)
        .filter("modified_at IS NOT NULL")
    )
    delivery = log_df.orderBy(
        *map(desc, ("modified_at", "source_file", "run_id"))
    ).first()
    if delivery is None:
        raise Rejected(f"staging table {stage_name!r}", [Problem("no_delivery")])
    staged_df = warehouse.read(
        WORKBOOK_RECORDS if delivery.was_converted else CSV_RECORDS, STAGING_AREAS
    )
    modified_at = lit(delivery.modified_at.isoformat()).cast("timestamp_ntz")
    records_df = staged_df.filter(
        (col("file_path") == delivery.source_file) & (col("modified_at") == modified_at)
    )
    if records_df.count() != delivery.loaded_rows:
        raise Rejected(
            f"staging table {stage_name!r}",
            [Problem("no_longer_staged", detail=delivery.source_file)],
        )
    warehouse.table(Area.STAGING, stage_name).replace(
        _expand_cells_to_columns(records_df, delivery.column_names)
    )
    return delivery


def stage_dataframe(
    warehouse: Warehouse, df: DataFrame, table: str, source: str | None = None
) -> WriteResult:
    """Overwrite a named staging table with a DataFrame of any schema, serializing its values as strings."""
    names = _sanitize_column_names(warehouse.spark, df.columns)
    renamed_df = df.toDF(*_rename_reserved_columns(names))
    string_columns = (
        render_cell(col(field.name), field.dataType).alias(field.name)
        for field in renamed_df.schema
    )
    staged_df = number_in_partition_order(renamed_df.select(*string_columns), ROW_NO)
    result = warehouse.table(Area.STAGING, table).replace(
        staged_df, expected_rows=count("*"), loaded_rows=count("*")
    )
    _log_staged(
        warehouse, source, table, df.columns, names, result.metrics, was_converted=True
    )
    return result


def refresh_staging_tables(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Refresh each folder's staging tables with their latest accepted CSV file and return a summary per table.

    ``current_deliveries`` has one row of running totals per folder and staging table, and one row
    per record of its current file. Both are committed together, and later calls update them incrementally.
    A rejected file leaves its table unchanged.
    """
    ingestion = ingest_csv_files(warehouse, files.filter("stage_table IS NOT NULL"))
    table = warehouse.table(Area.STAGING, CURRENT_DELIVERIES)
    lineage = {
        "folder": get_parent_path(col("file_path")),
        "run_id": lit(ingestion.run_id),
    }
    counters = {
        "files_loaded": col("reason").isNull().cast("bigint"),
        "files_rejected": col("reason").isNotNull().cast("bigint"),
        "rows_ever_loaded": zeroifnull("loaded_rows"),
    }
    deliveries_df = ingestion.files.select(
        *landing.FILE_COLUMNS,
        "column_names",
        col("loaded_rows").alias("row_count"),
        *alias_columns(lineage | counters),
    )
    records_df = ingestion.records.withColumns(lineage)
    if version := table.version():
        existing_df = table.read(version)
        deliveries_df = deliveries_df.unionByName(
            existing_df.filter("record_no IS NULL").select(*deliveries_df.columns)
        )
        records_df = records_df.unionByName(
            existing_df.filter("record_no IS NOT NULL").select(*records_df.columns)
        )

    latest_accepted_order = struct(
        col("column_names").isNotNull(), "modified_at", "file_path", "run_id"
    )
    totals = {name: F.sum(name) for name in counters}
    summary_part = table.prepare(
        deduplicate_by_key(
            deliveries_df, ["folder", "stage_table"], latest_accepted_order, **totals
        )
    )
    join_keys = ["run_id", "file_path"]
    records_part = table.prepare(
        join_lookup(
            records_df,
            summary_part.rows.select(*join_keys),
            join_keys,
            "record_no",
            "left_semi",
        )
    )
    schema = StructType(
        [
            *summary_part.schema,
            records_part.schema["record_no"],
            records_part.schema["cells"],
        ]
    )
    table.publish(
        summary_part, records_part, replace=True, schema=schema, based_on=version
    )
    return summary_part.rows.filter("files_loaded > 0")


def _stage(
    warehouse: Warehouse,
    parsed_df: DataFrame,
    table_name: str,
    run_id: str,
    mark: Mark | None = None,
) -> IngestionResult:
    """Write the records and per-file statuses in a single pass, so that each file is parsed only once."""
    table = warehouse.table(Area.STAGING, table_name)
    parts = write_parts(
        parsed_df,
        table.new_part_path(),
        {"records": col("is_record"), "files": lit(True)},
    )
    schema = StructType([parsed_df.schema[column] for column in landing.RECORD_COLUMNS])
    table.publish(parts["records"], replace=mark is None, schema=schema, mark=mark)
    table.compact()

    report_df = landing.file_report(parts["files"].rows)
    lineage = {
        "run_id": run_id,
        "source_file": col("file_path"),
        "was_converted": table_name == WORKBOOK_RECORDS,
    }
    rejected_df = add_label_columns(
        report_df.filter("reason IS NOT NULL").select(*landing.FILE_COLUMNS, "reason"),
        run_id=run_id,
    )
    tasks = (
        lambda: INGESTION_LOG.record_each(
            warehouse,
            report_df.filter("reason IS NULL"),
            mark,
            loaded_at=now(),
            **lineage,
        ),
        lambda: warehouse.table(Area.QUARANTINE, REJECTED_FILES).append(
            compact_partitions(rejected_df), mark
        ),
    )
    run_concurrently(warehouse.spark, tasks)
    return IngestionResult(
        run_id, report_df, parts["records"].rows.select(*landing.RECORD_COLUMNS)
    )


def _log_staged(
    warehouse: Warehouse,
    source: str | None,
    stage_name: str,
    header: list[str | None],
    names: list[str],
    counts: Record,
    was_converted: bool,
) -> dict:
    expected_rows = counts["expected_rows"]
    loaded_rows = counts["loaded_rows"]
    if loaded_rows != expected_rows:
        _log.warning(
            "%s: loaded %d rows, of which only %d have content",
            source,
            loaded_rows,
            expected_rows,
        )
    record = {
        "run_id": new_run_id(),
        "source_file": source,
        "stage_name": stage_name,
        "was_converted": was_converted,
        "status": "COMPLETE" if loaded_rows == expected_rows else "WARNING",
        "column_count": len(names),
        "expected_rows": expected_rows,
        "loaded_rows": loaded_rows,
        "raw_headers": header,
        "column_names": names,
        "loaded_at": now(),
    }
    INGESTION_LOG.record(warehouse, **record)
    return record


def _sanitize_column_names(spark: SparkSession, header: list[str | None]) -> list[str]:
    header_df = create_local_df(spark, [{"header": header}], "header array<string>")
    return header_df.select(column_names(col("header"))).first()[0]


def _expand_cells_to_columns(
    records_df: DataFrame, names: list[str], *extra_columns: Column
) -> DataFrame:
    cells = {
        name: get("cells", index)
        for index, name in enumerate(_rename_reserved_columns(names))
    }
    return records_df.select(
        col("record_no").alias(ROW_NO), *alias_columns(cells), *extra_columns
    )


def _rename_reserved_columns(names: list[str]) -> list[str]:
    """Rename the reserved ``row_no`` to ``row_no_``. No sanitized name of that length ends in an underscore."""
    return [f"{name}_" if name == ROW_NO else name for name in names]
