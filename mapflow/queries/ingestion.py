"""Queries that inspect landing files and ingest them into staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mapflow.frames import get_string_columns
from mapflow.functions.columns import col
from mapflow.jobs import ingest
from mapflow.jobs.deliveries import load_deliveries
from mapflow.jobs.logs import INGESTION_LOG
from mapflow.operators.drift import schema_drift
from mapflow.plans.preflight import find_rule_problems
from mapflow.plans.registry import Registry
from mapflow.queries.register import EXTRACTS, LANDING_FILES
from mapflow.sources import landing
from mapflow.sources.csv_files import parse_csv_files
from mapflow.sources.warehouse import Warehouse
from mapflow.sources.workbooks import list_sheets


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the extracts in each landing folder, one row per logical file, with their default staging table."""
    return landing.list_extracts(Warehouse(spark, folder).read(LANDING_FILES))


def header_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized column name for each header in the accepted CSV files, and why it changed."""
    parsed_df = parse_csv_files(
        Warehouse(spark, folder).read(LANDING_FILES), with_records=False
    )
    return landing.header_changes(landing.file_report(parsed_df))


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find deliveries with renamed, dropped, added or reordered columns, and the mappings they would break."""
    warehouse = Warehouse(spark, folder)
    columns = {name: get_string_columns(warehouse.read(name)) for name in EXTRACTS}
    runnable = [
        m
        for m in Registry(warehouse).mappings()
        if not find_rule_problems(m, columns.get(m.source_table))
    ]
    deliveries_df = warehouse.read(LANDING_FILES).filter(
        col("stage_table").isin(*columns)
    )
    report_df = landing.file_report(parse_csv_files(deliveries_df, with_records=False))
    return schema_drift(report_df, columns, runnable)


def ingest_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all CSV deliveries and return the expected and loaded row counts for each file."""
    sandbox = Warehouse(spark, folder).sandbox()
    files_df = ingest.ingest_csv_files(sandbox, sandbox.read(LANDING_FILES)).files
    return files_df.select(
        "file_path",
        "stage_name",
        "status",
        "reason",
        "column_count",
        "expected_rows",
        "loaded_rows",
    )


def ingest_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all CSV deliveries and return every staged record with its file path and record number."""
    sandbox = Warehouse(spark, folder).sandbox()
    records_df = ingest.ingest_csv_files(sandbox, sandbox.read(LANDING_FILES)).records
    return records_df.select("file_path", "record_no", "column_names", "cells")


def ingest_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert and stage all delivered workbooks, and return their sheet rows, including headers."""
    sandbox = Warehouse(spark, folder).sandbox()
    ingestion = ingest.ingest_workbooks(sandbox, sandbox.read(LANDING_FILES))
    headers_df = ingestion.files.filter("reason IS NULL").select(
        "file_path", lit(1), "raw_headers"
    )
    records_df = ingestion.records.select("file_path", col("record_no") + 1, "cells")
    return headers_df.union(records_df).toDF("file_path", "sheet_row", "cells")


def workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """List each delivered workbook's sheets with their columns and row counts, to help choose which to ingest."""
    return list_sheets(Warehouse(spark, folder).read(LANDING_FILES))


def ingestion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each logical extract (CSV or workbook) and return the log of files, staging tables and counts."""
    sandbox = Warehouse(spark, folder).sandbox()
    ingest.ingest_listed(sandbox, sandbox.read(LANDING_FILES))
    return INGESTION_LOG.read(sandbox).select(
        "source_file", "stage_name", "was_converted", "column_count", "loaded_rows"
    )


def restage_later_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh each sender's staging tables from their latest valid deliveries and report the files used."""
    sandbox = Warehouse(spark, folder).sandbox()
    return ingest.refresh_staging_tables(sandbox, sandbox.read(LANDING_FILES)).select(
        "folder",
        "stage_table",
        "file_path",
        "column_names",
        "row_count",
        "files_loaded",
        "files_rejected",
        "rows_ever_loaded",
    )


def stage_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the typed ``events`` table as strings, using the same conversion rules as workbook cells."""
    sandbox = Warehouse(spark, folder).sandbox()
    return ingest.stage_dataframe(
        sandbox, sandbox.read("events"), "stg_events", source="events"
    ).rows.drop("row_no")


def files_to_production(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivered transaction file atomically from landing into the ledger and return its outcome."""
    sandbox = Warehouse(spark, folder).sandbox()
    outcomes_df = load_deliveries(
        sandbox, sandbox.read(LANDING_FILES), Registry(sandbox)["transactions_to_prod"]
    )
    return outcomes_df.select(
        "file_path",
        "outcome",
        "source_rows",
        "failed_rows",
        "inserted_rows",
        col("total_units").cast("decimal(38,4)").alias("inserted_units"),
        col("first_id").alias("first_transaction_id"),
    )
