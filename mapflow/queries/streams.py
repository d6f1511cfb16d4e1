"""Streaming queries, each run until all available data in the input tables is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapflow.queries.register import LANDING_FILES
from mapflow.share_register import LEDGER
from mapflow.sources.warehouse import Warehouse
from mapflow.streaming import controls, landing, mapped
from mapflow.streaming.feeds import read_table_stream


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each incoming CSV file exactly once and return the daily ingestion history."""
    sandbox = Warehouse(spark, folder).sandbox()
    return landing.ingestion_feed(
        sandbox, read_table_stream(sandbox, LANDING_FILES)
    ).catch_up()


def stream_drop_resent(spark: SparkSession, folder: str) -> DataFrame:
    """Stage incoming transactions, dropping redelivered duplicates."""
    sandbox = Warehouse(spark, folder).sandbox()
    transactions_df = read_table_stream(sandbox, "stg_transactions")
    return landing.deduplication_feed(
        sandbox, transactions_df, "txn_id", "stg_transactions_once"
    ).catch_up()


def stream_load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load incoming transactions into an empty ledger, quarantining invalid rows, and report each row's outcome."""
    sandbox = Warehouse(spark, folder).sandbox(without=[LEDGER])
    return mapped.load_feed(
        sandbox, "transactions_to_prod", read_table_stream(sandbox, "stg_transactions")
    ).catch_up()


def stream_batch_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each delivered transaction batch, which passes or fails as a whole."""
    sandbox = Warehouse(spark, folder).sandbox()
    transactions_df = read_table_stream(sandbox, "stg_transactions")
    return mapped.delivery_status_feed(
        sandbox, "transactions_to_prod", transactions_df, "batch_id", "landed_at"
    ).catch_up()


def stream_upsert_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest holding for each position, handling duplicate and out-of-order snapshot rows."""
    sandbox = Warehouse(spark, folder).sandbox(without=["holdings"])
    holdings_df = read_table_stream(sandbox, "stg_holdings")
    return mapped.current_state_feed(
        sandbox, "holdings_to_prod", holdings_df, as_of="as_of_date"
    ).catch_up()


def stream_unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes in incoming holder rows that have no value map entry or matching reference code."""
    sandbox = Warehouse(spark, folder).sandbox()
    return mapped.unknown_code_feed(
        sandbox, "shareholders_to_prod", read_table_stream(sandbox, "stg_shareholders")
    ).catch_up()


def stream_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for incoming transactions by trade date, updating them as late data arrives."""
    sandbox = Warehouse(spark, folder).sandbox()
    return controls.daily_totals_feed(
        sandbox, read_table_stream(sandbox, "stg_transactions")
    ).catch_up()


def stream_reconcile_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction ids that don't reconcile between the staging and ledger streams."""
    sandbox = Warehouse(spark, folder).sandbox()
    staged_df = read_table_stream(sandbox, "stg_transactions")
    ledger_df = read_table_stream(sandbox, LEDGER)
    diff_df = controls.open_differences_feed(
        sandbox, staged_df, "txn_id", ledger_df, "source_transaction_id"
    ).catch_up()
    return diff_df.withColumnsRenamed({"key": "txn_key", "loaded_rows": "ledger_rows"})
