"""Load and merge queries, each run in a sandbox over the input tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position

from mapflow.frames import create_local_df, union_with_labels
from mapflow.functions.columns import col, text_array
from mapflow.jobs import merge
from mapflow.jobs.chain import run_chain
from mapflow.jobs.load import load, load_each_in_branch
from mapflow.jobs.logs import RUN_LOG
from mapflow.jobs.replay import replay
from mapflow.jobs.runs import LINEAGE_FIELDS
from mapflow.plans.mapping import Rule, TargetColumn
from mapflow.plans.registry import Registry
from mapflow.session import run_concurrently
from mapflow.share_register import LEDGER
from mapflow.sources.warehouse import Warehouse
from mapflow.status import EXIT_CODES, REJECTED

FULL_CHAIN = (
    "company_to_prod",
    "shareholders_lenient",
    "corporate_actions_to_prod",
    "transactions_to_prod",
    "holdings_to_prod",
)


def load_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Load the issuer extract into the company master and report each staged row's status."""
    return load(Warehouse(spark, folder).sandbox(), "company_to_prod").report()


def load_shareholders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the holder extract, applying value maps and code lookups, and report each staged row's status."""
    return load(Warehouse(spark, folder).sandbox(), "shareholders_to_prod").report()


def load_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Load dividends and splits into one table and report each staged row's status."""
    return load(
        Warehouse(spark, folder).sandbox(without=["corporate_actions"]),
        "corporate_actions_to_prod",
    ).report()


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions into the ledger, resolving issuers and holders, and report each staged row's status."""
    return load(Warehouse(spark, folder).sandbox(), "transactions_to_prod").report()


def load_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the holdings snapshot, resolving both foreign keys, and report each staged row's status."""
    return load(Warehouse(spark, folder).sandbox(), "holdings_to_prod").report()


def load_filtered_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append only the reinvested dividends to the ledger and return the published table."""
    run = load(Warehouse(spark, folder).sandbox(), "drp_to_prod").run
    return run.plan.target_table.read().withColumn(
        "is_new", col("transaction_id") > run.target.highest_id
    )


def load_with_unique_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load holders into a new master with separate unique constraints on name, reference number and legacy code."""
    sandbox = Warehouse(spark, folder).sandbox(without=["shareholder_master"])
    mapping = Registry(sandbox)["shareholders_to_prod"]
    unique_columns = ("shareholder_name", "holder_reference_number", "legacy_code")
    extended_mapping = replace(
        mapping,
        columns=(*mapping.columns, TargetColumn("legacy_code", "varchar(20)")),
        rules=(*mapping.rules, Rule.direct("legacy_code", "holder_id")),
    )
    report_df = load(
        sandbox, extended_mapping.redefined(*unique_columns, is_unique=True)
    ).report(conflicts=True)
    error_columns = ("error_column", "error_kind", "conflict_column", "conflict_row_no")
    return report_df.select("row_no", *unique_columns, *error_columns, "status")


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing issuers and holders from staging, then replay the quarantined transactions."""
    sandbox = Warehouse(spark, folder).sandbox(without=[LEDGER])
    registry = Registry(sandbox)
    quarantined_df = replay(sandbox, registry["transactions_to_prod"], "rehearsal")
    keys = {"company_to_prod": "isin", "shareholders_to_prod": "shareholder_name"}
    run_concurrently(
        spark,
        (
            partial(merge.insert_missing, sandbox, registry[name], key)
            for name, key in keys.items()
        ),
    )
    still_quarantined_df = replay(
        sandbox, registry["transactions_to_prod"], "rehearsal"
    )

    ledger_columns = ("transaction_id", "company_id", "shareholder_id", "units")
    error_columns = ("error_column", "error_kind")
    ledger_df = sandbox.locate(LEDGER).snapshot().read(spark, LINEAGE_FIELDS)
    dfs_by_outcome = {
        "released": ledger_df.select("row_no", *ledger_columns),
        "held": still_quarantined_df.select("row_no", *error_columns),
    }
    original_errors_df = quarantined_df.select("row_no", *error_columns).toDF(
        "row_no", "original_column", "original_kind"
    )
    outcomes_df = original_errors_df.join(
        union_with_labels("outcome", dfs_by_outcome), "row_no"
    )
    return outcomes_df.select(
        "row_no",
        "outcome",
        "original_column",
        "original_kind",
        *ledger_columns,
        *error_columns,
    )


def fanout_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out one extract to dividend and split tables, each with its own filter and load status."""
    sandbox = Warehouse(spark, folder).sandbox(
        without=["dividend_events", "stock_split_events"]
    )
    registry = Registry(sandbox)
    results = run_chain(
        sandbox, [registry["dividends_to_prod"], registry["splits_to_prod"]]
    )
    return union_with_labels(
        "mapping_name", {name: result.report() for name, result in results.items()}
    ).select(
        "mapping_name",
        "row_no",
        "company_id",
        "action_code",
        "ex_date",
        "payment_date",
        "amount_per_unit",
        "effective_date",
        "split_ratio",
        "error_column",
        "status",
    )


def run_registered_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Run every registered mapping against the same initial state and list the outcomes."""

    def build_outcome_record(name: str, outcome: dict | Exception) -> dict:
        record = (
            outcome
            if isinstance(outcome, dict)
            else {"mapping_name": name, "status": REJECTED}
        )
        return {**record, "exit_code": EXIT_CODES[record["status"]]}

    outcomes = load_each_in_branch(Warehouse(spark, folder).sandbox(), "registered")
    schema = """mapping_name string, status string, exit_code int, source_rows bigint, inserted_rows bigint,
        failed_rows bigint, message string"""
    return create_local_df(
        spark, (build_outcome_record(*outcome) for outcome in outcomes.items()), schema
    )


def chain_load(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate all five extracts into empty targets in dependency order, and return the run log."""
    warehouse = Warehouse(spark, folder)
    registry = Registry(warehouse)
    mappings = [registry[name] for name in FULL_CHAIN]
    sandbox = warehouse.sandbox(without=[mapping.target_table for mapping in mappings])
    run_chain(sandbox, mappings)
    return RUN_LOG.read(sandbox).select(
        array_position(text_array(FULL_CHAIN), col("mapping_name"))
        .cast("int")
        .alias("step_no"),
        "mapping_name",
        "status",
        "source_rows",
        "inserted_rows",
        "failed_rows",
        "lookup_failures",
    )


def upsert_shareholders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a redelivered holder snapshot into the master by reference number, preserving existing ids."""
    return merge.upsert(Warehouse(spark, folder).sandbox(), "shareholders_to_prod")


def replace_holdings_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the holdings of each issuer whose new snapshot rows are all valid."""
    return merge.replace_by_parent(
        Warehouse(spark, folder).sandbox(), "holdings_to_prod", "company_id"
    )


def insert_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing transactions into the ledger from a full extract and return the inserted rows."""
    inserted_df = merge.insert_missing(
        Warehouse(spark, folder).sandbox(), "transactions_to_prod"
    )
    return _move_columns_first(inserted_df, "transaction_id", "row_no")


def repair_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the ledger with its extract and return the applied inserts, updates and deletes."""
    changes_df = merge.repair(
        Warehouse(spark, folder).sandbox(), "transactions_to_prod"
    )
    return _move_columns_first(changes_df, "transaction_id", "change_kind", "row_no")


def _move_columns_first(rows: DataFrame, *first: str) -> DataFrame:
    return rows.select(*first, *(name for name in rows.columns if name not in first))
