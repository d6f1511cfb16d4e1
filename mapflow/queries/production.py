"""Reports and spot checks on the migrated production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    count,
    count_if,
    explode,
    row_number,
    struct,
)

from mapflow.frames import union_with_labels
from mapflow.functions.columns import col
from mapflow.jobs.load import load
from mapflow.operators import balances
from mapflow.operators.counts import mapping_counts, table_sizes
from mapflow.operators.keys import find_unresolved_references
from mapflow.operators.ordering import deduplicate_by_key
from mapflow.operators.partitioning import filter_without_pushdown, join_lookup
from mapflow.plans.binding import preview_rules
from mapflow.plans.mapping import Rule
from mapflow.plans.registry import Registry
from mapflow.share_register import LEDGER
from mapflow.sources.scratch import materialize
from mapflow.sources.warehouse import Warehouse

FOREIGN_KEYS = {
    "company_master": ("currency_id",),
    "shareholder_master": ("company_id", "residency_country_id", "currency_id"),
    LEDGER: ("company_id", "shareholder_id"),
    "holdings": ("company_id", "shareholder_id"),
}
REFERENCED_TABLES = {
    "company_id": "company_master",
    "shareholder_id": "shareholder_master",
    "currency_id": "ref_codes",
    "residency_country_id": "ref_codes",
}


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact row count and the columns of every existing table that a mapping reads or writes."""
    warehouse = Warehouse(spark, folder)
    mappings = Registry(warehouse).mappings()
    table_names = {
        name
        for mapping in mappings
        for name in (mapping.source_table, mapping.target_table, *mapping.lookup_tables)
    }
    return table_sizes(
        spark,
        {
            name: df
            for name in sorted(table_names)
            if (df := warehouse.find(name)) is not None
        },
    )


def code_usage(spark: SparkSession, folder: str) -> DataFrame:
    """List the currency and country reference codes with their usage counts in each master table."""
    warehouse = Warehouse(spark, folder)
    holder_code_id = explode(array("currency_id", "residency_country_id"))
    usage_dfs = {
        True: warehouse.read("company_master").select(
            col("currency_id").alias("code_id")
        ),
        False: warehouse.read("shareholder_master").select(
            holder_code_id.alias("code_id")
        ),
    }
    counts = (
        count_if("by_issuer").alias("company_uses"),
        count_if(~col("by_issuer")).alias("shareholder_uses"),
    )
    return (
        warehouse.read("ref_codes")
        .select("code_id", "currency_code", "country_code", "code_name")
        .join(
            union_with_labels("by_issuer", usage_dfs).groupBy("code_id").agg(*counts),
            "code_id",
            "left",
        )
        .fillna(0, subset=["company_uses", "shareholder_uses"])
    )


def companies_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the company master with currency codes, keeping rows with orphaned foreign keys."""
    warehouse = Warehouse(spark, folder)
    companies_df = warehouse.read("company_master")
    return _with_currency(warehouse, companies_df).select(
        *companies_df.columns, "currency_code"
    )


def corporate_actions_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Load dividends and splits into one sandbox table, quarantining invalid rows, and add the issuer name.

    Fields that don't apply to an action type are null.
    """
    sandbox = Warehouse(spark, folder).sandbox(without=["corporate_actions"])
    load(sandbox, "corporate_actions_to_prod", set_aside=True)
    actions_df = sandbox.read("corporate_actions")
    issuers_df = sandbox.read("company_master").select("company_id", "company_name")
    return join_lookup(
        actions_df, issuers_df, ["company_id"], "corporate_action_id"
    ).select(*actions_df.columns, "company_name")


def holdings_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich holdings with issuer, currency and holder details, keeping rows with orphaned foreign keys."""
    warehouse = Warehouse(spark, folder)
    holdings_df = warehouse.read("holdings")
    issuers_df = _with_currency(warehouse, warehouse.read("company_master")).select(
        "company_id", "company_name", "ticker", "currency_code"
    )
    with_issuer_df = join_lookup(holdings_df, issuers_df, ["company_id"], "holding_id")
    enriched_df = join_lookup(
        with_issuer_df,
        _holder_names(warehouse),
        ["shareholder_id"],
        "holding_id",
        key_rows=holdings_df,
    )
    return enriched_df.select(
        "holding_id",
        "company_name",
        "ticker",
        "currency_code",
        "shareholder_name",
        "identifier",
        "units",
        "as_of_date",
    )


def shareholders_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the shareholder master with country and currency codes."""
    warehouse = Warehouse(spark, folder)
    holders_df = warehouse.read("shareholder_master")
    countries_df = (
        warehouse.read("ref_codes")
        .select("code_id", "country_code")
        .toDF("residency_country_id", "residency")
    )
    enriched_df = join_lookup(
        _with_currency(warehouse, holders_df),
        countries_df,
        ["residency_country_id"],
        "shareholder_id",
        key_rows=holders_df,
    )
    return enriched_df.select(
        "shareholder_id",
        "shareholder_name",
        "shareholder_type",
        "residency",
        "currency_code",
        "shareholder_status",
        "holder_reference_type",
        "communication_preference",
        "holder_category",
    )


def latest_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the append-only holdings table, keeping the latest row for each position."""
    holdings_df = Warehouse(spark, folder).read("holdings")
    position_key = ["company_id", "shareholder_id"]
    return deduplicate_by_key(
        holdings_df,
        position_key,
        struct("as_of_date", "holding_id"),
        superseded_rows=count("*") - 1,
    )


def earliest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 earliest ledger transactions with the holder name."""
    warehouse = Warehouse(spark, folder)
    sort_order = (asc_nulls_last("transaction_date"), asc("transaction_id"))
    earliest_df = warehouse.read(LEDGER).orderBy(*sort_order).limit(20)
    ranked_df = materialize(
        earliest_df.withColumn(
            "line_no", row_number().over(Window.orderBy(*sort_order))
        )
    ).rows
    holder_ids_df = ranked_df.select("shareholder_id").distinct()
    names_df = join_lookup(
        _holder_names(warehouse),
        holder_ids_df,
        ["shareholder_id"],
        "shareholder_id",
        "left_semi",
    )
    return ranked_df.join(names_df, "shareholder_id", "left").select(
        "line_no",
        "transaction_id",
        "source_transaction_id",
        "shareholder_name",
        "transaction_type",
        "units",
        "transaction_date",
        "transaction_description",
    )


def totals_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count ledger rows and sum signed units by transaction type."""
    aggregates = (
        count("*").alias("txn_count"),
        F.sum("units").cast(balances.TOTAL_TYPE).alias("total_units"),
    )
    return (
        Warehouse(spark, folder)
        .read(LEDGER)
        .groupBy("transaction_type")
        .agg(*aggregates)
    )


def unresolved_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and orphaned foreign keys in all production tables."""
    warehouse = Warehouse(spark, folder)
    child_dfs = {
        name: warehouse.read(name).select(*columns)
        for name, columns in FOREIGN_KEYS.items()
    }
    return find_unresolved_references(
        child_dfs,
        {column: warehouse.read(name) for column, name in REFERENCED_TABLES.items()},
    )


def stage_vs_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare exact staging and production row counts for every mapping."""
    warehouse = Warehouse(spark, folder)
    return mapping_counts(spark, Registry(warehouse).mappings(), warehouse.find)


def holdings_vs_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each issuer's migrated holdings with its shares outstanding."""
    warehouse = Warehouse(spark, folder)
    return balances.reconcile_holdings_to_issued(
        warehouse.read("company_master"), warehouse.read("holdings")
    )


def ledger_vs_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ledger with the holdings snapshot in total, per issuer and per position."""
    warehouse = Warehouse(spark, folder)
    return balances.reconcile_ledger_to_holdings(
        warehouse.read(LEDGER), warehouse.read("holdings")
    )


def extract_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the staged ledger, holdings snapshot and shares outstanding for each security."""
    extract_dfs = map(
        Warehouse(spark, folder).read,
        ("stg_companies", "stg_transactions", "stg_holdings"),
    )
    return balances.reconcile_extract_totals(*extract_dfs)


def split_adjusted_units(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust ledger units for stock splits, using the last delivered split per issuer and effective date."""
    warehouse = Warehouse(spark, folder)
    rules = {
        Rule.lookup(
            "company_id", "identifier", "company_master", "isin", "company_id"
        ): "bigint",
        Rule.direct("effective_date"): "date",
        Rule.direct("ratio", "stock_split_ratio"): "numeric",
    }
    staged_df = preview_rules(
        warehouse, "stg_corporate_actions", rules, row_filter="action_type = 'SPLIT'"
    )
    is_valid = (
        col("company_id").isNotNull()
        & col("effective_date").isNotNull()
        & (col("ratio") > 0)
    )
    valid_df = filter_without_pushdown(
        staged_df.select("row_no", "company_id", "effective_date", "ratio"), is_valid
    )
    splits_df = deduplicate_by_key(
        valid_df, ["company_id", "effective_date"], col("row_no")
    )
    return balances.adjust_for_splits(warehouse.read(LEDGER), splits_df)


def _with_currency(warehouse: Warehouse, master_df: DataFrame) -> DataFrame:
    currencies_df = warehouse.read("ref_codes").select(
        col("code_id").alias("currency_id"), "currency_code"
    )
    return join_lookup(master_df, currencies_df, ["currency_id"], master_df.columns[0])


def _holder_names(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("shareholder_master").select(
        "shareholder_id", "shareholder_name"
    )
