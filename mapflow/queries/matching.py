"""Queries that diagnose failed name and code lookups and suggest likely matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mapflow.frames import select_string_columns, union_with_labels
from mapflow.jobs.suggest import suggest_codes, suggest_column_roles
from mapflow.operators import lookup_health
from mapflow.operators.clusters import link_clusters
from mapflow.queries.register import EXTRACTS, LANDING_FILES, staged
from mapflow.share_register import HOLDER_TYPES
from mapflow.sources.warehouse import Warehouse

TRANSACTION_COLUMNS = (
    "txn_id",
    "identifier",
    "holder",
    "txn_type",
    "units",
    "txn_date",
    "description",
)

# For each lookup column: the master (table, column) to match against, and the extract that populates it.
_MASTERS = {
    "holder": ("shareholder_master", "shareholder_name"),
    "identifier": ("company_master", "isin"),
}
_PARENT_EXTRACTS = {
    "holder": ("stg_shareholders", "holder_name"),
    "identifier": ("stg_companies", "isin"),
}


def lookup_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate master or reference lookup columns for each staged column, based on value overlap."""
    warehouse = Warehouse(spark, folder)
    master_dfs = {
        name: select_string_columns(warehouse.read(name))
        for name in ("company_master", "shareholder_master", "ref_codes")
    }
    return lookup_health.find_lookup_candidates(
        {name: select_string_columns(staged(warehouse, name)) for name in EXTRACTS},
        master_dfs,
    )


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """List names and security codes with no master match, flagging those present in the parent extract."""
    warehouse = Warehouse(spark, folder)

    def find_column_misses(column: str) -> DataFrame:
        (master_table, match_column), (extract_table, extract_column) = (
            _MASTERS[column],
            _PARENT_EXTRACTS[column],
        )
        master_df = warehouse.read(master_table)
        child_tables = ("stg_transactions", "stg_holdings")
        unmatched_dfs = {
            name: lookup_health.find_unmatched_keys(
                warehouse.read(name), column, master_df, match_column
            )
            for name in child_tables
        }
        extract_keys_df = lookup_health.aggregate_by_lookup_key(
            warehouse.read(extract_table), extract_column, in_parent_extract=lit(True)
        )
        return (
            union_with_labels("table_name", unmatched_dfs)
            .join(extract_keys_df, "lookup_key", "left")
            .fillna({"in_parent_extract": False})
        )

    misses_df = union_with_labels(
        "column_name", {column: find_column_misses(column) for column in _MASTERS}
    )
    return misses_df.select(
        "table_name",
        "column_name",
        "lookup_key",
        "row_count",
        "first_row_no",
        "in_parent_extract",
    )


def lookup_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Report lookup keys that match multiple master rows, the row selected, and the transactions affected."""
    warehouse = Warehouse(spark, folder)
    transactions_df = warehouse.read("stg_transactions")
    ambiguous_dfs = {
        table: lookup_health.find_ambiguous_keys(
            warehouse.read(table), match_column, transactions_df, column
        )
        for column, (table, match_column) in _MASTERS.items()
    }
    return union_with_labels("lookup_table", ambiguous_dfs)


def lookup_miss_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a master name within edit distance 2, if any, for each unmatched holder name."""
    warehouse = Warehouse(spark, folder)
    transactions_df = warehouse.read("stg_transactions")
    master_df = warehouse.read("shareholder_master")
    return (
        lookup_health.suggest_matches(
            transactions_df, "holder", master_df, "shareholder_name"
        )
        .select(
            "lookup_key", "row_count", "suggested_id", "suggested_text", "edit_distance"
        )
        .withColumnsRenamed(
            {"suggested_id": "shareholder_id", "suggested_text": "suggested_name"}
        )
    )


def holder_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster staged holder rows that may be the same entity, linked by shared ids, names or reference numbers."""
    holders_df = Warehouse(spark, folder).read("stg_shareholders")
    clusters_df = link_clusters(
        holders_df,
        "row_no",
        ["holder_id", "holder_name", "holder_reference_number"],
        "holder_name",
    )
    return clusters_df.withColumnRenamed("cluster_values", "cluster_names")


def suggest_holder_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a type code from the name for holders whose type is blank or unmapped.

    Every fifth row with a known type is held out of training and also returned, to measure accuracy.
    """
    sandbox = Warehouse(spark, folder).sandbox()
    suggestions_df = suggest_codes(
        sandbox, "stg_shareholders", "holder_type", HOLDER_TYPES, "holder_name"
    )
    return suggestions_df.withColumnsRenamed(
        {"known": "known_type", "suggested": "suggested_type"}
    )


def suggest_renamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the role of each unrecognized column in the delivered transaction files from its values alone.

    Files from every fifth day are held out of training and also returned, to measure accuracy.
    """
    sandbox = Warehouse(spark, folder).sandbox()
    suggestions_df = suggest_column_roles(
        sandbox, sandbox.read(LANDING_FILES), "stg_transactions", TRANSACTION_COLUMNS
    )
    return suggestions_df.withColumnsRenamed(
        {"known": "known_role", "suggested": "suggested_role"}
    )
