"""Profiles of the staged extracts and production tables, for choosing rules and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapflow.frames import create_local_df, select_string_columns, union_with_labels
from mapflow.functions.columns import col
from mapflow.operators import keys, profiling
from mapflow.operators.partitioning import repartition_if_small
from mapflow.queries.register import EXTRACTS, MEASURES, PRODUCTION_TABLES, staged
from mapflow.share_register import LEDGER
from mapflow.sources.warehouse import Warehouse

CODED_HOLDER_COLUMNS = (
    "holder_type",
    "residency_country",
    "currency",
    "holder_status",
    "drp_flag",
    "communication_preference",
    "holder_category",
)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each staged column: blanks, distinct values, range, length and castable types."""
    warehouse = Warehouse(spark, folder)
    return profiling.profile_text(
        {name: select_string_columns(staged(warehouse, name)) for name in EXTRACTS}
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each staged column's cardinality, as a cheap way to distinguish codes from keys."""
    warehouse = Warehouse(spark, folder)
    return profiling.estimate_distinct(
        {name: select_string_columns(warehouse.read(name)) for name in EXTRACTS}
    )


def value_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw values in the coded holder columns, so value maps can be built from real data."""
    return profiling.value_frequencies(
        Warehouse(spark, folder).read("stg_shareholders").select(*CODED_HOLDER_COLUMNS)
    )


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 40 distinct values of each staged transaction column, indicating any truncation."""
    return profiling.first_distinct_values(
        select_string_columns(Warehouse(spark, folder).read("stg_transactions")),
        limit=40,
    )


def approx_units_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of units in staging and production, to catch scale or sign errors."""
    warehouse = Warehouse(spark, folder)
    tables = ("stg_transactions", "stg_holdings", LEDGER, "holdings")
    quantile_dfs = {
        name: profiling.estimate_quantiles(warehouse.read(name), "units", PERCENTILES)
        for name in tables
    }
    return union_with_labels("table_name", quantile_dfs).select(
        "table_name", "pct", "value_count", col("approx_value").alias("approx_units")
    )


def approx_hot_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hot holder and security keys (1% or more of transactions), where a wrong lookup has most impact."""
    lookup_keys_df = (
        Warehouse(spark, folder).read("stg_transactions").select("holder", "identifier")
    )
    return profiling.estimate_hot_values(lookup_keys_df, share=0.01).withColumnRenamed(
        "value", "lookup_key"
    )


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the columns of each production table as business key candidates."""
    warehouse = Warehouse(spark, folder)
    return keys.profile_keys(
        {name: _drop_id_column(warehouse.read(name)) for name in PRODUCTION_TABLES},
        MEASURES,
    )


def minimal_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimal column combinations that are at least 98% unique across the ledger's distinct rows."""
    candidate_keys = (
        {
            **key._asdict(),
            "key_columns": " + ".join(key.columns),
            "key_size": len(key.columns),
            "has_measure": any(name in MEASURES for name in key.columns),
        }
        for key in keys.minimal_keys(
            _drop_id_column(Warehouse(spark, folder).read(LEDGER))
        )
    )
    return create_local_df(
        spark,
        candidate_keys,
        "key_columns string, key_size int, distinct_keys bigint, distinct_rows bigint, has_measure boolean",
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate source ids in the ledger, distinguishing repeated loads from conflicting records."""
    duplicates_df = keys.repeated_keys(
        Warehouse(spark, folder).read(LEDGER),
        ["source_transaction_id"],
        "transaction_id",
        "units",
    )
    return duplicates_df.withColumn(
        "surplus_units", col("surplus").cast("decimal(38,4)")
    ).drop("surplus")


def _drop_id_column(table: DataFrame) -> DataFrame:
    return repartition_if_small(table, table.columns[0]).drop(table.columns[0])
