"""Reconcile unit totals between the ledger, the holdings snapshot and the issuers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    count,
    count_if,
    desc_nulls_first,
    lit,
    product,
    when,
    zeroifnull,
)

from mapflow.frames import create_local_df, union_all, union_with_labels
from mapflow.functions import casts
from mapflow.functions.columns import col, alias_columns, null, explode_rows
from mapflow.functions.text import folded, trimmed
from mapflow.operators.ordering import running_window
from mapflow.operators.partitioning import SALT_COLUMN, HotKeys
from mapflow.status import pass_fail_status

TOTAL_TYPE = "decimal(38,4)"


def reconcile_holdings_to_issued(
    companies: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Compare each issuer's total holdings with its shares outstanding. A null on either side fails."""
    holding_totals = holdings.groupBy("company_id").agg(
        count("*").alias("holding_rows"), F.sum("units").alias("units")
    )
    variance = col("units") - col("shares_outstanding")
    return companies.join(holding_totals, "company_id", "left").select(
        "company_id",
        "company_name",
        "shares_outstanding",
        zeroifnull("holding_rows").alias("holding_rows"),
        col("units").cast(TOTAL_TYPE).alias("migrated_units"),
        variance.cast(TOTAL_TYPE).alias("variance"),
        pass_fail_status(variance == 0).alias("status"),
    )


def reconcile_ledger_to_holdings(ledger: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compare ledger and holdings unit totals per position, per company and overall.

    The input is shuffled once, by position, and the coarser totals are rolled up from the positions.
    Null ids form their own group; ``grain`` distinguishes them from nulls introduced by the rollup.
    """
    dfs_by_measure = {"transaction_units": ledger, "holdings_units": holdings}
    units = union_all(
        df.select("company_id", "shareholder_id", "units").withColumnRenamed(
            "units", name
        )
        for name, df in dfs_by_measure.items()
    )
    sums = alias_columns({name: zeroifnull(F.sum(name)) for name in dfs_by_measure})
    positions = units.groupBy("company_id", "shareholder_id").agg(*sums)
    grains = (
        {
            "grain": "company",
            "company_id": col("company_id"),
            "shareholder_id": null("bigint"),
        },
        {
            "grain": "total",
            "company_id": null("bigint"),
            "shareholder_id": null("bigint"),
        },
    )
    total_placeholder = create_local_df(
        ledger.sparkSession, [{"grain": "total"}], "grain string"
    )
    rolled_up = (
        union_all(
            [positions.select(explode_rows(grains), *dfs_by_measure), total_placeholder]
        )
        .groupBy("grain", "company_id", "shareholder_id")
        .agg(*sums)
    )
    totals = rolled_up.unionByName(positions.withColumn("grain", lit("position")))
    variance = col("transaction_units") - col("holdings_units")
    return totals.select(
        "grain",
        "company_id",
        "shareholder_id",
        *(col(name).cast(TOTAL_TYPE) for name in dfs_by_measure),
        variance.cast(TOTAL_TYPE).alias("variance"),
        pass_fail_status(variance == 0).alias("status"),
    )


def reconcile_extract_totals(
    companies: DataFrame, transactions: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Check before loading that the three staged extracts agree on each security's total units.

    Shares outstanding are used only if the security has exactly one issuer row.
    """

    def select_raw_units(
        df: DataFrame, security_column: str, units_column: str
    ) -> DataFrame:
        return df.select(
            folded(col(security_column)).alias("security_key"),
            trimmed(col(units_column)).alias("text"),
        )

    def units_for_extract(extract: str) -> Column:
        return when(col("extract") == extract, col("units"))

    extracts = {
        "issuer": select_raw_units(companies, "isin", "shares_outstanding"),
        "ledger": select_raw_units(transactions, "identifier", "units"),
        "snapshot": select_raw_units(holdings, "identifier", "units"),
    }
    is_issuer = col("extract") == "issuer"
    totals_match = (col("outstanding") == col("ledger_units")) & (
        col("ledger_units") == col("snapshot_units")
    )
    return (
        union_with_labels("extract", extracts)
        .withColumn("units", casts.number(col("text")).cast("decimal(29,8)"))
        .groupBy("security_key")
        .agg(
            when(count_if(is_issuer) == 1, F.max(units_for_extract("issuer")))
            .cast("decimal(38,8)")
            .alias("outstanding"),
            F.sum(units_for_extract("ledger")).alias("ledger_units"),
            F.sum(units_for_extract("snapshot")).alias("snapshot_units"),
            count_if(
                ~is_issuer & col("text").isNotNull() & col("units").isNull()
            ).alias("invalid_cells"),
        )
        .filter("security_key IS NOT NULL")
        .withColumn("status", pass_fail_status(totals_match))
    )


def adjust_for_splits(ledger: DataFrame, splits: DataFrame) -> DataFrame:
    """Adjust each transaction's units for its company's subsequent stock splits.

    ``splits`` has one ``ratio`` per ``company_id`` and ``effective_date``. To avoid joining every
    transaction to every later split, both are unioned into one timeline per company and a running
    product is computed in descending date order. Skewed companies are salted, with their splits
    replicated to every salt bucket.
    """
    hot_keys = HotKeys.measure(ledger, ["company_id"])
    transactions = ledger.select(
        "company_id", col("transaction_date").alias("day"), "transaction_id", "units"
    )
    split_events = splits.select(
        "company_id", col("effective_date").alias("day"), col("ratio").cast("double")
    )
    timeline = union_all(
        [
            hot_keys.into_one_slice(transactions, "transaction_id"),
            hot_keys.into_every_slice(split_events),
        ]
    )

    # Nulls sort first so that same-day splits don't apply and undated transactions stay unadjusted.
    later_splits_window = running_window(
        ["company_id", SALT_COLUMN], [desc_nulls_first("day"), asc_nulls_first("ratio")]
    )
    factors = {
        "splits_applied": count("ratio").over(later_splits_window).cast("int"),
        "split_factor": coalesce(product("ratio").over(later_splits_window), lit(1.0)),
    }
    adjusted_units = col("units").cast("double") * col("split_factor")
    transactions_with_factors = timeline.withColumns(factors).filter("ratio IS NULL")
    return transactions_with_factors.select(
        "transaction_id", *factors, adjusted_units.alias("adjusted_units")
    )
