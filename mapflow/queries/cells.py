"""Preview row-level results of individual casts and rules on staged columns before adding them to a mapping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import day, length, month, when, zeroifnull

from mapflow.functions import casts
from mapflow.functions.columns import col, alias_columns
from mapflow.functions.text import is_filled, trimmed
from mapflow.operators.ordering import number_by_id
from mapflow.operators.rules import raw_column, is_unmatched
from mapflow.plans.binding import preview_rules
from mapflow.plans.mapping import Rule
from mapflow.plans.preflight import filter_rows
from mapflow.queries.register import staged
from mapflow.sources.warehouse import Warehouse

UNITS_TYPE = "decimal(20,4)"


def cast_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cast transaction descriptions to trimmed text and count the characters removed from each."""
    transactions_df = staged(Warehouse(spark, folder), "stg_transactions")
    return transactions_df.withColumn("as_text", trimmed(col("description"))).select(
        "row_no",
        when(col("as_text").isNull(), "blank").otherwise("ok").alias("outcome"),
        "as_text",
        (zeroifnull(length("description")) - zeroifnull(length("as_text"))).alias(
            "trimmed_chars"
        ),
    )


def cast_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Cast transaction units to integer, decimal and double, distinguishing blank from invalid values."""
    value = col("value")
    is_integral = casts.is_integral(value)
    return _read_and_cast(spark, folder, "units", casts.number).select(
        "row_no",
        _cast_outcome(when(is_integral, "whole").otherwise("fraction")),
        when(is_integral, value.try_cast("int")).alias("as_integer"),
        value.try_cast(UNITS_TYPE).alias("as_numeric"),
        value.cast("double").alias("as_double"),
    )


def cast_booleans(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the yes/no variants in the shareholder flag columns to booleans."""
    flags = {
        name: trimmed(col(name)) for name in ("drp_flag", "initial_allocation_flag")
    }
    return (
        Warehouse(spark, folder)
        .read("stg_shareholders")
        .select("row_no", *alias_columns(flags))
        .unpivot("row_no", list(flags), "column_name", "text")
        .withColumn("value", casts.boolean(col("text")))
        .select("row_no", "column_name", col("value").alias("flag"), _cast_outcome())
    )


def cast_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse trade dates, reporting the matched format and flagging ambiguous day/month order."""
    text, parsed_date = col("text"), col("value")
    matches_both_formats = casts.matches_format(text, "d/m/Y") & casts.matches_format(
        text, "m/d/Y"
    )
    return _read_and_cast(spark, folder, "txn_date", casts.date).select(
        "row_no",
        _cast_outcome(),
        parsed_date.alias("parsed_date"),
        when(parsed_date.isNotNull(), casts.date_format_index(text)).alias("format_no"),
        (
            parsed_date.isNotNull()
            & matches_both_formats
            & (day(parsed_date) != month(parsed_date))
        ).alias("is_ambiguous"),
    )


def cast_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Cast trade dates to timestamps."""
    timestamps_df = _read_and_cast(spark, folder, "txn_date", casts.timestamp)
    return timestamps_df.select(
        "row_no", _cast_outcome(), col("value").alias("parsed_at")
    )


def value_map_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Map communication preferences with and without a fallback. Values mapped to null neither fail nor fall back."""
    pairs = [("Email", "E"), (" POST ", "P"), ("none", None)]
    strict_rule = Rule.translate("strict_value", "communication_preference", pairs)
    fallback_rule = Rule.translate(
        "fallback_value", "communication_preference", pairs
    ).with_fallback("P")
    return preview_rules(
        Warehouse(spark, folder),
        "stg_shareholders",
        {strict_rule: "text", fallback_rule: "text"},
    ).select(
        "row_no",
        _match_outcome(strict_rule, "mapped", "unmapped"),
        "strict_value",
        "fallback_value",
        when(is_unmatched(strict_rule), raw_column(strict_rule)).alias(
            "rejected_value"
        ),
    )


def lookup_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each transaction's holder in the shareholder master, using defaults for unmatched names."""
    holder_rule, preference_rule = (
        Rule.lookup(
            column, "holder", "shareholder_master", "shareholder_name", column
        ).with_fallback(default)
        for column, default in (
            ("shareholder_id", "-1"),
            ("communication_preference", "P"),
        )
    )
    resolved_df = preview_rules(
        Warehouse(spark, folder),
        "stg_transactions",
        {holder_rule: "bigint", preference_rule: "text"},
    )
    return resolved_df.select(
        "row_no",
        _match_outcome(holder_rule, "hit", "fallback"),
        col("shareholder_id").cast("bigint"),
        "communication_preference",
    )


def lookup_typed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Look up dates, numbers and timestamps for each holding and cast them to different target types."""

    def make_issuer_lookup(target: str, return_column: str) -> Rule:
        return Rule.lookup(
            target, "identifier", "company_master", "isin", return_column
        )

    rules = {
        make_issuer_lookup("listed_text", "listing_date"): "text",
        make_issuer_lookup("listed_at", "listing_date"): "timestamp",
        make_issuer_lookup("outstanding_text", "shares_outstanding"): "text",
        make_issuer_lookup("outstanding_count", "shares_outstanding"): "bigint",
        Rule.lookup(
            "last_delivery", "holder", "staging.stg_transactions", "holder", "landed_at"
        ): "date",
    }
    return preview_rules(Warehouse(spark, folder), "stg_holdings", rules).select(
        "row_no",
        "listed_text",
        "listed_at",
        "outstanding_text",
        col("outstanding_count").try_cast("bigint"),
        "last_delivery",
    )


def expression_template(spark: SparkSession, folder: str) -> DataFrame:
    """Build references, memos and amounts from transaction columns using string templates."""
    rules = {
        Rule.expression(
            "trade_ref", "{txn_type}:{txn_id}/{identifier} {as sent}"
        ): "text",
        Rule.expression("memo", "{description} {txn_type}"): "text",
        Rule.expression("cents", "{units}e2"): "numeric(20,4)",
    }
    unit_cents = col("cents").try_cast(UNITS_TYPE)
    return preview_rules(Warehouse(spark, folder), "stg_transactions", rules).select(
        "row_no",
        "trade_ref",
        "memo",
        unit_cents.alias("unit_cents"),
        unit_cents.isNull().alias("cents_failed"),
    )


def filtered_row_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return disposals that have a description, with the post-filter row number used in reports."""
    transactions_df = Warehouse(spark, folder).read("stg_transactions")
    filtered_df = filter_rows(
        transactions_df, "txn_type IN ('SELL', 'XFER_OUT') AND description <> ''"
    )
    return number_by_id(filtered_df, "row_no", "scan_position").select(
        "row_no", "scan_position", "txn_id", "units"
    )


def _read_and_cast(
    spark: SparkSession, folder: str, column: str, cast: Callable[[Column], Column]
) -> DataFrame:
    """Read a staged transaction column and return its trimmed ``text`` and cast ``value``."""
    trimmed_df = staged(Warehouse(spark, folder), "stg_transactions").select(
        "row_no", trimmed(col(column)).alias("text")
    )
    return trimmed_df.withColumn("value", cast(col("text")))


def _cast_outcome(success_label: Column | str = "ok") -> Column:
    outcome = (
        when(col("text").isNull(), "blank")
        .when(col("value").isNull(), "invalid")
        .otherwise(success_label)
    )
    return outcome.alias("outcome")


def _match_outcome(rule: Rule, matched_label: str, unmatched_label: str) -> Column:
    outcome = (
        when(is_unmatched(rule), unmatched_label)
        .when(is_filled(raw_column(rule)), matched_label)
        .otherwise("blank")
    )
    return outcome.alias("outcome")
