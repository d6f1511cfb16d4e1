"""Feeds that maintain control totals. They use no watermark because a migration must not drop late-arriving rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, when, zeroifnull

from mapflow.frames import union_with_labels
from mapflow.functions import casts
from mapflow.functions.columns import col
from mapflow.functions.text import trimmed
from mapflow.sources.warehouse import Area, Warehouse
from mapflow.streaming.feeds import Feed, aggregate_feed


def daily_totals_feed(
    warehouse: Warehouse, transactions_df: DataFrame, late_after_days: int = 2
) -> Feed:
    """Maintain row counts and unit totals of staged transactions by trade date, updating past days as rows arrive.

    Rows without a valid date are grouped under null. Units that don't cast to the ledger's type count as ``bad_units``.
    """
    totals_df = (
        transactions_df.select(
            "landed_at",
            trimmed(col("txn_date")).alias("day"),
            trimmed(col("units")).alias("text"),
        )
        .withColumn("trade_date", casts.date(col("day")))
        .withColumn("units", casts.number(col("text")).try_cast("decimal(20,4)"))
        .groupBy("trade_date")
        .agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum("units")).cast("decimal(38,4)").alias("total_units"),
            (count("text") - count("units")).alias("bad_units"),
            count_if(datediff("landed_at", "trade_date") > late_after_days).alias(
                "late_rows"
            ),
        )
    )
    table = warehouse.table(Area.EVIDENCE, "daily_totals")
    return aggregate_feed(warehouse, table, "daily totals", totals_df, ["trade_date"])


def open_differences_feed(
    warehouse: Warehouse,
    staged: DataFrame,
    staged_key: str,
    loaded: DataFrame,
    loaded_key: str,
) -> Feed:
    """Reconcile a staged stream with a loaded stream, maintaining a table of keys whose row counts differ.

    A key is ``missing`` while the target has fewer rows, an ``orphan`` if it was never staged, and a
    ``duplicate`` if the target has more. It is deleted from the table once its counts match. The counts
    remain in the state store, since a later row can cause a new mismatch.
    """
    key_dfs = {
        True: staged.select(trimmed(col(staged_key)).alias("key")),
        False: loaded.select(col(loaded_key).alias("key")),
    }
    mismatch_type = (
        when(col("loaded_rows") < col("staged_rows"), "missing")
        .when(col("staged_rows") == 0, "orphan")
        .when(col("loaded_rows") > col("staged_rows"), "duplicate")
    )
    differences_df = (
        union_with_labels("is_staged", key_dfs)
        .groupBy("key")
        .agg(
            count_if("is_staged").alias("staged_rows"),
            count_if(~col("is_staged")).alias("loaded_rows"),
        )
        .withColumn("state", mismatch_type)
    )
    table = warehouse.table(Area.EVIDENCE, "open_differences", loaded_key)
    feed = aggregate_feed(
        warehouse,
        table,
        f"differences in {loaded_key}",
        differences_df,
        ["key"],
        "state IS NOT NULL",
    )
    return replace(feed, has_large_state=True)
