"""Feeds that ingest data into staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, current_timestamp, zeroifnull

from mapflow.frames import get_string_columns, union_all
from mapflow.functions.columns import col, cols, alias_columns
from mapflow.functions.text import is_filled
from mapflow.jobs.ingest import ingest_csv_files
from mapflow.plans.mapping import ROW_NO
from mapflow.plans.preflight import require_columns
from mapflow.sources.landing import find_skipped_files, stream_landing_folder
from mapflow.sources.storage import read_parquet
from mapflow.sources.tables import Mark
from mapflow.sources.warehouse import Area, Warehouse
from mapflow.streaming.feeds import Feed, KeyedTable, read_parquet_stream


def folder_feed(
    warehouse: Warehouse, folder: str, stage_tables: Mapping[str, str] | None = None
) -> Feed:
    """Build an :func:`ingestion_feed` for a landing folder.

    Spark's file source skips empty and hidden files. Each poll appends any newly skipped files to a
    table, which the stream reads as a second source.
    """
    spark = warehouse.spark
    skipped_path = warehouse.path("overlooked_files")
    schema = find_skipped_files(spark, folder, stage_tables).schema
    warehouse.fs.make_folder(skipped_path)

    def poll() -> None:
        new_files_df = find_skipped_files(
            spark, folder, stage_tables, known=read_parquet(spark, schema, skipped_path)
        )
        if not new_files_df.isEmpty():
            new_files_df.write.parquet(skipped_path, mode="append")

    files_df = union_all(
        [
            stream_landing_folder(spark, folder, stage_tables),
            read_parquet_stream(spark, skipped_path, schema),
        ]
    )
    return replace(ingestion_feed(warehouse, files_df), poll=poll)


def ingestion_feed(warehouse: Warehouse, files_df: DataFrame) -> Feed:
    """Stage and log each incoming CSV file once. The result holds ingestion metrics by staging table and day."""
    metrics = {
        "files_loaded": count_if(col("reason").isNull()),
        "files_rejected": count("reason"),
        "files_warned": count_if(col("status") == "WARNING"),
        "rows_loaded": zeroifnull(F.sum("loaded_rows")),
    }
    table = warehouse.table(Area.LOGS, "daily_ingestion")
    sink = KeyedTable.combining(
        table, ["stage_table", "landing_date"], dict.fromkeys(metrics, F.sum)
    )

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        report_df = ingest_csv_files(warehouse, batch_df, mark).files
        daily_groups = report_df.groupBy(
            "stage_table", col("modified_at").cast("date").alias("landing_date")
        )
        sink.merge(daily_groups.agg(*alias_columns(metrics)), mark)

    return Feed(warehouse, "ingestion", files_df, process_batch, table, table.read)


def deduplication_feed(
    warehouse: Warehouse, stream_df: DataFrame, id_column: str, table_name: str
) -> Feed:
    """Append rows to a staging table, deduplicating across the stream's entire history.

    Rows are duplicates if all their string columns match; rows with a blank ID are never deduplicated.
    An aggregation is used instead of ``dropDuplicates`` because partial aggregation collapses heavily
    duplicated rows before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    require_columns("the stream", [ROW_NO, id_column], stream_df.columns)
    table = warehouse.table(Area.STAGING, table_name)
    string_cols = cols(get_string_columns(stream_df))
    has_id = is_filled(col(id_column))
    distinct_df = (
        stream_df.filter(has_id)
        .withColumn("_batch_time", current_timestamp())
        .groupBy(*string_cols)
        .agg(
            F.min(ROW_NO).alias(ROW_NO),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
    )
    first_seen_df = distinct_df.filter("_is_new").select(ROW_NO, *string_cols)
    blank_id_df = stream_df.filter(~has_id).select(ROW_NO, *string_cols)

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        table.publish(table.prepare(batch_df), mark=mark)
        table.compact()

    name = f"first deliveries to {table_name}"
    deduplicated_df = first_seen_df.unionByName(blank_id_df)
    return Feed(
        warehouse,
        name,
        deduplicated_df,
        process_batch,
        table,
        table.read,
        "update",
        has_large_state=True,
    )
