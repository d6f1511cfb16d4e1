"""Append-only audit logs for ingestions, runs and validations, including failed ones."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from mapflow.frames import as_schema, create_empty_df
from mapflow.functions.columns import col
from mapflow.operators.ordering import deduplicate_by_key
from mapflow.operators.partitioning import compact_partitions
from mapflow.sources.storage import unique_name
from mapflow.sources.tables import Mark, Table
from mapflow.sources.warehouse import Area, Warehouse
from mapflow.status import FAIL


def now() -> datetime:
    return datetime.now(UTC)


def new_run_id() -> str:
    """Generate a run id that sorts by start time."""
    return f"{now():%Y%m%dT%H%M%S%f}-{unique_name()[:8]}"


@dataclass(frozen=True)
class Log:
    name: str
    schema: str

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(Area.LOGS, self.name)

    def read(self, warehouse: Warehouse) -> DataFrame:
        snapshot = self.table(warehouse).snapshot()
        return (
            snapshot.read(warehouse.spark)
            if snapshot
            else create_empty_df(warehouse.spark, self.schema)
        )

    def newest_first(self, warehouse: Warehouse) -> DataFrame:
        return self.read(warehouse).orderBy("run_id", ascending=False)

    def record(
        self, warehouse: Warehouse, mark: Mark | None = None, **fields: Any
    ) -> None:
        """Append one record. Omitted fields are null."""
        table = self.table(warehouse)
        table.publish(table.prepare_records([fields], self.schema), mark=mark)
        table.compact()

    def record_each(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        mark: Mark | None = None,
        **fields: Any,
    ) -> None:
        """Append one record per row. Columns or literals in ``fields`` override row values; missing fields are null."""
        values = {name: col(name) for name in rows.columns} | fields
        columns = (
            lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in as_schema(self.schema)
        )
        self.table(warehouse).append(compact_partitions(rows.select(*columns)), mark)


INGESTION_LOG = Log(
    "ingestion_log",
    """run_id string, source_file string, modified_at timestamp_ntz, stage_name string, was_converted boolean,
    status string, column_count int, expected_rows bigint, loaded_rows bigint, raw_headers array<string>,
    column_names array<string>, loaded_at timestamp""",
)
RUN_LOG = Log(
    "run_log",
    """run_id string, job string, mapping_name string, source string, status string, source_rows bigint,
    inserted_rows bigint, failed_rows bigint, lookup_failures bigint, target_rows bigint, message string,
    started_at timestamp, finished_at timestamp""",
)
VALIDATION_LOG = Log(
    "validation_log",
    """run_id string, mapping_name string, source_table string, target_table string, row_filter string,
    target_filter string, validation_key array<string>, status string, source_rows bigint, target_rows bigint,
    matched_rows bigint, missing_rows bigint, orphan_rows bigint, duplicate_keys bigint,
    mismatched_values bigint, derivation_errors bigint, aggregates_run bigint, aggregates_failed bigint,
    evidence_path string, started_at timestamp, finished_at timestamp""",
)
SUGGESTION_LOG = Log(
    "suggestion_log",
    "run_id string, subject string, held_out bigint, accuracy double, finished_at timestamp",
)
LOGS = (INGESTION_LOG, RUN_LOG, VALIDATION_LOG, SUGGESTION_LOG)


def get_latest_per_mapping(log_df: DataFrame) -> DataFrame:
    """Return the latest run or validation log record for each mapping, with total and failed attempt counts."""
    failure_count = count_if(col("status") == FAIL)
    return deduplicate_by_key(
        log_df,
        ["mapping_name"],
        col("run_id"),
        attempts=count("*"),
        failed_attempts=failure_count,
    )
