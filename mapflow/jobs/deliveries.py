"""Load delivered files directly into a target table and report an outcome per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, count, size, struct, when, zeroifnull

from mapflow.errors import raise_if_problems
from mapflow.frames import get_string_columns
from mapflow.functions.columns import col, alias_columns, text_array
from mapflow.jobs.ingest import ingest_csv_files
from mapflow.jobs.logs import RUN_LOG, now
from mapflow.jobs.runs import get_target_stats, quarantine_table
from mapflow.operators.ordering import number_by_sort
from mapflow.operators.partitioning import compact_partitions, join_lookup
from mapflow.operators.rules import FAILURE_COLUMNS, is_failed
from mapflow.plans.binding import Plan, bind
from mapflow.plans.mapping import ROW_NO, Mapping
from mapflow.plans.preflight import find_rule_problems
from mapflow.session import run_concurrently
from mapflow.sources.landing import cell_by_name
from mapflow.sources.scratch import materialize
from mapflow.sources.warehouse import STAGING_AREAS, Warehouse
from mapflow.status import FAIL, PASS


def load_deliveries(
    warehouse: Warehouse, files: DataFrame, mapping: Mapping
) -> DataFrame:
    """Ingest the CSV files for a mapping's source table and load each file atomically.

    Columns are resolved by name, so column order and extra columns are ignored. All files are mapped in one
    pass and published in one commit. Ids are assigned by modification time, path and record order.

    Returns one row per file. Its ``outcome`` is BAD_FILE (rejected at ingestion), BAD_SCHEMA (a column
    required by the rules is missing), FAIL or PASS. Each row also has row counts, ``first_id``, and a
    ``total_<column>`` sum over the inserted rows for each copied numeric column.
    """
    started_at = now()
    raise_if_problems(
        f"mapping {mapping.name!r}", find_rule_problems(mapping, mapping.needed_columns)
    )
    ingestion = ingest_csv_files(
        warehouse, files.filter(col("stage_table") == mapping.source_table)
    )

    # Use a composite key that orders records across all files in place of a row number.
    staged_df = ingestion.records.filter(_has_required_columns(mapping)).select(
        struct("modified_at", "file_path", "record_no").alias(ROW_NO),
        *alias_columns(
            {name: cell_by_name(name) for name in _source_columns(warehouse, mapping)}
        ),
    )
    plan = bind(warehouse, mapping, staged=staged_df)
    tasks = (lambda: materialize(plan.assessed()).rows, lambda: get_target_stats(plan))
    assessed_df, target_stats = run_concurrently(warehouse.spark, tasks)
    outcomes_df = materialize(
        _assign_id_ranges(
            _compute_file_outcomes(ingestion.files, assessed_df, mapping),
            target_stats.highest_id,
        )
    ).rows

    failures_df = assessed_df.filter(is_failed()).select(
        "row_no.file_path", "row_no.record_no", *FAILURE_COLUMNS
    )
    tasks = (
        lambda: plan.target_table.prepare(
            _build_insert_rows(plan, assessed_df, outcomes_df)
        ),
        lambda: quarantine_table(warehouse, mapping.name, "delivered_records").replace(
            compact_partitions(failures_df)
        ),
    )
    plan.publish(run_concurrently(warehouse.spark, tasks)[0])
    RUN_LOG.record_each(
        warehouse,
        outcomes_df.filter(col("outcome").isin(PASS, FAIL)),
        run_id=ingestion.run_id,
        job="deliveries",
        mapping_name=mapping.name,
        source=col("file_path"),
        status=col("outcome"),
        started_at=started_at,
        finished_at=now(),
    )
    return outcomes_df


def _has_required_columns(mapping: Mapping) -> Column:
    return size(array_except(text_array(mapping.needed_columns), "column_names")) == 0


def _source_columns(warehouse: Warehouse, mapping: Mapping) -> list[str]:
    """Return the columns the rules require, plus any other staging columns that a row filter could reference."""
    staging_df = (
        warehouse.find(mapping.source_table, STAGING_AREAS)
        if mapping.row_filter
        else None
    )
    return list(
        dict.fromkeys(
            [
                *mapping.needed_columns,
                *(() if staging_df is None else get_string_columns(staging_df)),
            ]
        )
    )


def _compute_file_outcomes(
    report_df: DataFrame, assessed_df: DataFrame, mapping: Mapping
) -> DataFrame:
    """Compute the outcome, row counts and measure totals for each file."""
    totals = {f"total_{name}": F.sum(col(name)) for name in mapping.measures}
    counts = {"source_rows": count("*"), "failed_rows": count("error_kind")}
    file_stats_df = assessed_df.groupBy("row_no.file_path").agg(
        *alias_columns(counts | totals)
    )
    outcome = (
        when(col("reason").isNotNull(), "BAD_FILE")
        .when(~_has_required_columns(mapping), "BAD_SCHEMA")
        .when(col("failed_rows") > 0, FAIL)
        .otherwise(PASS)
    )

    def null_unless_mapped(name: str) -> Column:
        return when(col("outcome").isin(PASS, FAIL), zeroifnull(col(name)))

    def zero_unless_inserted(name: str) -> Column:
        return zeroifnull(when(col("outcome") == PASS, col(name)))

    metrics = {name: null_unless_mapped(name) for name in counts}
    metrics |= {
        "inserted_rows": zero_unless_inserted("source_rows"),
        **{name: zero_unless_inserted(name) for name in totals},
    }
    outcomes_df = report_df.join(file_stats_df, "file_path", "left").withColumn(
        "outcome", outcome
    )
    return outcomes_df.select(
        "file_path", "modified_at", "outcome", *alias_columns(metrics)
    )


def _assign_id_ranges(outcomes_df: DataFrame, max_id: int) -> DataFrame:
    """Assign each file that inserts rows its own id range, starting at ``first_id``."""
    sort_keys = [col("modified_at"), col("file_path")]
    cumulative_df = number_by_sort(
        materialize(outcomes_df).rows,
        sort_keys,
        "through",
        within=["outcome"],
        weight="inserted_rows",
    )
    first_id = when(
        col("inserted_rows") > 0, col("through") - col("inserted_rows") + (max_id + 1)
    )
    return cumulative_df.withColumn("first_id", first_id).drop("through")


def _build_insert_rows(
    plan: Plan, assessed_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    first_ids_df = (
        outcomes_df.filter("first_id IS NOT NULL")
        .select("file_path", "first_id")
        .toDF("_file", "_first_id")
    )
    records_df = assessed_df.withColumns(
        {"_file": F.col("row_no.file_path"), "_place": F.col("row_no.record_no")}
    )
    insert_df = join_lookup(records_df, first_ids_df, ["_file"], "_place", "inner")
    if plan.mapping.identity is None:
        return plan.as_target(insert_df)
    if plan.mapping.row_filter:
        insert_df = number_by_sort(
            insert_df, [col("_place")], "_place", within=["_file"]
        )
    return plan.as_target(
        insert_df.withColumn(
            plan.mapping.identity, col("_first_id") + col("_place") - 1
        )
    )
