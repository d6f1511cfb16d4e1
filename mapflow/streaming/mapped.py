"""Feeds that apply a mapping to a stream.

The mapping is validated before the stream starts. Each micro-batch then goes through the same operators
as a batch load, using the latest version of the lookup tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from mapflow.frames import union_with_labels
from mapflow.functions.columns import col, cols, alias_columns
from mapflow.jobs.merge import has_complete_key, get_valid_keyed_rows
from mapflow.jobs.runs import LINEAGE_FIELDS, Run, quarantine_table
from mapflow.operators.diagnostics import unmatched_codes
from mapflow.operators.ordering import deduplicate_by_key
from mapflow.operators.rules import is_failed
from mapflow.plans.binding import bind
from mapflow.plans.mapping import ROW_NO, Mapping
from mapflow.plans.preflight import require_columns
from mapflow.session import run_concurrently
from mapflow.sources.tables import Mark
from mapflow.sources.warehouse import LOADED_AREAS, Area, Warehouse
from mapflow.status import FAIL, PASS, pass_fail_status
from mapflow.streaming.feeds import Feed, KeyedTable


def load_feed(
    warehouse: Warehouse, mapping: Mapping | str, stream_df: DataFrame
) -> Feed:
    """Append valid rows to the target and invalid rows to a quarantine table.

    Invalid rows do not block valid ones. The result lists both, with each row's ``destination``.
    """
    plan = bind(warehouse, mapping, staged=stream_df)
    mapping, target = plan.mapping, plan.target_table
    quarantine = quarantine_table(warehouse, mapping.name, "streamed")

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        if target.has(mark):
            return
        run = Run.begin("stream", bind(warehouse, mapping, staged=batch_df))
        part, _ = run_concurrently(
            warehouse.spark,
            (run.prepare_good_rows, lambda: quarantine.append(run.failures(), mark)),
        )
        run.log(
            FAIL if run.failed_rows else PASS,
            f"batch {mark.step}",
            run.good_rows,
            mark=mark,
        )
        # Commit to the target last, so that a replayed batch is validated against the same target state.
        run.plan.publish(part, mark=mark, extent=run.extent_with_good_rows)
        target.compact(hidden=LINEAGE_FIELDS)

    def read_result() -> DataFrame:
        value_cols = cols(column.column_name for column in mapping.value_columns)
        error_cols = ["error_column", "error_kind"]
        loaded_df = (target.snapshot() or plan.target_snapshot).read(
            warehouse.spark, LINEAGE_FIELDS
        )
        outputs = {
            "target": loaded_df.filter(col(ROW_NO).isNotNull()).select(
                ROW_NO, *value_cols
            ),
            "quarantine": quarantine.read().select(ROW_NO, *error_cols),
        }
        return union_with_labels("destination", outputs).select(
            ROW_NO, "destination", *value_cols, *error_cols
        )

    return Feed(
        warehouse,
        f"load {mapping.name}",
        stream_df,
        process_batch,
        quarantine,
        read_result,
    )


def delivery_status_feed(
    warehouse: Warehouse,
    mapping: Mapping | str,
    stream_df: DataFrame,
    delivery_column: str,
    landed_column: str,
) -> Feed:
    """Maintain an all-or-nothing status for each value of ``delivery_column``, even if its rows span batches."""
    mapping = bind(warehouse, mapping, staged=stream_df).mapping
    require_columns("the stream", [delivery_column, landed_column], stream_df.columns)
    metrics = {
        landed_column: (F.max, col(landed_column)),
        "source_rows": (F.sum, lit(1)),
        "failed_rows": (F.sum, is_failed().cast("int")),
        "first_failed_row": (F.min, when(is_failed(), col(ROW_NO))),
    }
    table = warehouse.table(Area.LOGS, "delivery_verdicts", mapping.name)
    sink = KeyedTable.combining(
        table,
        [delivery_column],
        {name: agg_func for name, (agg_func, _) in metrics.items()},
    )

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        validated_df = bind(warehouse, mapping, staged=batch_df).assessed(
            delivery_column, landed_column
        )
        metric_cols = alias_columns(
            {name: value for name, (_, value) in metrics.items()}
        )
        sink.merge(
            sink.fold(validated_df.select(col(delivery_column), *metric_cols)), mark
        )

    def read_result() -> DataFrame:
        is_valid = col("failed_rows") == 0
        releasable_rows = when(is_valid, col("source_rows")).otherwise(0)
        return table.read().withColumns(
            {"releasable_rows": releasable_rows, "status": pass_fail_status(is_valid)}
        )

    return Feed(
        warehouse,
        f"verdicts of {mapping.name}",
        stream_df,
        process_batch,
        table,
        read_result,
    )


def current_state_feed(
    warehouse: Warehouse, mapping: Mapping | str, stream_df: DataFrame, as_of: str
) -> Feed:
    """Maintain ``<target>_current``: the latest valid row per key by ``as_of``, with a ``rows_seen`` count.

    Ties are broken by the highest ``row_no``, so a late-arriving older row never overwrites a newer one.
    Invalid rows and rows with an incomplete key are quarantined.
    """
    mapping = bind(warehouse, mapping, staged=stream_df, keyed=True).mapping
    require_columns(f"mapping {mapping.name!r}", [as_of], mapping.mapped_columns)
    quarantine = quarantine_table(warehouse, mapping.name, "current_state")

    def get_latest_records(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            df, mapping.key, struct(col(as_of), ROW_NO), rows_seen=F.sum("rows_seen")
        )

    sink = KeyedTable(
        warehouse.locate(f"{mapping.target_table}_current", LOADED_AREAS),
        mapping.key,
        get_latest_records,
    )

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        run = Run.begin("stream", bind(warehouse, mapping, staged=batch_df))
        valid_df = get_valid_keyed_rows(run).withColumn("rows_seen", lit(1))
        write_tasks = (
            lambda: sink.merge(get_latest_records(valid_df), mark),
            lambda: quarantine.append(run.failures(has_complete_key(mapping)), mark),
        )
        run_concurrently(warehouse.spark, write_tasks)

    return Feed(
        warehouse,
        f"current state of {mapping.name}",
        stream_df,
        process_batch,
        sink.table,
        sink.table.read,
    )


def unknown_code_feed(
    warehouse: Warehouse, mapping: Mapping | str, stream_df: DataFrame
) -> Feed:
    """Maintain a table of incoming codes that have no match in the mapping's value maps or lookups."""
    mapping = bind(warehouse, mapping, staged=stream_df).mapping
    table = quarantine_table(warehouse, mapping.name, "unknown_codes")
    agg_funcs = {"row_count": F.sum, "first_row_no": F.min, "last_row_no": F.max}
    sink = KeyedTable.combining(
        table, ["target_column", "code", "rule_type"], agg_funcs
    )

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        sink.merge(
            unmatched_codes(
                bind(warehouse, mapping, staged=batch_df).derived(), mapping
            ),
            mark,
        )

    return Feed(
        warehouse,
        f"unknown codes of {mapping.name}",
        stream_df,
        process_batch,
        table,
        table.read,
    )
