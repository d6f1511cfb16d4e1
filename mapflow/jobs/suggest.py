"""Suggestions for unmapped codes and columns, learned from rows that are already mapped.

A fifth of the labeled data is held out of training and returned with the unlabeled data. The holdout
accuracy is written to the suggestion log so that users can judge how reliable the suggestions are.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, day, get, posexplode, when

from mapflow.functions.columns import col, case_when, null
from mapflow.functions.text import coded, folded, trimmed
from mapflow.jobs.logs import SUGGESTION_LOG, new_run_id, now
from mapflow.operators.suggestions import cell_tokens, name_tokens, suggest_labels
from mapflow.plans.mapping import ROW_NO
from mapflow.sources.csv_files import parse_csv_files
from mapflow.sources.scratch import frees_scratch, materialize
from mapflow.sources.warehouse import Area, Warehouse

HOLD_OUT_EVERY = 5

_log = logging.getLogger(__name__)


def suggest_codes(
    warehouse: Warehouse,
    table: str,
    column: str,
    codes: Mapping[str, str],
    name_column: str,
) -> DataFrame:
    """Suggest a target code from ``name_column`` for rows where ``column`` is blank or not in ``codes``.

    Returns ``row_no``, ``known``, ``suggested`` and ``confidence``. The holdout set is selected by row number.
    """
    label = case_when(
        ((col("code") == code, target) for code, target in codes.items()),
        null("string"),
    )
    examples_df = (
        warehouse.read(table)
        .select(
            ROW_NO,
            coded(col(column)).alias("code"),
            folded(col(name_column)).alias("name"),
        )
        .select(ROW_NO, label.alias("known"), name_tokens(col("name")).alias("tokens"))
        .withColumn(
            "is_training",
            col("known").isNotNull() & (col(ROW_NO) % HOLD_OUT_EVERY != 0),
        )
    )
    return _publish_suggestions(
        warehouse,
        f"{table}.{column}",
        suggest_labels(examples_df, sorted(set(codes.values())), [ROW_NO]),
    )


@frees_scratch
def suggest_column_roles(
    warehouse: Warehouse, files: DataFrame, stage_table: str, roles: Sequence[str]
) -> DataFrame:
    """Suggest a role for each source column whose name is not in ``roles``, based only on its values.

    Returns ``file_path``, ``column_no``, ``column_name``, ``known``, ``suggested`` and ``confidence``.
    The holdout set consists of whole files, selected by the day of the month they were modified.
    """
    cells_df = (
        parse_csv_files(files.filter(col("stage_table") == stage_table))
        .filter("is_record")
        .select("*", posexplode("cells").alias("place", "cell"))
        .select(
            "file_path",
            "modified_at",
            (col("place") + 1).alias("column_no"),
            get("column_names", "place").alias("column_name"),
            trimmed(col("cell")).alias("text"),
        )
    )
    is_labeled = col("column_name").isin(*roles)
    examples_df = materialize(cells_df.filter("text IS NOT NULL")).rows.withColumns(
        {
            "known": when(is_labeled, col("column_name")),
            "tokens": cell_tokens(col("text")),
            "is_training": is_labeled & (day("modified_at") % HOLD_OUT_EVERY != 0),
        }
    )
    suggestions_df = suggest_labels(
        examples_df, roles, ["file_path", "column_no", "column_name"]
    )
    return _publish_suggestions(warehouse, f"{stage_table} columns", suggestions_df)


def _publish_suggestions(
    warehouse: Warehouse, subject: str, suggestions_df: DataFrame
) -> DataFrame:
    table = warehouse.table(Area.EVIDENCE, "suggestions", subject)
    is_correct = col("known") == col("suggested")
    write_result = table.replace(
        suggestions_df, held_out=count("known"), accuracy=avg(is_correct.cast("double"))
    )
    SUGGESTION_LOG.record(
        warehouse,
        run_id=new_run_id(),
        subject=subject,
        finished_at=now(),
        **write_result.metrics,
    )
    _log.info(
        "%s: accuracy %s on %d held out",
        subject,
        write_result.metrics["accuracy"],
        write_result.metrics["held_out"],
    )
    return write_result.rows
