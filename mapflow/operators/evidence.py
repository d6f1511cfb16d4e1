"""Sample validation findings for reporting and compare them between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    greatest,
    lit,
    row_number,
    when,
)

from mapflow.frames import union_all, union_with_labels
from mapflow.functions.columns import col, struct_of
from mapflow.operators.diagnostics import REPORT_LINES
from mapflow.operators.partitioning import join_lookup
from mapflow.plans.mapping import ROW_NO

FINDING_KINDS = ("error", "missing", "mismatch", "orphan", "duplicate")
# Expected and actual hold values for a mismatch or row counts for a duplicate; errors have a reason.
FINDING_DETAILS = ("expected", "actual", "error_reason")


def sample_findings(
    findings: DataFrame, expected_df: DataFrame, limit: int = REPORT_LINES
) -> DataFrame:
    """Return the first ``limit`` findings of each kind, with the total count for that kind.

    Findings are ordered by ``row_ref``: the staged row number, an orphan's id, or a duplicate key's first
    expected row number. Spark applies the rank limit within each task before shuffling by kind.
    """
    key = struct_of(
        {
            field.name: col(field.name).cast(field.dataType)
            for field in findings.schema["key"].dataType
        }
    )
    duplicates = findings.filter("finding = 'duplicate'").select(
        "finding", "key", "key_text", "expected", "actual"
    )
    duplicates_with_row_no = (
        join_lookup(
            expected_df.select(key.alias("key"), ROW_NO),
            duplicates,
            ["key"],
            ROW_NO,
            "inner",
        )
        .groupBy(*duplicates.columns)
        .agg(F.min(ROW_NO).alias(ROW_NO))
    )
    totals = findings.groupBy("finding").agg(count("*").alias("section_total"))
    return (
        union_all([findings.filter("finding != 'duplicate'"), duplicates_with_row_no])
        .withColumn("row_ref", coalesce(ROW_NO, "target_id"))
        .withColumn(
            "line_no",
            row_number().over(
                Window.partitionBy("finding").orderBy("row_ref", "cell_no")
            ),
        )
        .filter(col("line_no") <= limit)
        .join(totals, "finding")
        .select(
            col("finding").alias("section"),
            "line_no",
            "row_ref",
            "key_text",
            "column_name",
            *FINDING_DETAILS,
            "section_total",
            greatest(col("section_total") - limit, lit(0)).alias("more_rows"),
        )
    )


def diff_findings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the non-error findings whose counts differ between two validation runs, by key, kind and column."""
    change_type = (
        when(col("count_before") == 0, "new")
        .when(col("count_after") == 0, "resolved")
        .otherwise("changed")
    )
    return (
        union_with_labels("is_before", {True: before_df, False: after_df})
        .filter("finding != 'error'")
        .groupBy("key", "finding", "column_name")
        .agg(
            count_if("is_before").alias("count_before"),
            count_if(~col("is_before")).alias("count_after"),
        )
        .filter("count_before != count_after")
        .select(
            "key.*",
            "finding",
            "column_name",
            "count_before",
            "count_after",
            change_type.alias("movement"),
        )
    )
