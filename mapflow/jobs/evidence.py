"""Audit evidence for a validation run, stored as eight immutable Parquet datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from mapflow.errors import Problem, Rejected
from mapflow.frames import add_label_columns, union_all, union_with_labels
from mapflow.functions.casts import plain_text
from mapflow.functions.columns import col
from mapflow.functions.rendering import render_value
from mapflow.jobs.logs import VALIDATION_LOG
from mapflow.plans.mapping import ROW_NO
from mapflow.sources.storage import WriteResult, part_path, without_globs
from mapflow.sources.warehouse import Warehouse

EVIDENCE_SETS = (
    "summary",
    "mismatches",
    "missing",
    "orphans",
    "duplicates",
    "aggregates",
    "coverage",
    "derivation_errors",
)
# These three datasets, one per finding type, are written in a single pass as partitions of one folder.
FINDINGS = "findings"
FINDING_SETS = {"mismatches": "mismatch", "missing": "missing", "orphans": "orphan"}


def get_evidence_set_path(folder: str, name: str) -> str:
    return (
        part_path(f"{folder}/{FINDINGS}", name)
        if name in FINDING_SETS
        else f"{folder}/{name}"
    )


@dataclass(frozen=True)
class Evidence:
    sets: dict[str, WriteResult]

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Evidence:
        """Read the evidence from ``folder``, the ``evidence_path`` of a validation log record."""
        paths = {name: get_evidence_set_path(folder, name) for name in EVIDENCE_SETS}
        schemas = {
            name: spark.read.parquet(without_globs(path)).schema
            for name, path in paths.items()
        }
        return cls(
            {
                name: WriteResult(spark, paths[name], schemas[name])
                for name in EVIDENCE_SETS
            }
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.sets[name].rows

    def findings(self) -> DataFrame:
        """Union the row-level datasets: errors, missing rows, orphans, duplicates and mismatches."""
        errors_df = self["derivation_errors"].withColumnRenamed(
            "error_column", "column_name"
        )
        counts = (
            plain_text(col(f"{side}_count")).alias(side)
            for side in ("expected", "actual")
        )
        duplicates_df = self["duplicates"].select("key", "key_text", *counts)
        finding_dfs = (self[name] for name in FINDING_SETS)
        return union_all(
            [
                *finding_dfs,
                add_label_columns(duplicates_df, finding="duplicate"),
                add_label_columns(errors_df, finding="error"),
            ]
        )

    def report(self) -> DataFrame:
        """Build the sign-off report, with rows labeled by ``section``: findings, aggregates, coverage and verdict.

        ``item`` is a column name or check label. ``note`` is an error kind, a status or a column's coverage type.
        """
        findings_df = self.findings().select(
            col("finding").alias("section"),
            col("column_name").alias("item"),
            "key_text",
            ROW_NO,
            "target_id",
            "expected",
            coalesce("actual", "error_value").alias("actual"),
            col("error_kind").alias("note"),
        )
        checks_df = self["aggregates"]
        left, right = (
            render_value(col(name), checks_df.schema[name].dataType)
            for name in ("left_value", "right_value")
        )
        summary_sections = {
            "aggregate": checks_df.select("check_label", left, right, "status").toDF(
                "item", "expected", "actual", "note"
            ),
            "coverage": self["coverage"]
            .select("column_name", "coverage")
            .toDF("item", "note"),
            "verdict": self["summary"].select("status").toDF("note"),
        }
        return union_all([findings_df, union_with_labels("section", summary_sections)])

    def export(self, folder: str) -> None:
        """Export each dataset to its own new subfolder as CSV with a header, for use in spreadsheets."""
        csv_options = {
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        for name in EVIDENCE_SETS:
            string_columns = (
                plain_text(col(column)).alias(column)
                for column in self[name].columns
                if column != "key"
            )
            self[name].select(*string_columns).write.csv(
                f"{folder}/{name}", header=True, **csv_options
            )


def get_latest_evidence(
    warehouse: Warehouse, mapping_name: str, runs: int = 1
) -> list[Evidence]:
    """Return the evidence for a mapping's latest ``runs`` validations, oldest first."""
    log_records = (
        VALIDATION_LOG.newest_first(warehouse)
        .filter(col("mapping_name") == mapping_name)
        .take(runs)
    )
    if len(log_records) < runs:
        raise Rejected(
            f"mapping {mapping_name!r}",
            [Problem("too_few_validations", detail=f"{runs} needed")],
        )
    return [
        Evidence.at(warehouse.spark, record.evidence_path)
        for record in reversed(log_records)
    ]
