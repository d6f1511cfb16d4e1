"""Commands for validating a target and exporting the validation evidence."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from mapflow.cli.common import Argument, CommandGroup, print_fields, show
from mapflow.functions.columns import col
from mapflow.functions.rendering import render_value
from mapflow.jobs.evidence import get_latest_evidence
from mapflow.jobs.validate import ROW_ERROR_METRICS, validate
from mapflow.operators.evidence import FINDING_KINDS, diff_findings, sample_findings
from mapflow.sources.warehouse import Warehouse

commands = CommandGroup()


@commands.add(
    "validate",
    "mapping",
    Argument("--target-filter", help="compare only with these target rows"),
)
def validate_mapping(warehouse: Warehouse, args: Namespace) -> str:
    """Reconcile a mapping's target against its staged rows and write the validation evidence."""
    validation = validate(warehouse, args.mapping, args.target_filter)
    print_fields(validation.evidence["summary"].first().asDict())
    show(_format_checks(validation.evidence["aggregates"]), args)
    show(validation.evidence["coverage"].drop("mapping_name"), args)
    if any(validation.summary[name] for name in ROW_ERROR_METRICS):
        findings_df = sample_findings(
            validation.evidence.findings(), validation.expectation.rows, args.rows
        )
        findings_df.orderBy("section", "line_no").show(
            len(FINDING_KINDS) * args.rows, truncate=False
        )
    return validation.status


@commands.add("evidence", "mapping", "folder")
def export_evidence(warehouse: Warehouse, args: Namespace) -> None:
    """Export the evidence from a mapping's latest validation as CSV."""
    (evidence,) = get_latest_evidence(warehouse, args.mapping)
    evidence.export(args.folder)


@commands.add("diff", "mapping")
def compare_evidence(warehouse: Warehouse, args: Namespace) -> None:
    """Show which findings were resolved or introduced between a mapping's last two validations."""
    before, after = get_latest_evidence(warehouse, args.mapping, runs=2)
    show(diff_findings(before.findings(), after.findings()), args)


def _format_checks(checks: DataFrame) -> DataFrame:
    metric_names = ("left_value", "right_value", "variance", "allowed_variance")
    metric_cols = (
        render_value(col(name), checks.schema[name].dataType).alias(name)
        for name in metric_names
    )
    sorted_df = checks.orderBy(col("layer").desc(), "check_no")
    return sorted_df.select("layer", "check_no", "check_label", *metric_cols, "status")
