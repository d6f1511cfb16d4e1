"""Detect drift between a new batch and the mappings: unknown codes and changed headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    arrays_overlap,
    count,
    sort_array,
    when,
)

from mapflow.frames import (
    create_empty_df,
    add_label_columns,
    create_local_df,
    union_all,
)
from mapflow.functions.columns import col, alias_columns
from mapflow.functions.text import coded
from mapflow.operators.partitioning import join_lookup
from mapflow.operators.profiling import unpivot_cells
from mapflow.plans.mapping import Mapping

_CODE_KEY = ["mapping_name", "target_column", "code"]
_STORED_SCHEMA = "mapping_name string, target_column string, code string, target_value string, is_stored boolean"
_LAYOUT_SCHEMA = "stage_table string, expected array<string>, readers array<struct<name string, needs array<string>>>"


def value_map_drift(
    spark: SparkSession, sources: Sequence[tuple[Mapping, DataFrame]]
) -> DataFrame:
    """Compare each value map with the codes observed in its source data.

    A code is ``kept`` if it is in both, ``new`` if it is only in the source, and ``carried`` if it is
    only in the map. ``spellings`` is the number of distinct raw values that normalize to the code.
    """
    stored_codes = []
    unpivoted_dfs = [
        create_empty_df(spark, "mapping_name string, column_name string, cell string")
    ]
    for mapping, source_df in sources:
        stored_codes += [
            dict(
                zip(_CODE_KEY, (mapping.name, rule.target_column, code)),
                target_value=target,
                is_stored=True,
            )
            for rule in mapping.value_maps
            for code, target in rule.codes.items()
        ]
        if mapping.value_maps:
            raw_codes = source_df.select(
                *alias_columns(
                    {
                        rule.target_column: col(rule.source_column)
                        for rule in mapping.value_maps
                    }
                )
            )
            unpivoted_dfs.append(
                add_label_columns(unpivot_cells(raw_codes), mapping_name=mapping.name)
            )

    observed_codes = (
        union_all(unpivoted_dfs)
        .groupBy("mapping_name", "column_name", "cell")
        .count()
        .groupBy(
            "mapping_name",
            col("column_name").alias("target_column"),
            coded(col("cell")).alias("code"),
        )
        .agg(F.sum("count").alias("row_count"), count("*").alias("spellings"))
    )
    state = (
        when(col("is_stored").isNull(), "new")
        .when(col("row_count").isNull(), "carried")
        .otherwise("kept")
    )
    return (
        observed_codes.join(
            create_local_df(spark, stored_codes, _STORED_SCHEMA), _CODE_KEY, "full"
        )
        .filter("code IS NOT NULL")
        .select(
            *_CODE_KEY, state.alias("state"), "target_value", "row_count", "spellings"
        )
        .fillna(0, subset=["row_count", "spellings"])
    )


def schema_drift(
    file_report: DataFrame, layouts: dict[str, list[str]], mappings: Sequence[Mapping]
) -> DataFrame:
    """Compare each accepted file's columns with the expected columns of its staging table.

    Reports missing and extra columns, whether the shared columns were reordered, and the mappings that
    depend on a missing column. Files whose staging table is not in ``layouts`` are excluded.
    """

    def get_dependent_mappings(table: str) -> list[dict]:
        return [
            {"name": m.name, "needs": m.needed_columns}
            for m in mappings
            if m.source_table == table
        ]

    layout_records = (
        {
            "stage_table": name,
            "expected": columns,
            "readers": get_dependent_mappings(name),
        }
        for name, columns in layouts.items()
    )
    layouts_df = create_local_df(
        file_report.sparkSession, layout_records, _LAYOUT_SCHEMA
    )
    missing_columns = array_except("expected", "column_names")
    broken_mappings = F.filter(
        "readers", lambda mapping: arrays_overlap(mapping["needs"], missing_columns)
    )
    is_reordered = array_intersect("expected", "column_names") != array_intersect(
        "column_names", "expected"
    )
    return join_lookup(
        file_report.filter("reason IS NULL"),
        layouts_df,
        ["stage_table"],
        "file_path",
        "inner",
    ).select(
        "file_path",
        "stage_table",
        missing_columns.alias("missing_columns"),
        array_except("column_names", "expected").alias("extra_columns"),
        is_reordered.alias("is_reordered"),
        sort_array(broken_mappings["name"]).alias("broken_mappings"),
    )
