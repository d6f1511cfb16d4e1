"""Exact row counts for the source and target tables of mappings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from mapflow.frames import create_empty_df, create_local_df, union_all
from mapflow.functions.columns import col, alias_columns, null, text_array, explode_rows
from mapflow.plans.mapping import Mapping
from mapflow.plans.preflight import find_filter_problems
from mapflow.sources.warehouse import LOADED_AREAS, STAGING_AREAS, Area

_SIZES_SCHEMA = "table_name string, row_count bigint, column_types array<string>"
_COUNTS_SCHEMA = """
    mapping_name string, source_table string, target_table string,
    staging_rows bigint, filtered_rows bigint, production_rows bigint
"""


def table_sizes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's exact row count, column names and column types."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        column_types = text_array(map(" ".join, df.dtypes))
        return df.agg(
            *alias_columns(
                {
                    "table_name": name,
                    "row_count": count("*"),
                    "column_types": column_types,
                }
            )
        )

    return union_all(
        [
            create_empty_df(spark, _SIZES_SCHEMA),
            *(summarize_table(name, df) for name, df in tables.items()),
        ]
    )


def mapping_counts(
    spark: SparkSession,
    mappings: Sequence[Mapping],
    find_table: Callable[[str, Sequence[Area]], DataFrame | None],
) -> DataFrame:
    """Return the staged, filtered and target row counts for each mapping, whether or not it is runnable.

    Each table is scanned once, however many mappings use it. A missing source table has null counts,
    and a missing target table has a count of 0.
    """
    mappings_by_table = defaultdict(list)
    for mapping in mappings:
        mappings_by_table[mapping.source_table, STAGING_AREAS, _source_counts].append(
            mapping
        )
        mappings_by_table[mapping.target_table, LOADED_AREAS, _target_counts].append(
            mapping
        )

    # Emit each mapping's definition, source counts and target count as sparse rows, then merge them by aggregation.
    definitions = (
        {**mapping.to_record(), "production_rows": 0} for mapping in mappings
    )
    partial_dfs = [create_local_df(spark, definitions, _COUNTS_SCHEMA)]
    for (name, areas, build_counts), table_mappings in mappings_by_table.items():
        if (table := find_table(name, areas)) is not None:
            partial_dfs.append(
                table.select(
                    explode_rows(
                        {"mapping_name": m.name, **build_counts(m, table)}
                        for m in table_mappings
                    )
                )
            )
    merged_df = (
        union_all(partial_dfs)
        .groupBy("mapping_name")
        .agg(*alias_columns({name: F.max(name) for name in partial_dfs[0].columns[1:]}))
    )
    return merged_df.withColumn(
        "variance", col("filtered_rows") - col("production_rows")
    )


def _source_counts(mapping: Mapping, table: DataFrame) -> dict[str, Column]:
    is_filter_valid = not find_filter_problems(table, mapping.row_filter)
    filtered_count = (
        count_if(expr(mapping.row_filter or "true"))
        if is_filter_valid
        else null("bigint")
    )
    return {"staging_rows": count("*"), "filtered_rows": filtered_count}


def _target_counts(mapping: Mapping, table: DataFrame) -> dict[str, Column]:
    return {"production_rows": count("*")}
