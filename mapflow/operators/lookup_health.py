"""Lookup diagnostics: candidate lookup columns, unmatched keys and ambiguous keys.

Each side is aggregated to one row per normalized key before joining, so hot keys cause no join skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mapflow.functions.columns import col, alias_columns
from mapflow.functions.text import folded
from mapflow.operators.fuzzy import find_closest_matches
from mapflow.operators.partitioning import anti_join_aggregated
from mapflow.operators.profiling import cell_counts, count_rows_where
from mapflow.plans.mapping import ROW_NO
from mapflow.session import run_concurrently
from mapflow.sources.scratch import materialize


def aggregate_by_lookup_key(
    rows: DataFrame, column: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by ``lookup_key``, the column's normalized value, excluding blanks."""
    return (
        rows.groupBy(_lookup_key(column))
        .agg(*alias_columns(aggregates))
        .filter("lookup_key IS NOT NULL")
    )


def find_lookup_candidates(
    staged: Mapping[str, DataFrame],
    masters: Mapping[str, DataFrame],
    min_match_rate: float = 0.5,
) -> DataFrame:
    """Find master columns that match at least ``min_match_rate`` of a staged column's non-blank cells.

    ``ambiguous_rows`` counts staged rows that match multiple master rows, a sign of a poor lookup column.
    """
    group_keys = ["table_name", "column_name"]
    staged_counts = materialize(
        cell_counts(staged, folded).filter("cell IS NOT NULL")
    ).rows
    master_counts = cell_counts(masters, folded).toDF(
        "lookup_table", "match_column", "cell", "holders"
    )
    non_blank_counts = staged_counts.groupBy(*group_keys).agg(
        F.sum("row_count").alias("filled_rows")
    )
    return (
        staged_counts.join(master_counts, "cell")
        .groupBy(*group_keys, "lookup_table", "match_column")
        .agg(
            F.sum("row_count").alias("resolved_rows"),
            count_rows_where(col("holders") > 1).alias("ambiguous_rows"),
        )
        .join(non_blank_counts, group_keys)
        .filter(col("resolved_rows") >= min_match_rate * col("filled_rows"))
    )


def find_unmatched_keys(
    staged: DataFrame, column: str, master: DataFrame, match_column: str
) -> DataFrame:
    """Find staged keys with no matching master row, with their ``row_count`` and ``first_row_no``."""
    staged_keys = aggregate_by_lookup_key(
        staged, column, row_count=count("*"), first_row_no=F.min(ROW_NO)
    )
    return anti_join_aggregated(
        staged_keys, master.select(_lookup_key(match_column)), ["lookup_key"]
    )


def find_ambiguous_keys(
    master: DataFrame, match_column: str, staged: DataFrame, column: str
) -> DataFrame:
    """Find duplicate master keys, with the id each resolves to and the number of staged rows affected."""
    row_id = col(master.columns[0])
    master_keys = aggregate_by_lookup_key(
        master,
        match_column,
        candidates=count("*"),
        chosen_id=F.max(row_id),
        lowest_id=F.min(row_id),
    )
    staged_keys = aggregate_by_lookup_key(staged, column, affected_rows=count("*"))
    return (
        master_keys.filter("candidates > 1")
        .join(staged_keys, "lookup_key", "left")
        .fillna(0, subset="affected_rows")
    )


def suggest_matches(
    staged: DataFrame, column: str, master: DataFrame, match_column: str
) -> DataFrame:
    """For each unmatched key, suggest the closest master row within an edit distance of two, if any.

    Ties are broken by highest id, as in a lookup. The row's id and original text are returned as ``suggested_id``
    and ``suggested_text``.
    """
    row_id = col(master.columns[0])
    text = col("lookup_key").alias("text")
    steps = (
        lambda: materialize(
            find_unmatched_keys(staged, column, master, match_column)
        ).rows,
        lambda: materialize(
            aggregate_by_lookup_key(master, match_column, rank=F.max(row_id))
        ).rows,
    )
    unmatched_keys, master_keys = run_concurrently(staged.sparkSession, steps)

    closest = find_closest_matches(
        unmatched_keys.select(text), master_keys.select(text, "rank")
    )
    master_values = master.select(
        row_id.alias("suggested_id"), col(match_column).alias("suggested_text")
    )
    suggestions = closest.toDF("lookup_key", "suggested_id", "edit_distance").join(
        master_values, "suggested_id"
    )
    return unmatched_keys.join(suggestions, "lookup_key", "left")


def _lookup_key(column: str) -> Column:
    return folded(col(column)).alias("lookup_key")
