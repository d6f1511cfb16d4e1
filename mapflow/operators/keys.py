"""Candidate key discovery, duplicate key detection and referential integrity checks."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    min_by,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from mapflow.frames import map_columns, union_with_labels
from mapflow.functions.casts import plain_text
from mapflow.functions.columns import col, cols
from mapflow.operators.profiling import cell_counts, count_rows_where

ColumnSet = frozenset[str]

# 2^16 HyperLogLog buckets give a standard error of 0.4%, well within the 2% tolerance on key uniqueness.
_SKETCH_BITS = 16


def profile_keys(
    tables: Mapping[str, DataFrame], measures: Collection[str]
) -> DataFrame:
    """Rank each table's columns as business key candidates by descending distinct count, with measures last."""
    rank_window = Window.partitionBy("table_name").orderBy(
        "is_measure", desc("distinct_keys"), "column_name"
    )
    return (
        cell_counts(
            {name: map_columns(rows, plain_text) for name, rows in tables.items()}
        )
        .groupBy("table_name", "column_name")
        .agg(
            count_rows_where(col("cell").isNull()).alias("null_rows"),
            count_if(col("row_count") > 0).alias("distinct_keys"),
            count_if(col("row_count") > 1).alias("repeated_keys"),
            F.max("row_count").alias("largest_group"),
        )
        .withColumn("is_measure", col("column_name").isin(*measures))
        .withColumn("key_rank", row_number().over(rank_window))
    )


def repeated_keys(
    rows: DataFrame, key: Sequence[str], id_column: str, measure: str
) -> DataFrame:
    """Find duplicate keys, classified as ``double_load`` if the rows differ only by id and ``conflict`` otherwise.

    ``surplus`` is the sum of the measure over a key's rows, excluding the first.
    """
    row_id, amount = col(id_column), col(measure)
    versions = rows.groupBy(
        *cols(name for name in rows.columns if name != id_column)
    ).agg(
        F.count("*").alias("_copies"),
        F.min(row_id).alias("_first"),
        F.max(row_id).alias("_last"),
        F.sum(amount).alias("_total"),
    )
    # Spark reduces the scale when subtracting max-precision decimals. The first sum's type is wide enough.
    total = F.sum("_total").cast(versions.schema["_total"].dataType)
    key_stats = versions.groupBy(*cols(key)).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("versions"),
        when(F.count("*") == 1, "double_load").otherwise("conflict").alias("cause"),
        F.min("_first").alias("first_id"),
        F.max("_last").alias("last_id"),
        (zeroifnull(total) - zeroifnull(min_by(amount, "_first"))).alias("surplus"),
    )
    return key_stats.filter("row_count > 1")


def find_unresolved_references(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and dangling foreign keys in each column of the child tables.

    ``parents`` maps each foreign key column name to its parent table, whose first column is the referenced key.
    """
    ids_by_column = {
        name: table.select(col(table.columns[0]).alias("cell"))
        for name, table in parents.items()
    }
    parent_ids = union_with_labels("column_name", ids_by_column).withColumn(
        "is_known", lit(True)
    )
    is_dangling = col("cell").isNotNull() & col("is_known").isNull()
    return (
        cell_counts(children)
        .join(parent_ids, ["column_name", "cell"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("total_rows"),
            count_rows_where(col("cell").isNull()).alias("null_rows"),
            count_rows_where(is_dangling).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_ids"),
        )
    )


class CandidateKey(NamedTuple):
    columns: list[str]
    distinct_keys: int
    distinct_rows: int


def minimal_keys(
    rows: DataFrame, coverage: Fraction = Fraction(98, 100)
) -> list[CandidateKey]:
    """Find the minimal column sets whose distinct count is at least ``coverage`` of the distinct row count.

    Counting every subset would shuffle the table once per subset. A set that meets the threshold is a superkey,
    as are all its supersets, so only the boundary between superkeys and non-keys needs counting.
    Sketches estimate that boundary. Exact counts verify it, and the search continues where an estimate was wrong.
    """
    all_columns = frozenset(rows.columns)
    estimates = _estimate_distinct(rows, coverage)
    likely_superkeys = {
        subset
        for subset, estimate in estimates.items()
        if estimate >= coverage * estimates[all_columns]
    }

    counts: dict[ColumnSet, int] = {}
    undecided, superkeys = set(estimates), set()
    while undecided:
        boundary = _minimal_sets(undecided & likely_superkeys) | _maximal_sets(
            undecided - likely_superkeys
        )
        counts |= _count_distinct(rows, (boundary | {all_columns}) - counts.keys())
        superkeys = {
            subset
            for subset, count in counts.items()
            if count >= coverage * counts[all_columns]
        }
        undecided = {
            subset
            for subset in undecided
            if not any(
                counted <= subset if counted in superkeys else counted >= subset
                for counted in counts
            )
        }
    return [
        CandidateKey(
            [name for name in rows.columns if name in subset],
            counts[subset],
            counts[all_columns],
        )
        for subset in _minimal_sets(superkeys)
    ]


def _minimal_sets(column_sets: set[ColumnSet]) -> set[ColumnSet]:
    return {
        candidate
        for candidate in column_sets
        if not any(other < candidate for other in column_sets)
    }


def _maximal_sets(column_sets: set[ColumnSet]) -> set[ColumnSet]:
    return {
        candidate
        for candidate in column_sets
        if not any(other > candidate for other in column_sets)
    }


def _estimate_distinct(rows: DataFrame, coverage: Fraction) -> dict[ColumnSet, int]:
    """Estimate the distinct count of every non-empty column set.

    Single columns and pairs are sketched first. Supersets of those that meet ``coverage`` need no sketch.
    """
    all_columns = frozenset(rows.columns)
    subsets = [
        frozenset(subset)
        for size in range(len(all_columns))
        for subset in combinations(all_columns, size + 1)
    ]
    estimates = _sketch(
        rows, {all_columns, *(subset for subset in subsets if len(subset) <= 2)}
    )
    superkeys = [
        subset
        for subset, estimate in estimates.items()
        if estimate >= coverage * estimates[all_columns]
    ]
    pending = [
        subset
        for subset in subsets
        if subset not in estimates and not any(map(subset.issuperset, superkeys))
    ]
    return (
        dict.fromkeys(subsets, estimates[all_columns])
        | estimates
        | (_sketch(rows, pending) if pending else {})
    )


def _sketch(
    rows: DataFrame, column_sets: Collection[ColumnSet]
) -> dict[ColumnSet, int]:
    """Estimate each column set's distinct count with HyperLogLog in one scan, shuffling only the sketches."""
    # Identify each set by a bitmask of its column positions.
    indexed_columns = list(enumerate(rows.columns))
    masks = {
        subset: sum(1 << i for i, name in indexed_columns if name in subset)
        for subset in column_sets
    }
    key_hash = xxhash64(
        *(when(bit_get("_set", lit(i)) == 1, col(name)) for i, name in indexed_columns)
    )
    estimates = (
        map_columns(rows, xxhash64)
        .withColumn("_set", explode(lit(sorted(masks.values()))))
        .select("_set", key_hash.alias("_value"))
        .groupBy("_set")
        .agg(hll_sketch_estimate(hll_sketch_agg("_value", _SKETCH_BITS)))
    )
    estimates_by_mask = dict(estimates.collect())
    return {subset: estimates_by_mask.get(mask, 0) for subset, mask in masks.items()}


def _count_distinct(
    rows: DataFrame, column_sets: Collection[ColumnSet]
) -> dict[ColumnSet, int]:
    """Compute each column set's exact distinct count in one scan and one shuffle."""
    names = [
        name for name in rows.columns if any(name in subset for subset in column_sets)
    ]
    groups = rows.groupingSets(
        [cols(subset) for subset in column_sets], *cols(names)
    ).agg(F.grouping_id().alias("_set"))
    counts_by_grouping_id = dict(groups.groupBy("_set").count().collect())

    def grouping_id(subset: ColumnSet) -> int:
        return sum(
            1 << i for i, name in enumerate(reversed(names)) if name not in subset
        )

    return {
        subset: counts_by_grouping_id.get(grouping_id(subset), 0)
        for subset in column_sets
    }
