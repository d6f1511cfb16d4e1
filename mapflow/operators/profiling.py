"""Column profiling to help mapping authors choose rules.

All columns of all tables go through one shuffle, as counted (column, cell) pairs. Even a heavily skewed
value is reduced to one row per task before the shuffle, and each distinct value is cast only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    count,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    when,
)

from mapflow.frames import (
    create_local_df,
    map_columns,
    get_string_columns,
    union_all,
    union_with_labels,
)
from mapflow.functions import casts
from mapflow.functions.columns import col, cols, alias_columns, text_array, explode_rows
from mapflow.functions.text import folded, trimmed
from mapflow.operators.ordering import number_by_sort
from mapflow.sources.scratch import materialize

# 2^14 HyperLogLog buckets give a standard error of 0.8% in 16 KiB per column.
_DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot all columns into (``column_name``, ``cell``) rows. The columns must have the same type."""
    return df.unpivot([], None, "column_name", "cell")


def cell_counts(
    tables: Mapping[str, DataFrame], normalize: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Return the ``row_count`` per (``table_name``, ``column_name``, ``cell``), applying ``normalize`` first if given.

    Every column also gets a null cell with a count of 0 or more, so that empty tables appear in the result.
    """
    table_names = [name for name, df in tables.items() for _ in df.columns]
    column_names = [column for df in tables.values() for column in df.columns]

    # Aggregate by column index, since the table and column names would take more memory than the cell.
    def unpivot_with_index(df: DataFrame, offset: int) -> DataFrame:
        exploded_df = df.select(
            posexplode(array(*cols(df.columns))).alias("place", "cell")
        )
        return exploded_df.select((col("place") + offset).alias("column_no"), "cell")

    offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    cells_df = union_all(map(unpivot_with_index, tables.values(), offsets))
    if normalize:
        cells_df = cells_df.withColumn("cell", normalize(col("cell")))
    placeholders = ({"column_no": i, "weight": 0} for i in range(len(column_names)))
    placeholder_df = create_local_df(
        cells_df.sparkSession, placeholders, "column_no int, weight int"
    )
    weighted_df = union_all([cells_df.withColumn("weight", lit(1)), placeholder_df])
    counts_df = weighted_df.groupBy("column_no", "cell").agg(
        F.sum("weight").alias("row_count")
    )
    return counts_df.select(
        get(text_array(table_names), col("column_no")).alias("table_name"),
        get(text_array(column_names), col("column_no")).alias("column_name"),
        "cell",
        "row_count",
    )


def count_rows_where(condition: Column) -> Column:
    """Build an aggregate over :func:`cell_counts` that counts the source rows whose cell meets the condition."""
    return F.sum(when(condition, col("row_count")).otherwise(0))


def profile_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics per string column: blanks, distinct values, range, length, and castable rows by type.

    Ranges come from a separate scan that holds one row per task. A grouped min or max over strings
    would make Spark sort all the distinct cells.
    """

    def build_range_aggs(name: str) -> dict[str, Any]:
        text = col(name)
        max_length = F.max(length(text))
        return {
            "column_name": name,
            "min_value": F.min(text),
            "max_value": F.max(text),
            "max_length": max_length,
        }

    def compute_ranges(df: DataFrame) -> DataFrame:
        return map_columns(df, trimmed).select(
            explode_rows(map(build_range_aggs, df.columns))
        )

    cell = col("cell")
    keys = ["table_name", "column_name"]
    # Every date and timestamp format starts with a digit, so most cells can skip those patterns.
    date_candidate = when(F.ascii(cell).between(ord("0"), ord("9")), cell)
    completeness_aggs = {
        "row_count": F.sum("row_count"),
        "blank_rows": count_rows_where(cell.isNull()),
        "distinct_values": count(cell),
    }
    type_aggs = {
        "number_rows": count_rows_where(col("number").isNotNull()),
        "whole_rows": count_rows_where(casts.is_integral(col("number"))),
        "boolean_rows": count_rows_where(casts.boolean(cell).isNotNull()),
        "date_rows": count_rows_where(casts.date(col("digit_led")).isNotNull()),
        "timestamp_rows": count_rows_where(
            casts.timestamp(col("digit_led")).isNotNull()
        ),
    }
    return (
        cell_counts(tables, trimmed)
        .withColumns({"number": casts.number(cell), "digit_led": date_candidate})
        .groupBy(*keys)
        .agg(*alias_columns(completeness_aggs | type_aggs))
        .join(
            union_with_labels(
                "table_name", {name: compute_ranges(df) for name, df in tables.items()}
            ),
            keys,
            "left",
        )
        .select(
            *keys,
            *completeness_aggs,
            "min_value",
            "max_value",
            "max_length",
            *type_aggs,
        )
    )


def profile_filling(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total rows, non-blank cells and distinct trimmed values of each string column."""
    return (
        cell_counts(tables, trimmed)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_rows_where(col("cell").isNotNull()).alias("filled_rows"),
            count("cell").alias("distinct_values"),
        )
    )


def estimate_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-blank cells and estimate distinct normalized values per string column. Only sketches are shuffled."""

    def build_cardinality_aggs(name: str) -> dict[str, Any]:
        non_null_count = count(col(name))
        estimate = hll_sketch_estimate(hll_sketch_agg(col(name), _DISTINCT_SKETCH_BITS))
        return {
            "column_name": name,
            "filled_rows": non_null_count,
            "approx_distinct": least(estimate, non_null_count),
        }

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        return map_columns(df, folded).select(
            explode_rows(map(build_cardinality_aggs, df.columns))
        )

    return union_with_labels(
        "table_name", {name: estimate_cardinality(df) for name, df in tables.items()}
    )


def value_frequencies(df: DataFrame) -> DataFrame:
    """Count each column's raw values, including null, and rank them by descending frequency."""
    values_df = unpivot_cells(df).withColumnRenamed("cell", "source_value")
    counts_df = values_df.groupBy("column_name", "source_value").agg(
        count("*").alias("row_count")
    )
    order = [desc("row_count"), asc_nulls_last("source_value")]
    return number_by_sort(
        materialize(counts_df).rows, order, "value_rank", within=["column_name"]
    )


def first_distinct_values(df: DataFrame, limit: int) -> DataFrame:
    """Return each column's first ``limit`` distinct non-empty raw values in sort order, with a truncation flag.

    Each task keeps only its smallest values while it scans, so nothing else is sorted or shuffled.
    """
    schema = pa.schema({"column_name": pa.string(), "cell": pa.string()})

    def take_smallest_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        smallest = defaultdict(list)
        for batch in batches:
            for name, cells in zip(batch.schema.names, batch.columns):
                if len(smallest[name]) > limit:
                    cells = cells.filter(pc.less(cells, smallest[name][-1]))
                smallest[name] = sorted(
                    {*smallest[name], *filter(None, cells.unique().to_pylist())}
                )[: limit + 1]
        records = [
            {"column_name": name, "cell": cell}
            for name, cells in smallest.items()
            for cell in cells
        ]
        yield pa.RecordBatch.from_pylist(records, schema)

    column_window = Window.partitionBy("column_name")
    return (
        df.mapInArrow(take_smallest_in_partition, "column_name string, cell string")
        .distinct()
        .withColumn("value_no", row_number().over(column_window.orderBy("cell")))
        .filter(col("value_no") <= limit + 1)
        .withColumn("is_truncated", count("*").over(column_window) > limit)
        .filter(col("value_no") <= limit)
        .select(
            "column_name", "value_no", col("cell").alias("source_value"), "is_truncated"
        )
    )


def estimate_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of a column. Strings are cast, and non-numeric values are ignored."""
    value = col(column)
    if column in get_string_columns(df):
        df = df.withColumn(column, trimmed(value))
        value = casts.number(value)
    probabilities = [pct / 100 for pct in percentiles]
    quantile_rows = (
        {"pct": pct, "approx_value": get("found", i)}
        for i, pct in enumerate(percentiles)
    )
    return (
        df.select(value.cast("double").alias("value"))
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
        .filter("value_count > 0")
        .select("value_count", explode_rows(quantile_rows))
    )


def estimate_hot_values(df: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters: normalized values that make up about ``share`` or more of a column's non-blank cells.

    Only sketches are shuffled. Their count error is well under a quarter of ``share``, so a threshold of
    ``0.75 * share`` keeps every value that reaches ``share`` and none below half of it.
    """
    k = int(2 / share)

    def build_top_k_aggs(name: str) -> dict[str, Any]:
        top_k = call_function("approx_top_k", col(name), lit(k), lit(50 * k))
        return {"column_name": name, "filled_rows": count(col(name)), "top": top_k}

    return (
        map_columns(df, folded)
        .select(explode_rows(map(build_top_k_aggs, df.columns)))
        .select(
            "column_name", inline("top").alias("value", "approx_rows"), "filled_rows"
        )
        .filter(
            col("value").isNotNull()
            & (col("approx_rows") >= 0.75 * share * col("filled_rows"))
        )
    )
