"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from mapflow.functions.columns import col, cols, alias_columns

Record = Mapping[str, Any]


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side records. Reading it does not start a Python worker.

    Missing fields are null, and fields not in the schema are ignored.
    """
    schema = as_schema(schema)
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_local_df(spark, [], schema)


def add_label_columns(rows: DataFrame, **labels: Any) -> DataFrame:
    """Prepend literal columns that identify the source of these rows in a union."""
    return rows.select(*alias_columns(labels), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[Any, DataFrame]
) -> DataFrame:
    """Like :func:`union_all`, but prepend a ``label_col`` column containing each DataFrame's key."""
    return union_all(
        add_label_columns(df, **{label_col: key}) for key, df in dfs_by_label.items()
    )


def map_columns(rows: DataFrame, function: Callable[[Column], Column]) -> DataFrame:
    """Apply a function to every column."""
    return rows.withColumns({name: function(col(name)) for name in rows.columns})


def get_string_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def select_string_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*cols(get_string_columns(rows)))
