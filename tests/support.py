"""Helpers for reading tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from mapflow.frames import as_schema, create_local_df
from mapflow.sources.warehouse import Area

TABLES = (
    "landing_files",
    "stg_companies",
    "stg_shareholders",
    "stg_corporate_actions",
    "stg_transactions",
    "stg_holdings",
    "company_master",
    "shareholder_master",
    "share_registry_transactions",
    "holdings",
    "prod_corporate_actions",
    "ref_codes",
    "mapping_registry",
    "events",
)


def read_tables(folder):
    return {
        name: pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()
        for name in TABLES
    }


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def records(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *expressions):
    """Collect a DataFrame as sorted tuples (nulls first), selecting ``expressions`` if any are given."""
    rows = (df.selectExpr(*expressions) if expressions else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_schema(df, expected):
    """Assert that the DataFrame's column names, order and types exactly match the expected schema."""
    assert df.schema.simpleString() == as_schema(expected).simpleString()


def assert_same_rows(actual, expected, columns=None):
    """Assert that two lists of dicts are equal as multisets, comparing floats to 12 significant digits.

    The actual rows must have exactly the given ``columns``, which default to those of the first expected row.
    """
    expected = list(expected)
    column_names = list(columns or (expected[0] if expected else ()))
    assert all(
        set(row) == set(column_names) for row in actual
    ), f"expected the columns {column_names}"

    def normalize(value):
        if isinstance(value, float):
            return f"{value + 0.0:.12g}"
        return tuple(value) if isinstance(value, list) else value

    actual_counts, expected_counts = (
        Counter(tuple(normalize(row[name]) for name in column_names) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    diff_message = f"{len(unexpected)} unexpected {unexpected[:3]}, {len(missing)} lacking {missing[:3]}"
    assert not unexpected and not missing, f"{column_names}: {diff_message}"


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples."""
    schema = as_schema(schema)
    return create_local_df(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def overwrite_table(warehouse, name, schema, rows, area=Area.STAGING):
    """Overwrite a warehouse table with the given tuples."""
    schema, table = as_schema(schema), warehouse.table(area, name)
    table.publish(
        table.prepare_records((dict(zip(schema.names, row)) for row in rows), schema),
        replace=True,
    )


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
