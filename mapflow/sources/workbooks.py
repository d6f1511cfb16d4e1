"""Parse delivered xlsx workbooks into string rows that cast cleanly downstream."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    concat,
    count_if,
    exists,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from mapflow.errors import Problem, Rejected
from mapflow.functions.columns import col, alias_columns, text_array
from mapflow.functions.csv_text import join_cells
from mapflow.functions.naming import column_names
from mapflow.functions.paths import get_parent_path, get_file_stem
from mapflow.functions.text import trimmed
from mapflow.operators.partitioning import (
    join_lookup,
    shuffle_partitions,
    repartition_if_small,
)
from mapflow.sources import sheet_reader
from mapflow.sources.landing import (
    FILE_COLUMNS,
    Extract,
    build_parsed_table,
    read_landing_folder,
    filter_by_suffix,
)
from mapflow.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sheet_reader)


def parse_workbooks(files_df: DataFrame, sheet: str | int | None = None) -> DataFrame:
    """Parse the workbooks in ``files_df`` into the same schema as parsed CSV files.

    ``sheet`` is a name or number and defaults to the first sheet. Row 1 is the header. Rows are padded
    to the sheet's width. Trailing empty rows, which editors leave behind, are dropped; other empty rows
    are kept. A workbook can be rejected as ``unreadable``, ``empty`` or ``unknown_sheet``.
    """
    files_df = filter_by_suffix(files_df, "xlsx")
    rows_df = materialize(
        _read_sheet_rows(files_df, 1 if sheet is None else sheet).drop(
            "sheet_no", "sheet_name"
        )
    ).rows
    headers_df = materialize(_validate_sheets(files_df, rows_df)).rows

    # Sheets are stored sparsely, so explode each row to fill in any missing rows directly above it.
    record_no = col("sheet_row") - 1
    records_df = (
        join_lookup(
            rows_df,
            headers_df.filter("reason IS NULL").drop("cells"),
            ["file_path"],
            "sheet_row",
            "inner",
        )
        .filter("sheet_row BETWEEN 2 AND loaded_rows + 1")
        .withColumn(
            "record_no", explode(sequence(greatest("row_above", lit(1)), record_no))
        )
        .withColumn(
            "cells", _pad_row(when(col("record_no") == record_no, col("texts")))
        )
    )
    return build_parsed_table(headers_df, records_df)


def read_workbook(
    spark: SparkSession, path: str, sheet: str | int | None = None
) -> Extract:
    """Read a single workbook. Raises ``Rejected`` if it is unreadable or empty, or lacks the sheet."""
    file_df = read_landing_folder(spark, path)
    parsed_df = parse_workbooks(file_df, sheet)
    header = parsed_df.filter("NOT is_record").first()
    if header is None or header.reason:
        problem = Problem(header.reason if header else "empty")
        if problem.problem == "unknown_sheet":
            sheet_names = (
                repr(row.sheet_name)
                for row in list_sheets(file_df).orderBy("sheet_no").collect()
            )
            problem = problem._replace(
                detail=f"the sheets are {', '.join(sheet_names)}"
            )
        raise Rejected(
            f"extract {path}" if sheet is None else f"sheet {sheet!r} of {path}",
            [problem],
        )
    return Extract(
        header.cells, parsed_df.filter("is_record").select("record_no", "cells")
    )


def list_sheets(files_df: DataFrame) -> DataFrame:
    """Return one row per sheet of each workbook in ``files_df``, including hidden sheets, numbered in tab order.

    A sheet's status is ``ok`` or ``empty``. Its first non-empty row is the header, and ``data_rows`` counts the rows
    after it, up to the last non-empty one. An ``unreadable`` workbook yields a single row with ``sheet_no`` 0.
    """
    non_empty_row_no = when(col("has_content"), col("sheet_row"))
    is_readable = col("fault").isNull()
    sheets_df = (
        _read_sheet_rows(filter_by_suffix(files_df, "xlsx"), sheet=None)
        .groupBy("file_path", "fault", "sheet_no", "sheet_name")
        .agg(
            F.max("row_width").alias("width"),
            min_by("texts", non_empty_row_no).alias("header"),
            (F.max(non_empty_row_no) - F.min(non_empty_row_no)).alias("data_rows"),
        )
        .withColumn("file_fault", F.max("fault").over(Window.partitionBy("file_path")))
    )
    header_names = when(col("header").isNull(), text_array([])).otherwise(
        column_names(_pad_row(col("header")))
    )
    return sheets_df.filter("fault <=> file_fault").select(
        "file_path",
        zeroifnull("sheet_no").alias("sheet_no"),
        "sheet_name",
        coalesce("fault", when(col("header").isNull(), "empty").otherwise("ok")).alias(
            "status"
        ),
        when(is_readable, header_names).alias("column_names"),
        when(is_readable, zeroifnull("data_rows")).alias("data_rows"),
    )


def write_conversions(parsed_df: DataFrame, path: str) -> None:
    """Write each accepted workbook as CSV, partitioned by the source file's suffix, folder and stem.

    Each workbook produces one file, which stays small because xlsx allows only about a million rows per sheet.
    """
    source_path = col("file_path")
    partition_cols = {
        "suffix": substring_index(source_path, ".", -1),
        "folder": get_parent_path(source_path),
        "stem": get_file_stem(source_path),
    }
    lines_df = parsed_df.filter("reason IS NULL").select(
        *alias_columns(partition_cols),
        "record_no",
        join_cells(col("cells")).alias("line"),
    )
    # File count dominates the cost, so set the partition count explicitly to stop AQE from coalescing by size.
    repartitioned_df = lines_df.repartition(
        shuffle_partitions(parsed_df.sparkSession), *partition_cols
    )
    sorted_df = repartitioned_df.sortWithinPartitions(
        *partition_cols, "record_no"
    ).drop("record_no")
    sorted_df.write.partitionBy(*partition_cols).text(path, lineSep="\r\n")


def _read_sheet_rows(workbooks_df: DataFrame, sheet: str | int | None) -> DataFrame:
    return (
        repartition_if_small(
            workbooks_df.select("file_path", "file_bytes"), "file_path"
        )
        .mapInArrow(
            partial(sheet_reader.read_batches, sheet=sheet), sheet_reader.ROW_SCHEMA
        )
        .withColumn(
            "texts", transform("cells", lambda cell: coalesce(trimmed(cell), lit("")))
        )
        .withColumns(
            {
                "row_width": array_size("texts"),
                "has_content": exists("texts", lambda text: text != ""),
            }
        )
        .drop("cells")
    )


def _validate_sheets(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return one row per workbook with its rejection reason (if any), its width, and its header as ``cells``."""
    stats_df = rows_df.groupBy("file_path").agg(
        F.max("fault").alias("fault"),
        F.max("row_width").alias("width"),
        F.max(when(col("has_content"), col("sheet_row"))).alias("last_row"),
        count_if(col("has_content") & (col("sheet_row") > 1)).alias("filled"),
    )
    accepted_file_cols = {
        "cells": _pad_row(col("texts")),
        "expected_rows": col("filled"),
        "loaded_rows": col("last_row") - 1,
    }
    return (
        files_df.select(*FILE_COLUMNS)
        .join(stats_df, "file_path", "left")
        .join(
            rows_df.filter("sheet_row = 1").select("file_path", "texts"),
            "file_path",
            "left",
        )
        .withColumn(
            "reason", coalesce("fault", when(col("last_row").isNull(), "empty"))
        )
        .withColumns(
            {
                name: when(col("reason").isNull(), value)
                for name, value in accepted_file_cols.items()
            }
        )
        .select(
            *FILE_COLUMNS,
            "reason",
            column_names(col("cells")).alias("column_names"),
            *accepted_file_cols,
            "width",
        )
    )


def _pad_row(cells: Column) -> Column:
    """Pad a row's cells with empty strings to the sheet's width, treating a null row as empty."""
    return F.slice(
        concat(coalesce(cells, text_array([])), array_repeat(lit(""), "width")),
        1,
        col("width"),
    )
