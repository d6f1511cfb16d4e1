"""Lossless CSV parsing with a separate header for each file.

A file's header is its first non-blank record. A file is rejected for ``encoding`` (not UTF-8),
``quoting`` (an unclosed quote), ``no_header`` or ``ragged`` (a record's column count differs from the
header's). Rejected files produce no records.

A small file is parsed within a single row, with no shuffle. A large file is split across tasks; see
:mod:`mapflow.sources.csv_blocks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    count_if,
    exists,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    substr,
    transform,
    when,
    zeroifnull,
)

from mapflow.errors import Problem, Rejected
from mapflow.frames import union_all
from mapflow.functions import csv_text
from mapflow.functions.columns import col, alias_columns, explode_rows
from mapflow.functions.naming import column_names
from mapflow.functions.paths import get_file_extension
from mapflow.operators.partitioning import join_lookup, repartition_if_small
from mapflow.sources.csv_blocks import CountedLines, lines_in_cells, read_lines
from mapflow.sources.landing import (
    FILE_COLUMNS,
    LARGE_FILE_BYTES,
    PARSED_COLUMNS,
    Extract,
    build_parsed_table,
    file_size,
    find_skipped_files,
    filter_by_suffix,
)
from mapflow.sources.scratch import materialize
from mapflow.sources.storage import file_location, get_file_system

# Maximum number of large files to read by explicit path. Above this, scan their folder and filter.
MAX_NAMED_FILES = 1000


def parse_csv_files(
    files: DataFrame, split_above: int = LARGE_FILE_BYTES, *, with_records: bool = True
) -> DataFrame:
    """Parse the CSV files in ``files``; see :mod:`mapflow.sources.landing` for the input and output schemas.

    If ``with_records`` is false, files are still validated, but only file-level rows are returned.
    """
    files = filter_by_suffix(files, "csv")
    is_large = file_size(files) > split_above
    large_df = files.filter(is_large)
    if large_df.isEmpty():
        return _parse_whole_files(files, with_records)
    parsed_dfs = [
        _parse_whole_files(files.filter(~is_large.eqNullSafe(True)), with_records)
    ]
    is_on_disk = (
        col("location").isNotNull() if "location" in files.columns else lit(False)
    )
    for df, reader in (
        (large_df.filter(is_on_disk), _read_file_lines),
        (large_df.filter(~is_on_disk), lines_in_cells),
    ):
        if not df.isEmpty():
            parsed_dfs.append(
                _parse_in_blocks(df, CountedLines.of(reader(df)), with_records)
            )
    return union_all(parsed_dfs)


def read_extract(spark: SparkSession, path: str) -> Extract:
    """Read one extract of any size from a file, or from a folder of numbered parts split at line boundaries.

    Raises ``Rejected`` for an invalid extract. Ragged records are only detected later, when they are processed.
    """
    fs = get_file_system(spark, str(path))
    location = fs.existing(str(path))
    if location.rpartition("/")[2].startswith((".", "_")) and not fs.is_folder(
        location
    ):
        counted_lines = CountedLines.of(
            lines_in_cells(find_skipped_files(spark, location))
        )
    else:
        counted_lines = CountedLines.of(
            read_lines(spark, [location], file_path=lit(""))
        )
    error, header = counted_lines.find_header()
    if header is None:
        raise Rejected(f"extract {path}", [Problem(error or "no_header")])
    body = counted_lines.records().filter(col("position") > header.position)
    return Extract(
        header.cells,
        body.select((col("position") - header.position).alias("record_no"), "cells"),
    )


def _parse_whole_files(files: DataFrame, with_records: bool) -> DataFrame:
    """Parse each file within its own row.

    ``records`` and ``body`` are produced by single-row generators so that the optimizer cannot inline
    the parsing expressions into downstream filters or lambdas.
    """
    text = col("text")
    header = col("header")
    body = col("body")
    header_at = col("header_at")
    error = when(text.isNull(), "encoding").when(
        csv_text.has_unbalanced_quotes(text), "quoting"
    )
    records = transform(csv_text.split_records(text), csv_text.split_cells)
    sections = {
        "header": get("records", header_at - 1),
        "body": F.slice("records", header_at + 1, size("records")),
    }
    is_ragged = exists(body, lambda cells: size(cells) != size(header))
    validated_df = (
        repartition_if_small(files.select(*FILE_COLUMNS, "file_bytes"), "file_path")
        .withColumn("text", csv_text.decode_utf8(col("file_bytes")))
        .select(
            *FILE_COLUMNS,
            error.alias("fault"),
            explode(array(records)).alias("records"),
        )
        .withColumn(
            "header_at",
            array_position(transform("records", csv_text.has_content), True).cast(
                "int"
            ),
        )
        .select(*FILE_COLUMNS, "fault", explode_rows([sections]))
        .withColumn(
            "reason",
            coalesce(
                "fault", when(header.isNull(), "no_header").when(is_ragged, "ragged")
            ),
        )
    )

    accepted_exprs = {
        "column_names": column_names(header),
        "expected_rows": size(F.filter(body, csv_text.has_content)).cast("bigint"),
        "loaded_rows": size(body).cast("bigint"),
        "records": concat(array(header), body) if with_records else array(header),
    }
    is_accepted = col("reason").isNull()
    return (
        validated_df.withColumns(
            {name: when(is_accepted, expr) for name, expr in accepted_exprs.items()}
        )
        .select("*", posexplode_outer("records").alias("place", "cells"))
        .withColumn("record_no", zeroifnull("place").cast("bigint"))
        .withColumn("is_record", col("record_no") > 0)
        .select(*PARSED_COLUMNS)
    )


def _read_file_lines(files: DataFrame) -> DataFrame:
    """Read the listed files from storage by line, so no task holds a whole file. May include lines of other files."""
    listing = files.select("location", "file_path").take(MAX_NAMED_FILES + 1)
    folder = listing[0].location.removesuffix(listing[0].file_path)
    file_path = substr(file_location(), lit(len(folder) + 1))
    if len(listing) <= MAX_NAMED_FILES:
        return read_lines(
            files.sparkSession, [entry.location for entry in listing], file_path
        )
    is_large = F.col("_metadata.file_size") >= files.agg(F.min("size_bytes")).first()[0]
    return read_lines(
        files.sparkSession,
        [folder],
        file_path,
        is_large & (get_file_extension(file_path) == "csv"),
    )


def _parse_in_blocks(
    files: DataFrame, counted_lines: CountedLines, with_records: bool
) -> DataFrame:
    record_stats = {
        "width": size("cells"),
        "has_content": csv_text.has_content(col("cells")),
    }
    records = materialize(counted_lines.records().withColumns(record_stats)).rows
    file_rows = materialize(
        _validate_files(files, counted_lines.faults(), records)
    ).rows
    body = (
        join_lookup(
            records,
            file_rows.filter("reason IS NULL").drop("cells"),
            ["file_path"],
            "position",
            "inner",
        )
        .withColumn("record_no", col("position") - col("header_at"))
        .filter("record_no > 0")
    )
    return build_parsed_table(file_rows, body.filter(lit(with_records)))


def _validate_files(
    files: DataFrame, parse_errors: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one row per file with its validation result, raw header (``cells``) and header position."""
    stats_by_width = records.groupBy("file_path", "width").agg(
        F.min(when(col("has_content"), col("position"))).alias("first"),
        F.max("position").alias("last"),
        count_if("has_content").alias("filled"),
    )
    # A file is ragged if more than one column count occurs at or after its header.
    is_ragged = count_if(col("last") >= col("position")) > 1
    file_stats = (
        stats_by_width.withColumn(
            "position", F.min("first").over(Window.partitionBy("file_path"))
        )
        .groupBy("file_path", "position")
        .agg(
            F.max("last").alias("last"),
            F.sum("filled").alias("filled"),
            is_ragged.alias("is_ragged"),
        )
    )
    headers = join_lookup(
        records,
        materialize(file_stats).rows,
        ["file_path", "position"],
        "position",
        "inner",
    )

    reason = coalesce(
        "fault",
        when(col("cells").isNull(), "no_header").when(col("is_ragged"), "ragged"),
    )
    accepted_exprs = {
        "column_names": column_names(col("cells")),
        "expected_rows": col("filled") - 1,
        "loaded_rows": col("last") - col("position"),
        "cells": col("cells"),
    }
    accepted_columns = alias_columns(
        {name: when(~col("is_ragged"), expr) for name, expr in accepted_exprs.items()}
    )
    return (
        files.select(*FILE_COLUMNS)
        .join(parse_errors, "file_path", "left")
        .join(headers, "file_path", "left")
        .select(
            *FILE_COLUMNS,
            reason.alias("reason"),
            *accepted_columns,
            col("position").alias("header_at"),
        )
    )
