"""Landing folder readers and helpers for parsed output.

A *files* DataFrame has ``file_path``, ``stage_table`` (null if unassigned), ``modified_at`` and
``file_bytes``. Files with any schema parse into one *parsed* table with ``PARSED_COLUMNS``: one row per
file, with its raw header in ``cells``, and one row per record of each accepted file.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from mapflow.frames import create_local_df, union_all
from mapflow.functions.columns import col, case_when, null
from mapflow.functions.naming import safe_name
from mapflow.functions.paths import (
    get_file_name,
    get_parent_path,
    get_file_stem,
    get_file_extension,
)
from mapflow.functions.text import folded
from mapflow.operators.ordering import number_by_sort
from mapflow.sources import direct_files
from mapflow.sources.scratch import materialize
from mapflow.sources.storage import (
    STREAM_OPTIONS,
    file_location,
    get_file_system,
    without_globs,
)

cloudpickle.register_pickle_by_value(direct_files)

FILE_COLUMNS = ("file_path", "stage_table", "modified_at")
VALIDATION_COLUMNS = ("reason", "column_names", "expected_rows", "loaded_rows")
PARSED_COLUMNS = (*FILE_COLUMNS, *VALIDATION_COLUMNS, "is_record", "record_no", "cells")
RECORD_COLUMNS = (*FILE_COLUMNS, "column_names", "record_no", "cells")

# A CSV file above this size is read in blocks instead of whole.
LARGE_FILE_BYTES = 8 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Extract(NamedTuple):
    """A single source extract: its raw header, and the ``record_no`` and ``cells`` of each data record."""

    header: list[str | None]
    records: DataFrame


def read_landing_folder(
    spark: SparkSession, path: str, stage_tables: Mapping[str, str] | None = None
) -> DataFrame:
    """Read all extracts under a folder, or a single file, with paths relative to the folder.

    ``stage_tables`` maps regular expressions to staging table names; the first pattern that matches a
    file's path determines its table. ``location`` is set only for files that Spark's readers can open.
    """
    scanned_files = _scan_files(spark, spark.read, path, stage_tables)
    return union_all(
        [scanned_files, materialize(find_skipped_files(spark, path, stage_tables)).rows]
    )


def stream_landing_folder(
    spark: SparkSession, path: str, stage_tables: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the same files as :func:`read_landing_folder`, excluding those from :func:`find_skipped_files`.

    Micro-batches get no column pruning, so large files omit ``file_bytes`` and are read from their ``location``.
    """
    files = _scan_files(
        spark, spark.readStream.options(**STREAM_OPTIONS), path, stage_tables
    )
    is_large = col("size_bytes") > LARGE_FILE_BYTES
    return union_all(
        [files.filter(~is_large), files.filter(is_large).drop("file_bytes")]
    )


def find_skipped_files(
    spark: SparkSession,
    path: str,
    stage_tables: Mapping[str, str] | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Read the empty or hidden extracts that Spark's listing skips, excluding any ``file_path`` in ``known``."""
    location, folder = _location_and_folder(spark, path)
    listing = create_local_df(
        spark, [{"location": location}], "location string"
    ).mapInArrow(direct_files.list_overlooked, direct_files.LISTING_SCHEMA)
    extracts = filter_by_suffix(listing, "csv", "xlsx")
    if known is not None:
        extracts = extracts.join(known.select("file_path"), "file_path", "left_anti")
    reader = partial(direct_files.with_contents, folder=folder)
    files = extracts.repartition("file_path").mapInArrow(
        reader, f"{direct_files.LISTING_SCHEMA}, file_bytes binary"
    )
    return _with_file_metadata(files, stage_tables)


def file_size(files: DataFrame) -> Column:
    """Return the file size in bytes, using listing metadata when available to avoid reading the content."""
    return (
        col("size_bytes")
        if "size_bytes" in files.columns
        else octet_length("file_bytes").cast("bigint")
    )


def filter_by_suffix(files: DataFrame, *suffixes: str) -> DataFrame:
    """Keep files with one of the given extensions, ignoring case."""
    return files.filter(get_file_extension(col("file_path")).isin(*suffixes))


def list_extracts(files: DataFrame) -> DataFrame:
    """List the extracts in each folder in name order, with their default staging table.

    A CSV with the same folder and stem as a workbook is treated as its converted copy and excluded.
    """
    path = col("file_path")
    extracts = filter_by_suffix(files, "csv", "xlsx").select(
        path,
        get_parent_path(path).alias("folder"),
        get_file_name(path).alias("file_name"),
        get_file_stem(path).alias("stem"),
        file_size(files).alias("size_bytes"),
        (get_file_extension(path) == "xlsx").alias("needs_conversion"),
    )
    has_workbook = F.max("needs_conversion").over(Window.partitionBy("folder", "stem"))
    originals = extracts.withColumn("has_workbook", has_workbook).filter(
        "needs_conversion OR NOT has_workbook"
    )
    return number_by_sort(
        originals, [lower("file_name"), col("file_name")], "list_no", within=["folder"]
    ).select(
        "file_path",
        "folder",
        "file_name",
        "list_no",
        "size_bytes",
        "needs_conversion",
        safe_name(col("stem")).alias("default_table"),
    )


def build_parsed_table(file_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Union file-level and record-level rows into a parsed table."""
    files = file_rows.withColumns({"is_record": lit(False), "record_no": lit(0)})
    return union_all(
        df.select(*PARSED_COLUMNS)
        for df in (files, records.withColumn("is_record", lit(True)))
    )


def file_report(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed file, with its staging name and status.

    The status is REJECTED if the file has a rejection ``reason``, WARNING if blank records were loaded
    (``loaded_rows`` exceeds the non-blank count in ``expected_rows``), and COMPLETE otherwise.
    """
    status = (
        when(col("reason").isNotNull(), "REJECTED")
        .when(col("loaded_rows") == col("expected_rows"), "COMPLETE")
        .otherwise("WARNING")
    )
    return parsed_df.filter("NOT is_record").select(
        *FILE_COLUMNS,
        coalesce("stage_table", safe_name(get_file_stem(col("file_path")))).alias(
            "stage_name"
        ),
        status.alias("status"),
        *VALIDATION_COLUMNS,
        array_size("column_names").alias("column_count"),
        col("cells").alias("raw_headers"),
    )


def header_changes(report: DataFrame) -> DataFrame:
    """Return one row per header cell of a :func:`file_report`, flagging changes other than case and trimming."""
    pairs = posexplode(arrays_zip("raw_headers", "column_names")).alias("place", "pair")
    raw_header = F.col("pair.raw_headers")
    name = F.col("pair.column_names")
    note = when(name != safe_name(raw_header), "duplicate").when(
        ~name.eqNullSafe(folded(raw_header)), "normalized"
    )
    return report.select("file_path", pairs).select(
        "file_path",
        (col("place") + 1).alias("column_no"),
        coalesce(raw_header, lit("")).alias("raw_header"),
        name.alias("column_name"),
        note.alias("change_note"),
    )


def cell_by_name(name: str) -> Column:
    """Look up a record's cell by column name, returning null if its file has no such column."""
    return get("cells", array_position("column_names", name).cast("int") - 1)


def _scan_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    stage_tables: Mapping[str, str] | None,
) -> DataFrame:
    """Scan the files that Spark lists. File content is read only by queries that use it."""
    location, folder = _location_and_folder(spark, path)
    files = reader.load(
        without_globs(location),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    ).select(
        substr(file_location(), lit(len(folder) + 2)).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("file_bytes"),
        F.col("_metadata.file_size").alias("size_bytes"),
        file_location().alias("location"),
    )
    return _with_file_metadata(files, stage_tables)


def _with_file_metadata(
    files: DataFrame, stage_tables: Mapping[str, str] | None
) -> DataFrame:
    table_cases = (
        (col("file_path").rlike(pattern), name)
        for pattern, name in (stage_tables or {}).items()
    )
    modified_at = col("modified_at").cast("timestamp_ntz")
    return files.withColumns(
        {
            "stage_table": case_when(table_cases, null("string")),
            "modified_at": modified_at,
        }
    )


def _location_and_folder(spark: SparkSession, path: str) -> tuple[str, str]:
    fs = get_file_system(spark, str(path))
    location = fs.existing(str(path))
    return location, location if fs.is_folder(location) else location.rpartition("/")[0]
