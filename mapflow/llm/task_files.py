"""Task-level I/O for formats that Spark doesn't support, on a file system shared by all executors.

Each task attempt writes an immutable file with a unique name. A manifest, which Spark commits like any other
table, lists the valid files, so readers never see orphaned output from retried or lost tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from mapflow.sources.direct_files import resolve_arrow_path
from mapflow.sources.storage import get_file_system, without_globs

MANIFEST = "manifest"


class TaskFile(NamedTuple):
    file_no: int
    name: str
    stream: pa.NativeFile


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its absolute path. Raise ``FileExistsError`` if it is not empty."""
    fs = get_file_system(spark, folder)
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return fs.absolute(folder)


def create_task_file(folder: str, suffix: str) -> TaskFile:
    """Open an output file for the current task attempt, using the partition id as the file number."""
    context = TaskContext.get()
    name = f"{context.partitionId():06d}-{context.taskAttemptId()}{suffix}"
    fs, path = resolve_arrow_path(f"{folder}/{name}")
    return TaskFile(
        context.partitionId(),
        name,
        fs.open_output_stream(path, compression=None, buffer_size=1 << 20),
    )


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, add each file's absolute ``path``, and repartition to about one file per task."""
    folder = get_file_system(spark, folder).existing(folder)
    files_df = spark.read.parquet(without_globs(f"{folder}/{MANIFEST}"))
    return files_df.withColumn("path", concat(lit(f"{folder}/"), "name")).repartition(
        max(1, files_df.count())
    )
