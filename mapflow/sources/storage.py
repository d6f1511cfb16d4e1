"""Read and write small files and Parquet directories on any Hadoop-compatible file system."""

from __future__ import annotations

import io
import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import pyarrow.parquet as pq
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.types import StructType

from mapflow.frames import Record, to_arrow_table, as_schema
from mapflow.functions.columns import case_when, alias_columns, null

# maxBytesPerTrigger caps the micro-batch size, which bounds the work lost if a stream stops during a backlog.
# maxFileAge is raised to include late-arriving files: by default Spark ignores files a week older than the newest.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 << 30), "maxFileAge": "1000000d"}

_RENAME_LOCK = threading.Lock()


def unique_name() -> str:
    return uuid.uuid4().hex


class FileSystem:
    """Wrapper around the Hadoop file system for a location, using the cluster's credentials."""

    def __init__(self, context: SparkContext, location: str):
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def existing(self, path: str) -> str:
        """Return the fully qualified path, raising ``FileNotFoundError`` if it does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(f"there is nothing at {path}")
        return self.absolute(path)

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def stamp(self, path: str) -> tuple[int, int]:
        """Return the modification time and length, used to detect that a path was rewritten."""
        status = self._fs.getFileStatus(self._path(path))
        return status.getModificationTime(), status.getLen()

    def names_in(self, folder: str) -> list[str]:
        path = self._path(folder)
        entries = self._fs.listStatus(path) if self._fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write a new file. An existing one is never overwritten."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, temp_path: str, path: str) -> bool:
        """Commit a file by renaming it to ``path``. Return ``False`` if another writer already created ``path``."""
        with _RENAME_LOCK:
            if not self.exists(path) and self._fs.rename(
                self._path(temp_path), self._path(path)
            ):
                return True
        if not self.exists(path):
            raise OSError(f"cannot rename {temp_path} to {path}")
        return False

    def temporary_folder(self, prefix: str) -> TemporaryFolder:
        """Create a temporary directory whose path is ``prefix`` plus a unique suffix."""
        path = prefix + unique_name()
        return TemporaryFolder(path, self._fs, self._path(path))


class TemporaryFolder:
    """A new directory that is deleted on release or when the Spark application exits, unless :meth:`keep` is called."""

    def __init__(self, path: str, hadoop_fs: Any, hadoop_path: Any):
        self.path = path
        self._fs = hadoop_fs
        self._path = hadoop_path
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def keep(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)

    def release(self) -> None:
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)


def get_file_system(spark: SparkSession, location: str) -> FileSystem:
    return FileSystem(spark.sparkContext, location)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(without_globs, paths))


def file_location() -> Column:
    """Return the full path of the input file. Spark uses filters on it to prune files before opening them."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def without_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)


@dataclass(frozen=True)
class WriteResult:
    """A written Parquet directory and the metrics observed during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: Mapping[str, Any] = field(default_factory=dict)
    held_in: TemporaryFolder | None = None

    @cached_property
    def rows(self) -> DataFrame:
        return read_parquet(self.spark, self.schema, self.path)

    def keep(self) -> None:
        """Make the output permanent if it was written to its own temporary directory."""
        if self.held_in:
            self.held_in.keep()


def write_parquet(rows: DataFrame, path: str, **metrics: Column) -> WriteResult:
    """Write rows to a new directory, evaluating the aggregates in ``metrics`` in the same pass."""
    return WriteResult(
        rows.sparkSession, path, rows.schema, _write_with_metrics(rows, path, metrics)
    )


def write_parts(
    rows: DataFrame, path: str, parts: Mapping[str, Column], **metrics: Column
) -> dict[str, WriteResult]:
    """Write each row to the first partition in ``parts`` whose condition it matches, in a single pass."""
    spark = rows.sparkSession
    partition_col = case_when(
        ((condition, name) for name, condition in parts.items()), null("string")
    )
    observed = _write_with_metrics(
        rows.withColumn("part", partition_col), path, metrics, partition_by="part"
    )
    results = {
        name: WriteResult(spark, part_path(path, name), rows.schema, observed)
        for name in parts
    }
    for result in results.values():
        if not get_file_system(spark, path).exists(result.path):
            write_records(spark, [], rows.schema, result.path)
    return results


def part_path(path: str, name: str) -> str:
    return f"{path}/part={name}"


def write_records(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str, path: str
) -> WriteResult:
    """Write a few config or log records to a new directory from the driver, avoiding the cost of a Spark job."""
    result = WriteResult(spark, path, as_schema(schema))
    buffer = io.BytesIO()
    pq.write_table(to_arrow_table(records, result.schema), buffer)
    get_file_system(spark, path).write(f"{path}/records.parquet", buffer.getvalue())
    return result


def _write_with_metrics(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    partition_by: str | None = None,
) -> dict:
    """Write Parquet and return its metrics, observed in the write stage so that retried tasks count only once."""
    observation = Observation()
    observed_df = (
        rows.observe(observation, *alias_columns(metrics)) if metrics else rows
    )
    observed_df.write.parquet(path, partitionBy=partition_by)
    return observation.get if metrics else {}
