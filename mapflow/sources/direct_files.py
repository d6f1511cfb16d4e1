"""Direct file access from tasks, for operations that Spark's readers and writers don't support.

This module is pickled by value and runs on executors, so it imports nothing from the package.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem

LISTING_SCHEMA = "file_path string, modified_at timestamp, size_bytes bigint"

_LISTING = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop path for Arrow, percent-encoding it and normalizing the S3 scheme."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@"))


def list_overlooked(locations: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the files at or under each ``location`` that Spark skips.

    These are empty files and files with a path component that starts with a dot or an underscore.
    """
    for fs, path in (
        resolve_arrow_path(uri)
        for batch in locations
        for uri in batch["location"].to_pylist()
    ):
        entries, folder = [fs.get_file_info(path)], path.rpartition("/")[0]
        if not entries[0].is_file:
            entries, folder = fs.get_file_info(FileSelector(path, recursive=True)), path
        files = (
            (entry.path.removeprefix(folder), entry)
            for entry in entries
            if entry.is_file
        )
        skipped_files = [
            {
                "file_path": relative_path.lstrip("/"),
                "modified_at": entry.mtime,
                "size_bytes": entry.size,
            }
            for relative_path, entry in files
            if entry.size == 0 or re.search("/[._]", relative_path)
        ]
        yield pa.RecordBatch.from_pylist(skipped_files, _LISTING)


def with_contents(
    listing: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Add ``file_bytes`` to a file listing, reading one file at a time."""
    for batch in listing:
        for index, relative_path in enumerate(batch["file_path"].to_pylist()):
            fs, path = resolve_arrow_path(f"{folder}/{relative_path}")
            with fs.open_input_file(path) as stream:
                yield batch.slice(index, 1).append_column(
                    "file_bytes", pa.array([stream.read()], pa.binary())
                )
