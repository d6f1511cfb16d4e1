"""Copy-on-write planning: find the files a change affects, to avoid rewriting the whole table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapflow.functions.columns import col, struct_of
from mapflow.operators.partitioning import join_lookup
from mapflow.sources.storage import WriteResult, file_location, get_file_system
from mapflow.sources.tables import Snapshot


@dataclass(frozen=True)
class Rewrite:
    """The ``rows`` to rewrite, the ``superseded`` parts that contain them, and those parts' ``untouched`` files.

    To commit the change, replace the superseded parts with the untouched files and the new rows.
    """

    rows: DataFrame
    superseded: frozenset[str]
    untouched: tuple[WriteResult, ...]

    @classmethod
    def of_keys(
        cls, snapshot: Snapshot, keys: DataFrame, compact_below: int = 0
    ) -> Rewrite:
        """Plan a rewrite of files containing any of the distinct ``keys`` or smaller than ``compact_below`` bytes.

        Only the key columns are scanned. Key matching is null-safe.
        """
        spark = keys.sparkSession
        if not snapshot.parts:
            return cls.of_files(spark, snapshot, set())
        key = struct_of(
            {
                name: col(name).cast(snapshot.schema[name].dataType)
                for name in keys.columns
            }
        ).alias("key")
        table = snapshot.read(spark)
        file_col = file_location().alias("file")
        key_locations = table.select(key, file_col, F.col("_metadata.row_index"))
        files = join_lookup(
            key_locations, keys.select(key), ["key"], "row_index", "left_semi"
        ).select("file")
        if compact_below:
            files = files.union(
                table.filter(F.col("_metadata.file_size") < compact_below).select(
                    file_col
                )
            )
        return cls.of_files(
            spark, snapshot, {row.file for row in files.distinct().collect()}
        )

    @classmethod
    def of_files(
        cls, spark: SparkSession, snapshot: Snapshot, files: set[str]
    ) -> Rewrite:
        """Plan a rewrite of ``files``. Parts with subfolders may have partition columns, so are rewritten in full."""
        parts = set(snapshot.parts)
        folders = {file.rpartition("/")[0] for file in files - set(snapshot.parts)}
        partial = parts & folders
        full = parts & files | {
            part
            for folder in folders - parts
            for part in parts
            if folder.startswith(f"{part}/")
        }
        entries = (
            (part, name)
            for part in partial
            for name in get_file_system(spark, part).names_in(part)
        )
        data_files = {
            f"{part}/{name}"
            for part, name in entries
            if not name.startswith((".", "_"))
        }
        rewrite_df = replace(
            snapshot, parts=tuple(sorted(full | data_files & files))
        ).read(spark)
        untouched = (
            WriteResult(spark, path, snapshot.schema)
            for path in sorted(data_files - files)
        )
        return cls(rewrite_df, frozenset(full | partial), tuple(untouched))
