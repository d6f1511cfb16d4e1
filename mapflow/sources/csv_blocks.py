"""Parallel record splitting for CSV files of any size, including files with multi-line cells.

A file is split into blocks of lines. Whether a line starts inside a quoted cell depends only on the
number of preceding quotes, so each block counts its records for both starting states, and a running
total over the blocks selects the correct count. Only lines of multi-line records are shuffled.

A *lines* DataFrame has ``file_path``, ``block``, ``line_no`` and ``line``. Blocks sort in file order,
and the lines of a block arrive in order within a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    collect_list,
    count_if,
    floor,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from mapflow.frames import as_schema
from mapflow.functions import csv_text
from mapflow.functions.columns import col, struct_of
from mapflow.operators.ordering import running_window
from mapflow.operators.partitioning import filter_without_pushdown, join_lookup
from mapflow.sources.scratch import materialize
from mapflow.sources.storage import without_globs

LINES_PER_BLOCK = 1 << 14

_HEADER_SEARCH_STEP = 1024
# After counting, a block is identified by its first line number.
_BLOCK_KEY = ["file_path", "first_line"]
_RUNNING_COUNTS = "first_line bigint, is_flipped boolean, begun_if_outside bigint, begun_if_inside bigint"


def read_lines(
    spark: SparkSession,
    paths: list[str],
    file_path: Column,
    wanted: Column | str = "true",
) -> DataFrame:
    """Read lines from the files under ``paths`` that match ``wanted``, with one block per input split.

    Files assigned the same ``file_path`` are parts of one file. Parts sort by path length first, so 9 precedes 10.
    """
    part_path = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    lines = spark.read.text(
        [without_globs(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    )
    return lines.filter(wanted).select(
        file_path.alias("file_path"),
        struct_of(
            {"name_length": length(part_path), "piece": part_path, "start": offset}
        ).alias("block"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )


def lines_in_cells(files: DataFrame) -> DataFrame:
    """Split the ``file_bytes`` column into lines. A file that is not valid UTF-8 yields one null line."""
    lines = posexplode_outer(
        split(csv_text.decode_utf8(col("file_bytes")), "\n")
    ).alias("line_no", "line")
    return files.select("file_path", lines).withColumn(
        "block", floor(col("line_no") / LINES_PER_BLOCK)
    )


@dataclass(frozen=True)
class CountedLines:
    """Lines with running counts, plus per-block state. Both are materialized to keep blocks stable across passes."""

    lines: DataFrame
    blocks: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> CountedLines:
        counted_lines = materialize(_count_within_blocks(lines)).rows
        return cls(
            counted_lines, materialize(_resolve_block_states(counted_lines)).rows
        )

    def faults(self) -> DataFrame:
        """Return the parse error (``fault``) for each ``file_path``: ``encoding``, ``quoting`` or null."""
        return self.blocks.groupBy("file_path").agg(F.max("fault").alias("fault"))

    def records(self) -> DataFrame:
        """Return ``file_path``, 1-based ``position`` and ``cells`` per record, skipping files with parse errors."""
        valid = self.blocks.filter("fault IS NULL").select(
            *_BLOCK_KEY, "block", "starts_inside", "begun_before"
        )
        lines = join_lookup(
            self.lines.drop("block"), valid, _BLOCK_KEY, "line_no", "inner"
        )
        lines = lines.withColumn("position", col("begun_before") + _records_started())

        is_single_line = ~col("flips") & (col("is_flipped") == col("starts_inside"))
        single_line = lines.filter(is_single_line & col("has_text")).select(
            "file_path", "position", "line"
        )
        joined_text = array_join(
            sort_array(collect_list(struct("block", "line_no", "line")))["line"], "\n"
        )
        multi_line = (
            lines.filter(~is_single_line)
            .groupBy("file_path", "position")
            .agg(joined_text.alias("line"))
        )

        line = col("line")
        record = when(
            line.endswith("\r"), substring(line, 1, length(line) - 1)
        ).otherwise(line)
        raw_records = single_line.unionByName(multi_line).withColumn("record", record)
        return raw_records.select(
            "file_path", "position", csv_text.split_cells(col("record")).alias("cells")
        )

    def find_header(self) -> tuple[str | None, Row | None]:
        """Return the parse error and first non-blank record, assuming the lines belong to a single file.

        The search starts with the leading blocks and expands only while every record is blank.
        """
        error, record_count = self.blocks.agg(
            F.max("fault"), zeroifnull(F.sum("begun"))
        ).first()
        header, limit = None, 0
        while not error and header is None and limit < record_count:
            limit = max(limit, 1) * _HEADER_SEARCH_STEP
            line_range = self.blocks.filter(col("begun_before") <= limit).agg(
                F.min("first_line"), F.max("last_line")
            )
            leading_lines = CountedLines(
                self.lines.filter(col("line_no").between(*line_range.first())),
                self.blocks,
            )
            records = leading_lines.records().filter(col("position") <= limit)
            header = (
                filter_without_pushdown(records, csv_text.has_content(col("cells")))
                .orderBy("position")
                .first()
            )
        return error, header


def _count_within_blocks(lines: DataFrame) -> DataFrame:
    """Add running record counts to each line for both block starting states: outside and inside a quoted cell.

    Lines already arrive in order, so the sums are computed in the scan task. This avoids the shuffle
    and sort that a window function would require.
    """

    def with_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block = None
        for batch in batches:
            block_ids = batch["block_id"].to_numpy()
            boundaries = [
                0,
                *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1),
                len(block_ids),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                run = batch.slice(start, end - start)
                if block_ids[start] != current_block:
                    current_block = block_ids[start]
                    first_line = run["line_no"][0].as_py()
                    toggle_offset = outside_offset = inside_offset = 0
                toggles, has_text = (
                    run[name].to_numpy(zero_copy_only=False)
                    for name in ("flips", "has_text")
                )
                toggle_counts = toggle_offset + toggles.cumsum()
                is_toggled = (toggle_counts - toggles) % 2 == 1
                outside = outside_offset + (has_text & ~is_toggled).cumsum()
                inside = inside_offset + (has_text & is_toggled).cumsum()
                toggle_offset = toggle_counts[-1]
                outside_offset = outside[-1]
                inside_offset = inside[-1]
                yield pa.record_batch(
                    [
                        *run.columns,
                        np.full(len(run), first_line),
                        is_toggled,
                        outside,
                        inside,
                    ],
                    names,
                )

    line = coalesce("line", lit(""))
    flagged_lines = lines.withColumns(
        {
            "block_id": xxhash64("file_path", "block"),
            "flips": csv_text.has_unbalanced_quotes(line),
            "has_text": ~line.isin("", "\r"),
        }
    )
    schema = StructType(
        [*flagged_lines.schema, *as_schema(_RUNNING_COUNTS)]
    ).toNullable()
    names = schema.names
    is_utf8 = is_valid_utf8("line").eqNullSafe(True)
    return (
        flagged_lines.mapInArrow(with_running_counts, schema)
        .drop("block_id")
        .withColumn("is_utf8", is_utf8)
    )


def _resolve_block_states(counted_lines: DataFrame) -> DataFrame:
    """Compute each block's starting quote state, preceding record count and file-level parse error."""
    file_window = Window.partitionBy("file_path")

    def sum_preceding(name: str) -> Column:
        return F.sum(name).over(running_window(["file_path"], ["block"])) - col(name)

    has_open_quote = F.sum("flips").over(file_window) % 2 == 1
    return (
        counted_lines.groupBy(*_BLOCK_KEY, "block")
        .agg(
            count_if("flips").alias("flips"),
            F.max("begun_if_outside").alias("begun_if_outside"),
            F.max("begun_if_inside").alias("begun_if_inside"),
            bool_and("is_utf8").alias("is_utf8"),
            F.max("line_no").alias("last_line"),
        )
        .withColumn("starts_inside", sum_preceding("flips") % 2 == 1)
        .withColumn("begun", _records_started())
        .withColumn("begun_before", sum_preceding("begun"))
        .withColumn(
            "fault",
            when(~bool_and("is_utf8").over(file_window), "encoding").when(
                has_open_quote, "quoting"
            ),
        )
    )


def _records_started() -> Column:
    """Select the record count that matches the block's starting quote state."""
    return when(col("starts_inside"), col("begun_if_inside")).otherwise(
        col("begun_if_outside")
    )
