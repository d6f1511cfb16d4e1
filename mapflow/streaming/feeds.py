"""Write streams to warehouse tables with exactly-once semantics.

On restart, Spark replays any micro-batch that was in progress. Each table commits its last batch ID in the
same version as that batch's rows, which makes replays idempotent. Batch IDs are only unique within a
checkpoint, so the commit also identifies the checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mapflow.errors import Problem, raise_if_problems
from mapflow.frames import create_empty_df, union_with_labels
from mapflow.functions.columns import col, cols
from mapflow.operators.ordering import deduplicate_by_key
from mapflow.session import default_settings
from mapflow.sources.rewrites import Rewrite
from mapflow.sources.scratch import materialize, scratch_scope
from mapflow.sources.storage import STREAM_OPTIONS, get_file_system, without_globs
from mapflow.sources.tables import Mark, Table
from mapflow.sources.warehouse import Warehouse

# Each merge also compacts files below this size, so that small files don't accumulate.
SMALL_FILE_BYTES = 1 << 20

# Use RocksDB for state that grows with the data. Spark's default state store keeps it all on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    **options: str | int,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    If ``schema`` is omitted, it is inferred from the existing files. ``options`` are merged over
    ``STREAM_OPTIONS`` and passed to the file source.
    """
    fs = get_file_system(spark, path)
    pattern = without_globs(fs.existing(path))
    if not fs.is_folder(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        folder, _, file_name = pattern.rpartition("/")
        pattern = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(schema or spark.read.parquet(pattern).schema)
    options = STREAM_OPTIONS | options
    if "maxFilesPerTrigger" in options:
        del options["maxBytesPerTrigger"]  # The two options are mutually exclusive.
    return reader.options(**options).parquet(pattern)


def read_table_stream(
    warehouse: Warehouse, name: str, **options: str | int
) -> DataFrame:
    """Stream a table backed by a single Parquet file or directory, using :func:`read_parquet_stream`."""
    snapshot = warehouse.locate(name).snapshot()
    if snapshot is None or len(snapshot.parts) != 1:
        raise FileNotFoundError(
            f"{name!r} is not a single Parquet file or folder in {warehouse.root}"
        )
    return read_parquet_stream(
        warehouse.spark, snapshot.parts[0], snapshot.schema, **options
    )


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame, its micro-batch handler, and a function that reads the current result.

    ``output`` is a table that every batch writes to. ``result`` is unavailable until that table exists.
    ``poll`` fetches input that the streaming source can't discover by itself.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    take_batch: Callable[[DataFrame, Mark], None]
    output: Table
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    has_large_state: bool = False
    poll: Callable[[], None] = lambda: None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the feed, for example with ``processingTime="1 minute"``.

        Raises ``Rejected`` if the output was written under a different checkpoint, without which there is
        no way to tell which rows were already processed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark):
                self.take_batch(batch_df, Mark(self._writer(), batch_id))

        snapshot = self.output.snapshot()
        writer_ids = {
            writer_id
            for writer_id in (snapshot.marks if snapshot else ())
            if writer_id.rsplit("@", 1)[0] == self.name
        }
        problems = (
            Problem("filled_under_another_checkpoint", detail=writer_id)
            for writer_id in writer_ids - {self._writer()}
        )
        raise_if_problems(f"feed {self.name!r}", problems)
        self.poll()
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        writer = writer.option("checkpointLocation", self._checkpoint)
        with default_settings(
            self.warehouse.spark, _ROCKSDB_STATE_CONFIG if self.has_large_state else {}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def keep_running(self, interval: str, poll_seconds: int) -> None:
        """Trigger a micro-batch every ``interval`` until the query is stopped."""
        query = self.start(processingTime=interval)
        while not query.awaitTermination(poll_seconds):
            self.poll()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        if not self.output.exists():
            self.take_batch(
                create_empty_df(self.warehouse.spark, self.rows.schema),
                Mark(self._writer(), -1),
            )
        return self.result()

    @property
    def _checkpoint(self) -> str:
        return self.warehouse.path("checkpoints", self.name)

    def _writer(self) -> str:
        """Return the writer ID: the feed's name plus the query ID from its checkpoint metadata."""
        fs = self.warehouse.fs
        metadata_path = f"{self._checkpoint}/metadata"
        return f"{self.name}@{json.loads(fs.read(metadata_path))['id'] if fs.exists(metadata_path) else ''}"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, into which each micro-batch is upserted.

    ``fold`` reduces rows to one per key; ``_is_new`` distinguishes incoming rows from existing ones. Rows that
    fail the ``keep`` predicate are dropped. A batch rewrites only small files and files that contain its keys.
    """

    table: Table
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]
    keep: str = "true"

    @classmethod
    def combining(
        cls,
        table: Table,
        keys: Sequence[str],
        agg_funcs: Mapping[str, Callable[[Column], Column]],
    ) -> KeyedTable:
        """Create a table that merges each column with its aggregate, such as ``F.sum``, ``F.min`` or ``F.max``."""
        agg_exprs = [
            agg_func(col(name)).alias(name) for name, agg_func in agg_funcs.items()
        ]
        return cls(table, keys, lambda df: df.groupBy(*cols(keys)).agg(*agg_exprs))

    def merge(self, batch_df: DataFrame, mark: Mark) -> None:
        """Upsert a batch that has at most one row per key."""
        snapshot = self.table.snapshot()
        if snapshot is None:
            self.table.publish(
                self.table.prepare(batch_df.filter(self.keep)), mark=mark, based_on=0
            )
            return
        # Materialize even on replay: a stateful query requires every batch to be consumed.
        batch_df = materialize(batch_df).rows
        if not snapshot.has(mark):
            rewrite = Rewrite.of_keys(
                snapshot, batch_df.select(*cols(self.keys)), SMALL_FILE_BYTES
            )
            merged_df = self.fold(
                union_with_labels("_is_new", {False: rewrite.rows, True: batch_df})
            )
            parts = (
                *rewrite.untouched,
                self.table.prepare(
                    merged_df.filter(self.keep).select(*cols(batch_df.columns))
                ),
            )
            self.table.publish(
                *parts,
                superseded=rewrite.superseded,
                mark=mark,
                based_on=snapshot.version,
            )


def aggregate_feed(
    warehouse: Warehouse,
    table: Table,
    name: str,
    agg_df: DataFrame,
    keys: Sequence[str],
    predicate: str = "true",
) -> Feed:
    """Upsert a streaming aggregation into a table, deleting keys that no longer satisfy ``predicate``."""
    sink = KeyedTable(
        table, keys, lambda df: deduplicate_by_key(df, keys, col("_is_new")), predicate
    )
    return Feed(warehouse, name, agg_df, sink.merge, table, table.read, "update")
