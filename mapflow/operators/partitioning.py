"""Size estimation, skew handling, and the shared join used by all lookups."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType

from mapflow.functions.columns import any_of, col, cols, case_when
from mapflow.sources.scratch import materialize
from mapflow.sources.sharing import compute_once
from mapflow.sources.storage import WriteResult

# Input below this size fits in a single task, regardless of key skew.
SMALL_BYTES = 1 << 20
# Maximum decoded size of a broadcast table. Several may be in memory at once.
MAX_BROADCAST_BYTES = 64 << 20
# Fraction of that limit to fill with a larger table's hot keys, leaving headroom for wider-than-average rows.
HOT_KEY_BROADCAST_FILL = 0.9
# Groups with fewer rows are not worth salting.
MIN_HOT_ROWS = 10_000
# Number of key hash bits in the skew bound. Each bit halves the chance of missing a hot key.
BOUND_BITS = 20
# Prune a lookup table before joining if it is at least this many times larger than the source's join keys.
LOOKUP_PRUNING_RATIO = 8
# Minimum compressed input size that justifies a separate task.
TASK_BYTES = 256 << 10
# Minimum split size of Spark's file scans.
SCAN_SPLIT_BYTES = 4 << 20

SALT_COLUMN = "_slice"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= SMALL_BYTES


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the input :func:`is_small`, so that aggregating it avoids a shuffle."""
    return rows.coalesce(1) if is_small(rows) else rows


def decoded_size(rows: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of the decoded rows, in bytes."""
    row_bytes = lit(16 * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return coalesce(F.sum(row_bytes), lit(0))


def measured_bytes(rows: DataFrame) -> int:
    """Compute the :func:`decoded_size` of the rows. Triggers a scan."""
    return coalesce_if_small(rows).agg(decoded_size(rows)).first()[0]


def allows_broadcast(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def fits_broadcast(rows: DataFrame, size: int | None = None) -> bool:
    """Return whether the session allows broadcasts and the rows are within ``MAX_BROADCAST_BYTES``.

    File sizes can only rule a table out. Compression ratios are unbounded, so even the smallest table is measured,
    unless its decoded ``size`` is known.
    """
    if not allows_broadcast(rows.sparkSession):
        return False
    if size is not None:
        return size <= MAX_BROADCAST_BYTES
    return (
        estimated_bytes(rows) <= MAX_BROADCAST_BYTES
        and measured_bytes(rows) <= MAX_BROADCAST_BYTES
    )


def repartition_if_small(rows: DataFrame, by: str) -> DataFrame:
    """Repartition to parallelize expensive per-row work when the scan produces too few tasks.

    Input that already saturates the cluster is returned unchanged, without a shuffle.
    """
    size = estimated_bytes(rows)
    target_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES
    )
    scan_tasks = size // SCAN_SPLIT_BYTES + 1
    return (
        rows.repartition(target_tasks, col(by))
        if target_tasks >= 2 * scan_tasks
        else rows
    )


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance the sparse output of a large scan, such as failed rows, to avoid writing many small files."""
    return rows.hint("rebalance")


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without evaluating them twice.

    Catalyst pushes a plain filter below its input projections by inlining their expressions,
    which repeats every cast or parse. Generators are not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


class KeySkewBound(NamedTuple):
    """A row count and a probabilistic upper bound on rows per key. Needs no grouping, so any pass can compute it.

    Each bit of the key's hash splits the rows in two. Distinct keys nearly balance out, but one key's rows all fall on
    one side, so the sides differ by at least that key's row count with probability 1/2 or more. The bound is the
    largest imbalance over ``BOUND_BITS`` bits. It underestimates at most once in a million, and only affects
    plan selection.
    """

    keyed_rows: int
    fullest_key: int

    @classmethod
    def metrics(
        cls, keys: Sequence[str], where: Column | None = None
    ) -> dict[str, Column]:
        """Build the aggregates that compute the bound over all rows, or over those matching ``where``."""
        key_hash, row_count = xxhash64(*cols(keys)), F.count("*")
        if where is not None:
            key_hash, row_count = when(where, key_hash).otherwise(0), count_if(where)
        set_bit_counts = (
            F.sum(bit_get(key_hash, lit(bit))) for bit in range(BOUND_BITS)
        )
        max_imbalance = greatest(
            *(F.abs(2 * count - row_count) for count in set_bit_counts), lit(0)
        )
        return dict(zip(cls._fields, (row_count, max_imbalance)))


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt values for each.

    Keys are counted by hash bucket, so the count is exact, combines on the map side and returns at
    most two rows per shuffle partition, regardless of key cardinality. The few non-skewed keys that
    share a bucket with a hot key are salted too.
    """

    bucket: Column
    slices_by_bucket: Mapping[int, int]

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], bounds: Sequence[KeySkewBound] = ()
    ) -> HotKeys:
        """Detect hot keys: those with more than half the rows of an average shuffle partition.

        Given the ``bounds`` of all input tables, the rows are scanned only if a key could be hot.
        """
        num_partitions = shuffle_partitions(rows.sparkSession)

        def get_skew_threshold(total_rows: int) -> int:
            return max(MIN_HOT_ROWS, total_rows // (2 * num_partitions))

        # Cast so that a key hashes the same in any other table, regardless of its type there.
        typed_keys = (col(key).try_cast(rows.schema[key].dataType) for key in keys)
        bucket = pmod(xxhash64(*typed_keys), max(1024, 32 * num_partitions))
        total_rows = sum(bound.keyed_rows for bound in bounds)
        max_key_rows = sum(bound.fullest_key for bound in bounds)
        if (bounds and max_key_rows <= get_skew_threshold(total_rows)) or is_small(
            rows
        ):
            return cls(bucket, {})
        bucket_counts = rows.select(bucket.alias("bucket")).rollup("bucket").count()
        top_buckets = dict(
            bucket_counts.orderBy(desc("count")).limit(2 * num_partitions + 1).collect()
        )
        threshold = get_skew_threshold(top_buckets.pop(None, 0))
        salt_counts = {
            i: 1 << (count // threshold).bit_length()
            for i, count in top_buckets.items()
            if count > threshold
        }
        return cls(bucket, salt_counts)

    def __bool__(self) -> bool:
        return bool(self.slices_by_bucket)

    @cached_property
    def slices(self) -> Column:
        """The number of salt values for a row's key: 1 unless the key is hot."""
        buckets_by_salt_count = defaultdict(list)
        for bucket_id, count in self.slices_by_bucket.items():
            buckets_by_salt_count[count].append(bucket_id)
        return case_when(
            (
                (self.bucket.isin(ids), count)
                for count, ids in buckets_by_salt_count.items()
            ),
            lit(1),
        )

    @property
    def is_hot(self) -> Column:
        return self.slices > 1

    def into_one_slice(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add ``SALT_COLUMN``, salting hot keys by row id so that task retries are deterministic."""
        return rows.withColumn(
            SALT_COLUMN, pmod(xxhash64(col(row_id)), self.slices).cast("int")
        )

    def into_every_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, replicating a hot key's rows for each of its salt values."""
        return rows.withColumn(SALT_COLUMN, explode(sequence(lit(0), self.slices - 1)))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    key_rows: DataFrame | None = None,
    size: int | None = None,
    formulas: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join rows to a lookup table that has at most one row per key.

    The table is broadcast if it :func:`fits_broadcast`. Otherwise both sides are shuffled, with hot
    keys salted by ``row_id``. ``key_rows`` is an optional, cheaper source of the same keys for skew detection.
    ``size`` is the table's :func:`decoded_size`, if it was measured on write.
    ``formulas`` are expressions that derive join keys from other columns, so those keys need not be shuffled.
    """
    if fits_broadcast(lookup, size):
        return rows.join(broadcast(lookup), list(keys), how)
    hot_keys = HotKeys.measure(rows if key_rows is None else key_rows, keys)
    if not hot_keys:
        # Prevent the optimizer from auto-broadcasting a table that only looks small because of compression.
        was_measured = (
            size is not None or estimated_bytes(lookup) <= MAX_BROADCAST_BYTES
        )
        return _repartition_for_join(rows, keys, formulas).join(
            lookup.hint("merge") if was_measured else lookup, list(keys), how
        )
    replicated_lookup = hot_keys.into_every_slice(lookup).hint("merge")
    salted_df = _repartition_for_join(
        hot_keys.into_one_slice(rows, row_id), [*keys, SALT_COLUMN], formulas
    )
    return salted_df.join(replicated_lookup, [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def _repartition_for_join(
    rows: DataFrame, keys: Sequence[str], formulas: Mapping[str, Column] | None
) -> DataFrame:
    """Repartition by join key, recomputing derived keys instead of shuffling them. The join reuses the partitioning."""
    if not formulas:
        return rows
    return (
        rows.drop(*formulas)
        .repartition(*(formulas.get(key, col(key)) for key in keys))
        .withColumns(formulas)
    )


def join_computed_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Materialize and measure an expensive lookup table in one pass, then join it with :func:`join_lookup`."""
    materialized = materialize(lookup, size=decoded_size(lookup))
    return join_lookup(
        rows,
        materialized.rows,
        keys,
        row_id,
        how,
        key_rows,
        materialized.metrics["size"],
    )


def join_hot_keys_first(
    rows: DataFrame,
    lookup: DataFrame,
    formulas: Mapping[str, Column],
    row_id: str,
    key_rows: DataFrame,
) -> DataFrame:
    """Run a left :func:`join_lookup` on the keys of ``formulas``, shuffling as few rows as possible.

    If the table is too large to broadcast, only its most frequently referenced entries are broadcast. Rows with
    no match among those are shuffled and joined to the full table. In that case the input is scanned twice.
    Within a ``shared_results`` block, a table is materialized and measured once, regardless of its column names.
    """
    keys = list(formulas)
    if not allows_broadcast(rows.sparkSession):
        return join_lookup(
            rows, lookup, keys, row_id, key_rows=key_rows, formulas=formulas
        )
    canonical_lookup = lookup.toDF(*(f"_{i}" for i in range(len(lookup.columns))))
    if is_small(lookup):
        size = compute_once(measured_bytes, canonical_lookup)
        return join_lookup(
            rows, lookup, keys, row_id, key_rows=key_rows, size=size, formulas=formulas
        )
    materialized = compute_once(_materialize_lookup, canonical_lookup)
    full_lookup, size = (
        materialized.rows.toDF(*lookup.columns),
        materialized.metrics["size"],
    )

    def join_full_lookup(df: DataFrame) -> DataFrame:
        return join_lookup(
            df,
            full_lookup,
            keys,
            row_id,
            key_rows=key_rows,
            size=size,
            formulas=formulas,
        )

    if fits_broadcast(full_lookup, size):
        return join_full_lookup(rows)
    max_entries = int(
        HOT_KEY_BROADCAST_FILL
        * MAX_BROADCAST_BYTES
        * materialized.metrics["entries"]
        / size
    )
    hot_entries = materialize(
        _select_hot_entries(full_lookup, key_rows, keys, max_entries),
        size=decoded_size(lookup),
    )
    if not hot_entries.metrics["size"] or not fits_broadcast(
        hot_entries.rows, hot_entries.metrics["size"]
    ):
        return join_full_lookup(rows)
    # Blocking filter pushdown keeps the join identical in both branches, so they reuse one broadcast.
    joined_df = rows.join(broadcast(hot_entries.rows), keys, "left")
    is_matched = any_of(
        col(name).isNotNull() for name in lookup.columns if name not in keys
    )
    unmatched_df = filter_without_pushdown(joined_df, ~is_matched).select(
        *cols(rows.columns)
    )
    return filter_without_pushdown(joined_df, is_matched).unionByName(
        join_full_lookup(unmatched_df)
    )


def _materialize_lookup(lookup: DataFrame) -> WriteResult:
    return materialize(lookup, size=decoded_size(lookup), entries=F.count("*"))


def _select_hot_entries(
    lookup: DataFrame, key_rows: DataFrame, keys: Sequence[str], max_entries: int
) -> DataFrame:
    """Select the most referenced entries, up to about ``max_entries``. Keys are counted by hash to save space."""
    key_hash = F.hash(*cols(keys))
    hash_counts = materialize(
        key_rows.groupBy(key_hash.alias("_hash")).count(), hashes=F.count("*")
    )
    num_hashes = hash_counts.metrics["hashes"]
    cutoff = (
        hash_counts.rows.approxQuantile("count", [1 - max_entries / num_hashes], 1e-4)[
            0
        ]
        if num_hashes > max_entries
        else 0
    )
    hot_hashes = hash_counts.rows.filter(col("count") > cutoff).select("_hash")
    return join_lookup(
        lookup.withColumn("_hash", key_hash),
        hot_hashes,
        ["_hash"],
        "_hash",
        "left_semi",
    ).drop("_hash")


def anti_join_aggregated(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join rows that have already been aggregated to one per key.

    Catalyst may push a plain anti join below the aggregate, where a hot key still has all its rows.
    """
    other_keys = (
        other.select(*cols(keys)).distinct().withColumn("_is_present", lit(True))
    )
    return (
        rows.join(other_keys, list(keys), "left")
        .filter("_is_present IS NULL")
        .drop("_is_present")
    )


def prune_lookup(lookup: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop unreferenced keys from a lookup table if it is much larger than the rows' join keys.

    A micro-batch or daily load then scans a large master table without shuffling it.
    """
    if is_small(lookup):
        return lookup
    source_keys = rows.select(*cols(keys))
    if estimated_bytes(lookup) < LOOKUP_PRUNING_RATIO * estimated_bytes(
        source_keys
    ) or not fits_broadcast(source_keys):
        return lookup
    return materialize(
        lookup.join(broadcast(source_keys.distinct()), list(keys), "left_semi")
    ).rows
