"""Exact row numbers and running totals without sorting a whole table or key in one task.

Rows are split into ordered blocks. Each block is numbered in its own window partition and
offset by the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from mapflow.functions.columns import col, cols, alias_columns
from mapflow.operators.partitioning import fits_broadcast, is_small, join_lookup
from mapflow.sources.scratch import materialize

BLOCK_BITS = 14

_PARTITION_SHIFT = 33
# A bitmap covers 2^9 ids in words of 2^6 bits. Its approximate size in bytes includes its index and offset.
_BITMAP_SHIFT = 9
_WORD_SHIFT = 6
_BITMAP_BYTES = 176

IdRange = tuple[int | None, int | None]


def running_window(
    partition_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return the window spec for a running total."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def number_by_id(
    rows: DataFrame,
    id_column: str,
    name: str,
    *,
    within: Sequence[str] = (),
    weight: str | None = None,
    span: IdRange | None = None,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number in id order, or the running total of the ``weight`` column.

    The id must be an integer that is unique ``within`` each group; null is treated as a regular group key.
    Each block is a fixed id range, so its size is bounded regardless of gaps or skew,
    and block totals are accumulated recursively. Pass ``span`` if bounds on the ids
    are already known. The input is scanned more than once.
    """
    row_id = col(id_column)
    group_keys = cols(within)
    row_weight = _row_weight(weight)
    min_id, max_id = (
        bound or 0 for bound in span or rows.agg(F.min(row_id), F.max(row_id)).first()
    )
    if max_id - min_id < 1 << BLOCK_BITS:
        single_block = shiftright(row_id - min_id, BLOCK_BITS)
        return rows.withColumn(
            name,
            F.sum(row_weight).over(
                running_window([*group_keys, single_block], [row_id])
            ),
        )

    block_index = shiftright(row_id, BLOCK_BITS).alias("_no")
    block_totals = rows.groupBy(*group_keys, block_index).agg(
        F.sum(row_weight).alias("_total")
    )
    block_span = (min_id >> BLOCK_BITS, max_id >> BLOCK_BITS)
    prefix_sums = number_by_id(
        block_totals, "_no", "_end", within=within, weight="_total", span=block_span
    )
    offsets = prefix_sums.select(
        struct(*group_keys, "_no").alias("_block"),
        (col("_end") - col("_total")).alias("_start"),
    )
    return (
        rows.withColumn("_block", struct(*group_keys, block_index))
        .join(offsets, "_block")
        .withColumn(
            name,
            col("_start")
            + F.sum(row_weight).over(running_window(["_block"], [row_id])),
        )
        .drop("_block", "_start")
    )


def number_by_bitmap(
    rows: DataFrame, id_column: str, name: str, span: tuple[int, int]
) -> DataFrame:
    """Number rows like :func:`number_by_id`, without groups or weights, shuffling only one bit per id in the span.

    A row's number is the count of set bits up to and including its own. Falls back to shuffling the rows if the
    span fits in one block, the bitmaps are too large to broadcast, or any id is duplicated or null.
    """
    row_id, (min_id, max_id) = col(id_column), span
    first_bitmap = min_id >> _BITMAP_SHIFT
    last_bitmap = max_id >> _BITMAP_SHIFT
    if max_id - min_id < 1 << BLOCK_BITS or not fits_broadcast(
        rows, (last_bitmap - first_bitmap + 1) * _BITMAP_BYTES
    ):
        return number_by_id(rows, id_column, name, span=span)

    words = [f"_word_{i}" for i in range(1 << (_BITMAP_SHIFT - _WORD_SHIFT))]
    word_index = pmod(shiftright(row_id, _WORD_SHIFT), len(words))
    bit_index = pmod(row_id, 1 << _WORD_SHIFT).cast("int")
    row_bit, higher_bits = (
        call_function("shiftleft", lit(bits).cast("bigint"), bit_index)
        for bits in (1, -2)
    )

    keyed = rows.withColumn("_bitmap", shiftright(row_id, _BITMAP_SHIFT))
    word_aggregates = {
        word: bit_or(when(word_index == i, row_bit).otherwise(0))
        for i, word in enumerate(words)
    }
    bitmaps = keyed.groupBy("_bitmap").agg(
        count("*").alias("_total"), *alias_columns(word_aggregates)
    )
    prefix_sums = number_by_id(
        bitmaps, "_bitmap", "_end", weight="_total", span=(first_bitmap, last_bitmap)
    )
    materialized = materialize(
        prefix_sums, without_bit=F.sum(col("_total") - sum(map(bit_count, words)))
    )
    if materialized.metrics["without_bit"]:
        return number_by_id(rows, id_column, name, span=span)

    offsets = materialized.rows.select(
        "_bitmap", (col("_end") - col("_total")).alias("_start"), *words
    )
    masked_words = (
        when(word_index > i, word)
        .when(word_index == i, word.bitwiseAND(bitwise_not(higher_bits)))
        .otherwise(0)
        for i, word in enumerate(cols(words))
    )
    row_number = col("_start") + sum(map(bit_count, masked_words))
    return keyed.join(broadcast(offsets), "_bitmap").select(
        *cols(rows.columns), row_number.alias(name)
    )


def number_by_sort(
    rows: DataFrame,
    order_by: Sequence[Column],
    name: str,
    *,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Number rows like :func:`number_by_id` for any ordering without ties, using range partitions as blocks."""
    group_keys = cols(within)
    row_weight = _row_weight(weight)
    if within and is_small(rows):
        return rows.withColumn(
            name, F.sum(row_weight).over(running_window(group_keys, order_by))
        )

    # Range boundaries are sampled, so materialize before counting to keep them stable.
    block_key = struct(*group_keys, spark_partition_id().alias("_range"))
    partitioned = materialize(
        rows.repartitionByRange(*group_keys, *order_by).withColumn("_part", block_key),
        last=F.max("_part._range"),
    )
    sizes = (
        partitioned.rows.groupBy("_part")
        .agg(F.sum(row_weight).alias("_size"))
        .select("*", "_part.*")
    )
    prefix_sums = number_by_id(
        sizes,
        "_range",
        "_through",
        within=within,
        weight="_size",
        span=(0, partitioned.metrics["last"]),
    )
    offsets = prefix_sums.select(
        "_part", (col("_through") - col("_size")).alias("_before")
    )
    return (
        partitioned.rows.join(offsets, "_part")
        .withColumn(
            name,
            col("_before")
            + F.sum(row_weight).over(running_window(["_part"], order_by)),
        )
        .drop("_part", "_before")
    )


def number_in_partition_order(rows: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the 1-based row number in partition order. Materializes the rows without sorting."""
    # monotonically_increasing_id stores the partition id in the upper bits and the row index in the lower bits.
    partition_id = shiftright("_id", _PARTITION_SHIFT)
    with_ids = materialize(
        rows.withColumn("_id", monotonically_increasing_id()), last=F.max(partition_id)
    )
    keyed = with_ids.rows.withColumn("_partition", partition_id)
    sizes = keyed.groupBy("_partition").agg(count("*").alias("_size"))
    prefix_sums = materialize(
        number_by_id(
            sizes,
            "_partition",
            "_through",
            weight="_size",
            span=(0, with_ids.metrics["last"]),
        )
    )
    row_number = (
        col("_through") - col("_size") + col("_id") % (1 << _PARTITION_SHIFT) + 1
    )
    return join_lookup(keyed, prefix_sums.rows, ["_partition"], "_id").select(
        row_number.alias(name), *cols(rows.columns)
    )


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    *,
    last: bool = True,
    **aggregates: Column,
) -> DataFrame:
    """Keep the last or first row per key by ``order_by``, adding any ``aggregates`` over all of the key's rows.

    An aggregate replaces any column of the same name. Uses an aggregation rather than a window so that
    hot keys are reduced before the shuffle.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    selected_row = (max_by if last else min_by)(struct(*cols(value_columns)), order_by)
    grouped = rows.groupBy(*cols(keys)).agg(
        selected_row.alias("_picked"), *alias_columns(aggregates)
    )
    return grouped.select(*cols(keys), "_picked.*", *cols(aggregates))


def _row_weight(weight: str | None) -> Column:
    return col(weight) if weight else lit(1)
