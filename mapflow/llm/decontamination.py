"""Detect benchmark contamination: documents that contain exact or approximate matches of test items."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    explode,
    length,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from mapflow.frames import union_all
from mapflow.functions.columns import col
from mapflow.llm.edit_search import ItemSearch
from mapflow.llm.text import fingerprint, sanitize_text
from mapflow.llm.workers import make_batch_udf
from mapflow.operators.partitioning import join_lookup
from mapflow.sources.scratch import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Settings for contamination matching. Case, punctuation and whitespace are normalized first.

    ``error_rate`` is the number of edits allowed per character of an item. Items shorter than ``min_chars``,
    such as a bare "yes", are not evidence of contamination and are skipped. A task holds about
    ``block_chars`` characters of items at a time; a larger benchmark takes one pass per block.
    """

    error_rate: float = 0.1
    min_chars: int = 20
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or min(self.min_chars, self.block_chars) < 1:
            raise ValueError(
                "error_rate must be from 0 to below 1, and the sizes must be positive"
            )


def detect_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_column: str = "text",
    item_id_column: str = "item_id",
) -> DataFrame:
    """Add ``leaks``, the (``item_id``, minimum ``edits``) of each item found in the full text, and ``contaminated``.

    Both DataFrames must have ``text_column``. Leaks are sorted and deduplicated; items with the same text are all
    listed, even with a null ID. Null or empty text never matches, and with no items nothing is contaminated.
    Rows are evaluated independently, including duplicates, and other columns do not affect the result.
    """
    results_df = _search_documents(
        docs_df, items_df, config, text_column, item_id_column
    )
    passthrough_columns = (
        F.col("doc")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in ("leaks", "contaminated")
    )
    leaks = sort_array(array_distinct("leaks"))
    return results_df.select(
        *passthrough_columns,
        leaks.alias("leaks"),
        (size("leaks") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_column: str = "text",
    item_id_column: str = "item_id",
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` would flag, and return the rest unchanged."""
    return (
        _search_documents(docs_df, items_df, config, text_column, item_id_column)
        .filter(size("leaks") == 0)
        .select("doc.*")
    )


def _search_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig,
    text_column: str,
    item_id_column: str,
) -> DataFrame:
    """Each row as ``doc``, with its ``leaks``. Only a benchmark of several blocks needs a join."""
    prepared_df = docs_df.select(
        struct("*").alias("doc"), sanitize_text(text_column).alias("text")
    )
    items_df = items_df.select(
        col(item_id_column).alias("item_id"), sanitize_text(text_column).alias("text")
    ).distinct()
    leaks_type = f"array<struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, edits: int>>"
    num_blocks = (
        items_df.agg(F.sum(length("text") + 1)).first()[0] or 0
    ) // config.block_chars + 1

    def iter_search_udfs() -> Iterator[Callable[[Column], Column]]:
        for block in range(num_blocks):
            block_items = items_df.filter(
                pmod(xxhash64("item_id", "text"), num_blocks) == block
            ).collect()
            matcher = ItemSearch(block_items, config.error_rate, config.min_chars)
            yield make_batch_udf(docs_df.sparkSession, matcher.find, leaks_type)

    doc_text = F.col("text")
    if num_blocks == 1:
        return prepared_df.select(
            "doc", next(iter_search_udfs())(doc_text).alias("leaks")
        )
    prepared_df = prepared_df.withColumn("fingerprint", fingerprint(doc_text))
    block_matches = (
        prepared_df.select("fingerprint", explode(search_udf(doc_text)).alias("leak"))
        for search_udf in iter_search_udfs()
    )
    matches_df = union_all([materialize(block_df).rows for block_df in block_matches])
    leaks_df = materialize(
        matches_df.groupBy("fingerprint").agg(collect_set("leak").alias("leaks"))
    ).rows
    salted_df = prepared_df.select(
        "doc", "fingerprint", F.hash(to_json("doc")).alias("salt")
    )
    joined_df = join_lookup(salted_df, leaks_df, ["fingerprint"], "salt")
    return joined_df.select(
        "doc", coalesce("leaks", array().cast(leaks_type)).alias("leaks")
    )
