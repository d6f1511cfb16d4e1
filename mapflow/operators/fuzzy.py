"""Fuzzy matching within edit distance 2, with a candidate pair count linear in the number of strings.

Each known string is split into ``SEGMENTS`` segments. Two edits affect at most two of them, so the rest
appear unchanged in any matching string, shifted by at most one position per edited segment. Masking
each pair of segments therefore gives signatures on which an equi-join finds all matches (the pigeonhole
filter of Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011, with more segments).

Signatures that are frequent on both sides, e.g. due to a long common prefix, are not joined directly.
Instead, the step is repeated on the masked substrings, which must also be within two edits, until one
side is small. When at most two masked characters remain, known strings that differ only in characters
the query must edit anyway are first deduplicated, keeping the highest rank.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    concat,
    count,
    explode,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    struct,
    substr,
    substring,
    xxhash64,
)

from mapflow.frames import union_all
from mapflow.functions.columns import col, cols
from mapflow.operators.ordering import deduplicate_by_key
from mapflow.operators.partitioning import SALT_COLUMN, HotKeys, join_lookup
from mapflow.sources.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 6
# A signature is joined without further refinement if either side has at most this many rows for it.
MAX_PLAIN_GROUP = 32


def find_closest_matches(
    queries: DataFrame, known: DataFrame, plain_group: int = MAX_PLAIN_GROUP
) -> DataFrame:
    """Return the ``rank`` and ``edit_distance`` of the closest known string within two edits of each query ``text``.

    ``text`` must be unique in each input, and ``rank`` must be unique in ``known``. Ties go to the highest
    rank. Edit distance is measured in code points, and there are no false negatives.
    """
    # Spark returns -1 when the distance exceeds the threshold.
    distance = levenshtein("text", "known_text", MAX_EDITS).alias("edit_distance")
    scored_pairs = union_all(
        pairs.select("text", "rank", distance)
        for pairs in generate_candidate_pairs(queries, known, plain_group)
    )
    return deduplicate_by_key(
        scored_pairs.filter("edit_distance >= 0"),
        ["text"],
        struct(-col("edit_distance"), "rank"),
    )


def generate_candidate_pairs(
    queries: DataFrame, known: DataFrame, plain_group: int = MAX_PLAIN_GROUP
) -> Iterator[DataFrame]:
    """Yield DataFrames of (``text``, ``known_text``, ``rank``) candidates covering all :func:`find_closest_matches` results."""
    initial_columns = {"open": col("text"), "signature": lit(0).cast("bigint")}
    probes = queries.select("text").withColumns(initial_columns)
    index_entries = (
        known.select("text", "rank")
        .withColumns(initial_columns)
        .withColumnRenamed("text", "known_text")
    )

    def filter_by_signature(
        df: DataFrame, signatures: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return join_lookup(df, signatures, ["signature"], "open", how)

    def expand_signatures(*dfs: DataFrame, can_refine: bool) -> Iterator[DataFrame]:
        for df, length_deltas in zip(dfs, ([-1, 0, 1], [0])):
            # Only short strings can have two single-character segments.
            df = (
                df
                if can_refine
                else df.filter(length("open") < 2 * SEGMENTS + MAX_EDITS)
            )
            yield _generate_signatures(df, length_deltas).filter(
                col("can_refine") == can_refine
            ).drop("can_refine")

    while True:
        yield _match_by_pattern(
            *expand_signatures(probes, index_entries, can_refine=False)
        )
        probes, index_entries = expand_signatures(
            probes, index_entries, can_refine=True
        )
        frequent_in_probes = _frequent_signatures(probes, plain_group)
        yield _join_on_signature(
            index_entries,
            few=(
                probes
                if frequent_in_probes is None
                else filter_by_signature(probes, frequent_in_probes, "left_anti")
            ),
        )
        if frequent_in_probes is None:
            return
        probes, index_entries = (
            materialize(filter_by_signature(df, frequent_in_probes).distinct()).rows
            for df in (probes, index_entries)
        )
        frequent_in_both = _frequent_signatures(index_entries, plain_group)
        yield _join_on_signature(
            probes,
            few=(
                index_entries
                if frequent_in_both is None
                else filter_by_signature(index_entries, frequent_in_both, "left_anti")
            ),
        )
        if frequent_in_both is None:
            return
        probes, index_entries = (
            materialize(filter_by_signature(df, frequent_in_both)).rows
            for df in (probes, index_entries)
        )


def _generate_signatures(df: DataFrame, length_deltas: list[int]) -> DataFrame:
    """Generate a row for each way to mask two segments of ``open``, varying their lengths by ``length_deltas``.

    The new ``signature`` hashes the unmasked parts, and ``open`` is replaced by the masked characters.
    """
    text, delta_1, delta_2 = cols(["open", "grow_1", "grow_2"])

    def segment_start(segment: Column) -> Column:
        return (segment * col("known_length") / SEGMENTS).cast("int")

    # Zero-based offsets of the two segments in the known string.
    bounds = {
        "from_1": segment_start(col("segment_1")),
        "to_1": segment_start(col("segment_1") + 1),
        "from_2": segment_start(col("segment_2")),
        "to_2": segment_start(col("segment_2") + 1),
    }
    mask_combinations = (
        df.withColumn("open_length", length(text))
        .withColumn("grow_1", explode(lit(length_deltas)))
        .withColumn("grow_2", explode(lit(length_deltas)))
        .withColumn("known_length", col("open_length") - delta_1 - delta_2)
        .withColumn("segment_1", explode(lit(list(range(SEGMENTS)))))
        .withColumn("segment_2", explode(lit(list(range(SEGMENTS)))))
        .filter("known_length >= 0 AND segment_1 < segment_2")
        .withColumns(bounds)
    )

    from_1, to_1, from_2, to_2 = cols(bounds)
    length_1 = to_1 - from_1 + delta_1
    length_2 = to_2 - from_2 + delta_2
    masked_text = concat(
        substr(text, from_1 + 1, length_1), substr(text, from_2 + delta_1 + 1, length_2)
    )
    prefix = substring(text, 1, from_1)
    middle = substr(text, to_1 + delta_1 + 1, from_2 - to_1)
    suffix = substr(text, to_2 + delta_1 + delta_2 + 1)
    return mask_combinations.filter((length_1 >= 0) & (length_2 >= 0)).select(
        *cols(name for name in df.columns if name not in ("open", "signature")),
        xxhash64("signature", "known_length", *bounds, prefix, middle, suffix).alias(
            "signature"
        ),
        masked_text.alias("open"),
        (to_1 - from_1 + to_2 - from_2 > MAX_EDITS).alias("can_refine"),
    )


def _frequent_signatures(df: DataFrame, plain_group: int) -> DataFrame | None:
    """Return the signatures shared by more than ``plain_group`` rows, or ``None`` if there are none."""
    signature_counts = df.groupBy("signature").count()
    frequent = materialize(
        signature_counts.filter(col("count") > plain_group).select("signature"),
        found=count("*"),
    )
    return frequent.rows if frequent.metrics["found"] else None


def _join_on_signature(df: DataFrame, few: DataFrame) -> DataFrame:
    """Join on ``signature``, salting the hot keys of ``df``. ``few`` must have few rows per signature."""
    hot_keys = HotKeys.measure(df, ["signature"])
    join_keys = ["signature"]
    few = few.drop("open")
    if hot_keys:
        df = hot_keys.into_one_slice(df, "open")
        few = hot_keys.into_every_slice(few)
        join_keys = [*join_keys, SALT_COLUMN]
    # Force a sort-merge join: the optimizer can't estimate row counts after explode and might broadcast a large side.
    return df.join(few.hint("merge"), join_keys)


def _match_by_pattern(probes: DataFrame, index_entries: DataFrame) -> DataFrame:
    """Generate candidate pairs for known strings with at most two characters left in ``open``.

    A pattern keeps each character or replaces it with a wildcard. If it keeps exactly the closest match's
    unedited characters, all known strings matching it are equally close, so only the highest rank is needed.
    Each probe tries every pattern that can be built from its own ``open`` characters.
    """

    def with_patterns(
        df: DataFrame, first_chars: Column, second_chars: Column
    ) -> DataFrame:
        return (
            df.withColumn("first", explode(array_union(first_chars, lit([""]))))
            .withColumn("second", explode(array_union(second_chars, lit([""]))))
            .withColumn("signature", xxhash64("signature", "first", "second"))
        )

    characters = regexp_extract_all("open", lit("(?s)."), 0)
    index_patterns = with_patterns(
        index_entries, F.slice(characters, 1, 1), F.slice(characters, 2, 1)
    )
    top_ranked_df = deduplicate_by_key(
        index_patterns.select("signature", "known_text", "rank"),
        ["signature"],
        col("rank"),
    )
    return _join_on_signature(
        with_patterns(probes, characters, characters), few=top_ranked_df
    )
