"""Reconstruct conversation threads from messages that quote each other, such as emails and forum posts.

Reply relationships are inferred from quotes. Each message is split into passages by quote level, the passages are
hashed, and quoted hashes are joined to the message where they first appeared. Quotes are then stripped and messages
are sorted in reply order. Only DataFrame operations are used, and no step collects a whole conversation in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    first,
    flatten,
    floor,
    inline,
    isnull,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    xxhash64,
)

from mapflow.functions.columns import col
from mapflow.llm.text import sanitize_text
from mapflow.operators.ordering import number_by_sort
from mapflow.operators.partitioning import join_lookup
from mapflow.sources.scratch import materialize

MAX_TURNS = 64
# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# A single quote marker in a line prefix, with or without spacing (">>" or "> > ").
_QUOTE_MARK = r"(?md)(?:^|\G)[ \t]*+> ?"
# An attribution line, such as "On Monday, Ann wrote:", that precedes a more deeply nested quote.
_ATTRIBUTION = r"(?md)^(>*+).*+(?<=wrote:|writes:|said:)\n(?=(?:\1\n)?\1>)"
# Consecutive lines at the same quote level.
_BLOCK = r"(?md)^(>*+).*+(?:\n\1(?!>).*+)*+"
# Split on sentence and paragraph boundaries rather than line breaks, because quoted text gets rewrapped.
_PASSAGE_END = r"(?<=[.!?])\s++|[。！？]|\n[ \t]*+\n"


def link_replies(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per distinct message, with its parent message and its position in reply order.

    * ``conv_id``, ``turn``, ``role``, and ``body``: the full text with quotes and attribution lines removed.
    * ``reply_to``: the turn of the earlier message in the conversation that contributed the most quoted text, at
      the shallowest quote level with a match. Ties go to the later message. Null if there is no match.
    * ``thread``: the turn at the root of the reply chain, and ``depth``: the length of that chain.
    * ``position``: 1-based within the conversation, ordered by thread, depth and turn, so every reply follows
      its parent. A conversation without quotes stays in turn order.
    * ``n_quoted`` and ``n_linked``: the number of quoted passages, and how many were matched to a source.

    Duplicate rows are collapsed into one message and counted in ``copies``. Distinct messages with the same turn
    are all kept, ordered by hash. Null conversation ids form one conversation, null turns sort first, and null
    text is treated as empty. Other columns are ignored, and empty input produces an empty result.
    """
    input_df = messages.select(
        col(conversation).alias("conv_id"),
        col(turn).alias("turn"),
        col(role).cast("string").alias("role"),
        sanitize_text(text).alias("text"),
    )
    parsed_df = materialize(_parse_messages(input_df)).rows
    replies_df = materialize(_find_replies(parsed_df)).rows
    threaded_df = (
        parsed_df.select("message", "message.conv_id")
        .join(_find_thread_roots(replies_df), "message", "left")
        .withColumns(
            {"root": coalesce("root", "message"), "depth": coalesce("depth", lit(0))}
        )
    )
    sort_cols = [F.col("root"), F.col("depth"), F.col("message")]
    numbered_df = number_by_sort(threaded_df, sort_cols, "position", within=["conv_id"])
    return (
        parsed_df.join(numbered_df, "message")
        .join(replies_df, "message", "left")
        .select(
            "conv_id",
            "position",
            "message.turn",
            "role",
            "body",
            F.col("parent.turn").alias("reply_to"),
            F.col("root.turn").alias("thread"),
            "depth",
            "n_quoted",
            coalesce("n_linked", lit(0)).alias("n_linked"),
            "copies",
        )
    )


def format_chats(linked_df: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Render the result of :func:`link_replies` as ChatML, in reply order.

    Conversations are split into parts of at most ``max_turns`` messages, which bounds row size without dropping
    messages. Each row has a 0-based ``part``, its ``turns``, their ``replies_to``, the ``n_quoted`` and
    ``n_linked`` totals, and the ``chat``. A null role becomes ``unknown``. Delimiters inside a message are escaped
    with a space, so its content can't inject another turn.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    content = concat_ws("\n", coalesce("role", lit("unknown")), "body")
    for marker in (TURN_START, TURN_END):
        content = replace(content, lit(marker), lit(marker.replace("<", "< ")))
    rendered = concat(lit(TURN_START), content, lit(f"{TURN_END}\n")).alias("rendered")
    parts_df = linked_df.groupBy(
        "conv_id", floor((F.col("position") - 1) / max_turns).alias("part")
    ).agg(
        sort_array(
            collect_list(struct("position", "turn", "reply_to", rendered))
        ).alias("messages"),
        F.sum("n_quoted").alias("n_quoted"),
        F.sum("n_linked").alias("n_linked"),
    )
    return parts_df.select(
        "conv_id",
        "part",
        F.col("messages.turn").alias("turns"),
        F.col("messages.reply_to").alias("replies_to"),
        "n_quoted",
        "n_linked",
        array_join("messages.rendered", "").alias("chat"),
    )


def split_quote_blocks(text: Column) -> Column:
    """Split text into an array of (``level``, ``content``) structs, one per run of lines at the same ``>`` depth."""
    normalized = regexp_replace(regexp_replace(text, r"\r\n?", "\n"), _QUOTE_MARK, ">")
    return transform(
        regexp_extract_all(
            regexp_replace(normalized, _ATTRIBUTION, ""), lit(_BLOCK), 0
        ),
        lambda block: struct(
            length(regexp_extract(block, "^>*", 0)).alias("level"),
            regexp_replace(block, "(?md)^>+", "").alias("content"),
        ),
    )


def _split_passages(block: Column) -> Column:
    """Split a block into (``level``, ``hash``, ``chars``) passages, ignoring case, punctuation and line wrapping."""
    normalized = transform(
        split(lower(block["content"]), _PASSAGE_END),
        lambda passage: trim(regexp_replace(passage, r"[^\p{L}\p{M}\p{N}]+", " ")),
    )
    return transform(
        array_remove(normalized, ""),
        lambda passage: struct(
            block["level"].alias("level"),
            xxhash64(passage).alias("hash"),
            length(passage).alias("chars"),
        ),
    )


def _parse_messages(df: DataFrame) -> DataFrame:
    """Parse and deduplicate messages. ``message`` is a unique key that sorts chronologically."""
    message_key = struct(
        "conv_id", "turn", xxhash64(isnull("role"), "role", "text").alias("digest")
    )
    unquoted = F.filter("blocks", lambda block: block["level"] == 0)["content"]
    paragraphs = array_remove(
        transform(unquoted, lambda lines: btrim(lines, lit("\n"))), ""
    )
    parts = struct(
        "role",
        array_join(paragraphs, "\n").alias("body"),
        flatten(transform("blocks", _split_passages)).alias("passages"),
    )
    return (
        df.select(
            message_key.alias("message"),
            "role",
            split_quote_blocks(F.col("text")).alias("blocks"),
        )
        .select("message", parts.alias("parts"))
        .groupBy("message")
        .agg(first("parts").alias("parts"), count("*").alias("copies"))
        .select("message", "copies", "parts.*")
        .withColumn("n_quoted", size(array_remove("passages.level", 0)).cast("bigint"))
    )


def _find_replies(parsed_df: DataFrame) -> DataFrame:
    """Return the ``parent`` and ``n_linked`` of each message that quotes an earlier message."""
    passages_df = parsed_df.select("message", inline("passages")).select(
        "message", "level", "chars", struct("message.conv_id", "hash").alias("passage")
    )
    originals_df = materialize(
        passages_df.filter("level = 0")
        .groupBy("passage")
        .agg(F.min("message").alias("original"))
    ).rows
    matched_df = join_lookup(
        passages_df.filter("level > 0"), originals_df, ["passage"], "message", "inner"
    )
    candidates_df = (
        matched_df.filter("original < message")
        .groupBy("message", "original", "level")
        .agg(F.sum("chars").alias("chars"), count("*").alias("passages"))
    )
    parent = max_by("original", struct(-F.col("level"), "chars", "original"))
    return candidates_df.groupBy("message").agg(
        parent.alias("parent"), F.sum("passages").alias("n_linked")
    )


def _find_thread_roots(replies_df: DataFrame) -> DataFrame:
    """Find each reply's ``root`` and ``depth`` by pointer jumping, which takes O(log depth) iterations."""
    ancestors_df = replies_df.select(
        "message", F.col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
    )
    while True:
        joined_df = join_lookup(
            ancestors_df,
            ancestors_df.toDF("root", "beyond", "steps"),
            ["root"],
            "message",
        )
        updated_df = joined_df.withColumns(
            {
                "root": coalesce("beyond", "root"),
                "depth": F.col("depth") + coalesce("steps", lit(0)),
            }
        )
        materialized = materialize(updated_df.drop("beyond"), moved=count("steps"))
        ancestors_df = materialized.rows.select("message", "root", "depth")
        if not materialized.metrics["moved"]:
            return ancestors_df
