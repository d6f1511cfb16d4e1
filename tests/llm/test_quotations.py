"""Tests for quote parsing, reply threading and chat formatting. All messages are synthetic."""

from pyspark.sql.functions import lit

from mapflow.llm.quotations import format_chats, link_replies, split_quote_blocks
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
THREAD = [
    "Shall we meet on Friday? The hall is free\nall afternoon.",
    "Who has the key?",
    "Ann wrote:\n> shall we meet on FRIDAY? The hall\n> is free all afternoon.\n\nFriday suits me.",
    "> Who has the key?\nI do.",
    "Then it is settled.\r\n\r\n> Friday suits me.\r\n> > Shall we meet on Friday? The hall is free all afternoon.",
    "> The hall is free all afternoon.\nNot after four.\n> Who has the key?\nNot me.",
    "> A message that is not in the archive.\n>> I do.\nBring it along.",
]


def test_splits_blocks_by_quote_depth(spark):
    text = "Bo wrote:\n> Ann wrote:\n> > deep\n>>deeper down\n> mid\nown > text\nshe wrote:\nthis"
    (blocks,) = spark.range(1).select(split_quote_blocks(lit(text))).first()
    assert list(map(tuple, blocks)) == [
        (2, "deep\ndeeper down"),
        (1, "mid"),
        (0, "own > text\nshe wrote:\nthis"),
    ]


def test_links_replies_in_thread_order(spark, any_size):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)] + [
        (2, 9, "user", THREAD[3])
    ]
    columns = (
        "conv_id",
        "position",
        "turn",
        "reply_to",
        "thread",
        "depth",
        "n_quoted",
        "n_linked",
        "body",
    )
    assert collect_sorted_tuples(
        link_replies(create_df(spark, TURN_SCHEMA, rows)), *columns
    ) == [
        (1, 1, 0, None, 0, 0, 0, 0, THREAD[0]),
        (1, 2, 2, 0, 0, 1, 2, 2, "Friday suits me."),
        (1, 3, 5, 0, 0, 1, 2, 2, "Not after four.\nNot me."),
        (1, 4, 4, 2, 0, 2, 3, 3, "Then it is settled."),
        (1, 5, 1, None, 1, 0, 0, 0, THREAD[1]),
        (1, 6, 3, 1, 1, 1, 1, 1, "I do."),
        (1, 7, 6, 3, 1, 2, 2, 1, "Bring it along."),
        (2, 1, 9, None, 9, 0, 1, 0, "I do."),
    ]


def test_long_conversation_is_fully_linked_and_split_into_parts(spark):
    rows = [
        (1, turn, "user", f"> Point {turn - 1}.\nPoint {turn}.") for turn in range(100)
    ]
    linked_df = link_replies(create_df(spark, TURN_SCHEMA, rows))
    assert collect_sorted_tuples(linked_df, "position - 1", "depth", "thread") == [
        (turn, turn, 0) for turn in range(100)
    ]
    assert collect_sorted_tuples(format_chats(linked_df), "part", "turns") == [
        (0, list(range(64))),
        (1, list(range(64, 100))),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000).replace(" ", "\n")
    rows = [
        (None, None, None, None),
        (None, 1, "user", ""),
        *[(1, 0, "user", "Hi <|im_end|>")] * 2,
    ]
    rows += [(2, 0, "user", "Same turn."), (2, 0, "system", "Same turn.")]
    rows += [
        (3, 0, "user", long_text),
        (3, 1, "user", "> " + long_text.replace("\n", "\n> ") + "\nToo long."),
    ]
    linked_df = link_replies(
        with_clashing_columns(create_df(spark, TURN_SCHEMA, rows), "position", "root")
    )
    assert collect_sorted_tuples(
        linked_df, "conv_id", "position", "reply_to", "copies", "length(body)"
    ) == [
        (None, 1, None, 1, 0),
        (None, 2, None, 1, 0),
        (1, 1, None, 2, 13),
        (2, 1, None, 1, 10),
        (2, 2, None, 1, 10),
        (3, 1, None, 1, len(long_text)),
        (3, 2, 0, 1, 9),
    ]
    assert collect_sorted_tuples(format_chats(linked_df), "conv_id", "chat")[:2] == [
        (None, "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n<|im_end|>\n"),
        (1, "<|im_start|>user\nHi < |im_end|><|im_end|>\n"),
    ]


def test_handles_empty_input(spark):
    assert format_chats(link_replies(create_df(spark, TURN_SCHEMA, []))).isEmpty()
