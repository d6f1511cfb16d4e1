import random

import pytest

from mapflow.llm import edit_search
from mapflow.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    detect_contamination,
)
from mapflow.llm.edit_search import ItemSearch
from tests.llm.corpus import DOC_SCHEMA, documents, generate_text, with_clashing_columns
from tests.support import create_df, physical_plan, collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark item: 49 characters after normalization, which allows up to 4 edits.
QUESTION = "Which harbour lies furthest north of the old fjord?"


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, using standard dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("error_rate", [0, 0.012, 0.1, 0.3])
def test_search_matches_brute_force(error_rate, monkeypatch):
    monkeypatch.setattr(edit_search, "_HITS_AT_ONCE", 50)
    rng, alphabet = random.Random(3), "abá"

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    def mutate(text):
        for _ in range(rng.randint(0, int(2 * error_rate * len(text)) + 1)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_text(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    items = list(enumerate(random_text(length) for length in (9, 20, 41, 63, 90, 130)))
    texts = [
        random_text(rng.choice([0, 30]))
        + mutate(text)
        + random_text(rng.choice([0, 30]))
        for _, text in items * 8
    ]
    distances = [
        [
            (item_id, substring_edit_distance(item, text), int(error_rate * len(item)))
            for item_id, item in items
        ]
        for text in texts
    ]
    expected = [
        [(item_id, edits) for item_id, edits, max_edits in row if edits <= max_edits]
        for row in distances
    ]
    assert (
        any(expected)
        and list(map(sorted, ItemSearch(items, error_rate, 1).find(texts))) == expected
    )


@pytest.mark.parametrize(
    "block_chars", [10**6, 80], ids=["one block", "several blocks"]
)
def test_handles_edge_case_rows_and_benchmark_items(spark, block_chars):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION.upper()),
        (2, None),
        (3, ""),
        (4, "the"),
        (5, generate_text(5, 9)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (
            3,
            generate_text(1, 200_000, "south")
            + "\n WHICH harbour, lies furthest\nnorth of the old fjord",
        ),
        (4, "Which harbor lies farthest north of the old fiord?"),
        (5, "Which river runs furthest north of the old fjord?"),
        *[(None, generate_text(5, 9))] * 2,
    ]
    docs = with_clashing_columns(
        create_df(spark, DOC_SCHEMA, rows), "leaks", "item_id", "salt"
    )
    search_args = (
        docs,
        create_df(spark, ITEM_SCHEMA, items),
        MatchConfig(block_chars=block_chars),
    )
    assert collect_sorted_tuples(
        detect_contamination(*search_args),
        "doc_id",
        "contaminated",
        "leaks.item_id",
        "leaks.edits",
    ) == [
        *[(None, True, [5], [0])] * 2,
        (1, False, [], []),
        (2, False, [], []),
        (3, True, [None, 1], [0, 0]),
        (4, True, [None, 1], [3, 3]),
        (5, False, [], []),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(*search_args)
    ) == collect_sorted_tuples(docs.filter("doc_id IN (1, 2, 5)"))


def test_handles_empty_inputs(spark):
    assert collect_sorted_tuples(
        detect_contamination(
            documents(spark, [QUESTION]), create_df(spark, ITEM_SCHEMA, [])
        ),
        "contaminated",
    ) == [(False,)]
    assert detect_contamination(
        documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, QUESTION)])
    ).isEmpty()


def test_searches_documents_once_without_shuffle(spark):
    plan = physical_plan(
        detect_contamination(
            documents(spark, [QUESTION]), create_df(spark, ITEM_SCHEMA, [(1, QUESTION)])
        )
    )
    assert plan.count("find(") == 1 and "Exchange" not in plan
