"""Tests that loads and validations shuffle as few rows as possible, with no redundant columns."""

import random

import pytest

from mapflow import Mapping, Rule
from mapflow.jobs.runs import RowRange
from mapflow.operators import pairing, partitioning
from mapflow.operators.rules import apply_rules
from mapflow.sources.scratch import materialize
from tests.support import create_df, physical_plan, settings, collect_sorted_tuples

SALES = Mapping.of(
    "sales",
    "stg_sales",
    "sales",
    {
        Rule.lookup("item_id", "item", "items", "name", "id"): "bigint",
        Rule.direct("amount"): "bigint",
        Rule.lookup("buyer_id", "buyer", "buyers", "name", "account"): "bigint",
    },
)


@pytest.fixture(autouse=True)
def fixed_plans(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def get_shuffle_stats(df):
    """Return the column names and row count of each shuffle. The DataFrame must already have been collected."""
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            stats.append(
                (
                    set(node.schema().names()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return stats


def stored(spark, schema, rows):
    return materialize(create_df(spark, schema, rows)).rows


def mapped_sales(spark):
    """Map 2,000 synthetic sales and verify each row. About 90% of lookup keys refer to one of five items or buyers."""
    rng = random.Random(3)

    def generate_key():
        if rng.random() < 0.9:
            return f" N{rng.randrange(5)}"
        return rng.choice([f"n{rng.randrange(600)}", " "])

    def build_expected_row(row_no, item, amount, buyer):
        item_no, buyer_no = (
            int(text.strip()[1:]) if text.strip() else None for text in (item, buyer)
        )
        error_checks = [
            ("item_id", item, (item_no or 0) >= 500),
            ("amount", amount, amount == "x"),
        ]
        error_checks += [
            ("buyer_id", buyer, (buyer_no or 0) >= 500),
            (None, None, True),
        ]
        first_error = next(
            (column, value) for column, value, applies in error_checks if applies
        )
        return (
            row_no,
            item_no if item_no in range(500) else None,
            accounts.get(buyer_no),
            *first_error,
        )

    sales = [
        (i, generate_key(), "x" if i % 7 == 0 else "1", generate_key())
        for i in range(2000)
    ]
    accounts = {i: i if i % 3 else None for i in range(500)}
    lookup_df = stored(
        spark,
        "id bigint, name string, account bigint",
        [(i, f"n{i}", accounts[i]) for i in accounts],
    )
    source_df = stored(
        spark, "row_no bigint, item string, amount string, buyer string", sales
    )
    derived_df = apply_rules(
        source_df, SALES, {"items": lookup_df, "buyers": lookup_df}
    )
    mapped_df = derived_df.select(
        "row_no", "item_id", "buyer_id", "error_column", "error_value"
    )
    assert collect_sorted_tuples(mapped_df) == [
        build_expected_row(*sale) for sale in sales
    ]
    return mapped_df


def test_rows_matching_hot_keys_of_large_lookup_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SMALL_BYTES", -1)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 2000)
    mapped_df = mapped_sales(spark)
    shuffled_counts = [
        count for columns, count in get_shuffle_stats(mapped_df) if "row_no" in columns
    ]
    assert len(shuffled_counts) == 2 and all(
        0 < count < 300 for count in shuffled_counts
    )
    assert physical_plan(mapped_df).count("- BroadcastExchange") == 2


def test_lookup_shuffle_excludes_join_key_and_previous_lookup_text(spark, any_size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        second_shuffle, first_shuffle = (
            columns
            for columns, _ in get_shuffle_stats(mapped_sales(spark))
            if "row_no" in columns
        )
    assert first_shuffle - {"_slice"} == {
        "row_no",
        "_raw_item_id",
        "_raw_amount",
        "_raw_buyer_id",
    }
    assert second_shuffle.isdisjoint(
        {"_raw_item_id", "_text_item_id", "_text_buyer_id"}
    )


def with_ids(spark, row_numbers):
    df = stored(
        spark, "row_no bigint, note string", [(row_no, "x") for row_no in row_numbers]
    )
    return RowRange.measure(df).with_ids(df, "id", after=10)


def test_assigns_ids_across_gaps_without_shuffle(spark):
    row_numbers = {
        *random.Random(4).sample(range(-20_000, 60_000), 3000),
        *range(-600, 1100),
    }
    numbered_df = with_ids(spark, row_numbers)
    assert collect_sorted_tuples(numbered_df) == [
        (row_no, "x", row_id) for row_id, row_no in enumerate(sorted(row_numbers), 11)
    ]
    assert not get_shuffle_stats(numbered_df)


@pytest.mark.parametrize(
    "numbers", [[1, 7, 7, 70_000], [1, 7, 2**40, 2**62]], ids=["repeated", "far apart"]
)
def test_assigns_ids_when_row_numbers_do_not_fit_bitmap(spark, numbers):
    assert collect_sorted_tuples(with_ids(spark, numbers), "row_no", "id") == list(
        zip(numbers, range(11, 15))
    )


def test_pairing_shuffles_each_id_once(spark):
    input_dfs = (
        stored(spark, f"{name} bigint, key int", [(1, 5), (2, 5)])
        for name in ("row_no", "id")
    )
    pairs_df = pairing.pair_rows(*input_dfs, ["key"], [], "id")
    assert sorted(
        (row.occurrence, row.row_no, row.target_id) for row in pairs_df.collect()
    ) == [(1, 1, 1), (2, 2, 2)]
    assert get_shuffle_stats(pairs_df) == [
        ({"_key_0", "_is_actual", "expected", "actual"}, 4)
    ]
