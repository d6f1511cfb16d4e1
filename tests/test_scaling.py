"""Tests for the operators that avoid single-task bottlenecks from skewed keys and global ordering."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2

from mapflow.functions.columns import col
from mapflow.operators import pairing, partitioning
from mapflow.operators.balances import reconcile_ledger_to_holdings
from mapflow.operators.ordering import number_by_id, number_by_sort
from mapflow.operators.partitioning import (
    HotKeys,
    join_computed_lookup,
    join_lookup,
    prune_lookup,
    anti_join_aggregated,
)
from mapflow.sources.scratch import materialize
from tests.model import migration
from tests.support import create_df, physical_plan, collect_sorted_tuples


def generate_skewed_keys(count, seed):
    """Generate random keys where about a third are 0 and a sixth are null."""
    rng = random.Random(seed)
    return [
        rng.choice([0, 0, None, *rng.choices(range(1, 60), k=3)]) for _ in range(count)
    ]


@pytest.fixture
def skewed(spark):
    return create_df(
        spark, "id bigint, key bigint", enumerate(generate_skewed_keys(900, seed=1))
    )


def test_hot_keys_are_salted_into_balanced_buckets(skewed, as_if_huge):
    hot_keys = HotKeys.measure(skewed, ["key"])
    assert collect_sorted_tuples(
        skewed.filter(hot_keys.is_hot).select("key").distinct()
    ) == [(None,), (0,)]
    bucket_sizes = Counter(
        collect_sorted_tuples(hot_keys.into_one_slice(skewed, "id"), "key", "_slice")
    )
    assert max(bucket_sizes.values()) < 900 / 12


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = create_df(
        spark,
        "key bigint, label string",
        [(key, f"#{key}") for key in (None, *range(30))],
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], "id", how)
    assert "_slice" in physical_plan(joined_df) and "Broadcast" not in physical_plan(
        joined_df
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_small_lookup_is_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in physical_plan(
        join_lookup(skewed, create_df(spark, "key bigint", [(0,)]), ["key"], "id")
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 100_000)

    def is_broadcast(length):
        lookup_df = materialize(
            spark.range(50).selectExpr("id AS key", f"repeat('x', {length}) AS label")
        ).rows
        return "Broadcast" in physical_plan(
            join_lookup(skewed, lookup_df, ["key"], "id")
        )

    assert is_broadcast(10) and not is_broadcast(10_000)


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_computed_lookup_size_is_measured_during_write(spark, monkeypatch, limit, join):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.delattr(partitioning, "measured_bytes")
    joined_df = join_computed_lookup(
        spark.range(3), spark.range(2).withColumn("text", lit("x" * 2000)), ["id"], "id"
    )
    assert join in physical_plan(joined_df)
    assert collect_sorted_tuples(
        joined_df.select("id", F.length("text").alias("chars"))
    ) == [(0, 2000), (1, 2000), (2, None)]


def test_lookup_is_pruned_only_when_input_is_much_smaller(spark, skewed):
    lookup_df = materialize(
        spark.range(50_000).select(
            col("id").alias("key"), sha2(col("id").cast("string"), 256)
        )
    ).rows
    used_keys = {
        key for (key,) in collect_sorted_tuples(skewed, "key") if key is not None
    }
    assert collect_sorted_tuples(prune_lookup(lookup_df, skewed, ["key"]), "key") == [
        (key,) for key in sorted(used_keys)
    ]
    assert prune_lookup(lookup_df, lookup_df, ["key"]) is lookup_df


def test_hot_keys_are_aggregated_before_anti_join(spark, skewed):
    lookup_df = create_df(spark, "key bigint", zip([*range(1, 60), 1, None]))
    unmatched_df = anti_join_aggregated(
        skewed.groupBy("key").count(), lookup_df, ["key"]
    )
    counts = Counter(generate_skewed_keys(900, seed=1))
    plan = physical_plan(unmatched_df)
    assert plan.index("Join") < plan.index("count(1)")
    assert collect_sorted_tuples(unmatched_df) == [(None, counts[None]), (0, counts[0])]


@pytest.mark.parametrize(
    "ids",
    [[], [5], [-(2**63), -1, 0, 70_000, 70_001, 2**40, 2**63 - 1]],
    ids=["none", "one", "far apart"],
)
def test_row_numbers_are_consecutive_despite_id_gaps(spark, ids):
    numbered_df = number_by_id(
        create_df(spark, "id bigint", zip(reversed(ids))), "id", "place"
    )
    assert collect_sorted_tuples(numbered_df) == [
        (row_id, position) for position, row_id in enumerate(ids, 1)
    ]
    assert "SinglePartition" not in physical_plan(numbered_df)


def running_totals(rows):
    totals_by_key = Counter()
    for row_id, key in rows:
        totals_by_key[key] += row_id
        yield row_id, totals_by_key[key]


def test_running_totals_by_id_within_groups(skewed, any_size):
    totals_df = number_by_id(skewed, "id", "total", within=["key"], weight="id")
    assert collect_sorted_tuples(totals_df, "id", "total") == list(
        running_totals(collect_sorted_tuples(skewed))
    )


def test_running_totals_by_sort_expression_within_groups(skewed, any_size):
    totals_df = number_by_sort(
        skewed, [col("id").cast("string")], "total", within=["key"], weight="id"
    )
    assert collect_sorted_tuples(totals_df, "id", "total") == sorted(
        running_totals(
            sorted(collect_sorted_tuples(skewed), key=lambda row: str(row[0]))
        )
    )


def test_pairing_hot_keys_does_not_rescan_inputs(spark, as_if_huge):
    input_dfs = (
        spark.range(900).selectExpr(f"id AS {name}", "greatest(id, 300) AS key")
        for name in ("row_no", "id")
    )
    pairs_df = pairing.pair_rows(*input_dfs, ["key"], [], "id")
    assert physical_plan(pairs_df).count("Range (") == 2
    assert collect_sorted_tuples(
        pairs_df, "count(*)", "count_if(row_no = target_id)", "max(occurrence)"
    ) == [(900, 900, 301)]


def test_balance_reconciliation_reuses_shuffle_across_grains(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS company_id", "id % 3 AS shareholder_id", "1.0 AS units"
    )
    balances_df = reconcile_ledger_to_holdings(
        materialize(df).rows, materialize(df).rows
    )
    counts = Counter(
        (row.grain, row.transaction_units) for row in balances_df.collect()
    )
    assert counts == {("position", 10): 6, ("company", 30): 2, ("total", 60): 1}
    assert "ReusedExchange" in physical_plan(balances_df)


def test_pairing_uses_multiset_semantics(spark, any_size):
    rng = random.Random(2)

    def generate_rows(id_column, count):
        ids = sorted(rng.sample(range(2000), count))
        id_key_pairs = zip(ids, generate_skewed_keys(count, seed=count))
        return [
            {
                id_column: row_id,
                "a": key,
                "b": rng.choice(["x", "x", None]),
                "value": rng.choice([1, None]),
            }
            for row_id, key in id_key_pairs
        ]

    expected = generate_rows("row_no", 400)
    actual = generate_rows("id", 450)
    input_dfs = (
        create_df(
            spark,
            f"{next(iter(rows[0]))} bigint, a bigint, b string, value int",
            map(dict.values, rows),
        )
        for rows in (expected, actual)
    )
    pairs_df = pairing.pair_rows(*input_dfs, ["a", "b"], ["value"], "id")

    reference_pairs = Counter()
    for key, occurrence, expected_row, actual_row in migration.pair_rows(
        expected, actual, ["a", "b"], values=dict
    ):
        outcome = (
            "orphan"
            if not expected_row
            else (
                "missing"
                if not actual_row
                else (
                    "matched"
                    if expected_row["value"] == actual_row["value"]
                    else "mismatched"
                )
            )
        )
        reference_pairs[
            *key,
            occurrence,
            expected_row and expected_row["row_no"],
            actual_row and actual_row["id"],
            outcome,
        ] += 1
    outcomes_df = pairs_df.withColumn("outcome", pairing.outcome(pairs_df))
    assert (
        Counter(
            collect_sorted_tuples(
                outcomes_df, "key.*", "occurrence", "row_no", "target_id", "outcome"
            )
        )
        == reference_pairs
    )

    expected_counts, actual_counts = (
        Counter((row["a"], row["b"]) for row in rows) for rows in (expected, actual)
    )
    duplicates = collect_sorted_tuples(
        pairing.list_duplicates(pairing.list_findings(pairs_df)),
        "key.*",
        "expected_count",
        "actual_count",
    )
    assert set(duplicates) == {
        (*key, count, actual_counts[key])
        for key, count in expected_counts.items()
        if actual_counts[key] > count
    }
