"""Test fuzzy matching, clustering, key discovery and split factors against brute-force results."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from mapflow.frames import union_all
from mapflow.operators import keys
from mapflow.operators.balances import adjust_for_splits
from mapflow.operators.clusters import connected_components, link_clusters
from mapflow.operators.fuzzy import generate_candidate_pairs, find_closest_matches
from mapflow.operators.suggestions import suggest_labels
from tests.model.cells import edit_distance
from tests.model.migration import group_by
from tests.support import create_df, collect_sorted_tuples


def create_match_inputs(spark, queries, references):
    return create_df(spark, "text string", zip(queries)), create_df(
        spark, "rank int, text string", enumerate(references)
    )


def assert_closest_matches(spark, queries, references, **options):
    best_matches = {
        text: min(
            (edit_distance(text, reference), -rank)
            for rank, reference in enumerate(references)
        )
        for text in queries
    }
    expected = sorted(
        (text, -rank, distance)
        for text, (distance, rank) in best_matches.items()
        if distance <= 2
    )
    assert (
        collect_sorted_tuples(
            find_closest_matches(
                *create_match_inputs(spark, queries, references), **options
            )
        )
        == expected
    )


def generate_short_names(seed, count):
    """Generate synthetic three-character names with the same first character."""
    rng = random.Random(seed)
    alphabet = [chr(0x4E00 + i) for i in range(400)]
    return sorted(
        {"李" + "".join(rng.choices(alphabet, k=2)) for _ in range(count)},
        key=lambda name: name[::-1],
    )


def test_candidate_pairs_scale_linearly_for_short_names_with_common_prefix(spark):
    def count_pairs(count):
        return union_all(
            generate_candidate_pairs(
                *create_match_inputs(
                    spark,
                    generate_short_names(1, count),
                    generate_short_names(2, count),
                )
            )
        ).count()

    assert count_pairs(600) < min(3 * count_pairs(300), 100 * 600)
    assert_closest_matches(
        spark,
        [*generate_short_names(1, 100), "李", "李一丁七万"],
        generate_short_names(2, 100),
    )


def test_closest_matches_agree_with_brute_force(spark):
    rng = random.Random(6)
    alphabet = "ab\xe9\N{PAPERCLIP}"

    def apply_random_edits(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    references = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 20))) for _ in range(120)}
    )
    assert_closest_matches(
        spark, sorted({apply_random_edits(text) for text in references * 2}), references
    )


def test_block_refinement_matches_strings_with_long_common_prefix(spark):
    rng = random.Random(8)
    queries, references = (
        sorted({f"the trustees of {rng.randrange(10, 9999)}" for _ in range(40)})
        for _ in range(2)
    )
    assert_closest_matches(spark, queries, references, plain_group=8)


@pytest.mark.parametrize("finish_edges", [0, 1000])
def test_connected_components_of_chain_and_star_graphs(spark, finish_edges):
    nodes = random.Random(9).sample(range(10**6), 90)
    chain = nodes[:24]
    star = nodes[24:88]
    pair = nodes[88:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair[::-1],
    ]
    labels = collect_sorted_tuples(
        connected_components(
            create_df(spark, "node bigint, other bigint", edges), finish_edges
        )
    )
    components = [
        [node for node, _ in group]
        for group in group_by(labels, lambda row: row[1]).values()
    ]
    assert sorted(components) == sorted(map(sorted, (chain, star, pair)))


def test_link_clusters_handles_skewed_values(spark, as_if_huge):
    rows = [(i, " Nominee" if i % 2 else "NOMINEE", f"r{i}") for i in range(10, 40)] + [
        (5, "other", "R10"),
        (1, "", " "),
        (2, "", "nominee"),
    ]
    clusters_df = link_clusters(
        create_df(spark, "id bigint, name string, ref string", rows),
        "id",
        ["name", "ref"],
        "name",
    )
    assert collect_sorted_tuples(clusters_df) == [(1, 1, 1, 0), (2, 2, 1, 0)] + [
        (i, 5, 31, 2) for i in (5, *range(10, 40))
    ]


@pytest.mark.parametrize("sketches", ["real", "misleading"])
def test_minimal_keys(spark, monkeypatch, sketches):
    rng, names = random.Random(10), "abcde"
    if sketches == "misleading":
        subsets = (
            frozenset(columns)
            for size in range(1, 6)
            for columns in combinations(names, size)
        )
        monkeypatch.setattr(
            keys,
            "_estimate_distinct",
            lambda *_: {subset: rng.randrange(99) for subset in subsets},
        )
    rows = [
        (i % 10, i // 10, rng.choice([1, None]), rng.randrange(300), rng.randrange(40))
        for i in range(100)
    ] * 2
    index_sets = [
        indices for size in range(1, 6) for indices in combinations(range(5), size)
    ]
    superkeys = [
        indices
        for indices in index_sets
        if len({tuple(row[i] for i in indices) for row in rows}) >= 95
    ]
    expected_keys = [
        [names[i] for i in indices]
        for indices in superkeys
        if not any(set(other) < set(indices) for other in superkeys)
    ]
    actual_keys = keys.minimal_keys(
        create_df(spark, ", ".join(f"{name} int" for name in names), rows),
        Fraction(95, 100),
    )
    assert sorted(key.columns for key in actual_keys) == sorted(expected_keys)


def test_supersets_of_small_key_are_pruned_before_sketching(spark, monkeypatch):
    sketched_sets, original_sketch = [], keys._sketch
    monkeypatch.setattr(
        keys,
        "_sketch",
        lambda df, column_sets: sketched_sets.extend(column_sets)
        or original_sketch(df, column_sets),
    )
    df = spark.range(99).selectExpr(
        "id", "id % 2 AS b", "id % 3 AS c", "id % 5 AS d", "id % 4 AS e"
    )
    assert [key.columns for key in keys.minimal_keys(df)] == [["id"]]
    assert [
        len(columns)
        for columns in sketched_sets
        if "id" in columns and len(columns) > 2
    ] == [5]


def test_split_factors(spark, any_size):
    splits = [
        (1, date(2026, 1, day), Decimal(ratio))
        for day, ratio in ((5, "2"), (10, "1.5"), (20, "0.25"))
    ]
    ledger = [(i, 1, date(2026, 1, i), Decimal(10)) for i in range(1, 25)] + [
        (30, 1, None, None),
        (31, None, date(2026, 1, 1), Decimal(1)),
    ]
    adjusted_df = adjust_for_splits(
        create_df(
            spark,
            "transaction_id bigint, company_id bigint, transaction_date date, units decimal(20,4)",
            ledger,
        ),
        create_df(
            spark, "company_id bigint, effective_date date, ratio decimal(9,2)", splits
        ),
    )
    later_split_ratios = {
        txn_id: [
            ratio
            for split_company_id, effective_date, ratio in splits
            if split_company_id == company_id and txn_date and effective_date > txn_date
        ]
        for txn_id, company_id, txn_date, _ in ledger
    }
    assert [row[:3] for row in collect_sorted_tuples(adjusted_df)] == [
        (txn_id, len(ratios), math.prod(ratios))
        for txn_id, ratios in later_split_ratios.items()
    ]


def test_suggests_label_without_training_data(spark):
    examples_df = create_df(
        spark,
        "id int, tokens array<string>, known string, is_training boolean",
        [(1, ["x"], None, False)],
    )
    assert collect_sorted_tuples(
        suggest_labels(examples_df, ["A", "B"], ["id"]),
        "suggested IN ('A', 'B')",
        "confidence",
    ) == [(True, 0.5)]
