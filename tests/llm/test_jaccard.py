import random

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from mapflow.llm import links
from mapflow.llm.jaccard import JaccardSimilarity, drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    DOC_SCHEMA,
    brute_force_components,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, physical_plan, collect_sorted_tuples

LONG_TEXT = generate_text(1, 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "?!"),
    (4, "Two words"),
    (5, "two, WORDS"),
    (6, LONG_TEXT),
    (7, LONG_TEXT + " and an ending"),
    (8, LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(2, 50_000)),
    *[(9, generate_text(9, 30))] * 2,
    (9, generate_text(10, 30)),
    (None, generate_text(9, 30)),
    (None, generate_text(11, 30)),
]


def five_word_runs(text):
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(5))))


def test_banding_uses_longest_bands_that_meet_target_recall():
    bands, rows = JaccardSimilarity().banding
    assert bands * rows <= 192 and 1 - (1 - 0.8**rows) ** bands >= 0.9999
    assert 1 - (1 - 0.8 ** (rows + 1)) ** (192 // (rows + 1)) < 0.9999
    with pytest.raises(ValueError, match="can't reach"):
        JaccardSimilarity(threshold=0.1, max_hashes=16)


def test_band_collision_rate_matches_theory():
    jaccard = JaccardSimilarity(ngram=1)
    texts = [[f"w{i}x{j}" for j in range(100)] for i in range(400)]
    left, right = (
        jaccard.sketch([" ".join(words[span]) for words in texts])
        for span in (slice(90), slice(10, 100))
    )
    collision_rate = np.mean([a.keys == b.keys for a, b in zip(left, right)])
    assert collision_rate == pytest.approx(0.8 ** jaccard.banding[1], abs=0.02)


def test_dense_cluster_chain_and_threshold_boundary_match_brute_force(
    spark, tiny_slices
):
    rng = random.Random(8)
    base_words = generate_text(0, 120).split()
    chain_words = generate_text(1, 300).split()

    def make_variant(num_edits):
        words = list(base_words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
        return " ".join(words)

    boundary_texts = [
        " ".join(f"w{i}" for i in range(length)) for length in (24, 20, 16)
    ]
    texts = [make_variant(i % 4) for i in range(60)] + [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)
    ]
    texts += boundary_texts + [generate_text(seed, 40) for seed in range(10, 40)]
    rng.shuffle(texts)
    shingles = list(map(five_word_runs, texts))
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    assert (
        collect_sorted_tuples(
            jaccard_join(documents(spark, texts)), "doc_id", "n_links", "class_id"
        )
        == expected
    )


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_map_groups = links.map_groups

    def spy_map_groups(df, *args):
        tile_row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(links, "map_groups", spy_map_groups)
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(0, 200)} ', id) AS text"
    )
    assert collect_sorted_tuples(
        jaccard_join(docs).select("n_links", "class_id").distinct()
    ) == [(4999, 0)]
    assert sum(tile_row_counts) < 5000


def test_handles_edge_case_rows(spark):
    assert collect_sorted_tuples(
        jaccard_join(
            with_clashing_columns(
                create_df(spark, DOC_SCHEMA, EDGE_CASE_ROWS), "class_id"
            )
        )
    ) == [
        (None, 0, None, True),
        (None, 2, 9, False),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
        (8, 0, 8, True),
        (9, 0, 9, True),
        *[(9, 2, 9, True)] * 2,
    ]


def test_deduplication_keeps_one_row_per_cluster(spark, any_size):
    docs = with_clashing_columns(
        create_df(spark, DOC_SCHEMA, EDGE_CASE_ROWS), "class_id", "leads"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 1, 3, 4, 6, 8, 9, 9]


def test_deduplicates_tied_rows_with_null_keys(spark):
    docs = create_df(
        spark,
        f"{DOC_SCHEMA}, source string",
        [(None, generate_text(1, 30), source) for source in "abc"],
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs), "doc_id", "text") == [
        (None, generate_text(1, 30))
    ]


def test_deduplication_uses_single_join_without_ties(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "concat('text ', id % 3) AS text")
    deduplicated_df = drop_near_duplicates(docs)
    assert physical_plan(deduplicated_df).count("Range (") == 1
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]


def test_cores_and_tiles_share_one_text_scan(spark, monkeypatch):
    monkeypatch.setattr(links, "SLICE_NODES", 8)
    plans = []
    original_materialize = links.materialize

    def spy_materialize(df, **metrics):
        plans.append(physical_plan(df))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(links, "materialize", spy_materialize)
    docs = spark.range(40).select(
        col("id").alias("doc_id"),
        concat(lit(f"{generate_text(0, 99)} "), "id").alias("text"),
    )
    assert collect_sorted_tuples(
        jaccard_join(docs).select("n_links", "class_id").distinct()
    ) == [(39, 0)]
    assert sum(plan.count("Range (") for plan in plans) == 2


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
