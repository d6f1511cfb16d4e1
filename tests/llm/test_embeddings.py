import numpy as np
import pytest

from mapflow.llm import quantiser
from mapflow.llm.embeddings import link_embeddings
from mapflow.llm.quantiser import fit_quantiser, learn_rotation
from tests.llm.corpus import brute_force_components, with_clashing_columns
from tests.support import create_df, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked(spark, vectors):
    return collect_sorted_tuples(
        link_embeddings(create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())))
    )


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    points = np.random.default_rng(0).standard_normal((2000, 16)) * np.linspace(
        0.2, 2, 16
    )
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), iterations)
        for iterations in (0, 20)
    )
    assert learned @ learned.T == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ learned).sum() > np.abs(points @ initial).sum()

    off_centre = l2_normalize(points + 1)
    _, codes = fit_quantiser(off_centre, 2000, 0.9, 0.99).encode(off_centre)
    assert np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) == pytest.approx(
        0.5, abs=0.08
    )


def test_key_width_grows_with_vector_count():
    sample = l2_normalize(np.random.default_rng(0).standard_normal((1000, 32)))
    widths = [
        fit_quantiser(sample, num_vectors, 0.9, 0.99).width
        for num_vectors in (100, 2**14, 2**22)
    ]
    assert widths == [0, 6, 14]


@pytest.mark.parametrize("offset", [0, 1], ids=["centred", "off centre"])
def test_high_recall_and_no_false_positives_near_threshold(spark, monkeypatch, offset):
    monkeypatch.setattr(quantiser, "BUCKET_VECTORS", 16)
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((1000, 48)) + offset)
    directions = rng.standard_normal((1000, 48))
    directions = l2_normalize(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.89, 0.91, (1000, 1))
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * directions]
    )
    expected_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual_counts = np.array(
        [row[1] for row in linked(spark, vectors * rng.uniform(0.1, 9, (2000, 1)))]
    )
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.95 * expected_counts.sum() > 0


def test_dense_cluster_duplicates_and_chain_match_brute_force(spark, tiny_slices):
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(12) + 0.25 * rng.standard_normal((40, 12))
    angles = np.arange(10) * 0.4
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 10)])
    vectors = rng.permutation(
        np.vstack([cluster, cluster[[0] * 20], chain, rng.standard_normal((30, 12))])
    )
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    assert [row[:3] for row in linked(spark, vectors)] == brute_force_components(
        range(100), lambda a, b: cosines[a, b] >= 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    rows += [
        (30, [1.0, 1.0, 0.0]),
        (31, [1.0, 1.0, 0.1]),
        (32, [1.0] * 100_000),
        (33, [1.0, -1.0]),
    ]
    vectors_df = with_clashing_columns(
        create_df(spark, VECTOR_SCHEMA, [*enumerate(invalid_vectors), *rows]),
        "kept",
        "lot",
    )
    assert collect_sorted_tuples(link_embeddings(vectors_df)) == [
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
        (33, 0, 33, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no usable vector"])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_sorted_tuples(
        link_embeddings(create_df(spark, VECTOR_SCHEMA, rows))
    ) == [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
