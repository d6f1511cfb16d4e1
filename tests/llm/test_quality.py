import random

import numpy as np
import pytest

from mapflow.llm.ordinal import fit_ordinal
from mapflow.llm.quality import fit_quality, filter_by_quality, score_quality
from tests.llm.corpus import DOC_SCHEMA, documents, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_tuples

RATING_SCHEMA = "doc_id bigint, grade int"


def graded_text(no):
    """Generate text of grade ``no % 3``: 0 is symbol-heavy, 1 has two fake profanities, and 2 is clean."""
    rng = random.Random(no)
    words = generate_text(no, rng.randint(20, 200)).split()
    if no % 3 == 1:
        words[3:3] = rng.sample(["blorty", "zagnut", "wibbet"], 2)
    return ("### " if no % 3 == 0 else " ").join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [*map(graded_text, range(450)), None])


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_case_ratings = [(None, 2), (1, None), (0, 2), (450, 2), (9999, 7)]
    ratings_df = create_df(
        spark,
        RATING_SCHEMA,
        [(doc_id, doc_id % 3) for doc_id in range(300)] + edge_case_ratings,
    )
    return fit_quality(with_clashing_columns(docs, "grade"), ratings_df)


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 1.0, *[0] * 27])
    thresholds = np.array([-1.0, 0.5, 2.0])
    feature_matrix = rng.random((6000, 30)) < 0.4
    grades = 10 * np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=6000)
    )
    fitted = fit_ordinal(
        [np.flatnonzero(row) for row in feature_matrix],
        grades,
        max_features=30,
        ridge=0.1,
    )
    fitted_weights = np.zeros(30)
    fitted_weights[fitted.features] = fitted.weights
    assert fitted.grades.tolist() == [0, 10, 20, 30]
    assert fitted_weights == pytest.approx(weights, abs=0.15)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicts_grade_of_held_out_texts(docs, model):
    scored_df = score_quality(
        docs.filter("doc_id BETWEEN 300 AND 449"), model, min_grade=2
    )
    assert model.grades.tolist() == [0, 1, 2]
    assert collect_sorted_tuples(
        scored_df,
        "count_if(kept = (doc_id % 3 = 2))",
        "count_if(round(expected_grade) = doc_id % 3)",
    ) == [(150, 150)]


def test_lower_min_grade_keeps_more_documents(docs, model):
    assert collect_sorted_tuples(
        filter_by_quality(docs.filter("doc_id >= 444"), model, min_grade=1), "doc_id"
    ) == [
        (445,),
        (446,),
        (448,),
        (449,),
    ]


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 200_000) + " blorty zagnut wibbet"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, graded_text(2)),
        (None, graded_text(2)),
    ]
    scored_df = score_quality(
        with_clashing_columns(create_df(spark, DOC_SCHEMA, rows), "kept"),
        model,
        min_grade=2,
    )
    assert collect_sorted_tuples(
        scored_df, "doc_id", "kept", "isnull(expected_grade)"
    ) == [
        *[(None, True, False)] * 2,
        *[(doc_id, False, True) for doc_id in (1, 2, 3)],
        (4, False, False),
    ]
    assert score_quality(create_df(spark, DOC_SCHEMA, []), model, min_grade=2).isEmpty()


def test_keeps_all_texts_with_words_when_ratings_are_empty(spark, docs):
    assert fit_quality(docs, create_df(spark, RATING_SCHEMA, [])) is None
    assert filter_by_quality(docs, None, min_grade=2).count() == 450


def test_fit_respects_sample_limit_and_supports_single_grade(spark, docs):
    single_grade_model = fit_quality(
        docs,
        create_df(spark, RATING_SCHEMA, [(i, i) for i in range(50)]),
        sample_rows=1,
    )
    assert len(single_grade_model.grades) == 1
    assert collect_sorted_tuples(
        score_quality(docs.limit(1), single_grade_model, 0),
        "expected_grade",
        "tail_probability",
    ) == [(single_grade_model.grades[0], 1)]
