from collections import Counter

import numpy as np
import pytest

from mapflow.llm import language
from mapflow.llm.language import (
    identify_language,
    filter_by_language,
    fit_language_model,
    letter_vector,
    build_trigram_profiles,
)
from tests.llm.corpus import (
    DOC_SCHEMA,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "lost"), ("123 !?", "lost"), (generate_text(0, 9), None)]
    return fit_language_model(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + invalid_rows)
    )


def test_profile_is_weighted_sum_of_rotated_letter_vector_products(monkeypatch):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 4)
    normalized = " añ añ añ añ b "
    signs = {
        letter: 1 - 2 * np.unpackbits(letter_vector(ord(letter), 64)).astype(int)
        for letter in normalized
    }
    expected = sum(
        count.bit_length()
        * np.roll(signs[first], 16)
        * np.roll(signs[second], 8)
        * signs[third]
        for (first, second, third), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items()
    )
    assert build_trigram_profiles(["Añ, añ 12 AÑ\nañ... b"], [0], 64).tolist() == [
        expected.tolist()
    ]


def test_predicts_language_of_held_out_texts(spark, model):
    held_out_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [
            (generate_text(seed, 6, lang), lang)
            for lang in SYLLABLES
            for seed in range(100, 150)
        ],
    )
    assert model.languages == ["east", "north", "south"]
    assert (
        identify_language(held_out_df, model)
        .filter("lang = lang_pred AND score BETWEEN 0.1 AND 1")
        .count()
        == 150
    )


def test_model_is_independent_of_partitioning(spark, model):
    assert np.array_equal(
        fit_language_model(
            create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS).repartition(3)
        ).prototypes,
        model.prototypes,
    )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 20, "south") + " " + generate_text(1, 200_000, "east")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (4, long_text),
        (None, generate_text(2, 9)),
        (None, generate_text(2, 9)),
    ]
    predictions_df = identify_language(
        with_clashing_columns(create_df(spark, DOC_SCHEMA, rows), "score", "lang_pred"),
        model,
    )
    assert collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score > 0", "value"
    ) == [
        *[(None, "north", True, "extra")] * 2,
        *[(doc_id, "und", False, "extra") for doc_id in (1, 2, 3)],
        (4, "east", True, "extra"),
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_df = create_df(
        spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")]
    )
    assert (
        collect_sorted_tuples(
            identify_language(tied_df, fit_language_model(tied_df)),
            "lang_pred",
            "round(score, 9)",
        )
        == [("a", 1)] * 2
    )


def test_handles_empty_inputs(spark, model):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    assert identify_language(empty_df, model).isEmpty()
    predictions_df = identify_language(
        documents(spark, ["words"]), fit_language_model(empty_df)
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    unknown_text = "αυτό δεν είναι γνωστή γλώσσα"
    docs = documents(
        spark,
        [
            generate_text(7, 30),
            generate_text(7, 30, "south"),
            unknown_text,
            "404",
            None,
        ],
    )
    assert collect_sorted_tuples(filter_by_language(docs, model), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_tuples(filter_by_language(docs, model, ["south"])) == [
        (1, generate_text(7, 30, "south"))
    ]
