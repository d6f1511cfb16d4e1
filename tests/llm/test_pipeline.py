import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mapflow.llm.bpe import decode_tokens
from mapflow.llm.queries import BYTE_RANKS, read_table, vocabulary_path
from mapflow.sources.scratch import materialize
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = ("north", "south")
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 80, LANGUAGES[doc_id % 2]) for doc_id in range(60)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80, LANGUAGES[doc_id % 2]).replace(" ", "### ")
    for doc_id in range(100, 140)
}
BENCHMARK_ITEM = generate_text("item", 20)
# Documents each filtering stage should drop, in addition to LOW_QUALITY_DOCS.
BAD_DOCS_BY_STAGE = {
    "quality_classifier": {200: None, 201: ""},
    "language_id": {202: " ".join(map(str, range(80)))},
    "jaccard_join": {203: CLEAN_DOCS[0], 204: CLEAN_DOCS[2] + " skull"},
    "decontamination": {
        205: f"{generate_text(205, 40)} {BENCHMARK_ITEM[:30]}x{BENCHMARK_ITEM[31:]}"
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_rows = [
        {"doc_id": doc_id, "text": text, "lang": LANGUAGES[doc_id % 2]}
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS).items()
    ]
    tables = {
        "documents": labelled_rows
        + [
            {"doc_id": doc_id, "text": text}
            for texts in BAD_DOCS_BY_STAGE.values()
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS), "toxic": 0}
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = with_clashing_columns(
        read_table(spark, folder, "documents"), "kept", "score", "class_id", "leaks"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = collect_sorted_tuples(
            docs.filter(~docs.doc_id.isin(*BAD_DOCS_BY_STAGE[name], *LOW_QUALITY_DOCS))
        )
        docs = materialize(stage(spark, docs, folder)).rows
        assert collect_sorted_tuples(docs) == expected, name


def test_pipeline_output_decodes_to_clean_documents(spark, folder):
    decoded_df = decode_tokens(
        corpus_pipeline.run(spark, folder), vocabulary_path(BYTE_RANKS)
    )
    assert (
        dict(
            collect_sorted_tuples(
                decoded_df.filter("n_tokens = size(token_ids)"), "doc_id", "decoded"
            )
        )
        == CLEAN_DOCS
    )


@pytest.mark.parametrize(
    "name, kept",
    {
        "quality_classifier": [None, 3, 3, 4],
        "language_id": [None, 3, 3, 4],
        "jaccard_join": [None, 1, 3, 4],
        "decontamination": [None, 1, 2, 3, 3, 4],
        "byte_bpe": [None, 1, 2, 3, 3, 4],
    }.items(),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 80))] * 2,
        (4, generate_text(4, 60_000)),
        (None, generate_text(5, 80)),
    ]
    assert [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            stage(spark, create_df(spark, SCHEMA, rows), folder), "doc_id"
        )
    ] == kept
    assert stage(spark, create_df(spark, SCHEMA, []), folder).isEmpty()
