"""Check corpus query schemas and results against independent references on the smallest sample dataset."""

import hashlib
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from mapflow.frames import as_schema
from mapflow.llm import queries
from mapflow.llm.bpe import parse_ranks
from mapflow.llm.text import normalize_text
from tests.llm.corpus import brute_force_components
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_jaccard import five_word_runs
from tests.llm.test_licenses import base_places
from tests.llm.test_warc import digest
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def table(data_dir):
    def read_as_dict(name, *columns):
        rows = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").to_pylist()
        return dict(sorted(tuple(row[column] for column in columns) for row in rows))

    return read_as_dict


@pytest.fixture(scope="module")
def texts(table):
    return table("documents", "doc_id", "text")


@pytest.fixture
def run(spark, data_dir):
    def run_query(query, expected_schema):
        result_df = query(spark, str(data_dir / "sf0.001"))
        assert (
            result_df.schema.simpleString() == as_schema(expected_schema).simpleString()
        )
        return collect_sorted_tuples(result_df)

    return run_query


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_document_languages(run, table):
    rows = run(
        queries.document_languages,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    languages = table("documents", "doc_id", "lang")
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in languages
    ]
    assert (
        np.mean(
            [
                predicted == languages[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.95
    )


def test_document_grades(run, table, texts):
    rows = run(
        queries.document_grades,
        "doc_id bigint, expected_grade double, tail_probability double, kept boolean",
    )
    predictions = {row[0]: row[3] for row in rows}
    toxic_labels = table("labels", "doc_id", "toxic")
    assert list(predictions) == list(texts)
    quality_labels = table("labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == quality_labels[doc_id]
                for doc_id in quality_labels
                if not toxic_labels[doc_id]
            ]
        )
        >= 0.95
    )


def test_byte_pair_digests(run, texts):
    reference = build_tiktoken_encoding(
        parse_ranks(Path(queries.vocabulary_path(queries.BYTE_RANKS)).read_bytes())
    )
    assert run(
        queries.byte_pair_digests,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    ) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in zip(texts, map(reference.encode_ordinary, texts.values()))
    ]


def test_benchmark_leaks(run, table, texts):
    items = {
        item_id: normalize_text(text)
        for item_id, text in table("benchmark", "item_id", "text").items()
    }
    matches_by_doc = {
        doc_id: [item_id for item_id in items if items[item_id] in normalize_text(text)]
        for doc_id, text in texts.items()
    }
    rows = run(
        queries.benchmark_leaks,
        "doc_id bigint, contaminated boolean, item_ids array<bigint>, edits int",
    )
    assert any(matches_by_doc.values()) and rows == [
        (doc_id, bool(ids), ids, 0 if ids else None)
        for doc_id, ids in matches_by_doc.items()
    ]


def test_document_licenses(run, texts):
    schema = """doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string,
        labels string, score double"""
    assert [row[:6] for row in run(queries.document_licenses, schema)] == list(
        map(base_places, texts, texts.values())
    )


def test_embedding_components(run, table):
    vectors = table("embeddings", "vec_id", "embedding")
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    cosines = unit_vectors @ unit_vectors.T
    rows = run(
        queries.embedding_components,
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    )
    assert [row[:3] for row in rows] == brute_force_components(
        list(vectors), lambda a, b: cosines[a, b] >= 0.9
    )


def test_document_classes(run, texts):
    shingles = [
        five_word_runs(normalize_text(text)) or {normalize_text(text)}
        for text in texts.values()
    ]
    expected = brute_force_components(
        list(texts),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    rows = run(
        queries.document_classes,
        "doc_id bigint, n_links bigint, class_id bigint, kept boolean",
    )
    assert [row[:3] for row in rows] == expected


def test_token_stream_checksums(run, texts):
    reference = Tokenizer.from_file(queries.vocabulary_path(queries.WORD_TOKENIZER))
    encoded = [
        [*reference.encode(text, add_special_tokens=False).ids, 1]
        for text in texts.values()
    ]
    starts = accumulate(map(len, encoded), initial=0)
    assert run(
        queries.token_stream_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    ) == [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in zip(texts, starts, encoded)
    ]


def test_page_captures(run, table):
    pages = table("pages", "page_id", "html")
    original_ids = {
        page_id: next(
            candidate_id for candidate_id in pages if pages[candidate_id] == html
        )
        for page_id, html in pages.items()
    }
    schema = """page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint,
        url_key string, timestamp string, capture_no bigint, visit_no bigint"""
    assert [row[:5] for row in run(queries.page_captures, schema)] == [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if original_ids[page_id] == page_id
                else ("revisit", original_ids[page_id])
            ),
        )
        for page_id, html in pages.items()
    ]
