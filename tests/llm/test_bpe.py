import codecs
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mapflow.llm import transducer
from mapflow.llm.bpe import (
    SPLIT_PATTERN,
    Decoder,
    Encoder,
    decode_tokens,
    encode_texts,
    parse_ranks,
    round_trip_texts,
)
from mapflow.llm.queries import BYTE_RANKS, vocabulary_path
from mapflow.llm.transducer import START, Transducer, feed_utf8
from tests.llm.corpus import DOC_SCHEMA, documents, generate_text, with_clashing_columns
from tests.support import create_df, physical_plan, collect_sorted_tuples

BYTES = {bytes([value]): value for value in range(256)}
thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def build_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(Path(vocabulary_path(BYTE_RANKS)).read_bytes())


@pytest.fixture(scope="module")
def encoders(ranks):
    return Encoder(ranks), build_tiktoken_encoding(ranks)


@thorough_settings
@given(
    st.text()
    | st.text("aest 'lrv\n\t\r1.=\x1c\x1f\x85\xa0 é的\N{PAPERCLIP}", max_size=80)
)
def test_encoder_matches_tiktoken(encoders, text):
    encoder, reference = encoders
    assert encoder.encode([text])[0].tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(10))
def test_random_merges_match_tiktoken_with_cache_eviction(seed, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_MOVES", 20)
    rng, ranks = random.Random(seed), dict(BYTES)
    texts = ["".join(rng.choices("aab", k=rng.randint(30, 60))) for _ in range(150)]
    for text in texts[:25]:
        reference = build_tiktoken_encoding(ranks, ".+")
        ranks[reference.decode_bytes(reference.encode_ordinary(text)[:2])] = len(ranks)
    fst = Transducer(ranks)
    encoded = [list(map(ord, fst.encode(text.encode()))) for text in texts]
    assert encoded == build_tiktoken_encoding(ranks, ".+").encode_ordinary_batch(texts)


def test_transducer_emits_tokens_with_bounded_lookahead(ranks):
    fst, state, emitted = Transducer(ranks), START, ""
    word = "a" * 2000 + generate_text(1, 1000).replace(" ", "")
    for byte in word.encode():
        tokens, state = fst.feed(state, bytes([byte]))
        emitted += tokens
        assert len(state[-1][0]) <= 8
    assert list(map(ord, emitted + state[-1][0])) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(word)


def test_rejects_vocabulary_with_unreachable_token():
    with pytest.raises(ValueError, match="not a merge"):
        Transducer(BYTES | {b"abc": 256})


@thorough_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf4\xf5"
            )
        ).map(bytes)
    )
)
def test_feed_utf8_matches_codec_across_chunk_boundaries(chunks):
    pending, decoded = b"", ""
    for chunk in [*chunks, b"."]:
        characters, pending = feed_utf8(pending, chunk)
        decoded += characters
    assert decoded == codecs.decode(b"".join(chunks) + b".", "utf-8", "replace")


def test_decoder_buffers_incomplete_characters():
    assert list(Decoder(BYTES).stream([[0x61, 0xE2], [0x82], [0xAC, 0xF0]])) == [
        "a",
        "",
        "€",
        "�",
    ]


def test_edge_case_rows_round_trip(spark, encoders):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\0 \n\n x",
        generate_text(1, 60_000),
        "ab" * 5000,
        "twice",
        "twice",
    ]
    docs = with_clashing_columns(
        create_df(spark, DOC_SCHEMA, [(None, text) for text in texts]),
        "token_ids",
        "decoded",
    )
    path = vocabulary_path(BYTE_RANKS)
    decoded_df = decode_tokens(encode_texts(docs, path), path)
    expected = sorted(
        (text or "", encoders[1].encode_ordinary(text or "")) for text in texts
    )
    assert collect_sorted_tuples(decoded_df, "decoded", "token_ids") == expected
    assert physical_plan(decoded_df).count(
        "encode("
    ) == 1 and "Exchange" not in physical_plan(decoded_df)
    assert collect_sorted_tuples(
        round_trip_texts(docs, path), "decoded"
    ) == collect_sorted_tuples(decoded_df, "decoded")
    assert encode_texts(documents(spark, []), path).isEmpty()


def test_decode_handles_null_empty_and_invalid_token_ids(spark, ranks):
    tokens_df = create_df(
        spark,
        "token_ids array<int>",
        [[None], [[]], [[ranks[b"a"], None, 10**6]], [[ranks[b"\xe2"]]]],
    )
    assert collect_sorted_tuples(
        decode_tokens(tokens_df, vocabulary_path(BYTE_RANKS)), "decoded"
    ) == [
        ("",),
        ("",),
        ("a��",),
        ("�",),
    ]
