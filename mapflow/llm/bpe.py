"""Byte-level BPE encoding and decoding of text columns. Both are shuffle-free and support streaming."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame

from mapflow.functions.columns import col
from mapflow.llm.text import sanitize_text
from mapflow.llm.transducer import REPLACEMENT, Tokens, Transducer, feed_utf8
from mapflow.llm.workers import MemoCache, make_batch_udf

# Pre-tokenization regex used by the public 50k byte-level vocabularies. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of pieces cached per Python worker, at about 200 bytes each. A smaller cache saves memory but is slower.
DEFAULT_CACHE_SIZE = 1 << 19

_MAX_CACHED_PIECE_LENGTH = 64
_LONG_TEXT_THRESHOLD = 1 << 18
_TOKEN_BATCH_SIZE = 1 << 16


class Encoder:
    """BPE encoder that pre-tokenizes text and encodes each piece with the transducer. Short pieces are cached."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        remembered: int = DEFAULT_CACHE_SIZE,
    ):
        self._encode_piece = partial(_encode_piece, Transducer(ranks))
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing group")
        self._remembered = MemoCache(self._encode_piece, remembered)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        encoded = (
            "".join(map(self._encode_pieces, self._split(text))) for text in texts
        )
        return [
            np.frombuffer(tokens.encode("utf-32-le", "surrogatepass"), "<i4")
            for tokens in encoded
        ]

    def _split(self, text: str) -> Iterable[Sequence[str]]:
        """Split a text into batches of pieces, to avoid holding all pieces of a long text in memory."""
        if len(text) < _LONG_TEXT_THRESHOLD:
            return [self._pattern.findall(text)]
        return batched(
            (match[0] for match in self._pattern.finditer(text)), _TOKEN_BATCH_SIZE
        )

    def _encode_pieces(self, pieces: Sequence[str]) -> Tokens:
        cache = self._remembered
        return "".join(
            [
                (
                    cache[p]
                    if len(p) <= _MAX_CACHED_PIECE_LENGTH
                    else self._encode_piece(p)
                )
                for p in pieces
            ]
        )


class Decoder:
    """Incremental decoder from token IDs to text that buffers incomplete UTF-8 sequences between tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._move = partial(
            _decode_token, {rank: token for token, rank in ranks.items()}
        )
        self._between_characters = MemoCache(
            partial(self._move, b""), DEFAULT_CACHE_SIZE
        )

    def stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of IDs, then U+FFFD if the input ends mid-character."""
        pending, cache = b"", self._between_characters
        for chunk in chunks:
            decoded_parts = []
            for token in chunk:
                characters, pending = (
                    self._move(pending, token) if pending else cache[token]
                )
                decoded_parts.append(characters)
            yield "".join(decoded_parts)
        if pending:
            yield REPLACEMENT

    def decode(self, sequences: Sequence[np.ndarray | None]) -> list[str]:
        return [
            "" if ids is None else "".join(self.stream(_chunks(ids)))
            for ids in sequences
        ]


class _Codec(NamedTuple):
    encoder: Encoder
    decoder: Decoder

    def round_trip(self, texts: Sequence[str]) -> list[tuple[bytes, str]]:
        encoded = self.encoder.encode(texts)
        return [
            (ids.tobytes(), decoded)
            for ids, decoded in zip(encoded, self.decoder.decode(encoded))
        ]


def encode_texts(
    df: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    remembered: int = DEFAULT_CACHE_SIZE,
) -> DataFrame:
    """Add ``token_ids`` by encoding each full text with the rank file, one pattern match at a time.

    There are no special tokens. Null or empty text yields no IDs. Runtime is linear in text length, even for a single
    very long word. Rows are encoded independently, including duplicates, and no other columns are read.
    """
    encoder = _build_encoder(Path(ranks_path).read_bytes(), pattern, remembered)
    encode_udf = make_batch_udf(df.sparkSession, encoder.encode, "array<int>")
    # Catalyst would inline a deterministic call into every Python UDF that reads the IDs, re-encoding for each one.
    return df.withColumn(
        "token_ids", encode_udf.asNondeterministic()(sanitize_text(text_column))
    )


def decode_tokens(
    df: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the token IDs.

    A null array decodes to an empty string. A null or unknown ID, or an invalid UTF-8 sequence, decodes to U+FFFD.
    """
    decode_udf = make_batch_udf(
        df.sparkSession,
        Decoder(parse_ranks(Path(ranks_path).read_bytes())).decode,
        "string",
    )
    return df.withColumn("decoded", decode_udf(col(ids_column)))


def round_trip_texts(
    df: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in one Python worker, for round-trip verification.

    Adds ``packed_ids`` (the token IDs as little-endian 32-bit integers) and ``decoded``.
    """
    content = Path(ranks_path).read_bytes()
    codec = _Codec(_build_encoder(content, pattern), Decoder(parse_ranks(content)))
    result = make_batch_udf(
        df.sparkSession, codec.round_trip, "packed_ids binary, decoded string"
    )(sanitize_text(text_column))
    return df.withColumns(
        {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file. Each line has a Base64-encoded token and its rank, which is also its ID."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _build_encoder(
    content: bytes, pattern: str, remembered: int = DEFAULT_CACHE_SIZE
) -> Encoder:
    return Encoder(parse_ranks(content), pattern, remembered)


def _encode_piece(transducer: Transducer, piece: str) -> Tokens:
    return transducer.encode(piece.encode())


def _decode_token(
    spellings: Mapping[int, bytes], pending: bytes, token: int
) -> tuple[str, bytes]:
    return feed_utf8(pending, spellings.get(token, REPLACEMENT.encode()))


def _chunks(ids: np.ndarray) -> Iterator[list[int]]:
    return (
        ids[start : start + _TOKEN_BATCH_SIZE].tolist()
        for start in range(0, len(ids), _TOKEN_BATCH_SIZE)
    )
