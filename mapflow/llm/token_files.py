"""Store a corpus as a single stream of token ids in compressed, random-access files.

Documents never span files. Each file contains ``MAGIC``, the :mod:`~mapflow.llm.pfor` blocks, the byte offsets of
all block boundaries, an index entry per document, and a footer. All numbers are little-endian.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import batched, chain, islice, pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, xxhash64
from tokenizers import Tokenizer

from mapflow.functions.columns import col
from mapflow.llm.pfor import BLOCK_SIZE, PERCENTILE, decode_blocks, encode_blocks
from mapflow.llm.task_files import (
    MANIFEST,
    create_task_file,
    read_manifest,
    create_output_folder,
    open_file,
)
from mapflow.llm.text import sanitize_text
from mapflow.llm.workers import map_batches
from mapflow.operators.ordering import number_by_id
from mapflow.sources.scratch import materialize
from mapflow.sources.storage import write_parquet

MAGIC = b"PFORIDS1"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<i8")])
# Footer layout: end offset of the blocks, block count, document count, MAGIC.
_FOOTER = struct.Struct("<qqq8s")

_TOKEN_BATCH_SIZE = 1 << 18
_WORD_BATCH_SIZE = 64
_MAX_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_LENGTH = 32
_WHITESPACE_PROBE = "It's  a naïve Test,\n\t42 ΟΔΟΣ \N{COMBINING ACUTE ACCENT}x (ok) "


class TextTokenizer:
    """Wrapper for a ``tokenizers`` definition that caches ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end = array("I", [end_id]).tobytes()
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Encode each text as packed uint32 token ids, followed by the end-of-document id."""
        if not self._drops_spacing:
            return [
                array("I", self._ids(text)).tobytes() + self._end
                for text in texts.to_pylist()
            ]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = pa.array(
            self._ids_of_words(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )
        return [encoded + self._end for encoded in joined.to_pylist()]

    def _ids_of_words(self, words: Sequence[str]) -> list[bytes]:
        if len(self._known) > _MAX_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), 3 * _MAX_CACHE_SIZE // 4))
        encoded_words = list(map(self._known.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(encoded_words) if ids is None], _WORD_BATCH_SIZE
        ):
            uncached_words = [words[i] for i in miss_indices]
            encoding = self._tokenizer.encode(
                uncached_words, is_pretokenized=True, add_special_tokens=False
            )
            ids = array("I", encoding.ids).tobytes()
            offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(miss_indices) + 1))
            ).tolist()
            for i, word, start, end in zip(
                miss_indices, uncached_words, offsets, offsets[1:]
            ):
                encoded_words[i] = ids[start:end]
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[word] = encoded_words[i]
        return encoded_words

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task on every core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_spacing(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        per_word_ids = [
            token for word in _WHITESPACE_PROBE.split() for token in self._ids(word)
        ]
        return per_word_ids == self._ids(_WHITESPACE_PROBE) and all(
            t.content.split() == [t.content] for t in added_tokens
        )


class TokenFileWriter:
    """Streaming writer for token files. Only the index stays in memory until the file is finished."""

    def __init__(self, stream: BinaryIO, percentile: float = PERCENTILE):
        self._stream = stream
        self._percentile = percentile
        self._end = stream.write(MAGIC)
        self._starts: list[np.ndarray] = []
        self._documents = [np.zeros(0, _DOCUMENT_DTYPE)]
        self._waiting = np.zeros(0, np.uint32)

    def add(self, doc_ids: Iterable[int | None], token_ids: Sequence[bytes]) -> None:
        entries = [
            (doc_id or 0, doc_id is None, len(ids) // 4)
            for doc_id, ids in zip(doc_ids, token_ids)
        ]
        self._documents.append(np.array(entries, _DOCUMENT_DTYPE))
        self._pack(
            np.frombuffer(b"".join([self._waiting.tobytes(), *token_ids]), np.uint32)
        )

    def finish(self) -> dict[str, int]:
        """Flush buffered ids, write the index and footer, and return the document, token and byte counts."""
        if len(self._waiting):
            self._pack(
                np.pad(
                    self._waiting, (0, BLOCK_SIZE - len(self._waiting)), mode="minimum"
                )
            )
        offsets = np.concatenate([*self._starts, [self._end]])
        documents = np.concatenate(self._documents)
        footer = _FOOTER.pack(self._end, len(offsets) - 1, len(documents), MAGIC)
        n_bytes = self._end + self._stream.write(
            offsets.astype("<i8").tobytes() + documents.tobytes() + footer
        )
        return {
            "n_documents": len(documents),
            "n_tokens": int(documents["n_tokens"].sum()),
            "n_bytes": n_bytes,
        }

    def _pack(self, ids: np.ndarray) -> None:
        aligned_ids, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        for start in range(0, len(aligned_ids), _TOKEN_BATCH_SIZE):
            blocks = aligned_ids[start : start + _TOKEN_BATCH_SIZE].reshape(
                -1, BLOCK_SIZE
            )
            encoded, block_offsets = encode_blocks(blocks, self._percentile)
            self._starts.append(self._end + block_offsets)
            self._end += self._stream.write(encoded.tobytes())


class TokenFile:
    """Random-access token file reader. ``offsets`` holds each document's token offset, then the total token count."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer = self._bytes(
            max(0, stream.seek(0, os.SEEK_END) - _FOOTER.size), _FOOTER.size
        )
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        index_offset, n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        self._bounds = np.frombuffer(
            self._bytes(index_offset, 8 * (n_blocks + 1)), "<i8"
        )
        self.documents = np.frombuffer(
            stream.read(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        self.offsets = np.concatenate([[0], np.cumsum(self.documents["n_tokens"])])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        block_offsets = self._bounds[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        encoded = np.frombuffer(
            self._bytes(block_offsets[0], block_offsets[-1] - block_offsets[0]),
            np.uint8,
        )
        return decode_blocks(encoded, block_offsets[:-1] - block_offsets[0]).ravel()[
            start % BLOCK_SIZE :
        ][: stop - start]

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    percentile: float = PERCENTILE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and write the ids to a new folder, sorted by integer key.

    Writes one file per shuffle partition. Returns the manifest: ``file_no``, ``name``, ``n_documents``,
    ``n_tokens``, ``n_bytes`` and ``start``, the total token count of all preceding files.

    Null or empty text produces only ``end_id``. Duplicate rows are all written. Rows with the same key are
    ordered by text hash, and null keys sort last. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        TextTokenizer(Path(tokenizer_path).read_text("utf-8"), end_id)
    )
    folder = create_output_folder(spark, folder)
    input_df = docs.select(
        col(key).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    sort_cols = (asc_nulls_last("doc_id"), xxhash64("text"))
    file_stats_df = map_batches(
        input_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        partial(_write_file, folder=folder, tokenizer=tokenizer, percentile=percentile),
        "file_no bigint, name string, n_documents bigint, n_tokens bigint, n_bytes bigint",
    )
    files = materialize(file_stats_df, last=F.max("file_no"))
    end_offsets_df = number_by_id(
        files.rows, "file_no", "end", weight="n_tokens", span=(0, files.metrics["last"])
    )
    manifest_df = end_offsets_df.withColumn(
        "start", F.col("end") - F.col("n_tokens")
    ).drop("end")
    return write_parquet(manifest_df, f"{folder}/{MANIFEST}").rows


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or the bytes of little-endian uint32 values if ``packed`` is true.
    """
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<bigint>'}"
    return map_batches(
        read_manifest(spark, folder), partial(_read_files, packed=packed), schema
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(filter(len, batches), None)
    if first_batch is None:
        return
    file_no, name, stream = create_task_file(folder, ".pfor")
    with stream:
        writer = TokenFileWriter(stream, percentile)
        for batch in chain([first_batch], batches):
            writer.add(
                batch["doc_id"].to_pylist(), tokenizer.value.encode(batch["text"])
            )
        stats = writer.finish()
    yield pa.RecordBatch.from_pylist([{"file_no": file_no, "name": name, **stats}])


def _read_files(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["path"]) as stream:
            reader = TokenFile(stream)
            batch_starts = np.unique(
                reader.offsets[:-1] // _TOKEN_BATCH_SIZE, return_index=True
            )[1]
            for start, stop in pairwise([*batch_starts, len(reader.documents)]):
                documents, offsets = (
                    reader.documents[start:stop],
                    reader.offsets[start : stop + 1],
                )
                ids_per_doc = np.split(
                    reader.read(offsets[0], offsets[-1]).astype("<u4"),
                    offsets[1:-1] - offsets[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(),
                            mask=documents["lacks_id"].copy(),
                        ),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": [
                            ids.tobytes() if packed else ids.astype(np.int64)
                            for ids in ids_per_doc
                        ],
                    }
                )
