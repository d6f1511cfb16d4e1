"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram vector is the element-wise product (binding) of its
letter vectors, each rotated by its position. A text's profile is the sum (bundling) of its trigram vectors, and
a language's prototype is the sum of its texts' profiles (Joshi, Halseth and Kanerva, "Language geometry using
random indexing", 2016). Model size is independent of the alphabets used. All sums are integers, so results do
not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from mapflow.functions.columns import col
from mapflow.llm.text import normalize_code_points, sanitize_text
from mapflow.llm.workers import make_batch_udf, map_batches

UNDETERMINED = "und"
DIMENSIONS = 2048
# Limit the number of prototypes because they are collected to the driver and broadcast.
MAX_LANGUAGES = 1024
# Text in an unknown language has a cosine similarity of about 1 / sqrt(dimensions).
# A match must score at least this multiple of that noise floor.
NOISE_MULTIPLE = 3

_LETTER_BITS = 21
_TEXT_BATCH_SIZE = 32
_TRIGRAM_BATCH_SIZE = 256
_LETTERS_AT_ONCE = 1 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Nearest-prototype classifier with alphabetically sorted languages and a unit-length prototype for each."""

    languages: Sequence[str]
    prototypes: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.prototypes.shape[1]

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = (
            i for i, text in enumerate(texts) if self.languages and _has_letter(text)
        )
        for chunk in batched(valid_indices, _TEXT_BATCH_SIZE):
            profiles = build_trigram_profiles(
                [texts[i] for i in chunk], range(len(chunk)), self.dimensions
            )
            for i, profile in zip(chunk, _normalize_rows(profiles)):
                similarities = (self.prototypes * profile).sum(axis=1)
                predictions[i] = self.languages[similarities.argmax()], min(
                    1.0, max(0.0, similarities.max())
                )
        return predictions


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    dimensions: int = DIMENSIONS,
) -> LanguageModel:
    """Fit one prototype per language from all labelled texts, in a single pass that shuffles only partial sums.

    Rows with a null label or no letters are ignored. Duplicate rows are counted each time they occur.
    An empty DataFrame produces a model with no languages.
    """
    if dimensions % 8 or dimensions < 64:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    sums = map_batches(
        labelled,
        partial(_sum_profiles_by_language, dimensions=dimensions),
        "lang string, sums array<bigint>",
    )
    totals = (
        sums.select("lang", posexplode("sums").alias("place", "amount"))
        .groupBy("lang", "place")
        .agg(F.sum("amount").alias("total"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("place", "total")))["total"].alias("totals")
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} different values")
    prototypes = (
        totals["totals"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return LanguageModel(totals["lang"].to_pylist(), _normalize_rows(prototypes))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language whose prototype is nearest to the full text, and its cosine similarity ``score``.

    Ties are broken alphabetically, and negative similarities are clipped to 0. The result is ``und`` with a
    score of 0 if the text is null or has no letters, or if the model has no languages. Rows are classified
    independently, including duplicates, using only the ``text`` column.
    """
    prediction = make_batch_udf(docs.sparkSession, model.predict, _PREDICTION_SCHEMA)(
        sanitize_text(text)
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the unmodified rows whose predicted language is in ``languages`` (default: all model languages).

    Texts with no letters are dropped, as are texts whose best score is indistinguishable from noise.
    """
    prediction = make_batch_udf(docs.sparkSession, model.predict, _PREDICTION_SCHEMA)(
        sanitize_text(text)
    )
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(
        is_allowed & (prediction["score"] >= NOISE_MULTIPLE / model.dimensions**0.5)
    )


def build_trigram_profiles(
    texts: Sequence[str], groups: Sequence[int], dimensions: int
) -> np.ndarray:
    """Return a matrix whose row ``g`` is the weighted sum of the trigram vectors of all texts in group ``g``."""
    per_text = [_weighted_trigrams(text) for text in texts]
    trigrams, columns = np.unique(
        np.concatenate([keys for keys, _ in per_text]), return_inverse=True
    )
    weights = np.zeros((max(groups) + 1, len(trigrams)), np.float32)
    rows = np.repeat(groups, [len(keys) for keys, _ in per_text])
    np.add.at(
        weights.ravel(),
        rows * len(trigrams) + columns,
        np.concatenate([values for _, values in per_text]),
    )

    negative_weights = np.zeros((len(weights), dimensions))
    for start, bits in _trigram_vectors(trigrams, dimensions):
        negative_weights += weights[:, start : start + len(bits)] @ bits
    return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_weights


def letter_vector(code: int, dimensions: int) -> np.ndarray:
    """Return a letter's pseudorandom vector as packed bits. A set bit represents -1, so binding is XOR."""
    return np.frombuffer(
        hashlib.shake_128(code.to_bytes(4)).digest(dimensions // 8), np.uint8
    )


def _trigram_vectors(
    trigrams: np.ndarray, dimensions: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start offset, matrix)`` batches, with one binary row vector per trigram."""
    codes = [
        (trigrams >> (_LETTER_BITS * position)) & ((1 << _LETTER_BITS) - 1)
        for position in (2, 1, 0)
    ]
    letters, letter_indices = np.unique(codes, return_inverse=True)
    vectors = np.stack([letter_vector(code, dimensions) for code in letters.tolist()])
    rotated_twice = np.roll(vectors, 2, axis=1)
    rotated = np.roll(vectors, 1, axis=1)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        first, second, third = letter_indices.reshape(3, -1)[
            :, start : start + _TRIGRAM_BATCH_SIZE
        ]
        yield start, np.unpackbits(
            rotated_twice[first] ^ rotated[second] ^ vectors[third], axis=1
        ).astype(np.float32)


def _weighted_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct trigrams and their weights, 1 + floor(log2(count)), so repeated words cannot dominate."""
    codes = normalize_code_points(text, digits=False)
    chunk_counts = []
    for start in range(0, len(codes), _LETTERS_AT_ONCE):
        letters = codes[start : start + _LETTERS_AT_ONCE + 2].astype(np.int64)
        keys = (
            letters[:-2] << 2 * _LETTER_BITS
            | letters[1:-1] << _LETTER_BITS
            | letters[2:]
        )
        chunk_counts.append(np.unique(keys, return_counts=True))
    trigrams, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        trigrams, inverse_indices = np.unique(trigrams, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    return trigrams, np.frexp(counts)[1].astype(np.float32)


def _sum_profiles_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(partial(np.zeros, dimensions, np.int64))
    for batch in batches:
        rows = zip(batch["lang"].to_pylist(), batch["text"].to_pylist())
        # Sort by language: texts in one language share most trigrams, whose vectors are computed once per chunk.
        for chunk in batched(
            sorted(row for row in rows if _has_letter(row[1])), 8 * _TEXT_BATCH_SIZE
        ):
            langs, texts = zip(*chunk)
            labels = sorted(set(langs))
            for label, profile in zip(
                labels,
                build_trigram_profiles(
                    texts, [labels.index(lang) for lang in langs], dimensions
                ),
            ):
                sums[label] += profile.astype(np.int64)
            if len(sums) > MAX_LANGUAGES:
                raise ValueError(
                    f"there are more than {MAX_LANGUAGES} different languages"
                )
    if sums:
        yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
