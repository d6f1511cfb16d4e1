"""Text quality scoring and filtering using ordinal regression on hashed features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from mapflow.functions.columns import col
from mapflow.llm.ordinal import OrdinalModel, fit_ordinal
from mapflow.llm.text import (
    normalize_text,
    hash_items,
    ngram_hashes,
    sorted_unique,
    sanitize_text,
)
from mapflow.llm.workers import make_batch_udf

SAMPLE_ROWS = 10_000
MAX_FEATURES = 512
RIDGE = 0.1

# Word prefixes act as stems, so the model generalizes to word forms missing from the training data.
_STEM_BYTES = (4, 5, 6, 7)
# Long texts contain nearly every stem, so a stem must occur in at least this fraction of the words.
_MIN_STEM_SHARE = 0.005
# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = {
    "upper case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line ends": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control codes": bytes([*range(9), *range(14, 32)]),
}
_REPETITION_FEATURES = (
    "words repeated at once",
    "repeated words",
    "repeated word triples",
)
# Each ratio yields one binary feature per threshold reached, so a linear model can fit nonlinear effects.
_RATIO_THRESHOLDS = np.array([0.002, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5, 0.75, 0.9])

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_THRESHOLD_FEATURES = hash_items(
    [
        f"{name} >= {level}".encode()
        for name in (*_BYTE_CLASSES, *_REPETITION_FEATURES)
        for level in _RATIO_THRESHOLDS
    ]
)
_SCORE_SCHEMA = "expected_grade double, tail_probability double"


@dataclass(frozen=True)
class _QualityScorer:
    model: OrdinalModel | None
    min_grade: float

    def rate(self, texts: Sequence[str]) -> list[tuple[float | None, float]]:
        feature_rows = _feature_rows(texts)
        scores = [(None, float(len(row) > 0)) for row in feature_rows]
        nonempty_indices = [i for i, row in enumerate(feature_rows) if len(row)]
        if self.model and nonempty_indices:
            grades = self.model.grades
            for i, probabilities in zip(
                nonempty_indices,
                self.model.probabilities([feature_rows[i] for i in nonempty_indices]),
            ):
                scores[i] = probabilities @ grades, min(
                    1.0, probabilities[grades >= self.min_grade].sum()
                )
        return scores


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = MAX_FEATURES,
    ridge: float = RIDGE,
) -> OrdinalModel | None:
    """Train a quality model on ``labels``, which assign documents an integer ``grade``; higher is better.

    The model is fitted on at most ``sample_rows`` labelled documents, sampled by key hash. A document with
    several labels uses the lowest, and duplicates with the same grade count once. Labels with a null key or
    grade, and texts with no words, are ignored. Returns ``None`` if no training examples remain.
    """
    grades = labels.select(
        col(key).alias("key"), col(grade).cast("int").alias("grade")
    ).dropna()
    matched_grades = grades.join(
        docs.select(col(key).alias("key")).distinct(), "key", "left_semi"
    )
    sample = (
        matched_grades.groupBy("key")
        .agg(F.min("grade").alias("grade"))
        .orderBy(xxhash64("key"))
        .limit(sample_rows)
    )
    features_udf = make_batch_udf(docs.sparkSession, _feature_rows, "array<int>")
    examples = (
        docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
        .join(broadcast(sample), "key")
        .select("grade", features_udf(F.col("text")).alias("features"))
        .distinct()
        .orderBy(xxhash64("features"), "grade")
        .limit(sample_rows)
        .toArrow()
    )
    feature_rows = examples["features"].to_numpy()
    has_features = np.array([len(row) > 0 for row in feature_rows], bool)
    if not has_features.any():
        return None
    return fit_ordinal(
        feature_rows[has_features],
        examples["grade"].to_numpy()[has_features],
        max_features,
        ridge,
    )


def score_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and ``kept``.

    Every row, including duplicates, is scored independently on its full text and kept if its tail probability
    is at least ``min_probability``. Null texts and texts with no words get a null grade and a probability of 0.
    If ``model`` is ``None``, all other texts get a null grade and a probability of 1.
    """
    score = make_batch_udf(
        docs.sparkSession, _QualityScorer(model, min_grade).rate, _SCORE_SCHEMA
    )(sanitize_text(text))
    tail_probability = score["tail_probability"]
    return docs.withColumns(
        {
            "expected_grade": score["expected_grade"],
            "tail_probability": tail_probability,
            "kept": tail_probability >= min_probability,
        }
    )


def filter_by_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, without adding columns."""
    score = make_batch_udf(
        docs.sparkSession, _QualityScorer(model, min_grade).rate, _SCORE_SCHEMA
    )(sanitize_text(text))
    return docs.filter(score["tail_probability"] >= min_probability)


def extract_text_features(text: str) -> np.ndarray:
    """Return sorted 32-bit feature hashes for a text's words, stems, byte class ratios and repetition ratios."""
    words = normalize_text(text).encode().split()
    if not words:
        return np.zeros(0, np.int32)
    word_hashes = hash_items(words)
    stem_hashes = _hash_frequent_stems(words)
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    trigrams = ngram_hashes(word_hashes, 3)
    vocabulary = sorted_unique(word_hashes)
    repetition_counts = [
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(word_hashes) - len(vocabulary),
        len(trigrams) - len(sorted_unique(trigrams)),
    ]
    byte_ratios = (
        _BYTE_CLASS_MATRIX @ np.bincount(text_bytes, minlength=256) / len(text_bytes)
    )
    threshold_mask = (
        np.concatenate([byte_ratios, np.divide(repetition_counts, len(word_hashes))])[
            :, None
        ]
        >= _RATIO_THRESHOLDS
    )
    return sorted_unique(
        np.concatenate(
            [vocabulary, stem_hashes, _THRESHOLD_FEATURES[threshold_mask.ravel()]]
        ).astype(np.int32)
    )


def _hash_frequent_stems(words: Sequence[bytes]) -> np.ndarray:
    prefixes = np.array(words, "S8").view("<u8")
    masks = np.array([256**size - 1 for size in _STEM_BYTES], np.uint64)
    stems, counts = np.unique(
        (prefixes[:, None] & masks)[prefixes[:, None] > masks], return_counts=True
    )
    return ngram_hashes(stems[counts >= _MIN_STEM_SHARE * len(words)], 1)


def _feature_rows(texts: Sequence[str]) -> list[np.ndarray]:
    return [extract_text_features(text) for text in texts]
