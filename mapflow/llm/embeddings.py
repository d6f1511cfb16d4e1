"""Near-duplicate embedding detection: retrieve candidates by binary code, then verify by exact cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    desc,
    exists,
    forall,
    size,
    when,
    xxhash64,
)

from mapflow.functions.columns import col
from mapflow.llm.links import Similarity, Sketch, cluster_by_similarity
from mapflow.llm.quantiser import Quantiser, fit_quantiser
from mapflow.llm.workers import as_matrix

SAMPLE_ROWS = 4096

# Bucket keys store the vector length at this bit offset, so only vectors of equal length share a bucket.
_LENGTH_SHIFT = 40


@dataclass(frozen=True)
class _CosineSimilarity(Similarity):
    quantiser: Quantiser
    threshold: float

    @property
    def core_threshold(self) -> float:
        return math.cos(math.acos(self.threshold) / 2)

    def sketch(self, values: Sequence[np.ndarray | None]) -> list[Sketch | None]:
        vectors = [vector for vector in values if vector is not None]
        keys, codes = self.quantiser.encode(
            _normalize_vectors(vectors, len(self.quantiser.centre))
        )
        sizes = np.array([len(vector) for vector in vectors], np.int64)
        sketches = map(
            Sketch, sizes.tolist(), keys | sizes[:, None] << _LENGTH_SHIFT, codes
        )
        return [None if vector is None else next(sketches) for vector in values]

    def screen(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        distances = np.zeros((len(left), len(right)), np.int16)
        for left_bits, right_bits in zip(
            as_matrix(left).T.view(np.uint64), as_matrix(right).T.view(np.uint64)
        ):
            distances += np.bitwise_count(left_bits[:, None] ^ right_bits)
        return distances <= self.quantiser.radius

    def compare(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        lhs = _rescale_rows(as_matrix(left))
        rhs = _rescale_rows(as_matrix(right))
        return (
            lhs
            @ rhs.T
            / np.outer(np.linalg.norm(lhs, axis=1), np.linalg.norm(rhs, axis=1))
        )


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    sample_rows: int = SAMPLE_ROWS,
    key: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Cluster vectors by cosine similarity and return each row's key, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked only if their double-precision cosine similarity is at least ``threshold``. Recall is
    approximately ``recall`` for pairs at the threshold and higher for more similar pairs. ``component_id`` is
    the minimum key in the connected component, and ``kept`` is true for rows with that key.

    The quantiser is fitted on at most ``sample_rows`` distinct vectors, but every row is indexed. Vectors that
    are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are vectors of
    different lengths. Repeated rows count as ordinary duplicates. A null key is never the ID of a component
    that has a non-null key. Only the ``key`` and ``embedding`` columns are read.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    rows = vectors.select(
        col(key).alias("id"), _valid_vector_or_null(col(embedding)).alias("value")
    )
    valid = rows.select("value").dropna()
    lengths = valid.groupBy(size("value").alias("length")).agg(
        approx_count_distinct("value").alias("different")
    )
    length, n_distinct = lengths.orderBy(desc("different"), "length").first() or (1, 1)
    candidates = valid.filter(size("value") == length)
    sample_keys = (
        candidates.select(xxhash64("value").alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(sample_rows)
    )
    sampled = candidates.join(
        broadcast(sample_keys), xxhash64("value") == F.col("lot")
    ).dropDuplicates(["lot"])
    training_vectors = list(sampled.toArrow().sort_by("lot")["value"].to_numpy()) or [
        np.ones(length)
    ]

    quantiser = fit_quantiser(
        _normalize_vectors(training_vectors, length), n_distinct, threshold, recall
    )
    clusters = cluster_by_similarity(rows, _CosineSimilarity(quantiser, threshold))
    return clusters.per_row().toDF(key, "n_links", "component_id", "kept")


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return when(is_finite & exists(vector, lambda component: component != 0), vector)


def _normalize_vectors(vectors: Sequence[np.ndarray], length: int) -> np.ndarray:
    """L2-normalize vectors, first truncating or tiling them to ``length`` elements. Used only for quantisation."""
    resized = [
        vector if len(vector) == length else np.resize(vector, length)
        for vector in vectors
    ]
    matrix = _rescale_rows(np.reshape(resized, (-1, length)))
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled by powers of two, which is exact, so that no square overflows."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
