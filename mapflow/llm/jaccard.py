"""Jaccard similarity self-join on word n-grams, using MinHash locality-sensitive hashing (LSH).

Two sets have the same minimum hash with probability equal to their Jaccard similarity. A band of several
MinHash values rarely collides by chance, but with enough bands a similar pair almost always shares one.
Only band hashes are shuffled for the full corpus. Each candidate pair is then verified on its full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from mapflow.functions.columns import col
from mapflow.llm.links import Similarity, Sketch, cluster_by_similarity
from mapflow.llm.text import (
    hash_items,
    ngram_hashes,
    sorted_unique,
    sanitize_text,
    word_hashes,
)
from mapflow.llm.workers import make_batch_udf

_NGRAM_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardSimilarity(Similarity):
    """Link texts whose sets of case-folded word n-grams have a Jaccard similarity of at least ``threshold``.

    Pairs at the threshold are found with probability ``recall``, and more similar pairs with higher probability.
    A text with fewer than ``ngram`` words is treated as a single n-gram. A text with no words is linked only
    to its exact duplicates.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def __post_init__(self) -> None:
        if self.ngram < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "ngram must be positive, threshold above 0 and at most 1, and recall between 0 and 1"
            )
        if self.banding is None:
            raise ValueError(
                f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
            )

    @cached_property
    def banding(self) -> tuple[int, int] | None:
        """The LSH parameters ``(bands, rows per band)`` with the longest, most selective bands that reach
        the target recall within ``max_hashes``, or None if it cannot be reached."""
        for rows in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.threshold**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - miss_probability**bands >= self.recall:
                    return bands, rows
        return None

    @property
    def core_threshold(self) -> float:
        return (1 + self.threshold) / 2

    def ngram_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the 64-bit hashes of each text's distinct n-grams."""
        return [self._ngram_set(text).view(np.int64) for text in texts]

    def sketch(self, values: Sequence[str]) -> list[Sketch]:
        return [
            Sketch(len(ngrams), self._band_hashes(ngrams))
            for ngrams in map(self._ngram_set, values)
        ]

    def payload(self, spark: SparkSession, value: Column) -> Column:
        return make_batch_udf(spark, self.ngram_sets, "array<bigint>")(value)

    def compare(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        intersections = _intersection_sizes(left, right)
        total_sizes = (
            left.value_lengths().to_numpy()[:, None] + right.value_lengths().to_numpy()
        )
        return intersections / (total_sizes - intersections)

    def _ngram_set(self, text: str) -> np.ndarray:
        words = word_hashes(text)
        return (
            sorted_unique(ngram_hashes(words, min(self.ngram, len(words))))
            if len(words)
            else hash_items([text.encode()])
        )

    def _band_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        multipliers, band_coefficients = self._hash_family
        # Multiplying by an odd number permutes the odd 32-bit integers.
        hashes = ngrams.astype(np.uint32)[:, None] | 1
        batches = (
            hashes[start : start + _NGRAM_BATCH_SIZE]
            for start in range(0, len(hashes), _NGRAM_BATCH_SIZE)
        )
        signature = np.min(
            [(batch * multipliers).min(axis=0) for batch in batches], axis=0
        )
        return (
            (signature * band_coefficients)
            .reshape(self.banding)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _hash_family(self) -> tuple[np.ndarray, np.ndarray]:
        coefficients = (
            hash_items(
                [str(seed).encode() for seed in range(2 * math.prod(self.banding))]
            )
            | 1
        )
        return coefficients[::2].astype(np.uint32), coefficients[1::2]


def jaccard_join(
    docs: DataFrame,
    jaccard: JaccardSimilarity = JaccardSimilarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return each row's key, ``n_links``, ``class_id`` and ``kept``.

    ``n_links`` is the number of other similar rows, including exact duplicates. ``class_id`` is the minimum key
    in the cluster (connected component), and ``kept`` is true for rows with that key. Texts are compared in full,
    with null treated as an empty string. Repeated rows count as ordinary duplicates. A null key is never the ID
    of a cluster that has a non-null key. Only the ``key`` and ``text`` columns are read.
    """
    clusters = cluster_by_similarity(
        docs.select(col(key).alias("id"), sanitize_text(text).alias("value")), jaccard
    )
    return clusters.per_row().withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    jaccard: JaccardSimilarity = JaccardSimilarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unmodified row with the minimum key per :func:`jaccard_join` cluster."""
    rows = docs.select(
        struct("*").alias("doc"),
        col(key).alias("id"),
        sanitize_text(text).alias("value"),
    )
    return (
        cluster_by_similarity(rows.drop("doc"), jaccard)
        .one_of_each(rows)
        .select("doc.*")
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets by multiplying incidence matrices."""
    common = np.intersect1d(
        *(sorted_unique(sets.flatten().to_numpy()) for sets in (left, right)),
        assume_unique=True,
    )
    sizes = np.zeros((len(left), len(right)))
    for lhs, rhs in zip(
        _iter_incidence_matrices(left, common), _iter_incidence_matrices(right, common)
    ):
        sizes += lhs @ rhs.T
    return sizes


def _iter_incidence_matrices(
    sets: pa.ListArray, elements: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set-by-element incidence matrix per bounded batch of ``elements``, which must be sorted ascending."""
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths())[order]
    for start in range(0, len(elements), _NGRAM_BATCH_SIZE):
        batch = elements[start : start + _NGRAM_BATCH_SIZE]
        span = slice(
            np.searchsorted(values, batch[0]),
            np.searchsorted(values, batch[-1], side="right"),
        )
        positions = np.searchsorted(batch, values[span])
        in_batch = batch[positions] == values[span]
        matrix = np.zeros((len(sets), len(batch)), np.float32)
        matrix[set_indices[span][in_batch], positions[in_batch]] = 1
        yield matrix
