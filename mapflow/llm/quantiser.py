"""Binary vector codes learned by iterative quantisation (ITQ), split into substrings for multi-index Hamming search.

Vectors are centred, projected onto their principal components, and rotated to lie as close as possible to
the vertices of a hypercube; the signs are then balanced bits that rarely flip under noise (Gong and Lazebnik,
"Iterative quantization", 2011). Independently initialized rotations are concatenated to reach any code length.
Disjoint substrings of the code are the keys of separate hash tables, and similar codes collide in at least one
(Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Target number of unrelated vectors per bucket. The substring length scales with the dataset to maintain it.
BUCKET_VECTORS = 256
# Number of bits used to prefilter candidates by Hamming distance.
SCREEN_BITS = 256

_MAX_COMPONENTS = 256
_MAX_TABLES = 512
_ITERATIONS = 20


@dataclass(frozen=True, eq=False)
class Quantiser:
    """Encodes vectors as the signs of ``(vector - centre) @ projection``. Each of the ``tables`` is keyed by
    ``width`` bits of the code, and similar vectors differ in at most ``radius`` of the first ``SCREEN_BITS`` bits.
    """

    centre: np.ndarray
    projection: np.ndarray
    width: int
    tables: int
    radius: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's hash table keys and its prefilter bits packed into 64-bit words."""
        bits = (vectors - self.centre) @ self.projection > 0
        substrings = bits[:, : self.tables * self.width].reshape(
            len(vectors), self.tables, self.width
        )
        return substrings @ (1 << np.arange(self.width)), np.packbits(
            bits[:, :SCREEN_BITS], axis=1
        ).view(np.int64)


def fit_quantiser(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser on a sample of unit vectors, sizing the hash tables for a dataset of ``num_vectors``.

    Each sample vector is paired with a copy perturbed to a cosine similarity of exactly ``threshold``. The
    fewest tables that reach the target ``recall`` on these worst-case pairs are used. If no table count is
    enough, the keys are shortened, ultimately to zero bits, which falls back to comparing all pairs.
    """
    rng = np.random.default_rng(0)
    max_width = max(0, round(math.log2(num_vectors / BUCKET_VECTORS)))
    collision_probability = (1 - math.acos(threshold) / math.pi) ** max_width
    code_length = max(
        SCREEN_BITS,
        max_width
        * min(_MAX_TABLES, math.ceil(-2 * math.log1p(-recall) / collision_probability)),
    )

    centre = sample.mean(axis=0)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    rotations = [
        learn_rotation(centred @ components, rng)
        for _ in range(-(-code_length // components.shape[1]))
    ]
    projection = components @ np.hstack(rotations)

    flips = (centred @ projection > 0) != (
        (_perturb_vectors(sample, threshold, rng) - centre) @ projection > 0
    )
    width, num_tables = _choose_table_layout(flips, max_width, recall)
    distances = flips[:, :SCREEN_BITS].sum(axis=1)
    radius = (
        max(distances.max(), distances.mean() + 4 * distances.std())
        if width
        else SCREEN_BITS
    )
    return Quantiser(
        centre,
        projection[:, : max(SCREEN_BITS, width * num_tables)],
        width,
        num_tables,
        int(radius),
    )


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn an ITQ rotation by alternately assigning points to the nearest hypercube vertices and refitting to them."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(iterations):
        u, _, vh = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vh
    return rotation


def _choose_table_layout(
    flips: np.ndarray, max_width: int, recall: float
) -> tuple[int, int]:
    for width in range(max_width, 0, -1):
        num_tables = flips.shape[1] // width
        collisions = (
            ~flips[:, : num_tables * width]
            .reshape(len(flips), num_tables, width)
            .any(axis=2)
        )
        meets_recall = (
            np.logical_or.accumulate(collisions, axis=1).mean(axis=0) >= recall
        )
        if meets_recall.any():
            return width, int(meets_recall.argmax()) + 1
    return 0, 1


def _perturb_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector towards a random other one, since real neighbours differ along directions in the data."""
    targets = rng.permutation(vectors) + 1e-6 * rng.standard_normal(vectors.shape)
    orthogonal = targets - vectors * (targets * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
