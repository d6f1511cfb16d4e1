"""Cumulative-link (proportional odds) regression on sets of hashed features.

P(grade > k) = sigmoid(score - thresholds[k]), where the score is the sum of a row's feature weights.
Weights are shared across grades, and thresholds increase (McCullagh, "Regression models for ordinal data", 1980).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Minimum absolute z-score in the score test for a feature to be selected.
MIN_EVIDENCE = 3.0

_FEATURES_PER_STEP = 8
_MAX_NEWTON_STEPS = 50
_TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """A fitted model: sorted ``grades``, a threshold between adjacent grades, and sorted ``features`` with weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of each grade per row. Each row must be a non-empty sorted set of features."""
        scores = np.array(
            [self.weights[_isin_sorted(row, self.features)].sum() for row in rows]
        )
        return np.diff(_sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def fit_ordinal(
    rows: Sequence[np.ndarray], grades: np.ndarray, max_features: int, ridge: float
) -> OrdinalModel:
    """Fit a sparse model by penalised maximum likelihood.

    Forward selection adds the features that best explain the residuals a few at a time, refitting all
    parameters with Newton's method, until no remaining feature is significant. Words that occur in a few
    labelled texts by chance therefore get no weight, and long texts do not accumulate noise.
    """
    levels, ranks = np.unique(grades, return_inverse=True)
    vocabulary, counts = np.unique(np.concatenate(rows), return_counts=True)
    vocabulary = vocabulary[counts > 1]
    feature_indices = (
        [
            np.searchsorted(vocabulary, row[_isin_sorted(vocabulary, row)])
            for row in rows
        ]
        if len(vocabulary)
        else []
    )

    cumulative_counts = np.cumsum(np.bincount(ranks))[:-1]
    thresholds = np.log(cumulative_counts / (len(rows) - cumulative_counts))
    weights = np.zeros(0)
    selected = np.zeros(0, int)
    design = np.zeros((len(rows), 0))
    while len(selected) < max_features:
        nll = _NegativeLogLikelihood(design @ weights, thresholds, ranks)
        gradient = np.zeros(len(vocabulary))
        hessian_diag = np.ones(len(vocabulary))
        for row, slope, curvature in zip(
            feature_indices, nll.score_slopes, nll.score_curvatures
        ):
            gradient[row] += slope
            hessian_diag[row] += curvature
        z_scores = np.abs(gradient) / np.sqrt(hessian_diag)
        z_scores[selected] = 0
        candidates = np.argsort(-z_scores, kind="stable")[
            : min(_FEATURES_PER_STEP, max_features - len(selected))
        ]
        candidates = candidates[z_scores[candidates] >= MIN_EVIDENCE]
        if not len(candidates):
            break
        selected = np.concatenate([selected, candidates])
        design = np.hstack(
            [design, [_isin_sorted(row, vocabulary[candidates]) for row in rows]]
        )
        weights, thresholds = _maximise_likelihood(
            design, ranks, np.pad(weights, (0, len(candidates))), thresholds, ridge
        )
    order = np.argsort(selected)
    return OrdinalModel(levels, thresholds, vocabulary[selected[order]], weights[order])


class _NegativeLogLikelihood:
    """Negative log-likelihood and its derivatives with respect to each score's distances to its grade's two bounds."""

    def __init__(self, scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray):
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = _sigmoid(bounds[ranks] - scores)
        upper = _sigmoid(bounds[ranks + 1] - scores)
        likelihoods = np.maximum(upper - lower, 1e-15)
        self.loss = -np.log(likelihoods).sum()
        self.lower_slopes = lower * (1 - lower) / likelihoods
        self.upper_slopes = -upper * (1 - upper) / likelihoods
        self.lower_curvatures = lower * (1 - lower)
        self.upper_curvatures = upper * (1 - upper)
        self.gap_curvatures = -self.lower_slopes * self.upper_slopes
        self.score_slopes = 1 - lower - upper
        self.score_curvatures = self.lower_curvatures + self.upper_curvatures


def _maximise_likelihood(
    design: np.ndarray,
    ranks: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Newton's method on the convex loss, halving each step until the loss decreases with thresholds in order."""
    lower, upper = (
        np.eye(len(thresholds) + 1, len(thresholds), shift)[ranks] for shift in (-1, 0)
    )

    def compute_loss(weights: np.ndarray, thresholds: np.ndarray) -> float:
        if (np.diff(thresholds) <= 0).any():
            return np.inf
        return (
            _NegativeLogLikelihood(design @ weights, thresholds, ranks).loss
            + ridge * weights @ weights / 2
        )

    for _ in range(_MAX_NEWTON_STEPS):
        nll = _NegativeLogLikelihood(design @ weights, thresholds, ranks)
        threshold_curvatures = (
            lower * nll.lower_curvatures[:, None]
            + upper * nll.upper_curvatures[:, None]
        )
        weight_hessian = (design.T * nll.score_curvatures) @ design + ridge * np.eye(
            len(weights)
        )
        threshold_hessian = np.diag(threshold_curvatures.sum(axis=0) + 1e-9) + (
            (upper - lower).T * nll.gap_curvatures
        ) @ (upper - lower)
        cross_hessian = -design.T @ threshold_curvatures
        gradient = np.concatenate(
            [
                design.T @ nll.score_slopes + ridge * weights,
                lower.T @ nll.lower_slopes + upper.T @ nll.upper_slopes,
            ]
        )
        step = np.linalg.solve(
            np.block(
                [[weight_hessian, cross_hessian], [cross_hessian.T, threshold_hessian]]
            ),
            gradient,
        )
        current_loss = compute_loss(weights, thresholds)
        params = np.concatenate([weights, thresholds])
        while (
            gradient @ step > _TOLERANCE
            and compute_loss(*np.split(params - step, [len(weights)])) >= current_loss
        ):
            step /= 2
        if gradient @ step <= _TOLERANCE:
            break
        weights, thresholds = np.split(params - step, [len(weights)])
    return weights, thresholds


def _isin_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, queries), mode="clip")
        == queries
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
