"""Full-covariance Gaussian mixtures, with all restarts and component counts sharing one scan per iteration.

Both the Gaussian log density and the moments used in the M step are linear in the pairwise products of the
coordinates. One EM step for all components of all restarts therefore takes two matrix multiplications per block.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from sluicebox.operators.blocks import Block, TrainingRows, numpy_column
from sluicebox.operators.clustering.kmeans import run_kmeans_restarts
from sluicebox.operators.dense import row_product, softmax, with_intercept
from sluicebox.runtime import DEFAULT_SEED

# Added to every variance so that constant features, collinear features and duplicates cannot make a covariance singular.
VARIANCE_FLOOR = 1e-6
SEEDING_TOLERANCE = 1e-2

log = logging.getLogger(__name__)


@dataclass
class GaussianMixture:
    """Component weights, means and covariances, and the mean log-likelihood per point."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf
    gain: float = math.inf

    def coefficients(self) -> np.ndarray:
        """Return a matrix that maps quadratic features to weighted log densities, with one column per component."""
        precisions = np.linalg.inv(self.covariances)
        linear_terms = np.einsum("kij,kj->ki", precisions, self.means)
        k, d = self.means.shape
        quadratic_form = np.zeros((k, d + 1, d + 1))
        quadratic_form[:, 1:, 1:] = -precisions * (1 - np.eye(d) / 2)
        quadratic_form[:, 0, 1:] = linear_terms
        log_dets = np.linalg.slogdet(2 * np.pi * self.covariances).logabsdet
        quadratic_form[:, 0, 0] = (
            np.log(self.weights)
            - (log_dets + (linear_terms * self.means).sum(axis=1)) / 2
        )
        return quadratic_form[:, *np.triu_indices(d + 1)].T

    def probabilities(self, vector: str = "vector") -> Column:
        """Return an array column with each point's posterior probability for each component."""
        coefficients = self.coefficients()
        return numpy_column(
            lambda v: softmax(row_product(_quadratic_features(v), coefficients)),
            "array<double>",
            vector,
        )

    def refit(self, feature_sums: np.ndarray) -> None:
        """Run the M step from each component's responsibility-weighted sums of quadratic features."""
        k, d = self.means.shape
        moments, (rows, columns) = np.zeros((k, d + 1, d + 1)), np.triu_indices(d + 1)
        moments[:, rows, columns] = moments[:, columns, rows] = feature_sums
        effective_counts = moments[:, 0, 0] + 1e-12
        moments /= effective_counts[:, None, None]
        self.weights, self.means = (
            effective_counts / effective_counts.sum(),
            moments[:, 0, 1:],
        )
        self.covariances = (
            moments[:, 1:, 1:] - self.means[:, :, None] * self.means[:, None, :]
        )
        self.covariances += VARIANCE_FLOOR * np.eye(d)


def predict_components(
    models: Sequence[GaussianMixture], vector: str = "vector"
) -> Column:
    """Return an array column with each point's most probable component under each model."""
    coefficients = [model.coefficients() for model in models]

    def assign(points: np.ndarray) -> np.ndarray:
        features = _quadratic_features(points)
        return np.stack(
            [
                row_product(features, model_coefficients).argmax(axis=1)
                for model_coefficients in coefficients
            ],
            axis=1,
        )

    return numpy_column(assign, "array<int>", vector)


def fit_mixtures(
    rows: TrainingRows,
    ks: Sequence[int],
    n_starts: int = 10,
    max_iterations: int = 100,
    tolerance: float = 1e-3,
    seed: int = DEFAULT_SEED,
) -> list[GaussianMixture]:
    """Return the model with the highest log-likelihood for each number of components.

    Each restart runs until an EM step improves the mean log-likelihood by at most ``tolerance``. Restarts that
    have not converged after ``max_iterations`` remain eligible for selection, and a warning is logged.
    """
    kmeans_per_k = run_kmeans_restarts(rows, ks, n_starts, seed, SEEDING_TOLERANCE)
    mixtures_per_k = [
        [_init_mixture_from_centres(model.means, k) for model in models]
        for k, models in zip(ks, kmeans_per_k)
    ]
    active_mixtures = [mixture for mixtures in mixtures_per_k for mixture in mixtures]
    for _ in range(max_iterations):
        _run_em_step(rows, active_mixtures)
        if not (
            active_mixtures := [
                mixture for mixture in active_mixtures if mixture.gain > tolerance
            ]
        ):
            break
    else:
        log.warning(
            "%d mixture starts had not converged after %d iterations",
            len(active_mixtures),
            max_iterations,
        )
    return [
        max(mixtures, key=lambda mixture: mixture.log_likelihood)
        for mixtures in mixtures_per_k
    ]


def _init_mixture_from_centres(centres: np.ndarray, k: int) -> GaussianMixture:
    """Create a mixture with equal weights and minimal variance, so points are hard-assigned to the nearest centre."""
    covariances = np.tile(VARIANCE_FLOOR * np.eye(centres.shape[1]), (k, 1, 1))
    return GaussianMixture(
        np.full(k, 1 / k), centres[np.arange(k) % len(centres)], covariances
    )


def _quadratic_features(points: np.ndarray) -> np.ndarray:
    """Return degree-2 polynomial features: an intercept, the coordinates and their pairwise products."""
    augmented = with_intercept(points)
    return np.hstack(
        [augmented[:, [i]] * augmented[:, i:] for i in range(augmented.shape[1])]
    )


def _run_em_step(rows: TrainingRows, mixtures: Sequence[GaussianMixture]) -> None:
    coefficients = np.hstack([mixture.coefficients() for mixture in mixtures])
    split_indices = np.cumsum([len(mixture.weights) for mixture in mixtures])[:-1]

    def compute_statistics(block: Block) -> tuple[np.ndarray, np.ndarray]:
        features = _quadratic_features(block["vector"])
        log_likelihoods = []
        responsibilities = coefficients.T @ features.T
        for scores in np.split(responsibilities, split_indices):
            max_score = scores.max(axis=0)
            np.exp(np.maximum(scores - max_score, -100), out=scores)
            total = scores.sum(axis=0)
            scores /= total
            log_likelihoods.append((max_score + np.log(total)).sum())
        return responsibilities @ features, np.array(log_likelihoods)

    feature_sums, log_likelihoods = rows.sum(compute_statistics)
    for mixture, sums, log_likelihood in zip(
        mixtures, np.split(feature_sums, split_indices), log_likelihoods / rows.count
    ):
        mixture.gain, mixture.log_likelihood = (
            log_likelihood - mixture.log_likelihood,
            float(log_likelihood),
        )
        mixture.refit(sums)
