"""Kernel machines using the Nyström approximation, an explicit landmark feature map (Williams and Seeger 2001).

Models are trained in the primal with Newton's method on a hinge loss with decreasing smoothing (Chapelle
2007). This takes a few dozen scans, whereas the line searches in MLlib's LinearSVC take hundreds.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from sluicebox.operators.blocks import Block, NoTrainingRows, TrainingRows, numpy_column
from sluicebox.operators.dense import (
    row_product,
    sigmoid,
    squared_norms,
    with_intercept,
)
from sluicebox.operators.learning.linear import newton_minimize
from sluicebox.operators.sampling import sample_vectors
from sluicebox.runtime import DEFAULT_SEED

KERNELS = ("linear", "poly", "rbf", "sigmoid")

# Hinge loss smoothing widths, in units of the margin. Each fit warm-starts the next.
HINGE_SMOOTHING_WIDTHS = (0.5, 0.1, 0.02)


@dataclass(frozen=True)
class KernelMap:
    """A feature map whose inner products approximate a kernel, with gamma = 1 / n_features."""

    kernel: str
    landmarks: np.ndarray
    projection: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return _kernel_matrix(self.kernel, vectors, self.landmarks) @ self.projection

    def margin(
        self, weights: np.ndarray, intercept: float, vector_col: str = "vector"
    ) -> Column:
        """Return a linear model's decision value on the mapped features. Identical vectors get identical values."""
        dual_coefs = self.projection @ weights

        def decision_function(vectors: np.ndarray) -> np.ndarray:
            return (
                row_product(
                    _kernel_matrix(self.kernel, vectors, self.landmarks), dual_coefs
                )
                + intercept
            )

        return numpy_column(decision_function, "double", vector_col)

    def error(self, df: DataFrame) -> DataFrame:
        """Return the approximation error on the kernel matrix diagonal as ``(kernel, n_landmarks, relative_error)``."""

        def compute_diagonals(vectors: np.ndarray) -> np.ndarray:
            sq_norms = squared_norms(vectors)
            exact = _kernel_values(
                self.kernel, sq_norms, 2 * sq_norms, vectors.shape[1]
            )
            return np.column_stack([exact, squared_norms(self(vectors))])

        return df.select(
            numpy_column(compute_diagonals, "array<double>", "vector").alias("own")
        ).selectExpr(
            f"'{self.kernel}' AS kernel",
            f"{len(self.landmarks)} AS n_landmarks",
            "try_divide(sum(abs(own[0] - own[1])), sum(own[0])) AS relative_error",
        )


def fit_kernel_map(
    df: DataFrame, kernel: str, n_landmarks: int = 200, seed: int = DEFAULT_SEED
) -> KernelMap:
    """Sample landmarks and whiten their kernel matrix. Negative eigenvalues of the sigmoid kernel are dropped."""
    if kernel not in KERNELS:
        raise ValueError(f"kernel must be one of {KERNELS}, not {kernel!r}")
    landmarks = np.unique(sample_vectors(df, n_landmarks, seed), axis=0)
    if not len(landmarks):
        raise NoTrainingRows
    if kernel == "linear":
        return KernelMap(kernel, np.eye(landmarks.shape[1]), np.eye(landmarks.shape[1]))
    eigenvalues, eigenvectors = np.linalg.eigh(
        _kernel_matrix(kernel, landmarks, landmarks)
    )
    is_positive = eigenvalues > 1e-8 * eigenvalues.max()
    return KernelMap(
        kernel,
        landmarks,
        eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive]),
    )


def support_vector_margin(
    df: DataFrame, kernel_map: KernelMap, cost: float = 1.0
) -> Column:
    """Train a hinge-loss classifier on 0/1 labels, and return its decision value for ``vector``."""
    coefs = np.zeros(1 + kernel_map.projection.shape[1])
    is_regularized = np.arange(len(coefs)) > 0

    def objective(
        width: float, params: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        def compute_loss_terms(block: Block) -> tuple[float, np.ndarray, np.ndarray]:
            signed_features = (
                with_intercept(kernel_map(block["vector"]))
                * (1 - 2 * block["label"])[:, None]
            )
            return smoothed_hinge(signed_features, 1 + signed_features @ params, width)

        loss, gradient, hessian = (cost * term for term in rows.sum(compute_loss_terms))
        return (
            loss + params[1:] @ params[1:] / 2,
            gradient + params * is_regularized,
            hessian + np.diag(is_regularized),
        )

    with TrainingRows(df.select("vector", "label"), min_rows_per_task=5000) as rows:
        for width in HINGE_SMOOTHING_WIDTHS:
            coefs = newton_minimize(
                partial(objective, width), coefs, tolerance=1e-2
            ).point
    return kernel_map.margin(coefs[1:], float(coefs[0]))


def smoothed_hinge(
    jacobian: np.ndarray, slack: np.ndarray, width: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the sum, gradient and Hessian of a softplus-smoothed max(0, slack), given the Jacobian of ``slack``."""
    slope = sigmoid(slack / width)
    weighted_jacobian = jacobian * np.sqrt((slope - slope**2) / width)[:, None]
    return (
        width * np.logaddexp(0, slack / width).sum(),
        slope @ jacobian,
        weighted_jacobian.T @ weighted_jacobian,
    )


def _kernel_matrix(kernel: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = squared_norms(left)[:, None] + squared_norms(right)
    return _kernel_values(
        kernel, row_product(left, right.T), sq_norm_sums, left.shape[1]
    )


def _kernel_values(
    kernel: str, inner_products: np.ndarray, sq_norm_sums: np.ndarray, n_features: int
) -> np.ndarray:
    """Evaluate the kernel for vector pairs from their inner products and the sums of their squared norms."""
    if kernel == "poly":
        return (inner_products / n_features) ** 3
    if kernel == "rbf":
        return np.exp((2 * inner_products - sq_norm_sums) / n_features)
    return (
        np.tanh(inner_products / n_features) if kernel == "sigmoid" else inner_products
    )
