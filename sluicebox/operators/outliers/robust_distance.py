"""Robust Mahalanobis distances using the minimum covariance determinant (Rousseeuw and Van Driessen 1999)."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, TrainingRows, numpy_column
from sluicebox.operators.dense import (
    mean_and_covariance,
    row_product,
    squared_norms,
    sums_by_index,
    with_intercept,
)
from sluicebox.operators.features import second_moments
from sluicebox.operators.ordering import row_numbers
from sluicebox.runtime import ConvergenceError, materialize

MAX_STEPS = 1000
MIN_SHRINKAGE = 1e-5
SHELLS_PER_DOUBLING = 64
N_SHELLS = 16 * SHELLS_PER_DOUBLING


@dataclass(frozen=True)
class Ellipsoid:
    """A mean and covariance estimate. Distances use the pseudo-inverse if the covariance is singular."""

    mean: np.ndarray
    covariance: np.ndarray

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each row."""
        eigenvalues, eigenvectors = self._spectrum()
        return squared_norms(
            row_product(vectors - self.mean, eigenvectors / np.sqrt(eigenvalues))
        )

    def distance(self, vector_col: str = "vector") -> Column:
        """Return the squared Mahalanobis distance of a vector column."""
        return numpy_column(self.squared_distances, "double", vector_col)

    def rank(self) -> int:
        """Return the numerical rank of the covariance matrix."""
        return len(self._spectrum()[0])

    def log_volume(self) -> float:
        """Return the log pseudo-determinant of the covariance matrix."""
        return float(np.log(self._spectrum()[0]).sum())

    def _spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        nonzero = eigenvalues > 1e-12 * (eigenvalues.max() + self.mean @ self.mean)
        return eigenvalues[nonzero], eigenvectors[:, nonzero]


@dataclass(frozen=True)
class RobustFit:
    """The raw and reweighted estimates, and the scored points with ``in_support``, distances and ``is_outlier``."""

    raw: Ellipsoid
    reweighted: Ellipsoid
    scored: DataFrame


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the inverse chi-squared CDF, computed by bisection on the incomplete gamma series."""

    def cdf(x: float) -> float:
        shapes = dof / 2 + np.arange(int(x) + 100)
        return sum(
            math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-10:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return round(high, 6)


def robust_distances(points: DataFrame, confidence: float = 0.975) -> RobustFit:
    """Fit an ellipsoid to the most concentrated half of the points, refit it on all inliers, and flag outliers."""
    with TrainingRows(points.select("vector"), min_rows_per_task=5000) as rows:
        initial = Ellipsoid(*mean_and_covariance(second_moments(rows)))
        n_points = rows.count
        n_features = len(initial.mean)
        n_support = min(math.ceil((n_points + n_features + 1) / 2), n_points)
        concentrated = _run_concentration_steps(rows, initial, n_support)

    with_support = materialize(
        _rank_by_distance(points, concentrated).select(
            *points.columns, (F.col("place") <= n_support).alias("in_support")
        )
    )
    raw = _fit_ellipsoid(with_support.filter("in_support"))
    ranked = materialize(_rank_by_distance(with_support, raw))
    (median,) = (
        ranked.filter(F.abs(2 * F.col("place") - (n_points + 1)) <= 1)
        .agg(F.avg("squares"))
        .first()
    )
    correction = chi_squared_quantile(0.5, n_features) / median if median else 1.0
    rescaled = ranked.select(
        *with_support.columns, (F.col("squares") * correction).alias("raw_distance")
    )

    threshold = chi_squared_quantile(confidence, n_features)
    reweighted = _fit_ellipsoid(rescaled.filter(F.col("raw_distance") < threshold))
    scored = rescaled.withColumn("distance", reweighted.distance())
    return RobustFit(
        raw, reweighted, scored.withColumn("is_outlier", F.col("distance") > threshold)
    )


def _fit_ellipsoid(points: DataFrame) -> Ellipsoid:
    with TrainingRows(points.select("vector"), min_rows_per_task=5000) as rows:
        return Ellipsoid(*mean_and_covariance(second_moments(rows)))


def _rank_by_distance(points: DataFrame, ellipsoid: Ellipsoid) -> DataFrame:
    return row_numbers(
        points.withColumn("squares", ellipsoid.distance()), ["squares", "id"], "place"
    )


def _run_concentration_steps(
    rows: TrainingRows, ellipsoid: Ellipsoid, n_support: int
) -> Ellipsoid:
    """Refit to the nearest points (C-steps) until the volume converges; return the ellipsoid that selects them.

    Each step takes one pass and no sort: moments are aggregated into narrow distance bins (shells), and the
    nearest bins are summed until they cover ``n_support`` points.
    """

    def compute_bin_moments(block: Block) -> np.ndarray:
        bin_position = SHELLS_PER_DOUBLING * np.log2(
            1 + ellipsoid.squared_distances(block["vector"])
        )
        augmented = with_intercept(block["vector"])
        outer_products = (augmented[:, :, None] * augmented[:, None, :]).reshape(
            len(augmented), -1
        )
        return sums_by_index(
            np.minimum(bin_position.astype(int), N_SHELLS - 1), outer_products, N_SHELLS
        )

    log_volume = math.inf
    for _ in range(MAX_STEPS):
        bin_moments = rows.sum(compute_bin_moments)
        counts = bin_moments[:, 0]
        bin_weights = (
            (n_support - counts.cumsum() + counts) / np.maximum(counts, 1)
        ).clip(0, 1)
        refitted = Ellipsoid(
            *mean_and_covariance(
                (bin_weights @ bin_moments).reshape(len(ellipsoid.mean) + 1, -1)
            )
        )
        prev_log_volume = log_volume
        log_volume = refitted.log_volume()
        became_singular = refitted.rank() < ellipsoid.rank() == len(ellipsoid.mean)
        if became_singular or (
            refitted.rank() >= ellipsoid.rank()
            and log_volume > prev_log_volume - MIN_SHRINKAGE
        ):
            return ellipsoid
        ellipsoid = refitted
    raise ConvergenceError(f"the ellipsoid was still shrinking after {MAX_STEPS} steps")
