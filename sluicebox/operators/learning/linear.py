"""Logistic, softmax and naive Bayes classifiers for DataFrames with ``vector`` and ``label`` columns."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import argmax
from sluicebox.functions.numeric import sum_columns
from sluicebox.operators.blocks import Block, NoTrainingRows, TrainingRows, numpy_column
from sluicebox.operators.dense import row_product, sigmoid, softmax, with_intercept
from sluicebox.runtime import ConvergenceError, collect_at_most

MAX_CLASSES = 10_000
MIN_STD_DEV = 0.001
NEGLIGIBLE_GAIN = 1e-12
SMALL_STEP_THRESHOLD = 1e-3


class OptimizationResult(NamedTuple):
    """The final point of a minimisation, with its objective value and Hessian."""

    point: np.ndarray
    value: float
    hessian: np.ndarray
    is_unique: bool


def newton_minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float = 1e-9,
    max_passes: int = 500,
) -> OptimizationResult:
    """Minimise a convex ``objective`` returning (value, gradient, Hessian) using Newton's method with step halving.

    Stops when the step size is within the tolerance or the improvement is negligible. If the step is still large
    at that point, the objective flattens asymptotically and has no finite minimum.
    """
    point = initial_point
    step = np.zeros_like(initial_point)
    best_value = math.inf
    for _ in range(max_passes):
        value, gradient, hessian = objective(point - step)
        if value > best_value + NEGLIGIBLE_GAIN * abs(best_value):
            step /= 2
            continue
        point, best_value = point - step, float(value)
        scale = np.sqrt(np.diag(hessian)) + np.finfo(float).eps
        solution, _, rank, _ = np.linalg.lstsq(
            hessian / np.outer(scale, scale), gradient / scale, rcond=1e-12
        )
        step = solution / scale
        step_size = (np.abs(step) / (1 + np.abs(point))).max()
        if step_size <= tolerance or gradient @ step <= NEGLIGIBLE_GAIN * (
            1 + abs(best_value)
        ):
            converged = step_size <= max(tolerance, SMALL_STEP_THRESHOLD)
            return OptimizationResult(
                point - step * converged,
                best_value,
                hessian,
                converged and rank == len(point),
            )
    raise ConvergenceError(
        f"Newton steps were still longer than {tolerance} after {max_passes} passes"
    )


@dataclass(frozen=True)
class LogitModel:
    """Intercept and weights of an unregularised logistic regression.

    ``std_errors`` is None if there is no unique finite estimate, because the classes are separable or
    the features are collinear. The estimates can then still rank rows, but are not interpretable.
    """

    estimates: list[float]
    std_errors: list[float] | None
    deviance: float

    def log_odds(self, vector_col: str = "vector") -> Column:
        """Return the log odds of label 1."""
        intercept, *weights = self.estimates
        return (
            sum_columns(
                F.col(vector_col)[i] * weight for i, weight in enumerate(weights)
            )
            + intercept
        )


def fit_logit(train_df: DataFrame, tolerance: float = 1e-9) -> LogitModel:
    """Fit a logistic regression by maximum likelihood, with one scan of the data per Newton iteration."""
    with TrainingRows(
        train_df.select("vector", "label"), min_rows_per_task=10_000
    ) as rows:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            def compute_loss_and_derivatives(
                block: Block,
            ) -> tuple[float, np.ndarray, np.ndarray]:
                inputs = with_intercept(block["vector"])
                log_odds = inputs @ weights
                probs = sigmoid(log_odds)
                loss = np.logaddexp(
                    0, np.where(block["label"] == 1, -log_odds, log_odds)
                ).sum()
                return (
                    loss,
                    (probs - block["label"]) @ inputs,
                    (inputs.T * (probs * (1 - probs))) @ inputs,
                )

            return rows.sum(compute_loss_and_derivatives)

        n_features = rows.frame.agg(F.max(F.size("vector"))).first()[0] or 0
        optimum = newton_minimize(objective, np.zeros(n_features + 1), tolerance)
    std_errors = (
        np.sqrt(np.diag(np.linalg.inv(optimum.hessian))).tolist()
        if optimum.is_unique
        else None
    )
    return LogitModel(optimum.point.tolist(), std_errors, 2 * optimum.value)


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """A Gaussian naive Bayes model, stored as ``(label, feature, count, mean, standard deviation)`` rows."""

    moments: list[tuple[int, int, int, float, float]]

    def log_odds(self, vector_col: str = "vector") -> Column:
        """Return the log odds of label 1, or null if either label was missing from the training data."""

        def log_joint(label: int) -> Column:
            class_stats = [row[1:] for row in self.moments if row[0] == label]
            if not class_stats:
                return F.lit(None).cast("double")
            sum_squares = sum_columns(
                ((F.col(vector_col)[i] - mean) / sd) ** 2
                for i, _, mean, sd in class_stats
            )
            return (
                math.log(class_stats[0][1])
                - sum(math.log(sd) for *_, sd in class_stats)
                - sum_squares / 2
            )

        return log_joint(1) - log_joint(0)


def fit_naive_bayes(train_df: DataFrame) -> GaussianNaiveBayes:
    """Fit Gaussian naive Bayes, computing the moments per label and feature in a single aggregation."""
    exploded_df = train_df.select("label", F.posexplode("vector").alias("i", "x"))
    std_dev = F.greatest(F.stddev_samp("x"), F.lit(MIN_STD_DEV))
    moments_df = exploded_df.groupBy("label", "i").agg(
        F.count("*"), F.avg("x"), std_dev
    )
    return GaussianNaiveBayes(sorted(map(tuple, moments_df.collect())))


def naive_bayes_log_odds(train_df: DataFrame) -> Column:
    """Fit Gaussian naive Bayes and return the log odds of label 1 for ``vector``."""
    return fit_naive_bayes(train_df).log_odds()


def distinct_labels(df: DataFrame) -> list[int]:
    """Return the sorted distinct non-null labels. Raises if there are none or more than ``MAX_CLASSES``."""
    labels = collect_at_most(
        df.select("label").dropna().distinct(), MAX_CLASSES, "classes"
    )
    if not labels:
        raise NoTrainingRows
    return sorted(row.label for row in labels)


def score_batches(
    df: DataFrame, model: Callable[[np.ndarray], np.ndarray], classes: list[int]
) -> DataFrame:
    """Add ``probabilities`` and ``predicted`` by applying a model to vector batches. Ties go to the first class."""
    scored_df = df.withColumn(
        "probabilities", numpy_column(model, "array<double>", "vector")
    )
    return scored_df.withColumn(
        "predicted", F.lit(classes).cast("array<int>")[argmax(F.col("probabilities"))]
    )


@dataclass(frozen=True)
class SoftmaxLayer:
    """A linear layer followed by softmax, usable as a model in :func:`score_batches`."""

    classes: list[int]
    weights: np.ndarray
    biases: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return softmax(row_product(vectors.astype(float), self.weights) + self.biases)


def fit_softmax_layer(
    train_df: DataFrame,
    reg_param: float = 1e-3,
    tolerance: float = 1e-4,
    max_iterations: int = 2000,
) -> SoftmaxLayer:
    """Fit a multinomial logistic regression with MLlib over the labels present in the data."""
    classes = distinct_labels(train_df)
    label_index = (
        F.array_position(F.lit(classes).cast("array<int>"), F.col("label")) - 1
    )
    indexed_df = train_df.select(
        array_to_vector(F.col("vector")).alias("features"), label_index.alias("label")
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, tol=tolerance, maxIter=max_iterations
    )
    model = estimator.fit(indexed_df)
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"the softmax layer was still changing after {max_iterations} iterations"
        )
    return SoftmaxLayer(
        classes,
        model.coefficientMatrix.toArray().T,
        np.nan_to_num(model.interceptVector.toArray()),
    )


def fit_nearest_centroid(train_df: DataFrame) -> SoftmaxLayer:
    """Fit a nearest-centroid baseline, where each logit is -0.5 times the squared distance to the class centroid."""
    with TrainingRows(train_df.select("vector", "label").dropna()) as rows:
        classes = distinct_labels(rows.frame)
        class_sums = rows.sum(
            lambda block: (block["label"] == np.c_[classes])
            @ with_intercept(block["vector"])
        )
    centroids = class_sums[:, 1:] / class_sums[:, :1]
    return SoftmaxLayer(classes, centroids.T, -0.5 * (centroids**2).sum(axis=1))
