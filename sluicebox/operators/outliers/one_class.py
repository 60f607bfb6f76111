"""One-class support vector machine (Schoelkopf et al. 2001) on a landmark-based kernel feature map."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, TrainingRows
from sluicebox.operators.dense import with_intercept
from sluicebox.operators.learning.kernels import KernelMap, smoothed_hinge
from sluicebox.operators.learning.linear import newton_minimize
from sluicebox.operators.ordering import exact_quantiles
from sluicebox.runtime import materialize

# Hinge smoothing widths, as fractions of the mean kernel value. Each stage warm-starts the next.
SMOOTHING_STAGES = (0.3, 0.03)


def one_class_margins(points: DataFrame, nu: float, kernel_map: KernelMap) -> DataFrame:
    """Fit a one-class SVM and add ``margin`` and ``is_outlier``, flagging roughly a fraction ``nu`` of the points.

    The weights minimise the primal objective with a smoothed hinge loss, which Newton's method solves in a few
    passes over the data. The offset is then the exact optimum for those weights: the ``nu`` quantile of the scores.
    """
    with TrainingRows(points.select("vector")) as rows:
        centroid = (
            rows.sum(lambda block: kernel_map(block["vector"]).sum(axis=0)) / rows.count
        )
        clipped_nu = min(max(nu, 0.5 / rows.count), 1 - 0.5 / rows.count)
        solution = np.concatenate([[0], centroid])
        for smoothing in SMOOTHING_STAGES:
            objective = _make_primal_objective(
                rows, kernel_map, clipped_nu, smoothing * (centroid @ centroid)
            )
            solution = newton_minimize(objective, solution, tolerance=1e-4).point

    scored = materialize(
        points.withColumn("margin", kernel_map.margin(solution[1:], 0.0))
    )
    (offset,) = exact_quantiles(scored, "margin", [nu])
    return scored.withColumn("margin", F.col("margin") - offset).withColumn(
        "is_outlier", F.col("margin") < 0
    )


def _make_primal_objective(
    rows: TrainingRows, kernel_map: KernelMap, nu: float, smoothing_width: float
):
    """Return a function of (offset, w) that computes the primal objective, its gradient and its Hessian.

    The objective is ``||w||^2 / 2 - offset + mean(hinge(offset - w @ features)) / nu``.
    """

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def compute_hinge_terms(block: Block) -> tuple[float, np.ndarray, np.ndarray]:
            design_matrix = with_intercept(-kernel_map(block["vector"]))
            return smoothed_hinge(
                design_matrix, design_matrix @ params, smoothing_width
            )

        loss, gradient, hessian = (
            term / (nu * rows.count) for term in rows.sum(compute_hinge_terms)
        )
        offset, weights = params[0], params[1:]
        ridge = np.diag(np.arange(len(params)) > 0)
        return (
            loss + weights @ weights / 2 - offset,
            gradient + np.concatenate([[-1], weights]),
            hessian + ridge,
        )

    return evaluate
